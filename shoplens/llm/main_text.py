"""The main text of web pages, chosen by composite text density.

A page becomes a tree of elements.  Each element's density is its characters per
tag, lowered by the share of its characters and tags that are links.  Summing the
densities of an element's children favours the container of an article over its
single paragraphs.  The element with the largest sum is the densest part of the article;
the lowest density on the way from it up to the body is the threshold.  All elements of the page
that reach it belong to the article, with the headings before them, in page order.  An
<article> or <main> around the densest part is the article as it stands.  Inside, menus,
headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
left out, by element name, role or class, unless they wrap the article itself.

A null or empty page, or one without text, gives an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg object".split())
# Elements that are never part of an article's text.
SKIP = RAW | frozenset("head nav header footer aside form button select menu dialog".split())
BLOCK = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose class, id or role can mark them as furniture; a heading called "search" is still a heading.
CONTAINERS = BLOCK - HEADINGS - set("p pre blockquote html".split())
# Opening one of these ends an open element of the second set.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}} | {tag: {"p"} for tag in BLOCK - set("li dt dd tr td th".split())}
# Whole class, id or role names that mark page furniture and reader comments, with the usual places and parts.
FURNITURE = re.compile(r"""(?ix) (?<!\S) (?: (?: top | bottom | main | site | page | post | entry | global | primary | secondary | left
    | right | sub | mobile | user | reader | wp | js )[_-] )*
    (?: ad | ads | adverts? | advertis(?:ing|ements?) | adsense | sponsor(?:s|ed)? | promos? | promotions? | banner
    | nav | navbar | navigation | menu | menus | menubar | breadcrumbs? | header | masthead | footer | sidebar | side | aside | complementary | related
    | recommend(?:ed|ations?)? | widgets? | cookies? | consent | notices? | alert | popup | modal | newsletter | subscribe
    | signup | login | share | sharing | social | comments? | commentlist | disqus | respond | replies | search
    | (?: reader | user | visitor | customer )[_-](?: reviews? | opinions | feedback | letters )
    | pagination | pager | contentinfo )
    (?: [_-] (?: ads? | area | articles | banner | bar | block | box | buttons? | consent | container | content | form | icons? | inner | items?
    | left | links? | list | menu | nav | navigation | notice | panel | popup | posts? | right | section | slot | thread | top | bottom | unit
    | widget | wrap | wrapper | \d+ ) )* (?!\S)""")
REMARKS = re.compile(r"(?i)(?<![^\s_-])(?:comments?|commentlist|disqus|respond|replies)(?![^\s_-])")
# Comments, then tags with quoted attribute values.  A tag's name and attributes are read once, without going back.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S | re.X)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SPACE = re.compile(r"\s+")


class Node:
    """An element: its direct text and children in page order, and the counts below it."""

    __slots__ = ("tag", "skip", "parts", "parent", "chars", "tags", "link_chars", "link_tags", "density", "total",
                 "aside")

    def __init__(self, tag: str, parent: Node | None, skip: bool):
        self.tag, self.parent, self.skip, self.parts = tag, parent, skip, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.aside = skip and tag in SKIP and tag != "form"


def parse(page: str) -> Node:
    """The page's element tree; unclosed and stray tags are mended as browsers do in the common cases."""
    root = node = Node("html", None, False)
    position, size, last = 0, len(page), page.rfind(">")
    while position < size:
        found = MARKUP.search(page, position) if position <= last else None
        text = page[position:found.start() if found else size]
        if text:
            node.parts.append(html.unescape(text))
        if not found:
            break
        position = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            if found[0].startswith("<![CDATA["):
                node.parts.append(found[0][9:-3])
            continue
        if found[1]:
            open_node = node
            while open_node is not None and open_node.tag != tag:
                open_node = open_node.parent
            if open_node is not None and open_node.parent is not None:
                node = open_node.parent
            continue
        if tag in VOID:
            if tag == "hr":
                node.parts.append(Node(tag, node, False))
            else:
                node.parts.append(" " if tag in ("br", "wbr") else "")
                node.tags += 1
            continue
        if tag in ("html", "body") and node.parent is None and tag == "html":
            continue
        ended, above = CLOSES.get(tag, ()), node
        while above is not None and ended:
            if above.tag in ended:
                node = above.parent
                above = node
                continue
            if above.tag in BLOCK:
                break
            above = above.parent
        marks = " ".join(value.strip("\"'") for _, value in ATTRIBUTE.findall(found[3])) if found[3] else ""
        child = Node(tag, node, tag in SKIP or bool(marks and tag in CONTAINERS - {"article", "main"} and FURNITURE.search(marks)))
        child.aside |= child.skip and REMARKS.search(marks) is not None
        node.parts.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, position)
            position = end.end() if end else size
        elif not found[3].endswith("/"):
            node = child
    unwrap(root)
    return root


def unwrap(root: Node) -> None:
    """Stop skipping elements around the page's <main>, its first <article>, or else most of its text."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack += [x for x in reversed(node.parts) if isinstance(x, Node) and x.tag not in RAW and x.tag != "head"]
    held = next((x for tag in ("main", "article") for x in nodes if x.tag == tag), None)
    if held is None:
        sizes = {}
        for node in reversed(nodes):
            # Menus and reader comments are no article, however long they are.
            sizes[node] = 0 if node.aside else sum(len(x.strip()) if isinstance(x, str) else sizes.get(x, 0) for x in node.parts)
        inner = root
        while inner is not None:
            held = inner
            inner = next((x for x in held.parts if isinstance(x, Node) and 2 * sizes.get(x, 0) > sizes[root]), None)
    while held is not None:
        held.skip, held = False, held.parent


def measure(root: Node) -> list[Node]:
    """Fill in the counts and densities of all elements that can hold text; children come after their parents."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack += [x for x in node.parts if isinstance(x, Node) and not x.skip]
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(SPACE.sub(" ", part).strip())
            elif not part.skip:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    body_share = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(node.chars / max(node.chars - links, 1) * links + body_share * node.chars + math.e)
            spread = node.chars / links * tags / link_tags
            node.density = node.chars / tags * math.log(max(spread, 1.0 + 1e-9)) / math.log(max(base, 1.0 + 1e-9))
        node.total = sum(x.density for x in node.parts if isinstance(x, Node) and not x.skip)
    return nodes


def article(root: Node) -> list[Node]:
    """The subtrees that hold the article, in page order."""
    nodes = measure(root)
    best = max(nodes, key=lambda x: (x.total, x.density))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    # A wrapper such as <article> or <main> around the densest container holds its title and lead, too.
    named = [x for x in path if x.tag in ("article", "main")]
    if named:
        return [named[-1]]
    threshold, way = min(x.density for x in path), set(path[1:])
    found, stack = [], [(root, False)]
    while stack:
        node, whole = stack.pop()
        inner = [x for x in node.parts if isinstance(x, Node) and not x.skip and x.chars]
        own = node.chars - sum(x.chars for x in inner)
        if node is best or whole or own and own >= threshold:
            found.append(node)
            continue
        follows = False
        for child in reversed(inner):
            # A heading belongs to the text that comes after it.
            follows = child not in way and (child is best or child.density >= threshold or follows and child.tag in HEADINGS)
            stack.append((child, follows))
            follows = follows or child in way
    return found


def blocks(node: Node) -> list[str]:
    """The texts of the subtree's blocks in page order, white space in each turned into single spaces."""
    out, run, stack = [], [], [node]

    def close() -> None:
        text = SPACE.sub(" ", "".join(run)).strip()
        if text:
            out.append(text)
        run.clear()

    while stack:
        part = stack.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            run.append(part)
        elif not part.skip:
            if part.tag in BLOCK:
                close()
                stack.append(None)
            stack += reversed(part.parts)
    close()
    return out


def main_text(page: str | None) -> str:
    return "\n".join(x for part in article(parse(page)) for x in blocks(part)) if page else ""


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every page and leave out the source."""
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    schema = ", ".join([*(f"`{c}` {t}" for c, t in pages.dtypes if c in kept), "text string", "n_chars long"])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch[html_col].map(main_text, na_action=None)
            yield batch[kept].assign(text=text, n_chars=text.str.len().astype("int64"))

    return pages.select(*kept, F.col(html_col)).mapInPandas(extract, schema)


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
