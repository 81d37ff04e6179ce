"""Exact ranked search of many queries over all documents, with two trees.

A document's score for a query sums, over the query's terms, the term's rarity times its weight in the
document (BM25 in whole numbers, so results are equal on every machine).  Documents come in blocks that
fit a task.  In each block, similar documents are arranged in a tree, and so are the queries.  Every node
holds the largest value of each coordinate below it, so the product of a query node and a document node is
a bound for all pairs below the two.  A pair of nodes is dropped with all that is below once its bound is less
than the weakest k-th best score of the node's queries.  What is left at the leaves is scored exactly.

A term is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased.  Null
texts and texts without terms have no scores, and neither have queries without terms or documents without
an id.  A query row that is repeated counts once; a repeated document row is a result of its own.  Equal
scores go to the smaller document id.  A query finds fewer than k documents if fewer share a term with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import written
from shoplens.llm.wordhash import hash_texts, utf8
from shoplens.sources.tables import read_table

# Query text sent to every task at once; more queries take further passes over the counted documents.
QUERY_BYTES = 16 << 20
# Queries of one tree, and the memory of one block of documents beside it.
TREE_QUERIES = 256
BLOCK_BYTES = 16 << 20
QUERY_LEAF, DOC_LEAF = 4, 16
# Document nodes scored in one go, the best bounds first.
BATCH_NODES = 32
# Doubles hold whole numbers up to here exactly; products that could be larger are made of 64-bit integers.
EXACT = 2 ** 53
# Above every score, and the most that a term's weight in a document can be.
NEVER, MOST_WEIGHT = 2 ** 62, 1_000_000

_CODES = np.arange(256)
_TERM = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES | 0x20) >= 0x61) & ((_CODES | 0x20) <= 0x7A) | (_CODES >= 0x80)
_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES)
# Every byte as it counts in a term, with a space for those between terms.
TERM_BYTES = np.where(_TERM, _LOWER, 0x20).astype(np.uint8)


def term_hashes(texts: pd.Series | pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Term hashes of the texts, block by block: (first text, hashes, n + 1 term offsets)."""
    data, offsets = utf8(texts)
    plain = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)),
                                             pa.py_buffer(TERM_BYTES[data]))
    return hash_texts(plain)


def count_terms(docs: DataFrame, vocabulary: np.ndarray, key: str = "doc_id") -> DataFrame:
    """Per document: its number of terms, and how often it holds each term of the sorted ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids = batch.column(0)
            for at, terms, offsets in term_hashes(batch.column(1)):
                n = np.diff(offsets)
                place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                found = known[place] == terms
                pairs, times = np.unique(np.repeat(np.arange(len(n)), n)[found] * len(known) + place[found], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(n) + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (pairs % len(known), times)]
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(n)), pa.array(n, pa.int64()), *lists],
                                                 ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


def halve(rows: np.ndarray, leaf: int) -> np.ndarray:
    """An order that puts similar rows side by side: each half is halved again down to ``leaf`` rows."""
    order, size = np.arange(len(rows)), len(rows)
    rows = rows / (np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)) + 1e-9)[:, None]
    while size > leaf:
        for start in range(0, len(rows), size):
            part = order[start:start + size]
            own = rows[part]
            # Two rows that have little in common attract the others.
            one = own[(own @ own[0]).argmin()]
            near = own @ one
            order[start:start + size] = part[np.argsort(own @ own[near.argmin()] - near, kind="stable")]
        size //= 2
    return order


class Tree:
    """Rows in an order that keeps similar ones together, and the coordinate maxima of ever larger groups of them."""

    def __init__(self, rows: np.ndarray, leaf: int):
        depth = max(0, math.ceil(math.log2(max(len(rows), 1) / leaf)))
        padded = np.zeros((leaf << depth, rows.shape[1]), dtype=rows.dtype)
        padded[:len(rows)] = rows
        self.order = halve(padded, leaf)
        self.rows, self.leaf, self.depth = padded[self.order], leaf, depth
        self.levels = [self.rows.reshape(-1, leaf, rows.shape[1]).max(axis=1)]
        while len(self.levels[0]) > 1:
            self.levels.insert(0, self.levels[0].reshape(-1, 2, rows.shape[1]).max(axis=1))


class Queries:
    """A tree of queries with the best ``k`` documents found for each of them so far."""

    def __init__(self, ids: np.ndarray, terms: list[np.ndarray], weights: list[np.ndarray], k: int, kind: type):
        self.terms = np.unique(np.concatenate(terms))
        rows = np.zeros((len(ids), len(self.terms)), dtype=kind)
        for row, found, weight in zip(rows, terms, weights):
            row[np.searchsorted(self.terms, found)] = weight
        self.tree, self.k = Tree(rows, QUERY_LEAF), k
        # Padding rows are no queries, and rank below every bound.
        real = self.tree.order < len(ids)
        self.ids = np.where(real, ids[np.minimum(self.tree.order, len(ids) - 1)], -1)
        self.scores = np.repeat(np.where(real, 0, NEVER).astype(kind), k).reshape(-1, k)
        self.docs = np.full((len(self.ids), k), np.iinfo(np.int64).max)

    def search(self, docs: Tree, ids: np.ndarray) -> None:
        self._visit(0, 0, docs, ids, 0, np.zeros(1, dtype=np.int64))

    def _visit(self, level: int, node: int, docs: Tree, ids: np.ndarray, depth: int, nodes: np.ndarray) -> None:
        size = QUERY_LEAF << (self.tree.depth - level)
        own = slice(node * size, node * size + size)
        top = self.tree.levels[level][node]
        used = np.flatnonzero(top)
        while len(nodes) and len(used):
            bounds = docs.levels[depth][np.ix_(nodes, used)] @ top[used]
            kept = bounds >= max(self.scores[own, -1].min(), 1)
            nodes, bounds = nodes[kept], bounds[kept]
            # Both trees are descended in turn; at the queries' leaves, only the documents' tree is.
            if level < self.tree.depth:
                if depth < docs.depth:
                    nodes, depth = np.concatenate([2 * nodes, 2 * nodes + 1]), depth + 1
                for child in (2 * node, 2 * node + 1):
                    self._visit(level + 1, child, docs, ids, depth, nodes)
                return
            if depth < docs.depth:
                nodes, depth = np.concatenate([2 * nodes, 2 * nodes + 1]), depth + 1
                continue
            best_first = np.argsort(-bounds, kind="stable")
            nodes, bounds = nodes[best_first], bounds[best_first]
            for at in range(0, len(nodes), BATCH_NODES):
                if bounds[at] < self.scores[own, -1].min():
                    return
                rows = (nodes[at:at + BATCH_NODES, None] * docs.leaf + np.arange(docs.leaf)).ravel()
                scores = docs.rows[np.ix_(rows, used)] @ self.tree.rows[own][:, used].T
                for query, found in zip(range(own.start, own.stop), scores.T):
                    self._keep(query, found, ids[rows])
            return

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = np.flatnonzero(scores >= max(self.scores[query, -1], 1))
        if len(good):
            scores, ids = np.append(self.scores[query], scores[good]), np.append(self.docs[query], ids[good])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores[query], self.docs[query] = scores[best], ids[best]

    def found(self) -> pd.DataFrame:
        hit = (self.scores > 0) & (self.ids >= 0)[:, None]
        return pd.DataFrame({"query": np.repeat(self.ids, self.k)[hit.ravel()], "doc_id": self.docs[hit],
                             "score": self.scores[hit].astype(np.int64)})


def _dense(column: np.ndarray, values: np.ndarray, row: np.ndarray, shape: tuple[int, int], kind: type) -> np.ndarray:
    out = np.zeros(shape, dtype=kind)
    out[row[column >= 0], column[column >= 0]] = values[column >= 0]
    return out


def _searcher(queries, n_terms: int, n_docs: int, all_terms: int, k: int, kind: type):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        numbers, terms, weights = queries.value
        order = np.arange(len(numbers))
        trees = [Queries(numbers[part], [terms[i] for i in part], [weights[i] for i in part], k, kind)
                 for part in np.split(order, range(TREE_QUERIES, len(order), TREE_QUERIES))]
        widest = max(len(tree.terms) for tree in trees)
        block = max(DOC_LEAF, BLOCK_BYTES // (8 * widest))
        place = np.full(n_terms, -1)
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                lists = part.column("terms")
                row = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                found = lists.flatten().to_numpy()
                times = part.column("times").flatten().to_numpy().astype(np.int64)
                length = 25 + 75 * part.column("n").to_numpy() * n_docs // all_terms
                values = 1_000_000_000 * times // (1000 * times + 8 * length[row])
                ids = part.column("doc_id").to_numpy()
                for tree in trees:
                    place[tree.terms] = np.arange(len(tree.terms))
                    docs = Tree(_dense(place[found], values, row, (part.num_rows, len(tree.terms)), kind), DOC_LEAF)
                    # Padding rows share no term with any query.
                    tree.search(docs, ids[np.minimum(docs.order, len(ids) - 1)])
                    place[tree.terms] = -1
        for tree in trees:
            found = tree.found()
            if len(found):
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return search


def search(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every query: item_id, rank, doc_id, score.

    ``queries`` has ``item_id`` and ``text``, ``docs`` has whole-number ``doc_id`` and ``text``.
    """
    queries = written(queries.select("item_id", "text").where("text is not null").distinct()
                             .withColumn("query", F.monotonically_increasing_id()), "queries")
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-size // QUERY_BYTES)
    found = None
    for n in range(passes):
        asked = queries.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == n).select("query", "text").toPandas()
        part = _search_pass(asked, docs, k)
        if part is not None:
            found = part if found is None else found.unionByName(part)
    if found is None:
        return queries.sparkSession.createDataFrame([], f"item_id {dict(queries.dtypes)['item_id']}, rank int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(queries, "query").select("item_id", "rank", "doc_id", "score")


def _search_pass(asked: pd.DataFrame, docs: DataFrame, k: int) -> DataFrame | None:
    """(query, doc_id, score): every task's best documents of the ``asked`` queries; none if these have no terms."""
    numbers, terms, times = [], [], []
    for at, hashes, offsets in term_hashes(asked["text"]):
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            if a < b:
                own, often = np.unique(hashes[a:b], return_counts=True)
                numbers.append(asked["query"].iloc[at + i])
                terms.append(own)
                times.append(often)
    if not numbers:
        return None
    vocabulary = np.unique(np.concatenate(terms))
    counted = written(count_terms(docs, vocabulary), "counted-terms")
    size = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_docs, all_terms = size[0], max(size[1], 1)
    held = np.zeros(len(vocabulary))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = n
    rarity = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    terms = [np.searchsorted(vocabulary, own) for own in terms]
    weights = [rarity[own] * often for own, often in zip(terms, times)]
    kind = np.float64 if max(int(w.sum()) for w in weights) * MOST_WEIGHT < EXACT else np.int64
    shared = docs.sparkSession.sparkContext.broadcast((np.array(numbers), terms, weights))
    run = _searcher(shared, len(vocabulary), n_docs, all_terms, k, kind)
    return counted.where(F.size("terms") > 0).mapInArrow(run, "query long, doc_id long, score long")


def benchmark_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"), 10)
