"""Column expressions for review text.

All of these compile to JVM expressions (regular expressions, ``translate``,
``trim``), so they stay inside whole-stage code generation.  Character classes
are spelled out explicitly instead of relying on ``\\s``: Java's ``\\s`` misses
NBSP (U+00A0) and the ideographic space (U+3000), both common in collected
reviews.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a regular-expression class body.
WHITE_SPACE = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS_CLASS = f"[{WHITE_SPACE}]"
# Hangul syllables, Hangul Jamo and Hangul compatibility Jamo.
HANGUL_LETTERS = r"\x{AC00}-\x{D7A3}\x{1100}-\x{11FF}\x{3130}-\x{318F}"
HANGUL_SYLLABLE_RUN = r"[\x{AC00}-\x{D7A3}]+"
NBSP = " "


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(c) -> Column:
    """True when the text is null, empty or only white space."""
    c = col_(c)
    return c.isNull() | ~c.rlike(f"[^{WHITE_SPACE}]")


def one_line(c) -> Column:
    """Trim white space, turn CRLF, LF and CR into one space; '' becomes null."""
    cleaned = F.regexp_replace(strip_ws(c), r"\r\n|\n|\r", " ")
    return F.when(cleaned == F.lit(""), F.lit(None).cast("string")).otherwise(cleaned)


def drop_nbsp(c) -> Column:
    return F.regexp_replace(col_(c), NBSP, "")


def keep_letters(c, letters: str = HANGUL_LETTERS) -> Column:
    """Delete every character except white space and ``letters``, the body of a regular-expression class.

    Two short lookaheads pass over kept characters several times faster than one negated class.
    """
    return F.regexp_replace(col_(c), f"(?![{letters}])(?!{WS_CLASS})(?s:.)", "")


def split_ws(c) -> Column:
    """Split on runs of white space, dropping empty pieces; order kept."""
    parts = F.split(col_(c), f"{WS_CLASS}+")
    return F.filter(parts, lambda t: t != F.lit(""))


def hangul_words(c) -> Column:
    """Maximal runs of Hangul syllables; any other character separates words."""
    return F.regexp_extract_all(F.coalesce(col_(c), F.lit("")), F.lit(HANGUL_SYLLABLE_RUN), 0)


def whole_number(c, dtype: str = "int") -> Column:
    """Parse counts shown as ``(1,234)`` or ``1234``; anything else is null."""
    t = strip_ws(F.translate(col_(c), "(),", ""))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(dtype))


def code_point_length(c) -> Column:
    """Length in code points (``char_length`` counts code points in Spark)."""
    return F.char_length(col_(c))
