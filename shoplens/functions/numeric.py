"""Numeric column expressions: parsing feed numbers, rates, keyed ids, softmax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import col_, strip_ws

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def feed_integer(c) -> Column:
    """Feed count text → bigint: thousands commas removed; '-', blanks and other text → null."""
    t = strip_ws(F.replace(col_(c), F.lit(","), F.lit("")))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def feed_decimal(c) -> Column:
    """Feed rate text → double: thousands commas removed; '-' and other text → null."""
    t = strip_ws(F.replace(col_(c), F.lit(","), F.lit("")))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def safe_ratio(num, den) -> Column:
    """``num / den`` in double; null when the denominator is zero or null."""
    n, d = col_(num).cast("double"), col_(den).cast("double")
    return F.when(d != 0, n / d)


def ceil_ratio(num, den) -> Column:
    """``ceil(num / den)`` computed in double."""
    return F.ceil(safe_ratio(num, den))


def per_capita(num, den, per: int = 100_000) -> Column:
    """``ceil(num / den * per)``, in that order of operations, in double."""
    return F.ceil(safe_ratio(num, den) * F.lit(float(per)))


def key_id(*cols) -> Column:
    """A 60-bit id from the text of key columns: the first 15 hex digits of their MD5.

    Equal keys give equal ids on every run and partitioning; the same value is
    computable in any SQL engine with ``md5``.
    """
    parts = [F.coalesce(col_(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 15), 16, 10).cast("long")


def softmax_percent(logits, digits: int = 3) -> Column:
    """Max-shifted softmax of an array, times 100, rounded half to even."""
    x = col_(logits)
    m = F.array_max(x)
    exps = F.transform(x, lambda v: F.exp(v - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(exps, lambda e: F.bround(e / total * 100.0, digits))
