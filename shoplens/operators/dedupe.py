"""Order-dependent de-duplication.

Rows carry no implicit order in Spark, so every "first row" operation takes
an explicit order.  ``keep_first`` is written as ``row_number() == 1`` over a
window; Spark plans it with a partial per-task group limit ahead of the
shuffle (``WindowGroupLimit``), so a hot key sends at most one row per task
across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """One row per key: the first in ``order`` (ascending unless a Column says otherwise)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def first_n(df: DataFrame, keys: Sequence, order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key in ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows over ``cols``."""
    return df.select(*cols).distinct()
