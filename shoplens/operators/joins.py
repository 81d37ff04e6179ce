"""Join helpers.

``bounded_broadcast`` broadcasts a side only after proving its size: it counts
at most ``max_rows + 1`` rows of the side (Spark stops scanning once the limit
is reached) and returns the side unchanged when the bound fails, so the join
falls back to a shuffle join that adaptive execution may still convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a dimension side is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(side)`` when it holds at most ``max_rows`` rows."""
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side


def semi_join(left: DataFrame, keys: DataFrame, on, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``left`` with a match in ``keys``; the key side is broadcast if small."""
    return left.join(bounded_broadcast(keys, max_rows), on=on, how="left_semi")
