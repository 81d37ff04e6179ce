"""Keys: stable row ids, surrogate keys derived from natural keys, key checks.

``add_row_id`` numbers the rows of a file scan without a shuffle: the id is
``file_ordinal * 2**40 + row_index`` where ``row_index`` is the row's position
inside its Parquet file and ``file_ordinal`` numbers the input files in path
order.  Ids are unique, and the same on every rerun over the same files,
however the scan is split into tasks.  Identical rows get different ids.

``add_surrogate_key`` hashes a natural key with xxhash64; equal keys get equal
ids on every run, and ``assert_unique_ids`` turns a hash collision between
different keys into an error instead of a silently merged row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored

ROW_INDEX_BITS = 40


def add_row_id(scan: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a stable 64-bit id to every row of a Parquet file scan."""
    # The scan lists its files URL-encoded and with an empty host; its rows name them without.
    paths = sorted(re.sub("^([^:/]+):///", r"\1:/", unquote(path)) for path in scan.inputFiles())
    files = scan.sparkSession.createDataFrame(list(enumerate(paths)), "_file_no bigint, _file string")
    tagged = scan.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row_index"))
    known_file = F.coalesce("_file_no", F.raise_error(F.concat(F.lit("file not in the scan: "), "_file")).cast("long"))
    # One short row a file: the driver holds the same list to plan the scan, so it fits every task.
    return (tagged.join(F.broadcast(files), "_file", "left")
                  .withColumn(name, F.shiftleft(known_file, ROW_INDEX_BITS) + F.col("_row_index"))
                  .drop("_file", "_file_no", "_row_index"))


def number_in_order(df: DataFrame, order: Sequence, name: str) -> DataFrame:
    """Number all rows 1, 2, ... in ``order``, with no task holding more than its range of rows.

    The rows are sorted by range and stored with their place inside their task's range; the sizes
    of the ranges before it (one number a task) then turn that place into the row's number.
    """
    in_task = 33  # monotonically_increasing_id keeps the place inside the task in its low bits
    rows = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("_task", F.shiftright("_at", in_task))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_task").agg(F.count("*").alias("_n"))
                   .select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.col("_at").bitwiseAND(F.lit((1 << in_task) - 1))
    return (rows.join(F.broadcast(offsets), "_task")
                .withColumn(name, F.col("_before") + place + 1).drop("_at", "_task", "_before"))


def surrogate_key(*cols) -> F.Column:
    """A 64-bit id computed from the given key columns alone."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def add_surrogate_key(df: DataFrame, key: Sequence[str], name: str = "id") -> DataFrame:
    return df.withColumn(name, surrogate_key(*key))


def id_collisions(df: DataFrame, key: Sequence[str], id_col: str = "id") -> DataFrame:
    """Ids shared by more than one distinct key value."""
    return (df.select(id_col, *key).distinct()
              .groupBy(id_col).agg(F.count("*").alias("n_keys"))
              .where(F.col("n_keys") > 1))


def assert_unique_ids(df: DataFrame, key: Sequence[str], id_col: str = "id") -> DataFrame:
    """Raise when two different keys share an id; returns ``df`` unchanged."""
    bad = id_collisions(df, key, id_col).limit(5).collect()
    if bad:
        raise ValueError(f"surrogate id collision on {list(key)}: {[r[id_col] for r in bad]}")
    return df


def check_keys(parent: DataFrame, child: DataFrame, pk: str, fk: str | None = None) -> DataFrame:
    """Primary- and foreign-key violations as rows (kind, key_value, rows).

    ``duplicate_key``: a primary key value on two or more parent rows.
    ``missing_parent``: a child key value no parent row carries.
    """
    fk = fk or pk
    dupes = (parent.where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count("*").alias("rows"))
                   .where(F.col("rows") > 1)
                   .select(F.lit("duplicate_key").alias("kind"), F.col(pk).alias("key_value"), "rows"))
    parent_keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    missing = (child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count("*").alias("rows"))
                    .join(parent_keys, fk, "left_anti")
                    .select(F.lit("missing_parent").alias("kind"), F.col(fk).alias("key_value"), "rows"))
    return dupes.unionByName(missing)
