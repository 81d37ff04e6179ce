"""Training shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of every source are shuffled by a seeded hash and
ranked.  A row's fractional rank, ``(rank - 1/2) / rows of the source``, says how far down its source it
stands.  Sorted by it, all sources run out together, so any stretch of the order holds each of them in
proportion.  Cutting the order into equal stretches gives shards whose sizes differ by one row at most.

Both orders are range-sorted by all tasks together, so a source may hold any share of the rows.

Rows with a null source form a source of their own.  Repeated rows are all kept.  With fewer rows
than shards, some shards stay empty.  Columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import plain_text
from shoplens.operators.keys import number_in_order
from shoplens.sources.tables import read_table

SEED = 42


def mix_into_shards(rows: DataFrame, shards: int = 8, source: str = "source", key: str = "doc_id",
                    seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    ``key`` decides the shuffle: the same keys and seed give the same shards on every run.
    All columns are sorted along, so leave long ones out and join them later (``write_shards``).
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    shuffled = rows.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key).cast("string")))
    # Rows that are equal in every column are interchangeable, so this order has no real ties.
    ties = [F.col(f"`{name}`") for name, kind in rows.dtypes if not kind.startswith("map")]
    ranked = number_in_order(shuffled, [F.col(source), F.col("_draw"), *ties], "_place")
    sizes = ranked.groupBy(F.col(source).alias("_source")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    share = (F.col("_place") - F.col("_first") + 0.5) / F.col("_n")
    placed = ranked.join(sizes, F.col(source).eqNullSafe(F.col("_source"))).withColumn("_share", share)
    order = number_in_order(placed.select(*[f"`{name}`" for name in names], "_share", "_draw"),
                            [F.col("_share"), F.col("_draw"), *ties], "_place")
    total = order.count()
    # Shard s takes the places from ceil(s * total / shards) on.
    first = F.expr(f"((shard * {total}L) + {shards - 1}L) div {shards}L")
    return (order.withColumn("shard", F.expr(f"((_place - 1) * {shards}L) div {max(total, 1)}L").cast("int"))
                 .withColumn("slot", F.col("_place") - 1 - first)
                 .select(*[f"`{name}`" for name in names], "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, source: str = "source", key: str = "doc_id",
                 seed: int = SEED, tasks_per_shard: int = 1) -> None:
    """Write whole documents as one Parquet folder per shard, each file in slot order.

    ``key`` must name every document once.
    """
    docs = docs.drop("shard", "slot")
    placed = mix_into_shards(docs.select(key, source), shards, source, key, seed).drop(source)
    (docs.join(placed, key).repartitionByRange(shards * tasks_per_shard, "shard", "slot")
         .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def mixed_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, eight shards with equal row counts and source mixtures."""
    text = plain_text()
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return mix_into_shards(rows).select("doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
