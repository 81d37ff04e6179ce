"""Structured Streaming load of the daily case feed, its regional marts and weekday totals.

Feed fetches arrive as files.  Every micro-batch goes through the same load as
the batch job (see ``plans.regional``): only fetches at least as new as those in
the store replace their request's rows, so:

* a late retry or a second landing of a day replaces it instead of doubling;
* a replayed micro-batch after a crash rewrites the same partitions;
* files may arrive in any order and in any number of batches.

Progress lives in the Structured Streaming checkpoint; the record of
loaded fetches and the outputs live in the shared store, so a restarted query
picks up where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import regional
from shoplens.sources.tables import SCHEMAS

DAY_TOTALS = "day_totals"


def apply_feed_batch(spark: SparkSession, batch: DataFrame, store: str,
                     dims: dict[str, DataFrame] | None = None, weekday: bool = False) -> None:
    """Load one micro-batch of fetches into the store (fact, optional marts and weekday totals)."""
    changed = regional.load_fetches(spark, batch, store, dims)
    if weekday and changed:
        store_day_totals(spark, store, changed)


def store_day_totals(spark: SparkSession, store: str, days: set) -> None:
    """Sum up the new cases of the months that hold ``days``; only their part of the fact is read."""
    months = [day and day.replace(day=1) for day in days]
    month = F.trunc("day", "month")
    totals = (regional.read_fact(spark, store).where(regional.one_of(month, months)).groupBy("day")
              .agg(F.sum("local_cases").alias("local_cases")).withColumn("month", month))
    regional.write_partitions(totals, os.path.join(store, DAY_TOTALS), "month")


def run_feed_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                    dims: dict[str, DataFrame] | None = None, weekday: bool = False,
                    max_files: int = 1) -> None:
    """Drain every feed file now in ``source`` into the store, then stop."""
    stream = (spark.readStream.schema(SCHEMAS["case_feed"])
              .option("maxFilesPerTrigger", max_files)
              .option("recursiveFileLookup", "true")
              .parquet(source))
    query = (stream.writeStream
             .foreachBatch(lambda df, _batch_id: apply_feed_batch(spark, df, store, dims, weekday))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stored_fact(spark: SparkSession, store: str) -> DataFrame:
    return regional.read_fact(spark, store)


def stored_marts(spark: SparkSession, store: str) -> DataFrame:
    """The three marts as one long table (mart, region, day, value, case_rate)."""
    value = {"density": "density", "vaccination": "third_dose_rate", "facility": "facility_rate"}
    parts = [regional.read_mart(spark, store, mart)
             .select(F.lit(mart).alias("mart"), "region", "day", F.col(col).cast("long").alias("value"), "case_rate")
             for mart, col in value.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_weekday_totals(spark: SparkSession, store: str) -> DataFrame:
    """New cases by weekday, from one stored total a day."""
    totals = spark.read.schema("local_cases long, day date, month date").parquet(os.path.join(store, DAY_TOTALS))
    return regional.weekday_totals(totals)
