"""The regional case feed: fetching a range of days, landing the payloads, reading them back.

``ingest_days`` calls a caller-supplied ``fetch`` function once per day, spread over tasks; the network
client stays outside the library.  All that a run brings is added to one table of fetches in a single write:
payloads unchanged, failures with their error.  A day's payload is the one fetched last, so a
rerun replaces it, while a failed fetch leaves the earlier one in place.

Keys, tokens and passwords of a request are blanked out of error messages before anything is stored.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.dedupe import keep_first
from shoplens.sources.tables import ITEM

# Names of an item's fields in the payload, in the order of the stored feed's.
PAYLOAD_FIELDS = ("gubun", "deathCnt", "defCnt", "localOccCnt", "qurRate", "stdDay")
PAYLOAD = T.StructType([T.StructField("items", T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])))])
FETCHES = "day date, fetched_at timestamp, payload string, error_type string, error string, run string"
SECRET = re.compile(r"(?i)\b((?:service|api|access)?_?(?:key|token|password|secret))(\"?\s*[=:]\s*\"?)[^&\s\"',;]+")


def without_secrets(message: str) -> str:
    """The message with the values of keys, tokens and passwords blanked out."""
    return SECRET.sub(r"\1\2***", message)


def ingest_days(spark: SparkSession, days: DataFrame, fetch: Callable[[str], str], landing: str, tasks: int = 8) -> DataFrame:
    """Fetch every day of ``days`` (``day``, yyyy-MM-dd text) and land what comes.

    ``fetch`` gets the day and returns its payload or raises an error.  Returns one row per day: ``day``,
    ``landed``, ``item_count`` and ``error``.  Failures are also written as JSON lines, see :func:`failure_records`.
    """
    run = uuid.uuid4().hex[:12]

    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day in batch["day"]:
                payload = kind = error = None
                try:
                    payload = fetch(day)
                    if payload is None:
                        raise ValueError(f"no payload for {day}")
                except Exception as problem:
                    kind, error = type(problem).__name__, without_secrets(str(problem))
                yield pd.DataFrame({"day": [pd.Timestamp(day).date()], "fetched_at": [pd.Timestamp.now("UTC")], "payload": [payload],
                                    "error_type": [kind], "error": [error], "run": [run]})

    fetched = days.select("day").repartition(tasks, "day").mapInPandas(fetch_all, FETCHES)
    fetched.write.mode("append").parquet(os.path.join(landing, "fetches"))
    mine = read_fetches(spark, landing).where(F.col("run") == run)
    failure_records(mine).write.mode("append").text(os.path.join(landing, "failures"))
    landed = F.col("payload").isNotNull()
    count = F.coalesce(F.json_array_length(F.get_json_object("payload", "$.items")), F.lit(0))
    return mine.select("day", landed.alias("landed"), F.when(landed, count).cast("int").alias("item_count"), "error")


def read_fetches(spark: SparkSession, landing: str) -> DataFrame:
    """All fetches ever landed, failed ones included."""
    return spark.read.schema(FETCHES).parquet(os.path.join(landing, "fetches"))


def failure_records(fetches: DataFrame) -> DataFrame:
    """One JSON object per failed fetch: status, type, day, request parameters and error."""
    day = F.date_format("day", "yyyy-MM-dd")
    parameters = F.struct(day.alias("start_day"), day.alias("end_day"))
    record = F.struct(F.lit("failed").alias("status"), F.col("error_type").alias("type"), day.alias("day"),
                      parameters.alias("parameters"), "error")
    return fetches.where("payload is null").select(F.to_json(record).alias("value"))


def landed_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Every day's landed payload as a row of the feed (``request_day``, ``fetched_at``, ``result_code``, ``items``).

    A payload without readable items counts as one with none.
    """
    latest = keep_first(read_fetches(spark, landing).where("payload is not null"), ["day"], [F.desc("fetched_at"), F.desc("run")])
    items = F.coalesce(F.from_json("payload", PAYLOAD)["items"], F.array()).cast(T.ArrayType(ITEM))
    return latest.select(F.col("day").alias("request_day"), "fetched_at", F.lit("00").alias("result_code"), items.alias("items"))
