"""The stored review fact and its marts, kept up to date load by load.

A daily load adds what was collected since the last one; rows stored before stay as they are, ids included.
Every table of the store holds one folder per load.  A load counts once its record is in ``loads``, which
is written last, so readers never see half of one and a load that broke off is simply run again.  The record
also says up to which collection time reviews are stored and which ids are taken.

The product dimension is stored with the first load, and all loads match their reviews against it.  So all
loads together hold the rows that one load of all reviews would give.

Loads follow the collection time: reviews that arrive later with an earlier time than the stored ones, or
without any, are not picked up.  Loads of one store must not run at the same time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.keys import add_row_id, number_in_order
from shoplens.plans import warehouse

MARTS = {"rating_mart": warehouse.rating_mart, "member_mart": warehouse.member_mart, "review_text_mart": warehouse.review_text_mart}
LOADS = "load_no int, load string, collected_to timestamp, next_id long, reviews long"


def loads(spark: SparkSession, store: str) -> DataFrame:
    """One row per finished load; none for a new store."""
    try:
        return spark.read.schema(LOADS).parquet(os.path.join(store, "loads"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOADS)


def read_stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The review fact or one of its marts, as far as loads are finished."""
    done = [row["load"] for row in loads(spark, store).select("load").collect()]
    # One folder a load: the filter decides which ones are listed and read.
    return spark.read.parquet(os.path.join(store, table)).where(F.col("load").isin(done)).drop("load")


def append_reviews(spark: SparkSession, store: str, reviews: DataFrame, products: DataFrame) -> int:
    """Add the reviews collected since the last load to the fact and its marts; returns their number.

    ``reviews`` is a scan of Parquet files, filtered at most.  ``products`` is only read by the first load.
    """
    last = loads(spark, store).orderBy(F.desc("load_no")).first()
    load = uuid.uuid4().hex[:12]
    folder = lambda table: os.path.join(store, table, f"load={load}")
    if last is None:
        warehouse.product_dim(add_row_id(products, "dim_row_id")).write.parquet(folder("product_dim"))
        dim = spark.read.parquet(folder("product_dim"))
    else:
        dim = read_stored(spark, store, "product_dim")
        reviews = reviews.where(F.col("collected_at") > F.lit(last["collected_to"]))
    new = number_in_order(add_row_id(reviews.where("collected_at is not null"), "_at"), ["_at"], "review_id")
    first_id = last["next_id"] if last else 1
    size = new.agg(F.count("*").alias("n"), F.max("collected_at").alias("upto")).first()
    if not size["n"]:
        return 0
    numbered = new.withColumn("review_id", F.col("review_id") + F.lit(first_id - 1)).drop("_at")
    warehouse.review_fact(numbered, dim).write.parquet(folder("review_fact"))
    fact = spark.read.parquet(folder("review_fact"))
    for name, mart in MARTS.items():
        mart(fact).write.parquet(folder(name))
    record = (last["load_no"] + 1 if last else 1, load, size["upto"], first_id + size["n"], size["n"])
    spark.createDataFrame([record], LOADS).coalesce(1).write.mode("append").parquet(os.path.join(store, "loads"))
    return size["n"]
