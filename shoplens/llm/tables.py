"""Small helpers that the corpus jobs share: written intermediate tables and sized partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def plain_text(column: str = "text") -> F.Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
