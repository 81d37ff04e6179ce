"""Dropping incomplete rows, and SQL over named tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding any null (in ``subset`` when given)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Name DataFrames as temporary views and query them in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
