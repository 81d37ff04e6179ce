"""Declared schemas of the raw tables and a reader that applies them.

Each entity has one ``StructType``; every job reads its inputs through
``read_table`` so types are fixed once, at ingestion, and Parquet scans get
column pruning and filter pushdown from the declared columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("gubun", T.StringType()),
    T.StructField("death_cnt", T.StringType()),
    T.StructField("def_cnt", T.StringType()),
    T.StructField("local_occ_cnt", T.StringType()),
    T.StructField("qur_rate", T.StringType()),
    T.StructField("std_day", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "categories": T.StructType([
        T.StructField("category1", T.StringType()),
        T.StructField("category2", T.StringType()),
        T.StructField("category_url", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_url", T.StringType()),
        T.StructField("category1", T.StringType()),
        T.StructField("category2", T.StringType()),
        T.StructField("category_url", T.StringType()),
        T.StructField("review_count_text", T.StringType()),
        T.StructField("product_rating", T.DoubleType()),
        T.StructField("listing_page", T.IntegerType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]),
    "reviews": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_url", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("helpful_count", T.IntegerType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("has_image", T.BooleanType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category1", T.StringType()),
        T.StructField("category2", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
    ]),
    "shop_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "case_feed": T.StructType([
        T.StructField("request_day", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("result_code", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]),
    "region_stats": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("area", T.DoubleType()),
    ]),
    "facility_counts": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("facility_count", T.LongType()),
    ]),
    "dose_counts": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("dose", T.StringType()),
        T.StructField("dose_count", T.LongType()),
    ]),
    "stopword_lists": T.StructType([
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("word", T.StringType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
}

PROJECT_TABLES = ("categories", "products", "reviews", "shop_pages", "case_feed",
                  "region_stats", "facility_counts", "dose_counts", "stopword_lists")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
