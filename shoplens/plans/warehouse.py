"""Warehouse: product dimension, product statistics, review fact, and marts.

Core tables
    product_dim    listing rows whose top category occurs on two or more rows
    product_stats  listed rating and typed review count of each dimension row
    review_fact    reviews of known top categories, matched to dimension rows
                   by product URL (one fact row per matching dimension row,
                   one row with a null product id when none matches)

Marts
    rating_mart, member_mart, guest_mart, review_text_mart, product_overview_mart

Every dimension row carries ``dim_row_id`` and every review ``review_id``:
stable ids derived from file position (see ``add_row_id``), so reruns write
identical tables without a shuffle to number rows.  The fact keeps the URL and
categories of the dimension row it matched, so marts never re-join on a
product id that may repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import whole_number
from shoplens.operators.joins import bounded_broadcast
from shoplens.operators.keys import add_row_id, check_keys
from shoplens.session import run_dir
from shoplens.sources.tables import read_table

DIM_COLUMNS = ("product_id", "product_name", "product_url", "category1", "category2", "category_url")

FACT_COLUMNS = ("review_id", "reviewer_name", "user_id", "content", "rating", "product_name",
                "category1", "category2", "product_id")


def product_dim(products: DataFrame) -> DataFrame:
    """Listing rows whose non-null category1 appears on at least two rows."""
    frequent = (products.where(F.col("category1").isNotNull())
                        .groupBy("category1").agg(F.count("*").alias("_n"))
                        .where(F.col("_n") >= 2).select("category1"))
    return products.join(bounded_broadcast(frequent), "category1", "left_semi")


def product_stats(dim: DataFrame) -> DataFrame:
    """Listed rating and review count (``(1,234)`` → 1234) of every dimension row."""
    cols = [F.col("dim_row_id")] if "dim_row_id" in dim.columns else []
    return dim.select(*cols, "product_id", "product_rating",
                      whole_number("review_count_text", "int").alias("review_count"))


def review_fact(reviews: DataFrame, dim: DataFrame, with_ids: bool = True) -> DataFrame:
    """Reviews of known top categories, one row per dimension row with the same URL.

    A review whose URL matches no dimension row stays, with null product id.
    Repeated input rows stay repeated, each with its own ``review_id``
    (``with_ids=False`` leaves ids null for readers that never use them).
    """
    if "review_id" not in reviews.columns:
        reviews = (add_row_id(reviews, "review_id") if with_ids
                   else reviews.withColumn("review_id", F.lit(None).cast("long")))
    known = dim.select("category1").where(F.col("category1").isNotNull()).distinct()
    qualifying = reviews.join(bounded_broadcast(known), "category1", "left_semi")
    matched = dim.select(F.col("product_url").alias("_url"),
                         F.col("product_id").alias("_dim_product_id"),
                         F.col("category1").alias("product_category1"),
                         F.col("category2").alias("product_category2"))
    joined = qualifying.join(matched, qualifying["product_url"] == matched["_url"], "left")
    return joined.select(
        "review_id", "reviewer_name", "user_id", "content", "rating", "product_name",
        "category1", "category2", F.col("_dim_product_id").alias("product_id"),
        F.col("_url").alias("matched_url"), "product_category1", "product_category2")


def rating_mart(fact: DataFrame) -> DataFrame:
    return fact.select("review_id", "rating", "content")


def member_mart(fact: DataFrame) -> DataFrame:
    """Each fact row with the review's own categories and the matched product URL."""
    return fact.select("review_id", "user_id", "rating", "category1", "category2", "product_name",
                       F.when(F.col("product_id").isNotNull(), F.col("matched_url")).alias("product_url"))


def guest_mart(dim: DataFrame) -> DataFrame:
    """Dimension rows with their statistics, for anonymous recommendations."""
    return dim.select("product_id", "product_rating", whole_number("review_count_text", "int").alias("review_count"),
                      "category1", "category2", "product_name", "product_url")


def review_text_mart(fact: DataFrame) -> DataFrame:
    """Review text under the matched product's categories; unmatched rows left out."""
    return (fact.where(F.col("product_id").isNotNull())
                .select("review_id", F.col("product_category1").alias("category1"),
                        F.col("product_category2").alias("category2"), "rating", "content"))


def product_overview_mart(dim: DataFrame) -> DataFrame:
    return guest_mart(dim).select("product_id", "product_rating", "review_count", "product_name", "category1", "category2")


# ---------------------------------------------------------------------------
# Loading and refreshing as jobs that write tables.

def _dim_with_ids(products: DataFrame) -> DataFrame:
    return product_dim(add_row_id(products, "dim_row_id"))


def warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and overwrite the three core tables; return the written review fact."""
    out_dir = out_dir or run_dir(spark, "warehouse")
    products = read_table(spark, data_dir, "products")
    reviews = read_table(spark, data_dir, "reviews")
    dim = _dim_with_ids(products)
    dim.write.mode("overwrite").parquet(os.path.join(out_dir, "product_dim"))
    dim = spark.read.parquet(os.path.join(out_dir, "product_dim"))
    product_stats(dim).write.mode("overwrite").parquet(os.path.join(out_dir, "product_stats"))
    review_fact(reviews, dim).write.mode("overwrite").parquet(os.path.join(out_dir, "review_fact"))
    return spark.read.parquet(os.path.join(out_dir, "review_fact")).select(*FACT_COLUMNS)


def read_core(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The written (product_dim, product_stats, review_fact) tables."""
    return tuple(spark.read.parquet(os.path.join(out_dir, t))
                 for t in ("product_dim", "product_stats", "review_fact"))


MARTS = ("rating_mart", "member_mart", "guest_mart", "review_text_mart", "product_overview_mart")


def build_marts(dim: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    return {
        "rating_mart": rating_mart(fact),
        "member_mart": member_mart(fact),
        "guest_mart": guest_mart(dim),
        "review_text_mart": review_text_mart(fact),
        "product_overview_mart": product_overview_mart(dim),
    }


def mart_refresh(spark: SparkSession, data_dir: str, core_dir: str | None = None,
                 mart_dir: str | None = None) -> DataFrame:
    """Rebuild the five marts from the core tables; one row per mart with its rows written."""
    if core_dir is None:
        core_dir = run_dir(spark, "warehouse")
        warehouse_load(spark, data_dir, core_dir)
    mart_dir = mart_dir or run_dir(spark, "marts")
    dim, _, fact = read_core(spark, core_dir)
    counts = []
    for name, df in build_marts(dim, fact).items():
        path = os.path.join(mart_dir, name)
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "mart string, row_count bigint")


# ---------------------------------------------------------------------------
# Normalized category hierarchy.

def _numbered(distinct: DataFrame, order: list[str], name: str) -> DataFrame:
    """Dense 1-based ids for a bounded distinct set (category names)."""
    from pyspark.sql import Window
    return distinct.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def normalize_products(products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(products with ids, top-category table, subcategory table).

    A child name under two parents gets two subcategory ids: subcategories are
    identified by the (category1, category2) pair.
    """
    named = products.where(F.col("category1").isNotNull() & F.col("category2").isNotNull())
    top = _numbered(named.select("category1").distinct(), ["category1"], "category1_id")
    top = bounded_broadcast(top)
    sub = _numbered(named.select("category1", "category2").distinct(),
                    ["category1", "category2"], "category2_id")
    sub = bounded_broadcast(sub.join(top, "category1").select("category2_id", "category1_id",
                                                             "category1", "category2"))
    rows = (named.select("product_id", "product_name", "product_url", "category1", "category2").distinct()
                 .join(sub, ["category1", "category2"])
                 .select("product_id", "product_name", "product_url", "category1_id", "category2_id"))
    return rows, top.select("category1_id", "category1"), sub.select("category2_id", "category1_id", "category2")


def normalize_reviews(reviews: DataFrame, subcategories: DataFrame, top: DataFrame,
                      allowed: list[str] | None = None) -> DataFrame:
    """Reviews of allowed top categories, linked to subcategory ids on both levels.

    ``allowed=None`` allows every top category of the subcategory table.
    """
    pairs = (subcategories.join(top, "category1_id")
                          .select("category1", "category2", "category2_id"))
    if allowed is not None:
        reviews = reviews.where(F.col("category1").isin(list(allowed)))
    return (reviews.join(bounded_broadcast(pairs), ["category1", "category2"])
                   .select("user_id", "product_id", "rating", "content", "category2_id"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

def product_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_dim(read_table(spark, data_dir, "products")).select(*DIM_COLUMNS)


def product_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_stats(product_dim(read_table(spark, data_dir, "products")))


def _fact(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dim = _dim_with_ids(read_table(spark, data_dir, "products"))
    return review_fact(read_table(spark, data_dir, "reviews"), dim), dim


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_load(spark, data_dir)


def rating_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_mart(_fact(spark, data_dir)[0])


def member_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_mart(_fact(spark, data_dir)[0])


def guest_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = _dim_with_ids(read_table(spark, data_dir, "products"))
    return guest_mart(dim)


def review_text_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_text_mart(_fact(spark, data_dir)[0])


def product_overview_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = _dim_with_ids(read_table(spark, data_dir, "products"))
    return product_overview_mart(dim)


def mart_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_refresh(spark, data_dir)


def normalize_products_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "normalized")
    rows, top, sub = normalize_products(read_table(spark, data_dir, "products"))
    top.write.mode("overwrite").parquet(os.path.join(out_dir, "top_categories"))
    sub.write.mode("overwrite").parquet(os.path.join(out_dir, "subcategories"))
    return rows


def normalize_reviews_job(spark: SparkSession, data_dir: str, allowed: list[str] | None = None) -> DataFrame:
    _, top, sub = normalize_products(read_table(spark, data_dir, "products"))
    return normalize_reviews(read_table(spark, data_dir, "reviews"), sub, top, allowed)


def check_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_keys(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "reviews"),
                      "product_id")
