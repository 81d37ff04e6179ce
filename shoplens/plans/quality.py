"""Data-quality profiles: row counts, null counts, distinct counts, form checks.

Per-column profiles are computed in one pass over a table.  Exact distinct
counts unpivot the table to (column, value) pairs and count distinct pairs
with a partial+final aggregate; the approximate variant keeps one
HyperLogLog++ sketch per column in a single aggregate, so its memory does not
grow with the data and its estimate does not depend on row order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import code_point_length, strip_ws
from shoplens.session import run_dir
from shoplens.sources.tables import PROJECT_TABLES, read_table


def row_counts(tables: dict[str, DataFrame], reviews: DataFrame | None = None) -> DataFrame:
    """Rows per table (bucket 'all'), plus reviews rows per category1 (nulls included)."""
    parts = [df.agg(F.count("*").alias("rows"))
               .select(F.lit(name).alias("table"), F.lit("all").alias("bucket"),
                       F.lit(None).cast("string").alias("category1"), "rows")
             for name, df in tables.items()]
    if reviews is not None:
        parts.append(reviews.groupBy("category1").agg(F.count("*").alias("rows"))
                            .select(F.lit("reviews").alias("table"), F.lit("category1").alias("bucket"),
                                    "category1", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_by_user_prefix(reviews: DataFrame, prefix: str = "cust") -> DataFrame:
    seeded = F.col("user_id").startswith(prefix)
    return reviews.agg(F.count_if(F.coalesce(seeded, F.lit(False))).alias("n_reviews"),
                       F.count_distinct(F.when(seeded, F.col("user_id"))).alias("n_users"))


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column."""
    cols = df.columns
    long = _as_text(df).unpivot([], cols, "column", "value").where(F.col("value").isNotNull())
    counts = long.distinct().groupBy("column").agg(F.count("*").alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(counts, "column", "left")
                 .select("column", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column."""
    aggs = [F.approx_count_distinct(c, rsd).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    return (wide.unpivot([], df.columns, "column", "n_distinct")
                .select("column", F.col("n_distinct").cast("long")))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        parts.append(wide.unpivot([], df.columns, "column", "n_null")
                         .select(F.lit(name).alias("table"), "column", F.col("n_null").cast("long"),
                                 (F.col("n_null") > 0).alias("has_null")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_reviews(reviews: DataFrame, title_min: int = 2, title_max: int = 40,
                     content_min: int = 5) -> DataFrame:
    """Form limits on trimmed title and content; failed rules listed in order."""
    t = code_point_length(F.coalesce(strip_ws("title"), F.lit("")))
    c = code_point_length(F.coalesce(strip_ws("content"), F.lit("")))
    reasons = F.array_compact(F.array(
        F.when(t < title_min, F.lit("title_short")),
        F.when(t > title_max, F.lit("title_long")),
        F.when(c < content_min, F.lit("content_short"))))
    return reviews.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def listing_vs_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per listed product: the card's rating and review count beside the collected reviews.

    listed_rating is the mean of the distinct non-null card ratings of the
    product, listed_count the largest parsed card count; observed_count and
    observed_rating come from the product's distinct rated reviews.  coverage
    is observed_count / listed_count (null without a listed count), and
    rating_gap is observed_rating - listed_rating.
    """
    from shoplens.functions.text import whole_number
    cards = (products.select("product_id", "product_rating",
                             whole_number("review_count_text", "int").alias("_count"))
                     .groupBy("product_id")
                     .agg(F.max("_count").cast("long").alias("listed_count")))
    ratings = (products.select("product_id", "product_rating").where(F.col("product_rating").isNotNull())
                       .distinct().groupBy("product_id").agg(F.avg("product_rating").alias("listed_rating")))
    seen = (reviews.where(F.col("rating").isNotNull()).distinct()
                   .groupBy("product_id").agg(F.count("*").alias("observed_count"),
                                              F.avg("rating").alias("observed_rating")))
    out = (cards.join(ratings, "product_id", "left").join(seen, "product_id", "left")
                .withColumn("observed_count", F.coalesce("observed_count", F.lit(0)).cast("long")))
    return out.select("product_id", "listed_rating", "listed_count", "observed_count", "observed_rating",
                      F.when(F.col("listed_count") > 0, F.col("observed_count") / F.col("listed_count"))
                       .alias("coverage"),
                      (F.col("observed_rating") - F.col("listed_rating")).alias("rating_gap"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

def row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {t: read_table(spark, data_dir, t) for t in PROJECT_TABLES}
    return row_counts(tables, tables["reviews"])


def count_by_user_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_user_prefix(read_table(spark, data_dir, "reviews"))


def distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_counts(read_table(spark, data_dir, "reviews"))


def approx_distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_counts(read_table(spark, data_dir, "reviews"))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile({t: read_table(spark, data_dir, t) for t in ("products", "reviews")})


def validate_reviews_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write invalid reviews with their reasons to a quarantine table and valid ones onward.

    One pass writes both: the checked rows are partitioned by ``valid``, so
    ``valid=false`` is the quarantine table and ``valid=true`` the onward one.
    """
    out_dir = out_dir or run_dir(spark, "validated")
    checked = validate_reviews(read_table(spark, data_dir, "reviews"))
    checked.write.mode("overwrite").partitionBy("valid").parquet(os.path.join(out_dir, "checked"))
    return (spark.read.parquet(os.path.join(out_dir, "checked"))
                 .select("product_id", "position", F.col("valid").cast("boolean").alias("valid"), "reasons"))


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid reviews written by ``validate_reviews_job``, with their reasons."""
    return spark.read.parquet(os.path.join(out_dir, "checked", "valid=false"))


def listing_vs_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_vs_reviews(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "reviews"))
