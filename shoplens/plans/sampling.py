"""Collection planning and the class-balanced review sample.

Steps
    well_reviewed_products  listing rows with a listed review count >= 45
    first_n_per_category    first 15 such products of each listing, in listing order
    rating_class_counts     distinct reviews per product folded into good/soso/bad
    minority_class          smallest class (ties: good, soso, bad) and its quota m
    balanced_review_sample  the two-pass sample per product (see ``balanced_sample``)
    nest_reviews / flatten_reviews  per-product nested storage and its inverse

Scale notes: a product may hold a large share of all reviews.  The sample
never needs more than ``page(cap)`` rows of one star (45 with the default cap),
so reviews are ranked per (product, star) with a ``dense_rank() <= limit``
window, which Spark evaluates with a partial per-task limit before the shuffle;
star sizes come from a partial+final count.  Everything after that works on at
most a few hundred rows per product.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.ratings import rating_class, rating_label
from shoplens.functions.text import drop_nbsp, is_blank, one_line, whole_number
from shoplens.operators.dedupe import first_n, keep_first
from shoplens.operators.joins import bounded_broadcast
from shoplens.session import checkpointed, run_dir
from shoplens.sources.tables import read_table

LISTING_COLUMNS = ("product_id", "product_name", "product_url", "category1", "category2", "category_url")
REVIEW_FIELDS = ("rating", "position", "user_id", "reviewer_name", "title", "content",
                 "helpful_count", "review_date", "has_image")
SAMPLE_COLUMNS = ("product_id", "rating_class") + REVIEW_FIELDS
CLASS_ORDER = ("good", "soso", "bad")
# Within one star, reviews are taken in listing position order; the remaining
# fields only break ties between different reviews at the same position.
REVIEW_ORDER = ("position", "user_id", "reviewer_name", "title", "content", "helpful_count",
                "review_date", "has_image")


def page_round(q) -> F.Column:
    """Reviews come in pages of five: ``5 * ceil(q / 5)``."""
    return (F.ceil(q / F.lit(5.0)) * 5).cast("long")


def well_reviewed_products(products: DataFrame, min_reviews: int = 45) -> DataFrame:
    typed = products.withColumn("review_count", whole_number("review_count_text", "int"))
    return (typed.where(F.col("review_count") >= min_reviews)
                 .select(*LISTING_COLUMNS, "review_count"))


def first_n_per_category(products: DataFrame, n: int = 15, min_reviews: int = 45) -> DataFrame:
    """The first ``n`` distinct products of each listing, in listing order."""
    order = ["listing_page", "card_pos", "product_id"]
    rows = products.withColumn("review_count", whole_number("review_count_text", "int"))
    rows = rows.where(F.col("review_count") >= min_reviews)
    firsts = keep_first(rows, ["category_url", "product_id"], order)
    top = first_n(firsts, ["category_url"], order, n, rank_col="place")
    return top.select("category_url", F.col("place").cast("int").alias("place"), "product_id",
                      "product_url", "product_name", "category1", "category2")


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 128-bit digest of every column of a row (nulls encoded as absent fields)."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}))


def rating_class_counts(reviews: DataFrame) -> DataFrame:
    """Distinct rated reviews per product folded into good, soso and bad counts.

    Repeated rows are recognised by a 128-bit digest of the whole row, so the
    de-duplicating shuffle moves (product, rating, digest) instead of full
    review texts.
    """
    return _class_counts(star_counts(reviews))


def star_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per product and star."""
    rated = reviews.where(F.col("rating").isNotNull())
    r = rated.select("product_id", "rating", row_fingerprint(rated).alias("_row")).distinct()
    return r.groupBy("product_id", "rating").agg(F.count("*").alias("n_star"))


def _class_counts(stars: DataFrame) -> DataFrame:
    def total(in_class):
        return F.sum(F.when(in_class, F.col("n_star")).otherwise(0))

    return (stars.groupBy("product_id")
                 .agg(total(F.col("rating") == 5).alias("n_good"),
                      total(F.col("rating") == 4).alias("n_soso"),
                      total(F.col("rating").between(1, 3)).alias("n_bad")))


def minority_class(counts: DataFrame, cap: int = 42) -> DataFrame:
    """Smallest class per product (ties go to good, then soso) and ``m = min(size, cap)``."""
    g, s, b = F.col("n_good"), F.col("n_soso"), F.col("n_bad")
    anchor = (F.when((g <= s) & (g <= b), F.lit("good"))
               .when(s <= b, F.lit("soso"))
               .otherwise(F.lit("bad")))
    size = F.least(g, s, b)
    return counts.select("product_id", anchor.alias("anchor"), size.cast("long").alias("anchor_size"),
                         F.least(size, F.lit(cap)).cast("long").alias("m"))


def _star_quota(star_class: F.Column, q: F.Column, n_star: F.Column) -> F.Column:
    """Rows to take from one star for a class quota ``q``."""
    return F.when(star_class == "bad", page_round(F.least(F.floor(q / 3), n_star))).otherwise(page_round(q))


def balanced_sample(reviews: DataFrame, products: DataFrame | None = None, cap: int = 42,
                    min_class: int = 15, min_kept: int = 6) -> DataFrame:
    """Two-pass class-balanced sample, one row per sampled review.

    1. Per product count good (5), soso (4) and bad (1-3) among distinct rated
       reviews; the anchor is the smallest class and ``m = min(size, cap)``.
    2. Drop the product when ``m < min_class``.
    3. Anchor rows: good or soso take their first ``page(m)``; bad takes from
       each of stars 1-3 its first ``page(min(floor(m/3), n_star))``.
    4. Blank reviews are removed; ``f`` = rows left; keep only ``f >= min_kept``.
    5. The two other classes are taken by rule 3 with ``f`` for ``m``, blanks removed.
    """
    if products is not None:
        reviews = reviews.join(bounded_broadcast(products.select("product_id").distinct()),
                               "product_id", "left_semi")
    limit = 5 * -(-cap // 5)  # page(cap): no star ever needs more rows
    # Equal rows share a dense rank over all columns, so each task cuts its rows to the limit
    # before the shuffle, and repeats go afterwards.
    order = [*REVIEW_ORDER, *[c for c in reviews.columns if c not in (*REVIEW_ORDER, "product_id", "rating")]]
    by_star = Window.partitionBy("product_id", "rating").orderBy(*order)
    ranked = (reviews.where(F.col("rating").isNotNull()).withColumn("star_pos", F.dense_rank().over(by_star))
                     .where(F.col("star_pos") <= limit).distinct())
    star_sizes = star_counts(reviews)
    per_product = _class_counts(star_sizes)
    anchors = minority_class(per_product, cap).where(F.col("m") >= min_class)
    rows = (ranked.join(star_sizes, ["product_id", "rating"])
                  .join(anchors.select("product_id", "anchor", "m"), "product_id")
                  .withColumn("rating_class", rating_class("rating"))
                  .where(F.col("rating_class").isNotNull())
                  .withColumn("_blank", is_blank("title") & is_blank("content")))
    anchor_rows = rows.where((F.col("rating_class") == F.col("anchor"))
                             & (F.col("star_pos") <= _star_quota(F.col("rating_class"), F.col("m"),
                                                                 F.col("n_star")))
                             & ~F.col("_blank"))
    kept = (anchor_rows.groupBy("product_id").agg(F.count("*").alias("f"))
                       .where(F.col("f") >= min_kept))
    other_rows = (rows.where(F.col("rating_class") != F.col("anchor"))
                      .join(kept, "product_id")
                      .where((F.col("star_pos") <= _star_quota(F.col("rating_class"), F.col("f"),
                                                                F.col("n_star")))
                             & ~F.col("_blank")))
    sample = anchor_rows.join(kept.select("product_id"), "product_id", "left_semi").unionByName(
        other_rows.drop("f"))
    return sample.select(*SAMPLE_COLUMNS)


def nest_reviews(sample: DataFrame) -> DataFrame:
    """One row per product: the three review lists and their sizes."""
    review = F.struct(*[F.col(c) for c in REVIEW_FIELDS])
    lists = [F.sort_array(F.collect_list(F.when(F.col("rating_class") == c, review))).alias(c)
             for c in CLASS_ORDER]
    nested = sample.groupBy("product_id").agg(*lists)
    return nested.select("product_id",
                         F.struct(*[F.col(c) for c in CLASS_ORDER]).alias("reviews"),
                         *[F.size(F.col(c)).cast("int").alias(f"n_{c}") for c in CLASS_ORDER])


def flatten_reviews(nested: DataFrame) -> DataFrame:
    """Nested lists back to one row per review; empty lists give no rows."""
    parts = [nested.select("product_id", F.lit(c).alias("rating_class"), F.inline(f"reviews.{c}"))
             for c in CLASS_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SAMPLE_COLUMNS)


def drop_blank_reviews(reviews: DataFrame) -> DataFrame:
    return (reviews.where(~(is_blank("title") & is_blank("content")))
                   .select("product_id", "position", "user_id", "rating", "title", "content"))


def pending_products(plan: DataFrame, reviews: DataFrame, stop_time: str = "2023-01-12 00:00:00") -> DataFrame:
    """Planned products whose URL has no review collected before ``stop_time``."""
    done = (reviews.where(F.col("collected_at") < F.lit(stop_time).cast("timestamp"))
                   .select(F.col("product_url")).distinct())
    return (plan.join(done, "product_url", "left_anti")
                .select("category_url", "place", "product_id", "product_url"))


def clean_review_fields(reviews: DataFrame) -> DataFrame:
    return reviews.select("product_id", "position", drop_nbsp("reviewer_name").alias("reviewer_name"),
                          one_line("title").alias("title"), one_line("content").alias("content"))


def label_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.select("product_id", "position", "rating", rating_class("rating").alias("rating_class"),
                          rating_label("rating").alias("label"))


# ---------------------------------------------------------------------------
# Collection job: nested sample store with restart.

def collect_samples(spark: SparkSession, data_dir: str, store: str, batch_products: int | None = None) -> DataFrame:
    """Add nested samples for planned products not yet processed in ``store``.

    Products already processed are skipped, so a stopped run resumes where it
    stopped and a finished run writes nothing new.  Each call's products form
    one batch, stored under a batch key derived from the batch itself (its
    smallest product id) with partition overwrite: if a run dies after writing
    samples but before recording progress, the rerun picks the same products
    and replaces that batch instead of adding to it.  ``batch_products``
    limits how many pending products one call handles (all when None).
    """
    products = read_table(spark, data_dir, "products")
    reviews = read_table(spark, data_dir, "reviews")
    plan = first_n_per_category(products).select("product_id").distinct()
    done_path = os.path.join(store, "processed")
    nested_path = os.path.join(store, "nested")
    done = _read_if_present(spark, done_path)
    if done is not None:
        plan = plan.join(done.select("product_id"), "product_id", "left_anti")
    if batch_products is not None:
        plan = plan.orderBy("product_id").limit(batch_products)
    plan = checkpointed(plan)
    key = plan.agg(F.min("product_id")).first()[0]
    nested = nest_reviews(balanced_sample(reviews, plan)).withColumn("batch", F.lit(key).cast("long"))
    if key is not None:
        (nested.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch").parquet(nested_path))
        plan.withColumn("batch", F.lit(key)).write.mode("append").parquet(done_path)
    try:
        return spark.read.schema(nested.schema).parquet(nested_path)
    except AnalysisException:
        return spark.createDataFrame([], nested.schema)


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

def well_reviewed_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_reviewed_products(read_table(spark, data_dir, "products"))


def first_n_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_n_per_category(read_table(spark, data_dir, "products"))


def rating_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_class_counts(read_table(spark, data_dir, "reviews"))


def minority_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return minority_class(rating_class_counts(read_table(spark, data_dir, "reviews")))


def balanced_review_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_dir(spark, "sample")
    return flatten_reviews(collect_samples(spark, data_dir, store))


def flatten_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_review_sample_job(spark, data_dir)


def drop_blank_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_blank_reviews(read_table(spark, data_dir, "reviews"))


def pending_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = first_n_per_category(read_table(spark, data_dir, "products"))
    return pending_products(plan, read_table(spark, data_dir, "reviews"))


def clean_review_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_review_fields(read_table(spark, data_dir, "reviews"))


def label_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_ratings(read_table(spark, data_dir, "reviews"))
