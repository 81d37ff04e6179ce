"""Category and product recommendation for every customer at once.

The category score of a customer and subcategory is ``v*r + r*C``: ``r`` the
customer's mean rating there, ``v`` the number of ratings, and ``C`` the
unweighted mean of the customer's ``r`` values.  Reviews count only in
subcategories present in the de-duplicated catalog (first listing per base
product name), compared with spaces removed on both sides.

Plan shape: one partial+final aggregate on (user, category1, category2), then
a single shuffle on ``user_id`` that serves both the per-user mean and the
per-user top-k window.  The catalog key set is a small distinct list of
subcategory names and is broadcast after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.ratings import star_display
from shoplens.operators.dedupe import first_n, keep_first
from shoplens.operators.joins import bounded_broadcast
from shoplens.session import checkpointed
from shoplens.sources.tables import read_table

CATALOG_ORDER = ("crawled_at", "category_url", "listing_page", "card_pos", "product_id")


def base_name(name) -> F.Column:
    """The product name up to, not including, its first comma."""
    return F.substring_index(F.col(name) if isinstance(name, str) else name, ",", 1)


def dedupe_variants(products: DataFrame, order=CATALOG_ORDER) -> DataFrame:
    """First catalog listing per base product name; rows without a name are left out."""
    named = (products.where(F.col("product_name").isNotNull())
                     .withColumn("base_name", base_name("product_name")))
    first = keep_first(named, ["base_name"], list(order))
    return first.select("base_name", "product_id", "product_name", "category1", "category2")


def _no_spaces(c) -> F.Column:
    return F.replace(F.col(c) if isinstance(c, str) else c, F.lit(" "), F.lit(""))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct subcategory names of a catalog, spaces removed."""
    return (catalog.select(_no_spaces("category2").alias("_cat_key"))
                   .where(F.col("_cat_key").isNotNull())
                   .distinct())


def in_catalog(reviews: DataFrame, catalog: DataFrame, strip_review_side: bool = True) -> DataFrame:
    """Reviews whose subcategory, spaces removed, is a catalog subcategory.

    ``strip_review_side=False`` compares the review text as stored, which never
    matches a catalog name that contained spaces.
    """
    key = _no_spaces("category2") if strip_review_side else F.col("category2")
    keys = bounded_broadcast(catalog_keys(catalog))
    return (reviews.withColumn("_cat_key", key)
                   .join(keys, "_cat_key", "left_semi")
                   .drop("_cat_key"))


def category_rating_stats(reviews: DataFrame) -> DataFrame:
    """Mean and count of non-null ratings per (user, category1, category2)."""
    return (reviews
            .where(F.col("user_id").isNotNull() & F.col("category1").isNotNull()
                   & F.col("category2").isNotNull())
            .groupBy("user_id", "category1", "category2")
            .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("review_count"))
            .where(F.col("review_count") > 0))


def weighted_category_score(stats: DataFrame) -> DataFrame:
    """Add the user's unweighted mean of means and ``score = v*r + r*C``."""
    per_user = Window.partitionBy("user_id")
    r, v = F.col("avg_rating"), F.col("review_count")
    return (stats.withColumn("user_mean", F.avg("avg_rating").over(per_user))
                 .withColumn("score", v * r + r * F.col("user_mean")))


def category_rank_order() -> list:
    return [F.col("score").desc(), F.col("review_count").desc(), F.col("category1").asc(), F.col("category2").asc()]


def recommend_categories(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` subcategories per customer by weighted category score."""
    kept = in_catalog(reviews, dedupe_variants(products))
    scored = weighted_category_score(category_rating_stats(kept))
    top = first_n(scored, ["user_id"], category_rank_order(), k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "category1", "category2",
                      "avg_rating", "review_count", "score")


def customer_review_history(reviews: DataFrame, user_id: str | None = None) -> DataFrame:
    """Review history without reviewer identity, ratings shown as stars."""
    rows = reviews.where(F.col("user_id").isNotNull())
    if user_id is not None:
        rows = rows.where(F.col("user_id") == F.lit(user_id))
    return rows.select("user_id", "product_name", "category1", "category2", "rating",
                       star_display("rating").alias("stars"), "title", "content", "review_date")


# ---------------------------------------------------------------------------
# Product ranking (anonymous) and personal product recommendation.

def product_rank_order() -> list:
    return [F.col("score").desc(), F.col("review_count").desc(), F.col("product_id").asc()]


def product_scores(guest_mart: DataFrame) -> DataFrame:
    """Score every distinct product of every subcategory: ``v*r + r*C``.

    ``C`` is the mean listed rating over the subcategory's distinct products.
    """
    rated = (guest_mart.where(F.col("product_rating").isNotNull() & F.col("review_count").isNotNull())
                       .select("product_id", "category1", "category2", "product_rating", "review_count")
                       .distinct())
    per_product = (rated.groupBy("product_id", "category1", "category2")
                        .agg(F.max("product_rating").alias("_r_for_mean")))
    sub_mean = (per_product.groupBy("category1", "category2")
                           .agg(F.avg("_r_for_mean").alias("_c")))
    r, v = F.col("product_rating"), F.col("review_count")
    scored = (rated.join(sub_mean, ["category1", "category2"], "inner")
                   .withColumn("score", v * r + r * F.col("_c"))
                   .drop("_c"))
    return keep_first(scored, ["product_id", "category1", "category2"],
                      [F.col("score").desc(), F.col("review_count").desc()])


def rank_products(guest_mart: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products per subcategory by ``v*r + r*C``."""
    top = first_n(product_scores(guest_mart), ["category1", "category2"], product_rank_order(), k)
    return top.select("category1", "category2", F.col("rank").cast("int").alias("rank"), "product_id",
                      "product_rating", "review_count", "score")


def _read_heads(heads: DataFrame, ranked: DataFrame) -> DataFrame:
    """The products from place ``first`` to ``last`` of each head's subcategory, joined by explicit places."""
    places = heads.withColumn("pos", F.explode(F.sequence("first", "last"))).drop("first", "last")
    return places.join(ranked, ["category1", "category2", "pos"])


def recommend_products(reviews: DataFrame, products: DataFrame, guest_mart: DataFrame,
                       k: int = 10, top_categories: DataFrame | None = None) -> DataFrame:
    """Per customer, ``k`` unreviewed products from their top subcategories.

    Emitting every product of every recommended subcategory for every customer
    grows as customers times products.  Instead, each subcategory's ranked list is
    read from the top: ``k`` products and as many more as the customer reviewed
    there.  A list is read on, twice as far each time, only while its next product
    could still enter the customer's ``k`` best.  So the result is exact, and a
    product that belongs to a better-ranked subcategory costs one place and no more.
    """
    cats = top_categories if top_categories is not None else recommend_categories(reviews, products, k)
    # Both inputs feed several joins below; cut their lineage once instead of recomputing it per join.
    cats = checkpointed(cats.select("user_id", "category1", "category2", F.col("rank").alias("cat_rank")))
    scored = checkpointed(product_scores(guest_mart))
    pair, user_pair = ["category1", "category2"], ["user_id", "category1", "category2"]
    membership = scored.select("product_id", *pair)
    multi = membership.groupBy("product_id").agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    shared = membership.join(multi.select("product_id"), "product_id", "left_semi")
    reviewed = (reviews.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
                       .select("user_id", "product_id").distinct())
    reviewed_there = reviewed.join(membership, "product_id").groupBy(*user_pair).agg(F.count("*").cast("int").alias("_d"))
    heads = checkpointed(cats.join(reviewed_there, user_pair, "left").select(
        *user_pair, "cat_rank", F.lit(1).alias("first"), (F.lit(k) + F.coalesce("_d", F.lit(0))).alias("last")))
    best = None
    while (longest := heads.agg(F.max("last")).first()[0]) is not None:
        # No list is ranked past the longest head: this limit holds in every task before the shuffle, even for
        # a subcategory with a large share of the catalog.
        ranked = first_n(scored, pair, [F.col("score").desc(), F.col("product_id").asc()], longest, rank_col="pos")
        found = _read_heads(heads, ranked).join(reviewed, ["user_id", "product_id"], "left_anti")
        # A product listed in several of the customer's subcategories belongs to the best-ranked one.
        owners = (found.select("user_id", "product_id").join(shared, "product_id").join(cats, user_pair)
                       .groupBy("user_id", "product_id").agg(F.min("cat_rank").alias("_owner")))
        found = (found.join(owners, ["user_id", "product_id"], "left")
                      .where(F.col("_owner").isNull() | (F.col("cat_rank") == F.col("_owner")))
                      .select("user_id", "product_id", *pair, "score", "cat_rank"))
        order = [F.col("score").desc(), F.col("cat_rank").asc(), F.col("product_id").asc()]
        best = checkpointed(first_n(found if best is None else best.drop("rank").unionByName(found), ["user_id"], order, k))
        weakest = best.where(F.col("rank") == k).select("user_id", F.col("score").alias("_weakest"))
        # A list that ended before its head has no product at the head's last place, and is not read on.
        reached = heads.join(ranked.select(*pair, F.col("pos").alias("last"), "score"), [*pair, "last"])
        heads = checkpointed(reached.join(weakest, "user_id", "left")
                             .where(F.col("_weakest").isNull() | (F.col("score") >= F.col("_weakest")))
                             .select(*user_pair, "cat_rank", (F.col("last") + 1).alias("first"), (2 * F.col("last")).alias("last")))
    if best is None:
        return reviews.sparkSession.createDataFrame(
            [], "user_id string, rank int, product_id long, category1 string, category2 string, score double")
    return best.select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", "category1", "category2", "score")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

def recommend_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_categories(read_table(spark, data_dir, "reviews"),
                                read_table(spark, data_dir, "products"))


def dedupe_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_variants(read_table(spark, data_dir, "products"))


def in_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = dedupe_variants(read_table(spark, data_dir, "products"))
    return in_catalog(read_table(spark, data_dir, "reviews"), catalog).select(
        "product_id", "user_id", "rating", "category1", "category2")


def category_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rating_stats(read_table(spark, data_dir, "reviews"))


def weighted_category_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = weighted_category_score(category_rating_stats(read_table(spark, data_dir, "reviews")))
    return scored.select("user_id", "category1", "category2", "avg_rating", "review_count",
                         "user_mean", "score")


def customer_history_one_user_job(spark: SparkSession, data_dir: str, user_id: str = "cust1") -> DataFrame:
    return customer_review_history(read_table(spark, data_dir, "reviews"), user_id)


def customer_review_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_review_history(read_table(spark, data_dir, "reviews"))


def rank_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans.warehouse import guest_mart, product_dim
    products = read_table(spark, data_dir, "products")
    dim = product_dim(products)
    return rank_products(guest_mart(dim))


def recommend_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans.warehouse import guest_mart, product_dim
    products = read_table(spark, data_dir, "products")
    reviews = read_table(spark, data_dir, "reviews")
    dim = product_dim(products)
    return recommend_products(reviews, products, guest_mart(dim))
