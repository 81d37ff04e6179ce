"""Word rankings behind the word cloud, and monthly word trends.

Words are maximal runs of Hangul syllables; one-character words and words on
any stopword list are dropped.  Counting is a partial+final aggregate on
(group, word), so a hot category or a very common word never lands in one
task; the stopword filter runs after aggregation, on one row per distinct
(group, word), against a broadcast (size-checked) stopword set.  Top-k uses a
``row_number() <= k`` window, which Spark limits per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import hangul_words, strip_ws
from shoplens.operators.dedupe import first_n
from shoplens.operators.joins import bounded_broadcast
from shoplens.sources.tables import read_table


def word_rank() -> list:
    return [F.col("n").desc(), F.col("word").asc()]


def stopword_set(lists: DataFrame) -> DataFrame:
    """Every trimmed stopword entry, distinct."""
    return lists.select(strip_ws("word").alias("word")).distinct()


def word_counts(texts: DataFrame, groups: list[str], stopwords: DataFrame, min_chars: int = 2) -> DataFrame:
    """Occurrences of each word per group, stopwords and short words removed."""
    words = texts.select(*groups, F.explode(hangul_words("content")).alias("word"))
    counted = (words.where(F.char_length("word") >= min_chars)
                    .groupBy(*groups, "word").agg(F.count("*").alias("n")))
    return counted.join(bounded_broadcast(stopword_set(stopwords)), "word", "left_anti")


def top_words(text_mart: DataFrame, stopwords: DataFrame, k: int = 20,
              groups=("category1", "category2")) -> DataFrame:
    counts = word_counts(text_mart, list(groups), stopwords)
    top = first_n(counts, list(groups), word_rank(), k)
    return top.select(*groups, F.col("rank").cast("int").alias("rank"), "word", "n")


def telling_words(text_mart: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    """Per subcategory, the ``k`` words that set bad reviews apart from good ones, and the reverse.

    A word's lead is the share of a side's reviews that hold it minus the other side's share.  Five stars are good,
    one to three bad.  Leads are compared as whole numbers, so equal ones tie exactly.
    """
    groups = ["category1", "category2"]
    good, bad = F.count_if(F.col("good")), F.count_if(~F.col("good"))
    rows = text_mart.where(F.col("rating").isin(1, 2, 3, 5)).withColumn("good", F.col("rating") == 5)
    sizes = (rows.groupBy(*groups).agg(good.alias("good_rows"), bad.alias("bad_rows"))
                 .where("good_rows > 0 and bad_rows > 0"))
    words = rows.select(*groups, "good", F.explode(F.array_distinct(hangul_words("content"))).alias("word"))
    held = words.where(F.char_length("word") >= 2).groupBy(*groups, "word").agg(good.alias("n_good"), bad.alias("n_bad"))
    held = held.join(bounded_broadcast(stopword_set(stopwords)), "word", "left_anti").join(bounded_broadcast(sizes), groups)
    ahead = F.col("n_good") * F.col("bad_rows") - F.col("n_bad") * F.col("good_rows")
    lead = F.col("n_good") / F.col("good_rows") - F.col("n_bad") / F.col("bad_rows")
    sides = held.where(ahead != 0).select(
        *groups, "word", F.when(ahead > 0, "good").otherwise("bad").alias("side"), F.abs(ahead).alias("ahead"), F.abs(lead).alias("lead"),
        F.when(ahead > 0, F.col("n_good")).otherwise(F.col("n_bad")).alias("n_rows"))
    top = first_n(sides, [*groups, "side"], [F.desc("ahead"), F.asc("word")], k)
    return top.select(*groups, "side", F.col("rank").cast("int").alias("rank"), "word", "n_rows", "lead")


def approx_top_words(reviews: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent words per top category.

    Counts come from map-side partial aggregation, so each task ships one row
    per distinct (category, word) it saw, and the estimate is exact: within
    any stated error bound, and independent of row order.
    """
    rows = reviews.where(F.col("category1").isNotNull())
    top = top_words(rows, stopwords, k, groups=("category1",))
    return top.select("category1", "rank", "word", F.col("n").alias("n_est"))


def word_trends(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Word counts per top category and month, beside the previous calendar month."""
    rows = (reviews.where(F.col("category1").isNotNull())
                   .withColumn("month", F.trunc("review_date", "month")))
    counts = word_counts(rows, ["category1", "month"], stopwords)
    prev = counts.select("category1", "word", F.add_months("month", 1).alias("month"),
                         F.col("n").alias("prev_n"))
    joined = counts.join(prev, ["category1", "month", "word"], "left")
    return joined.select("category1", "month", "word", "n",
                         F.coalesce("prev_n", F.lit(0)).cast("long").alias("prev_n"),
                         (F.col("n") - F.coalesce("prev_n", F.lit(0))).cast("long").alias("change"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

def _text_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.plans.warehouse import product_dim, review_fact, review_text_mart
    dim = product_dim(read_table(spark, data_dir, "products"))
    return review_text_mart(review_fact(read_table(spark, data_dir, "reviews"), dim, with_ids=False))


def top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(_text_mart(spark, data_dir), read_table(spark, data_dir, "stopword_lists"))


def telling_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return telling_words(_text_mart(spark, data_dir), read_table(spark, data_dir, "stopword_lists"))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(read_table(spark, data_dir, "reviews"),
                            read_table(spark, data_dir, "stopword_lists"))


def word_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_trends(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "stopword_lists"))
