"""Held-out accuracy, save and reload of the rating model; caller-supplied per-text code."""

import math
import os

import pytest

from shoplens.plans import external, sampling
from shoplens.sources.tables import read_table


def test_score_with_ignores_batching(spark, data_root):
    reviews = read_table(spark, os.path.join(data_root, "sf0.001"), "reviews")
    small = external.score_with(reviews, external.text_profile_model, batch_size=3)
    large = external.score_with(reviews.repartition(3), external.text_profile_model, batch_size=64)
    assert small.exceptAll(large).count() == 0 and small.count() == reviews.where("content is not null").count()


def test_tokenize_with_whitespace_analyzer(spark, data_root):
    reviews = read_table(spark, os.path.join(data_root, "sf0.001"), "reviews")
    got = {r.content: r.tokens for r in external.tokenize_with(reviews, external.whitespace_analyzer).collect()}
    assert all(got[c] == c.split() for c in got)


def test_sample_store_resumes(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    sampling.collect_samples(spark, data_dir, scratch, batch_products=20)
    sampling.collect_samples(spark, data_dir, scratch)
    sampling.collect_samples(spark, data_dir, scratch)
    nested = spark.read.parquet(os.path.join(scratch, "nested"))
    assert nested.count() == nested.select("product_id").distinct().count()
    full = sampling.balanced_sample(read_table(spark, data_dir, "reviews"),
                                    sampling.first_n_per_category(read_table(spark, data_dir, "products")))
    back = sampling.flatten_reviews(nested)
    assert back.exceptAll(full).count() == 0 and full.exceptAll(back).count() == 0
