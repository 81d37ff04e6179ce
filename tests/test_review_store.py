"""Loads add new reviews only, keep stored rows and ids, and together equal one full load."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import review_store, warehouse
from shoplens.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_loads_equal_a_full_load(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    reviews, products = read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    until = lambda day: reviews.where(F.col("collected_at") < F.lit(day).cast("timestamp"))
    fact = lambda: review_store.read_stored(spark, scratch, "review_fact")
    first = review_store.append_reviews(spark, scratch, until("2023-01-11"), products)
    before = fact().collect()
    second = review_store.append_reviews(spark, scratch, until("2023-01-12"), products)
    third = review_store.append_reviews(spark, scratch, reviews, products)
    assert min(first, second, third) > 0 and first + second + third == reviews.count()
    assert review_store.append_reviews(spark, scratch, reviews, products) == 0
    assert {tuple(r) for r in before} <= {tuple(r) for r in fact().collect()}

    full = warehouse.review_fact(reviews, warehouse._dim_with_ids(products))
    assert _same(fact().drop("review_id"), full.drop("review_id"))
    for name, mart in review_store.MARTS.items():
        stored = review_store.read_stored(spark, scratch, name)
        assert _same(stored.drop("review_id"), mart(full).drop("review_id")), name
        assert stored.select("review_id").exceptAll(fact().select("review_id")).count() == 0
    # One id a review: as many as in the full load, each on as many fact rows.
    sizes = lambda df: sorted(r["count"] for r in df.groupBy("review_id").count().collect())
    assert sizes(fact()) == sizes(full)


def test_a_load_that_broke_off_leaves_no_trace(spark, data_root, scratch, monkeypatch):
    data_dir = os.path.join(data_root, "odd")
    reviews, products = read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "products")
    early = reviews.where("collected_at < timestamp'2023-01-12'")
    review_store.append_reviews(spark, scratch, early, products)
    stored = review_store.read_stored(spark, scratch, "review_fact").count()

    def fail(fact):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setitem(review_store.MARTS, "member_mart", fail)
        with pytest.raises(RuntimeError):
            review_store.append_reviews(spark, scratch, reviews, products)
    assert review_store.read_stored(spark, scratch, "review_fact").count() == stored
    assert review_store.append_reviews(spark, scratch, reviews, products) == reviews.count() - early.count()
    full = warehouse.review_fact(reviews, warehouse._dim_with_ids(products))
    assert _same(review_store.read_stored(spark, scratch, "review_fact").drop("review_id"), full.drop("review_id"))
