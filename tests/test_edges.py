"""Rows at the edges of the collection and file jobs."""

import datetime as dt
import os
from pyspark.sql import types as T
from shoplens.plans.sampling import rating_class_counts


def test_reviews_a_microsecond_apart_count_twice(spark):
    at = dt.datetime(2023, 1, 9, 1, 2, 3, 4)
    rows = [(1, 5, at), (1, 5, at), (1, 5, at + dt.timedelta(microseconds=1))]
    got = rating_class_counts(spark.createDataFrame(rows, "product_id long, rating int, collected_at timestamp")).first()
    assert got.n_good == 2
