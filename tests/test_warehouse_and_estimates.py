"""The review fact against SQL apart from ids, its ids, and the distinct-count estimate."""

import os

from pyspark.sql import functions as F

from shoplens.plans import quality, warehouse
from shoplens.sources.tables import read_table
from tests.compare import duck_rows, same_rows

# The review fact's rows apart from their ids, which come from file positions.
REVIEW_FACT_ROWS_SQL = """
WITH dim AS (
    SELECT * FROM products
    WHERE category1 IN (SELECT category1 FROM products WHERE category1 IS NOT NULL
                        GROUP BY category1 HAVING count(*) >= 2)
)
SELECT r.reviewer_name, r.user_id, r.content, r.rating, r.product_name, r.category1, r.category2,
       d.product_id
FROM (SELECT * FROM reviews WHERE category1 IN (SELECT category1 FROM dim)) r
LEFT JOIN dim d ON r.product_url = d.product_url
"""


def test_review_fact_rows_and_ids(spark, data_root, scratch):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        fact = warehouse.warehouse_load(spark, data_dir, os.path.join(scratch, folder))
        rows, cols = duck_rows(data_dir, REVIEW_FACT_ROWS_SQL)
        ok, why = same_rows(fact.select(*cols), rows, cols)
        assert ok, why
        assert fact.where(F.col("review_id").isNull()).count() == 0
        # One id per qualifying review row (repeated rows included), shared by all its matches.
        qualifying, _ = duck_rows(data_dir, REVIEW_FACT_ROWS_SQL.replace(
            "LEFT JOIN dim d ON r.product_url = d.product_url", "").replace("d.product_id", "NULL"))
        assert fact.select("review_id").distinct().count() == len(qualifying)
        again = warehouse.warehouse_load(spark, data_dir, os.path.join(scratch, folder + "-rerun"))
        assert fact.exceptAll(again).count() == 0


def test_approx_distinct_within_five_percent(spark, data_root):
    reviews = read_table(spark, os.path.join(data_root, "sf0.01"), "reviews")
    exact = {r.column: r.n_distinct for r in quality.distinct_counts(reviews).collect()}
    approx = {r.column: r.n_distinct for r in quality.approx_distinct_counts(reviews).collect()}
    assert exact.keys() == approx.keys()
    for col, n in exact.items():
        assert abs(approx[col] - n) <= 0.05 * n, col
