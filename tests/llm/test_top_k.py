import math

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.top_k import best_of_lists, integer_vectors, nearest_vectors_job, top_k

SCHEMA = "vec_id long, embedding array<double>, rank string"


def brute_force(vectors, queries, k):
    out = {}
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                  if i != q and len(v) == len(vectors[q])]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def collected(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(size=6)], "x") for i in range(300)]
    rows += [(i + 300, rows[5][1], None) for i in range(15)]
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (902, [math.nan] * 6, "x"),
           (903, [math.inf] + [0.0] * 5, "x"), (800, [1.0, 2.0], "x"), (804, [3.0, 1.0], "x"), (None, [0.0] * 6, "x")]
    ints = integer_vectors(spark.createDataFrame(rows + odd, SCHEMA), "vec_id", "embedding")
    want = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows + odd[4:6]}
    got = collected(top_k(ints.where(F.col("id") % 50 == 0), ints, 10))
    assert got == brute_force(want, [i for i in want if i % 50 == 0], 10)


def test_empty_table(spark):
    ints = integer_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding")
    assert top_k(ints, ints).count() == 0


def test_reading_sorted_lists_finds_the_same_rows():
    rng = np.random.default_rng(3)
    for spread in (1, 5, 1000):
        parts = rng.integers(-spread, spread + 1, size=(4, 700))
        ids = rng.permutation(700)
        total = parts.sum(axis=0)
        best = best_of_lists(parts, 10, ids)
        want = np.lexsort((ids, -total))[:10]
        assert sorted(best) == sorted(want)


def test_job_over_the_table(spark, data_root):
    got = nearest_vectors_job(spark, f"{data_root}/sf0.001")
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert got.groupBy("query_id").count().where("count != 10").count() == 0
