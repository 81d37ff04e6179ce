"""Shards hold equal row counts, every source in proportion, and the same rows on every run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm import sharding


def _rows(spark, counts):
    rows = [(i, source) for i, source in enumerate(s for s, n in counts.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id long, source string")


def test_every_shard_has_the_mixture(spark):
    counts = {"web": 700, "books": 203, "code": 90, None: 11}
    got = sharding.mix_into_shards(_rows(spark, counts), shards=7).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == sum(counts.values()) and max(sizes.values()) - min(sizes.values()) <= 1
    for source, n in counts.items():
        per_shard = Counter(r["shard"] for r in got if r["source"] == source)
        assert all(abs(per_shard[s] - n / 7) <= 2 for s in range(7)), (source, per_shard)
    for shard in range(7):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sizes[shard]))


def test_shards_follow_keys_and_seed_alone(spark):
    rows = _rows(spark, {"a": 60, "b": 25})
    first = {tuple(r) for r in sharding.mix_into_shards(rows, 4).collect()}
    assert first == {tuple(r) for r in sharding.mix_into_shards(rows.repartition(7, "doc_id"), 4).collect()}
    assert first != {tuple(r) for r in sharding.mix_into_shards(rows, 4, seed=1).collect()}


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_rows_and_clashing_columns(spark, n):
    rows = _rows(spark, {"a": n}).withColumn("shard", F.lit("x")).withColumn("slot", F.lit("y"))
    got = sharding.mix_into_shards(rows, 8).collect()
    assert len({r["shard"] for r in got}) == n and all(r["slot"] == 0 for r in got)


def test_repeated_rows_and_null_keys_stay(spark):
    rows = spark.createDataFrame([(1, "a")] * 5 + [(None, None)] * 4, "doc_id long, source string")
    got = sharding.mix_into_shards(rows, 3).collect()
    assert Counter((r["doc_id"], r["source"]) for r in got) == {(1, "a"): 5, (None, None): 4}
    assert sorted(Counter(r["shard"] for r in got).values()) == [3, 3, 3]


def test_written_shards_hold_whole_documents_in_slot_order(spark, scratch):
    docs = _rows(spark, {"a": 40, "b": 9}).withColumn("text", F.concat(F.lit("text "), "doc_id"))
    sharding.write_shards(docs, f"{scratch}/shards", 4, tasks_per_shard=2)
    back = spark.read.parquet(f"{scratch}/shards")
    assert {tuple(r) for r in back.select("doc_id", "source", "text").collect()} == {tuple(r) for r in docs.collect()}
    want = {(r["doc_id"], r["shard"], r["slot"]) for r in sharding.mix_into_shards(docs, 4).collect()}
    assert {tuple(r) for r in back.select("doc_id", "shard", "slot").collect()} == want
