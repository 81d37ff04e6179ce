import random
import re

import pytest

import shoplens.llm.near_dedup as near_dedup
from shoplens.llm.components import connected_components
from shoplens.llm.near_dedup import near_duplicates, near_duplicates_job


def brute_force(docs, percent=85):
    sets = {}
    for i, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(words[p:p + 5]) for p in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    a_root, b_root = sorted((root(a), root(b)))
                    label[b_root] = a_root
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(rng, words, share):
    return [f"new{rng.randrange(10 ** 6)}" if rng.random() < share else w for w in words]


@pytest.mark.parametrize("block", [512, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(11)
    docs = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A b\tc d e", "É b c d e", "é b c d e", "w " * 50, "w " * 9]
    line = [f"line{i}" for i in range(30)]
    for n in (12, 60, 200):
        base = [f"b{rng.randrange(300)}" for _ in range(n)]
        docs += [" ".join(edited(rng, base, rng.choice([0, 0.005, 0.01, 0.02, 0.04]))) for _ in range(40)]
    docs += [" ".join(line + [f"r{rng.randrange(999)}" for _ in range(rng.randrange(60))]) for _ in range(60)]
    docs += docs[20:24] * 3
    docs = [(i * 7 % 1009, text) for i, text in enumerate(docs)]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, component_id int")
    assert result(near_duplicates(df)) == brute_force(docs)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 30)] + [(50, 50), (61, 60), (60, 61)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    want = {i: 100 for i in range(100, 141)} | {i: 5 for i in range(5, 30)} | {60: 60, 61: 60}
    assert got == want


def test_job_equals_brute_force(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    assert result(near_duplicates_job(spark, f"{data_root}/sf0.001")) == brute_force(docs)
