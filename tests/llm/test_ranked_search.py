"""Ranked search gives the same rows as scoring every pair; tree and integer paths agree."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _brute(items, docs, k):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, total = len(counts), sum(n for _, _, n in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c, n in counts:
            m = 100 - 75 + (75 * n * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in _terms(text) if t in c)
            if score:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _random_texts(seed, n, longest):
    draw = random.Random(seed)
    words = [draw.choice("abé中X9") + "".join(draw.choices("abcÄz0", k=draw.randint(0, 2))) for _ in range(120)]
    return [draw.choice([" ", "-", "\n"]).join(draw.choices(words[:draw.choice([15, 120])], k=draw.randint(0, longest)))
            for _ in range(n)]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_scoring_every_pair(spark, monkeypatch, small_blocks):
    texts = _random_texts(1, 150, 40)
    docs = list(enumerate(texts + texts[:40] + [None, "", "...", "a" * 300_000, "b9 " * 50_000]))
    items = list(enumerate(_random_texts(2, 30, 25) + [None, "", "?!", texts[3], "zzz qqq"]))
    if small_blocks:
        monkeypatch.setattr(ranked_search, "TREE_QUERIES", 7)
        monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 1)
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", 400)
    got = ranked_search.search(spark.createDataFrame(items + items[:5], "item_id long, text string"),
                               spark.createDataFrame(docs, "doc_id long, text string").repartition(3), 6)
    assert sorted(tuple(r) for r in got.collect()) == _brute(items, docs, 6)


def test_whole_numbers_take_over_for_very_long_queries(spark, monkeypatch):
    docs, items = list(enumerate(_random_texts(5, 60, 30))), list(enumerate(_random_texts(6, 9, 20)))
    monkeypatch.setattr(ranked_search, "EXACT", 0)
    got = ranked_search.search(spark.createDataFrame(items, "item_id long, text string"),
                               spark.createDataFrame(docs, "doc_id long, text string"), 4)
    assert sorted(tuple(r) for r in got.collect()) == _brute(items, docs, 4)


def test_bounds_drop_whole_groups_of_documents():
    draw = np.random.default_rng(0)
    # Two languages without a common term: documents of the other one are never scored.
    docs = np.zeros((256, 40))
    docs[:128, :20], docs[128:, 20:] = draw.integers(1, 99, (128, 20)), draw.integers(1, 99, (128, 20))
    queries = ranked_search.Queries(np.array([7]), [np.arange(20)], [np.ones(20)], 3, np.float64)
    tree = ranked_search.Tree(docs[:, :20], 16)
    scored = []
    keep = queries._keep
    queries._keep = lambda query, scores, ids: (scored.extend(ids), keep(query, scores, ids))
    queries.search(tree, np.arange(256)[tree.order])
    assert set(scored) and max(scored) < 128
    best = np.argsort(-docs[:, :20].sum(axis=1), kind="stable")[:3]
    assert queries.found()["doc_id"].tolist() == best.tolist()


@pytest.mark.parametrize("items,docs", [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, None)])])
def test_empty_tables(spark, items, docs):
    got = ranked_search.search(spark.createDataFrame(items, "item_id long, text string"),
                               spark.createDataFrame(docs, "doc_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and not got.collect()
