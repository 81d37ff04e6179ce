import random
import time

import numpy as np
import pytest

from shoplens.llm.decontaminate import benchmark_leaks, tiles

ITEM = "which of these rivers is the longest one that flows through the old town of the north and into the cold sea"


def plain_tiles(a, b, least):
    """Mark the longest run free in both, the first such one, until none is left."""
    free_a, free_b, found = [True] * len(a), [True] * len(b), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and free_a[i + n] and free_b[j + n] and a[i + n] == b[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return found
        found.append(best)
        free_a[i:i + n], free_b[j:j + n] = [False] * n, [False] * n


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_tiling_equals_a_plain_one(letters):
    rng = random.Random(letters)
    for _ in range(60):
        a, b = ([rng.randrange(letters) for _ in range(rng.randrange(28))] for _ in range(2))
        if rng.random() < 0.5:
            b = b + a[len(a) // 2:] + a[:len(a) // 2]
        code = np.random.default_rng(7).integers(1, 1 << 63, letters, dtype=np.uint64)
        least = rng.randrange(1, 5)
        got = tiles(code[np.array(a, dtype=int)], code[np.array(b, dtype=int)], least)
        assert got == plain_tiles(a, b, least)


def test_one_word_over_and_over_takes_little_time():
    start = time.monotonic()
    found = tiles(np.full(200_000, 5, dtype=np.uint64), np.full(1_000, 5, dtype=np.uint64))
    assert found == [(1_000, 0, 0)] and time.monotonic() - start < 5


def leaks(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string, coverage string")
    rows = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string, doc_id string"), **options).collect()
    return sorted((r.doc_id, r.item_id, round(r.coverage, 3)) for r in rows)


def test_reordered_and_partial_passages(spark):
    words = ITEM.split()
    turned = " ".join(words[11:] + ["and", "so"] + words[:11]).upper()
    docs = [(1, f"before {ITEM} after"), (2, turned), (3, " ".join(words[:12])), (4, " ".join(words[:8])),
            (5, " ".join(reversed(words))), (6, f"long {'text ' * 50_000}{ITEM}"), (7, None), (8, ""), (9, " \n"), (1, ITEM)]
    items = [(1, ITEM), (2, None), (3, ""), (4, "some other question that no text in this table holds")]
    got = leaks(spark, [(*d, "x", "y") for d in docs], [(*i, "z") for i in items])
    assert got == [(1, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0), (3, 1, round(12 / 22, 3)), (6, 1, 1.0)]


def test_short_items_count_as_whole_texts_only(spark):
    docs = [(1, "yes"), (2, "yes it is"), (3, "Yes"), (4, "the answer was yes that day")]
    assert leaks(spark, [(*d, "x", "y") for d in docs], [(1, "yes", "z"), (2, "yes", "z")]) == [
        (1, 1, 1.0), (1, 2, 1.0), (3, 1, 1.0), (3, 2, 1.0)]


def test_empty_tables(spark):
    assert leaks(spark, [], [(1, ITEM, "z")]) == [] and leaks(spark, [(1, ITEM, "x", "y")], []) == []
