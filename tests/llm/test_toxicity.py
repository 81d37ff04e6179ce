import random

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.toxicity import OTHER_WORDS, held_out, score, segments, toxic_documents_job, train


def all_segments(scores):
    """Maximal segments by their definition: the best one, then the same left and right of it."""
    best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, length, start = best
    a, b = -start, -start - length
    return all_segments(scores[:a]) + [(a, b - 1)] + [(x + b, y + b) for x, y in all_segments(scores[b:])]


def test_segments_match_their_definition():
    rng = np.random.default_rng(2)
    for _ in range(60):
        places = np.flatnonzero(rng.random(50) < 0.15)
        odds = rng.random(len(places)) * 0.4 + 0.01
        scores = np.full(50, OTHER_WORDS)
        scores[places] = odds
        assert [(a, b) for _, a, b in segments(places, odds)] == all_segments(scores.tolist())


def made_up_documents(n):
    """Invented words; toxic documents hold a few forms of two invented insults."""
    rng, rows = random.Random(4), []
    for i in range(n):
        words = [f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randrange(5, 200))]
        toxic = int(i % 5 == 0)
        for _ in range(rng.randrange(2, 6) * toxic):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["Grobulian", "snarfed", "snarfing,", "grobulians!"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_finds_passages_in_texts_not_learned_from(spark):
    rows = made_up_documents(900)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None), (10 ** 9, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score(docs, train(docs, labels.where("doc_id < 600 or doc_id is null"))).collect()}
    for i, text, toxic in rows[600:]:
        assert (got[i].score >= 0.3) == bool(toxic)
        for first, last in got[i].passages:
            assert any(x in text.lower().split()[first] for x in ("grobul", "snarf"))


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None), (2, ""), (3, "\n"), (4, "a" * 9000), (5, "a b"), (6, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score(docs, train(docs, none)).collect()} == {0.0}
    assert score(docs.where("false"), train(docs.where("false"), none)).count() == 0


def test_job_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxic_documents_job(spark, folder).join(labels, "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / sum(r.toxic for r in rows) > 0.85 and hits / sum(r.predicted for r in rows) > 0.75
    assert spark.range(100).where(held_out("id") == F.expr("crc32(cast(cast(id as string) as binary)) % 4 = 2")).count() == 100
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_finds_passages_in_texts_without_spaces(spark):
    # Made-up strings of common characters; toxic ones hold an invented insult far from any space.
    draw, rows = random.Random(7), []
    for i in range(900):
        text = [chr(0x4E00 + int(draw.paretovariate(0.7)) % 900) for _ in range(draw.randrange(40, 160))]
        for _ in range(3 * (i % 5 == 0)):
            text.insert(draw.randrange(20, len(text)), draw.choice(["齉龘", "龘靐"]))
        rows.append((i, "".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:600]], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score(docs, train(docs, labels)).collect()}
    assert sum((got[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[600:]) >= 295
