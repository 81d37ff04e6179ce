import hashlib
import random

from shoplens.llm.substring_dedup import remove_repeats, repeated_passages_job


def brute_force(docs, size):
    words = {i: (t or "").encode().split() for i, t in docs}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][p:p + size]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - size + 1):
            if first[tuple(w[p:p + size])] < i:
                gone.update(range(p, p + size))
        out[i] = (len(w), len(gone), hashlib.sha256(b" ".join(x for p, x in enumerate(w) if p not in gone)).hexdigest())
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in df.collect()}


def test_equals_brute_force(spark):
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(40))
    docs = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "a " * 60), (5, "a " * 30), (6, passage), (7, passage),
            (8, "x y " * 14), (9, "long" * 5000)]
    for i in range(10, 150):
        words = [rng.choice("abcde") + rng.choice("xyz") for _ in range(rng.randrange(80))]
        if i % 3 == 0:
            start = rng.randrange(20)
            words[5:5] = passage.split()[start:start + rng.randrange(11, 20)]
        docs.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, n_words int").repartition(3)
    got = remove_repeats(df, size=13, cells=1 << 18, digest=True)
    assert result(got) == brute_force(docs, 13)
    # A sketch that is far too small changes nothing but the work.
    assert result(remove_repeats(df, size=3, cells=1 << 16, digest=True)) == brute_force(docs, 3)


def test_texts_keep_their_white_space_where_nothing_repeats(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(1, f"{passage}\n", "s"), (2, f"new\n{passage}  end", "s")], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in remove_repeats(df, cells=1 << 18).collect()}
    assert got == {1: f"{passage}\n", 2: "new end"}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), cells=1 << 18).count() == 0


def test_job_equals_brute_force(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    assert result(repeated_passages_job(spark, f"{data_root}/sf0.001")) == brute_force(docs, 13)
