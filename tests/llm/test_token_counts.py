import base64
import os

import pytest
from pyspark.sql import functions as F

from shoplens.llm.token_counts import (SPLIT_PATTERN, context_limits, length_histogram, token_counter, token_lengths_job,
                                       totals_at)

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
TEXTS = ["", None, "one", "one two three", "one two three", "é ü ß 漢字", "x" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def lengths():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]


def test_histogram_and_limits_match_a_second_tokenizer(spark, lengths):
    docs = spark.createDataFrame([(i, t, "d") for i, t in enumerate(TEXTS)], "doc_id long, text string, docs string")
    hist = length_histogram(docs, RANKS)
    assert {r.n_tokens: r.docs for r in hist.collect()} == {n: lengths.count(n) for n in set(lengths)}
    for row in context_limits(hist).collect():
        assert row.docs_up_to == sum(n <= row.n_tokens for n in lengths)
        assert row.kept_tokens == sum(min(n, row.n_tokens) for n in lengths)
        assert (row.all_docs, row.all_tokens) == (len(lengths), sum(lengths))
    for row in totals_at(hist, [0, 2, 2048, 10 ** 6]).collect():
        assert row.tokens_kept == sum(min(n, row.context_limit) for n in lengths)
        assert row.docs_fit == sum(n <= row.context_limit for n in lengths)


def test_empty_table(spark):
    hist = length_histogram(spark.createDataFrame([], "text string"), RANKS)
    assert context_limits(hist).count() == 0
    assert totals_at(hist, [10]).first().tokens_kept == 0


def test_job_counts_every_document(spark, data_root):
    got = token_lengths_job(spark, f"{data_root}/sf0.001")
    assert got.agg(F.sum("docs")).first()[0] == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()


def test_very_long_white_space_counts_as_before():
    with open(RANKS, "rb") as fh:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, fh.read().splitlines())}
    import tiktoken
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary
    count = token_counter(merges)
    for run in (" " * 12_000, "\n" * 11_000, " \n" * 6_000, "\t" * 10_000 + " ", "\n" * 10_000 + "\x1c" + " " * 10_001):
        for text in (run, "a" + run, run + "b", f"one{run}two {run}!", f"{run}x{run}"):
            assert count(text) == len(plain(text)), (run[:3], text[:3])
    assert count("a" + " " * 1_000_000 + "b") > 1
