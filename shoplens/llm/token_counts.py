"""Exact histogram of encoded document lengths, and what a context limit keeps of a corpus.

Every document is encoded once; only (length, documents) pairs leave the tasks.
Sums over the histogram then answer any limit: how many documents fit, how many
tokens the whole corpus has, and how many stay when documents are cut at the limit.

A null text counts as an empty one, with length 0.  An empty table gives an empty
histogram.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import written
from shoplens.sources.tables import read_table

# How the vocabulary's texts were split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space (as the pattern means it) in runs so long that looking ahead from each character exhausts the stack.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
# Lengths that share one running sum; the sums of whole steps are few.
STEP = 1024


def token_counter(merges: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[str], int]:
    """A function that tells how many tokens a text has."""
    import tiktoken
    encode = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=merges, special_tokens={}).encode_ordinary
    encode_space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={}).encode_ordinary

    def count(text: str) -> int:
        total = start = 0
        for run in LONG_SPACE.finditer(text):
            # The pattern leaves the last character before a word to that word.
            end = run.end() - (run.end() < len(text))
            total += len(encode(text[start:run.start()])) + len(encode_space(text[run.start():end]))
            start = end
        return total + len(encode(text[start:]))

    return count


def length_histogram(docs: DataFrame, rank_file: str, text_col: str = "text",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Documents per encoded length: n_tokens, docs.  ``rank_file`` is a byte-pair rank file (.tiktoken)."""
    with open(rank_file, "rb") as fh:
        ranks = docs.sparkSession.sparkContext.broadcast(fh.read())

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        count = token_counter(merges, pattern)
        for batch in batches:
            counts = batch["text"].fillna("").map(count).value_counts()
            yield pd.DataFrame({"n_tokens": counts.index.astype("int64"), "docs": counts.to_numpy("int64")})

    partial = docs.select(F.col(text_col).alias("text")).mapInPandas(lengths, "n_tokens long, docs long")
    return partial.groupBy("n_tokens").agg(F.sum("docs").alias("docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Running sums at every length that occurs.

    Read the row of the largest ``n_tokens`` not above a limit L: ``docs_up_to``
    documents fit, and cutting at L keeps ``tokens_up_to + L * docs_longer``
    tokens (``kept_tokens`` is that sum for L = n_tokens).  ``quantile`` is the
    share of documents that are no longer than ``n_tokens``.
    """
    step = F.floor(F.col("n_tokens") / STEP)
    rows = histogram.withColumn("step", step).withColumn("tokens", F.col("n_tokens") * F.col("docs"))
    steps = rows.groupBy("step").agg(F.sum("docs").alias("step_docs"), F.sum("tokens").alias("step_tokens"))
    before = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = steps.select("step", F.coalesce(F.sum("step_docs").over(before), F.lit(0)).alias("docs_before"),
                         F.coalesce(F.sum("step_tokens").over(before), F.lit(0)).alias("tokens_before"),
                         F.sum("step_docs").over(everything).alias("all_docs"),
                         F.sum("step_tokens").over(everything).alias("all_tokens"))
    inside = Window.partitionBy("step").orderBy("n_tokens")
    rows = (rows.join(steps, "step")
                .withColumn("docs_up_to", F.col("docs_before") + F.sum("docs").over(inside))
                .withColumn("tokens_up_to", F.col("tokens_before") + F.sum("tokens").over(inside))
                .withColumn("docs_longer", F.col("all_docs") - F.col("docs_up_to")))
    return rows.select("n_tokens", "docs", "tokens", "docs_up_to", "tokens_up_to", "docs_longer",
                       (F.col("tokens_up_to") + F.col("n_tokens") * F.col("docs_longer")).alias("kept_tokens"),
                       (F.col("docs_up_to") / F.col("all_docs")).alias("quantile"), "all_docs", "all_tokens")


def totals_at(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each context limit: documents that fit, documents cut, tokens kept and tokens lost."""
    fit = lambda limit: F.col("n_tokens") <= limit
    columns = [F.struct(F.lit(limit).cast("long").alias("context_limit"),
                        F.coalesce(F.sum(F.when(fit(limit), F.col("docs"))), F.lit(0)).alias("docs_fit"),
                        F.coalesce(F.sum(F.when(~fit(limit), F.col("docs"))), F.lit(0)).alias("docs_cut"),
                        F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("docs")), F.lit(0)).alias("tokens_kept"),
                        F.coalesce(F.sum(F.greatest(F.col("n_tokens") - limit, F.lit(0)) * F.col("docs")), F.lit(0))
                         .alias("tokens_lost")) for limit in limits]
    return histogram.agg(F.array(*columns).alias("rows")).select(F.inline("rows"))


def token_lengths_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encoded lengths of all documents with running totals for every context limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    # Stored, as the sums below read the histogram twice and the texts should be encoded once.
    histogram = written(length_histogram(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")), "token-lengths")
    return context_limits(histogram)
