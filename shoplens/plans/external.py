"""Caller-supplied per-text code run over whole tables: analyzers and pretrained models.

Both run in Arrow batches through ``mapInPandas``: each task builds the
analyzer or model once (``make_*`` is called per task, not per row) and feeds
it rows of its partition.  Results depend only on each text, never on how
rows are partitioned or batched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table


def whitespace_analyzer() -> Callable[[str], list[str]]:
    """The simplest analyzer: split on runs of white space."""
    return str.split


def tokenize_with(reviews: DataFrame, make_analyzer: Callable[[], Callable[[str], list[str]]]) -> DataFrame:
    """One row per distinct non-null content with the analyzer's tokens."""
    texts = reviews.where(F.col("content").isNotNull()).select("content").distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        analyze = make_analyzer()
        for pdf in batches:
            yield pd.DataFrame({"content": pdf["content"],
                                "tokens": [list(analyze(t)) for t in pdf["content"]]})

    return texts.mapInPandas(run, "content string, tokens array<string>")


def text_profile_model() -> Callable[[list[str]], list[list[float]]]:
    """A stand-in scorer: shares of Hangul, Latin and other characters per text."""
    def predict(texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            n = max(len(t), 1)
            hangul = sum("가" <= ch <= "힣" for ch in t)
            latin = sum(ch.isascii() and ch.isalpha() for ch in t)
            out.append([hangul / n, latin / n, (len(t) - hangul - latin) / n])
        return out
    return predict


def score_with(reviews: DataFrame, make_model: Callable[[], Callable[[list[str]], list[list[float]]]],
               batch_size: int = 64) -> DataFrame:
    """Scores of every review with content, calling the model on at most ``batch_size`` texts."""
    rows = reviews.where(F.col("content").isNotNull()).select("product_id", "position", "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for pdf in batches:
            texts = pdf["content"].tolist()
            scores: list[list[float]] = []
            for start in range(0, len(texts), batch_size):
                scores.extend([float(x) for x in s] for s in model(texts[start:start + batch_size]))
            yield pd.DataFrame({"product_id": pdf["product_id"], "position": pdf["position"],
                                "scores": scores})

    return rows.mapInPandas(run, "product_id bigint, position int, scores array<double>")


def tokenize_with_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_with(read_table(spark, data_dir, "reviews"), whitespace_analyzer)


def score_with_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_with(read_table(spark, data_dir, "reviews"), text_profile_model)
