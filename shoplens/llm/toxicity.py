"""Toxic passages by maximum-scoring segments of token log-odds.

Training compares how many toxic and how many harmless documents hold a word or a word's
beginning (4 to 8 bytes, so that inflected forms count together).  In scripts that set no spaces between
words, every character begins a word, so overlapping pairs of characters are compared.  A Dirichlet prior in
proportion to the whole sample keeps rare words from scoring by chance; terms whose log-odds
are not clearly above zero are left out.

A document is read once.  Each word adds its term's log-odds, other words cost a little, and
the scan yields every segment whose sum no longer or shorter neighbour improves.  How high the
best segment of a harmless text of the same length would score follows an extreme-value
distribution; a segment's significance is its score beyond that.  The significances of all
significant segments add up, and a logistic curve, fitted on the training documents, turns the
sum into a probability.

Labels are learned from at most ``max_labelled`` documents, chosen by a hash of their id.
Null and empty texts score as texts without toxic passages.  Without toxic examples, nothing
scores above zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import plain_text, written
from shoplens.llm.wordhash import blocks, mix, utf8, word_spans
from shoplens.sources.tables import read_table

MAX_LABELLED = 12_000
PREFIXES = (4, 5, 6, 7, 8)
PRIOR = 0.1
# A term counts if at least this share of the documents that hold it are toxic.
MOSTLY = 0.8
OTHER_WORDS = -0.05
CUT = 0.3
# Letters and digits of ASCII in lower case and all bytes of other characters; the rest separates words.
_LETTER = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256)],
                   dtype=np.uint8)


@dataclass
class Model:
    terms: np.ndarray
    odds: np.ndarray
    rate: float
    offset: float = 0.0
    slope: float = 0.0


def _terms(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, keys of each word's beginnings (words x lengths), n + 1 word offsets)."""
    data, offsets = utf8(texts)
    for low, high in blocks(offsets):
        inner = offsets[low:high + 1] - offsets[low]
        spaced = np.full(int(inner[-1]) + high - low + 8, 0x20, dtype=np.uint8)
        spaced[np.arange(inner[-1]) + np.repeat(np.arange(high - low), np.diff(inner))] = _LETTER[data[offsets[low]:offsets[high]]]
        starts, ends = word_spans(spaced)
        # Characters of three bytes and more, but for the block of quotes and dashes, are those of such scripts.
        wide = np.union1d(starts, np.flatnonzero((spaced >= 0xE0) & (spaced != 0xE2)))
        starts, ends = wide, ends[np.searchsorted(starts, wide, side="right") - 1]
        eight = np.ndarray((len(spaced) - 7,), dtype="<u8", buffer=spaced, strides=(1,))[starts]
        keys = np.empty((len(starts), len(PREFIXES)), dtype=np.uint64)
        for column, size in enumerate(PREFIXES):
            unused = (8 - np.minimum(ends - starts, size)).astype(np.uint64) * np.uint64(8)
            keys[:, column] = mix(((eight << unused) >> unused) + np.uint64(size << 56))
        yield low, keys, np.searchsorted(starts, inner + np.arange(high - low + 1))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = []
    for batch in batches:
        toxic = batch["toxic"].to_numpy() == 1
        for at, keys, offsets in _terms(batch["text"]):
            for i in range(len(offsets) - 1):
                found = np.unique(keys[offsets[i]:offsets[i + 1]])
                held.append((found, np.full(len(found), toxic[at + i])))
    if held:
        key, first = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
        toxic = np.bincount(first, weights=np.concatenate([x for _, x in held]))
        yield pd.DataFrame({"term": key.view(np.int64), "toxic": toxic.astype(np.int64), "docs": np.bincount(first)})


def log_odds(examples: DataFrame) -> Model:
    """Terms of toxic documents with log-odds clearly above zero, from ``text`` and ``toxic`` (0 or 1)."""
    size = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
                        F.sum(F.when(F.col("toxic") == 0, F.size(F.split("text", r"\s+")))).alias("words")).first()
    toxic, harmless = size["toxic"], size["n"] - size["toxic"]
    if not toxic or not harmless:
        return Model(np.empty(0, dtype=np.uint64), np.empty(0), 0.0)
    counts = (examples.mapInPandas(_count_terms, "term long, toxic long, docs long")
                      .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")))
    prior = F.col("docs") * PRIOR
    odds = lambda held, total: F.log((held + prior * total / size["n"]) / (total * (1 + PRIOR) - held - prior * total / size["n"] + 1))
    spread = F.sqrt(1 / (F.col("toxic") + prior * toxic / size["n"]) + 1 / (F.col("docs") - F.col("toxic") + prior * harmless / size["n"]))
    scored = counts.where("docs > 1").select(
        "term", "toxic", "docs", spread.alias("spread"),
        (odds(F.col("toxic"), toxic) - odds(F.col("docs") - F.col("toxic"), harmless)).alias("odds"))
    scored = written(scored, "terms")
    # The best of n terms without meaning stands out by about sqrt(2 ln n) deviations; few come close to it.
    clear = float(np.sqrt(2 * np.log(max(scored.count(), 2)))) - 1.5
    found = scored.where((F.col("odds") >= clear * F.col("spread")) & (F.col("toxic") >= MOSTLY * F.col("docs"))).toPandas()
    found["odds"] -= found["spread"]
    terms = found["term"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(terms)
    return Model(terms[order], found["odds"].to_numpy(dtype=float)[order],
                 float((found["docs"] - found["toxic"]).sum() + 1) / max(size["words"], 1))


def segments(places: np.ndarray, odds: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments as (score, first word, last word), in linear time.

    ``places`` are the words with positive ``odds``; each word between them adds ``OTHER_WORDS``.
    """
    stack: list[list[float]] = []  # [sum before, sum after, first word, last word]
    total, last = 0.0, -1
    for place, gain in zip(places.tolist(), odds.tolist()):
        total += (place - last - 1) * OTHER_WORDS
        last = place
        new = [total, total + gain, place, place]
        total += gain
        while True:
            below = len(stack) - 1
            while below >= 0 and stack[below][0] >= new[0]:
                below = stack[below][4]
            if below < 0 or stack[below][1] >= new[1]:
                stack.append([*new, below])
                break
            new = [stack[below][0], new[1], stack[below][2], new[3]]
            del stack[below:]
    return [(after - before, int(first), int(end)) for before, after, first, end, _ in stack]


def _decay(model: Model) -> float:
    """The rate at which chances of high segment scores fall in harmless text."""
    gain = float(model.odds.mean()) if len(model.odds) else 1.0
    low, high = 0.0, 100.0 / gain
    for _ in range(60):
        middle = (low + high) / 2
        grows = model.rate * np.exp(middle * gain) + (1 - model.rate) * np.exp(middle * OTHER_WORDS) > 1
        low, high = (low, middle) if grows else (middle, high)
    return low


def _measure(model: Model, batch: pd.DataFrame) -> pd.DataFrame:
    """Evidence (summed significance) and passages (word spans) of every text."""
    evidence, passages, decay = np.zeros(len(batch)), [[] for _ in range(len(batch))], _decay(model)
    quick = np.zeros(1 << 20, dtype=bool)
    quick[model.terms >> np.uint64(44)] = True
    for at, keys, offsets in _terms(batch["text"]):
        word, column = np.nonzero(quick[keys >> np.uint64(44)])
        key = keys[word, column]
        place = np.minimum(np.searchsorted(model.terms, key), max(len(model.terms) - 1, 0))
        real = model.terms[place] == key if len(model.terms) else np.zeros(len(key), dtype=bool)
        word, odds = word[real], model.odds[place[real]] if len(model.terms) else np.empty(0)
        if not len(word):
            continue
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        word, odds = word[starts], np.maximum.reduceat(odds, starts)
        text = np.searchsorted(offsets, word, side="right") - 1
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        for i in np.unique(text):
            a, b, size = bounds[i], bounds[i + 1], offsets[i + 1] - offsets[i]
            found = segments(word[a:b] - offsets[i], odds[a:b])
            beyond = [(decay * score - np.log(model.rate * size + 1), [first, last + 1]) for score, first, last in found]
            evidence[at + i] = sum(x for x, _ in beyond if x > 0)
            passages[at + i] = [span for x, span in sorted(beyond, key=lambda y: y[1]) if x > 0]
    return pd.DataFrame({"evidence": evidence, "passages": passages})


def _logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the chance of label 1, by Newton steps with a weak pull to zero."""
    x, w = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (toxic - p) - 0.01 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), max(float(w[1]), 1e-3)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from documents with a ``toxic`` label of 0 or 1."""
    chosen = (labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    examples = docs.select("doc_id", plain_text().alias("text")).join(F.broadcast(chosen), "doc_id").drop("doc_id")
    model = log_odds(examples)
    if not len(model.terms):
        return model

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _measure(model, batch)[["evidence"]].assign(toxic=batch["toxic"].to_numpy())

    fitted = examples.mapInPandas(measure, "evidence double, toxic int").toPandas()
    model.offset, model.slope = _logistic(fitted["evidence"].to_numpy(), fitted["toxic"].to_numpy())
    return model


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score`` (the chance of being toxic) and ``passages`` ([first, after last] word of each toxic one)."""
    docs = docs.drop("score", "passages")
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Model(*shared.value)
        for batch in batches:
            found = _measure(own, batch[[text_col]].rename(columns={text_col: "text"}))
            chance = 1 / (1 + np.exp(-own.offset - own.slope * np.log1p(found["evidence"]))) if len(own.terms) else 0.0
            yield batch.assign(score=chance if len(own.terms) else np.zeros(len(batch)), passages=found["passages"].to_numpy())

    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes), "score double, passages array<array<int>>"])
    return docs.mapInPandas(measure, schema)


def held_out(column: str = "doc_id") -> F.Column:
    """A fixed quarter of all documents, never learned from."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def toxic_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; three quarters of the labels are learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= CUT).cast("int").alias("predicted"), "passages")
