"""Removal of passages that an earlier document already holds, exact to the word.

A window is 13 consecutive words of one document.  Words covered by a window whose
word sequence also starts in a document with a smaller id are removed.  The input
decides; what is removed in one document does not change another.

Two passes find the repeated windows:

1. Every window has an anchor, the six-word run inside it with the smallest hash.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs, so
   there are about four times fewer anchors than windows.  Each partition counts, in a
   count-min sketch, the documents that hold an anchor.  The merged sketches never
   count too few.
2. Only windows whose anchor may occur in two documents are grouped, by 96 bits of
   hash, to find the smallest document id of each.  That document owns the window.

A sketch has a fixed size, whatever the corpus holds; once a corpus fills it, more
windows reach the second pass and the result stays exact.  Choose ``cells`` well above
the number of anchors, which is about a fifth of the number of words.

Null texts count as empty.  Texts without words, and an empty table, lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import plain_text, shuffle_partitions
from shoplens.llm.wordhash import hash_texts, mix, windows
from shoplens.sources.tables import read_table

WINDOW = 13
ANCHOR = 6
# Cells of one row of the sketch, and how many neighbouring cells travel together.
CELLS = 1 << 27
SHARD = 1 << 16
ROWS = 2


def anchors(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of ``size`` words, and the n + 1 offsets of each text's windows."""
    short = min(ANCHOR, size)
    runs, _ = windows(words, np.array([0, len(words)]), short, seed=3)
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    if not ends[-1]:
        return np.empty(0, dtype=np.uint64), ends
    lowest, span = runs, size - short + 1
    # The minimum over any span is the minimum of two spans whose length is a power of two.
    reach = 1
    while reach * 2 <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    rest = span - reach
    lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:]) if rest else lowest
    keep = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    return lowest[keep], ends


def _cells(keys: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (mix(keys + np.uint64(row * 0x9E3779B9 + 1)) % np.uint64(cells)).astype(np.int64)


def _partial_sketches(size: int, cells: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, words, offsets in hash_texts(batch["text"]):
                found, ends = anchors(words, offsets, size)
                if len(found):
                    # A document counts once, so its own repetitions don't matter.
                    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                    new = np.r_[True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])]
                    found, text = found[new], text[new]
                    order = np.lexsort((found, text))
                    found, text = found[order], text[order]
                    held.append(found[np.r_[True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])]])
        if not held:
            return
        keys = np.concatenate(held)
        for row in range(ROWS):
            cell, times = np.unique(_cells(keys, row, cells), return_counts=True)
            shards, starts = np.unique(cell // SHARD, return_index=True)
            place, twice = (cell % SHARD).astype(np.uint16), times > 1
            bounds = np.append(starts, len(cell))
            yield pd.DataFrame({
                "shard": shards + row * (cells // SHARD),
                "cells": [place[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
                "again": [place[a:b][twice[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]})

    return count


def _merge_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for shard, cells, again in zip(batch["shard"], batch["cells"], batch["again"]):
            total = counts.setdefault(shard, np.zeros(SHARD, dtype=np.uint8))
            for part in (cells, again):
                place = np.frombuffer(part, dtype=np.uint16)
                total[place] = np.minimum(total[place] + 1, 2)
    if counts:
        yield pd.DataFrame({"shard": list(counts), "repeated": [np.packbits(x > 1).tobytes() for x in counts.values()]})


def repeated_cells(docs: DataFrame, size: int = WINDOW, cells: int = CELLS) -> np.ndarray:
    """One bit per cell of the merged sketch: does the cell count two documents or more?

    The result has ``ROWS * cells / 8`` bytes, whatever the size of ``docs``.
    """
    partial = docs.select("text").mapInPandas(_partial_sketches(size, cells), "shard long, cells binary, again binary")
    merged = (partial.repartition(shuffle_partitions(docs.sparkSession), "shard")
                     .mapInPandas(_merge_sketches, "shard long, repeated binary"))
    bits = np.zeros((ROWS * cells // SHARD, SHARD // 8), dtype=np.uint8)
    for row in merged.toLocalIterator(prefetchPartitions=True):
        bits[row["shard"]] = np.frombuffer(row["repeated"], dtype=np.uint8)
    return bits.reshape(ROWS, -1)


def _may_repeat(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the sketch counts in two documents or more."""
    cells, out = bits.shape[1] * 8, np.ones(len(keys), dtype=bool)
    for row in range(ROWS):
        cell = _cells(keys, row, cells)
        out &= (bits[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return out


def _candidates(words: np.ndarray, offsets: np.ndarray, size: int, bits: np.ndarray):
    """Text, position in the text and both hashes of each window that may repeat."""
    found, ends = anchors(words, offsets, size)
    new = np.r_[True, found[1:] != found[:-1]] if len(found) else np.empty(0, dtype=bool)
    kept = np.flatnonzero(_may_repeat(bits, found[new])[np.cumsum(new) - 1]) if len(found) else np.empty(0, dtype=np.int64)
    text = np.searchsorted(ends, kept, side="right") - 1
    first, _ = windows(words, offsets, size, seed=0)
    second, _ = windows(words, offsets, size, seed=1)
    return text, kept - ends[text], first[kept].view(np.int64), (second[kept] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _emit_windows(size: int, sketch):
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = sketch.value
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for at, words, offsets in hash_texts(batch["text"]):
                text, place, first, second = _candidates(words, offsets, size, bits)
                yield pd.DataFrame({"h1": first, "h2": second, "doc_id": ids[at + text], "place": place.astype(np.int32)})

    return emit


def _remove(size: int, sketch, digest: bool):
    def kept_words(text: str, gone: np.ndarray | None) -> bytes:
        words = text.encode().split()
        return b" ".join(words if gone is None else [w for w, g in zip(words, gone) if not g])

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = sketch.value
        for batch in batches:
            texts, owned = batch["text"].to_numpy(), batch["owned"].to_numpy()
            n_words, n_removed, kept = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), [b""] * len(batch)
            for at, words, offsets in hash_texts(batch["text"]):
                text, place, first, second = _candidates(words, offsets, size, bits)
                bounds = np.searchsorted(text, np.arange(len(offsets)))
                n_words[at:at + len(offsets) - 1] = np.diff(offsets)
                for i in range(len(offsets) - 1):
                    a, b, gone = bounds[i], bounds[i + 1], None
                    if a < b:
                        mine = np.isin(place[a:b], owned[at + i]) if owned[at + i] is not None else np.zeros(b - a, bool)
                        if not mine.all():
                            # An owned window may start at several places of its document.
                            key = np.rec.fromarrays([first[a:b], second[a:b]])
                            _, same = np.unique(key, return_inverse=True)
                            repeated = place[a:b][~np.isin(same, same[mine])]
                            edge = np.zeros(offsets[i + 1] - offsets[i] + 1, dtype=np.int32)
                            np.add.at(edge, repeated, 1)
                            np.add.at(edge, repeated + size, -1)
                            gone = np.cumsum(edge)[:-1] > 0
                            n_removed[at + i] = gone.sum()
                    kept[at + i] = kept_words(texts[at + i], gone)
            out = batch.drop(columns=["owned", "text"]).assign(n_words=n_words, n_removed=n_removed)
            yield out.assign(kept_sha256=[hashlib.sha256(x).hexdigest() for x in kept]) if digest else out.assign(
                text=[x.decode() if gone else text for x, gone, text in zip(kept, n_removed, texts)])

    return remove


def remove_repeats(docs: DataFrame, size: int = WINDOW, cells: int = CELLS, digest: bool = False) -> DataFrame:
    """Documents without the passages that documents with smaller ids hold.

    ``docs`` has unique ``doc_id`` and ``text``; other columns stay.  Adds ``n_words`` and
    ``n_removed``.  ``text`` keeps its white space where nothing is removed; else the kept words
    are joined by one space.  With ``digest``, ``kept_sha256`` of the kept words joined by one
    space takes the place of ``text``.
    """
    docs = docs.drop("n_words", "n_removed", "owned", "kept_sha256").withColumn("text", plain_text())
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, size, cells))
    found = docs.select("doc_id", "text").mapInPandas(_emit_windows(size, sketch), "h1 long, h2 int, doc_id long, place int")
    owners = (found.groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id"), F.min_by("place", "doc_id").alias("place"))
                   .groupBy("doc_id").agg(F.collect_list("place").alias("owned")))
    joined = docs.hint("merge").join(owners, "doc_id", "left")
    kept = [f"`{c}` {t}" for c, t in docs.dtypes if c != "text"]
    schema = ", ".join([*kept, "n_words long", "n_removed long", "kept_sha256 string" if digest else "text string"])
    return joined.mapInPandas(_remove(size, sketch, digest), schema)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats, and the digest of the kept words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, digest=True).select("doc_id", "n_words", "n_removed", "kept_sha256")
