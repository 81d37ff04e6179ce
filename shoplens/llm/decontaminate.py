"""Benchmark passages in training documents, found by greedy string tiling.

Documents and benchmark items that share a run of at least ``MIN_MATCH`` words are compared
in full: the longest run of words common to both, and not yet marked in either, is marked
as a tile, again and again until no run of that length is left.  The share of an item's
words under tiles is its coverage, whatever their order, so a passage with its sentences
moved around is still caught.  Runs are found by rolling hashes of their words.

Words are compared in lower case (A to Z only).  An item shorter than ``MIN_MATCH`` words, such as
"yes", says nothing inside a longer text: it is found only where it is a document's whole text.  Null and
empty texts match nothing.  Repeated documents and repeated items are reported each.

The benchmark is read in blocks of ``ITEM_BLOCK`` items; every block meets all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import plain_text
from shoplens.llm.wordhash import hash_texts, windows
from shoplens.sources.tables import read_table

MIN_MATCH = 5
COVERAGE = 0.5
ITEM_BLOCK = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def _rolling(words: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """Hashes of the runs of a given length that start at given places, each found in constant time."""
    power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), BASE)])
    back = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), np.uint64(pow(int(BASE), -1, 1 << 64)))])
    sums = np.r_[np.uint64(0), np.cumsum(words * power[:-1])]
    return lambda starts, size: (sums[starts + size] - sums[starts]) * back[starts]


def _still_free(starts: np.ndarray, room: np.ndarray, taken: list[int], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starting places outside the tiles taken, and how many free words follow from each."""
    taken = np.sort(np.array(taken))
    at = np.searchsorted(taken, starts, side="right")
    free = starts >= np.r_[-size, taken][at] + size
    room = np.minimum(room, np.r_[taken, np.iinfo(np.int64).max][at] - starts)
    return starts[free], room[free]


def tiles(a: np.ndarray, b: np.ndarray, least: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (length, start in a, start in b), longest first, then by start.

    Memory grows with the sum of both lengths, also where one word fills them.
    """
    if min(len(a), len(b)) < least:
        return []
    hash_a, hash_b = _rolling(a), _rolling(b)
    x, y = np.arange(len(a) - least + 1), np.arange(len(b) - least + 1)
    seeds_a, seeds_b = hash_a(x, least), hash_b(y, least)
    x, y = x[np.isin(seeds_a, seeds_b)], y[np.isin(seeds_b, seeds_a)]
    room_x, room_y = len(a) - x, len(b) - y

    def common(size: int) -> tuple[np.ndarray, ...]:
        """Free runs of this length in a that b has too, with their hashes; all free runs of b, ordered by hash."""
        i, j = x[room_x >= size], y[room_y >= size]
        p, q = hash_a(i, size), hash_b(j, size)
        both, order = np.isin(p, q), np.argsort(q, kind="stable")
        return i[both], p[both], j[order], q[order]

    found, longest = [], min(len(a), len(b))
    while longest >= least and len(common(least)[0]):
        size, above = least, longest + 1
        while above - size > 1:
            middle = min(2 * size, (size + above) // 2)
            size, above = (middle, above) if len(common(middle)[0]) else (size, middle)
        i, p, j, q = common(size)
        taken, following, marked, end = np.zeros(len(b), dtype=bool), {}, [], 0
        for start, low, high in zip(i.tolist(), np.searchsorted(q, p, "left").tolist(), np.searchsorted(q, p, "right").tolist()):
            if start < end:
                continue
            k = following.get(low, low)
            while k < high and (taken[j[k]] or taken[j[k] + size - 1]):
                k += 1
            following[low] = k
            if k < high:
                taken[j[k]:j[k] + size] = True
                marked.append((size, start, int(j[k])))
                end = start + size
        found += marked
        x, room_x = _still_free(x, room_x, [s for _, s, _ in marked], size)
        y, room_y = _still_free(y, room_y, [s for _, _, s in marked], size)
        longest = size - 1
    return found


def _compare(items: pd.DataFrame, least: int, coverage: float):
    words = [None] * len(items)
    for at, found, offsets in hash_texts(items["text"], lower=True):
        for i in range(len(offsets) - 1):
            words[at + i] = found[offsets[i]:offsets[i + 1]]
    whole, seeds, owner = {}, [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
    for i, w in enumerate(words):
        if len(w) >= least:
            seeds.append(np.unique(windows(w, np.array([0, len(w)]), least)[0]))
            owner.append(np.full(len(seeds[-1]), i))
        elif len(w):
            whole.setdefault(w.tobytes(), []).append(i)
    key, item = np.concatenate(seeds), np.concatenate(owner)
    order = np.argsort(key, kind="stable")
    key, item = key[order], item[order]
    quick = np.zeros(1 << 22, dtype=bool)
    quick[key >> np.uint64(42)] = True
    ids = items["item_id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            doc_ids, rows = batch["doc_id"].to_numpy(), []
            for at, found, offsets in hash_texts(batch["text"], lower=True):
                runs, ends = windows(found, offsets, least)
                hit = np.flatnonzero(quick[runs >> np.uint64(42)])
                low, high = np.searchsorted(key, runs[hit], "left"), np.searchsorted(key, runs[hit], "right")
                text = np.searchsorted(ends, hit, side="right") - 1
                pairs = set()
                for t, x, y in set(zip(text[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist())):
                    pairs.update((t, i) for i in item[x:y].tolist())
                for t in np.flatnonzero(np.diff(offsets) < least).tolist() if whole else ():
                    pairs.update((t, i) for i in whole.get(found[offsets[t]:offsets[t + 1]].tobytes(), ()))
                for t, i in sorted(pairs):
                    doc, own = found[offsets[t]:offsets[t + 1]], words[i]
                    marked = tiles(doc, own, min(least, len(own)))
                    share = sum(n for n, _, _ in marked) / len(own)
                    if share >= coverage:
                        rows.append((doc_ids[at + t], ids[i], share, len(marked), sorted([p, p + n] for n, p, _ in marked)))
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles", "spans"])

    return compare


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, least: int = MIN_MATCH) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, coverage, tiles, spans.

    ``spans`` are the tiles' word positions in the document, [first, after last].
    """
    docs = docs.select(F.col("doc_id").cast("long"), plain_text().alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), plain_text().alias("text"))
    count = max(1, -(-items.count() // ITEM_BLOCK))
    schema, out = "doc_id long, item_id long, coverage double, tiles int, spans array<array<int>>", None
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toPandas()
        found = docs.mapInPandas(_compare(rows, least, coverage), schema)
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds the text of a benchmark item, with the places."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
