"""Words of a batch of texts as 64-bit hashes, computed with numpy over the raw UTF-8 bytes.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D.  Each word's hash mixes all of its bytes with their positions, so equal
words get equal hashes in every task and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Bytes hashed in one go: small enough for the intermediate arrays to stay in cache.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_POWER = _powers(256)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of ``data`` (uint8)."""
    edge = np.empty(len(data) + 2, dtype=np.int8)
    edge[0] = edge[-1] = 0
    np.logical_not(_SPACE[data], out=edge[1:-1], casting="unsafe")
    step = np.diff(edge)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each non-empty span of bytes."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(offsets, lengths)
    longest = int(lengths.max())
    power = _POWER if longest <= len(_POWER) else _powers(longest)
    letters = data[place + np.repeat(starts, lengths)]
    sums = np.add.reduceat(_BYTE[letters] * power[place], offsets)
    return mix(sums + lengths.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def utf8(texts: pd.Series | pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end and their n + 1 offsets; null counts as empty.

    ``lower`` turns the letters A to Z into a to z and leaves every other character.
    """
    column = texts if isinstance(texts, pa.Array) else pa.Array.from_pandas(texts, type=pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    data = data[offsets[0]:offsets[-1]]
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    return data, offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def hash_texts(texts: pd.Series | pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of the texts, block by block: (first text, hashes, n + 1 word offsets)."""
    data, offsets = utf8(texts, lower)
    for first, last in blocks(offsets):
        part = data[offsets[first]:offsets[last]]
        inner = offsets[first:last + 1] - offsets[first]
        # A text's end also ends its last word, so every text is followed by a space here.
        spaced = np.full(len(part) + last - first, 0x20, dtype=np.uint8)
        text_of = np.repeat(np.arange(last - first), np.diff(inner))
        spaced[np.arange(len(part)) + text_of] = part
        starts, ends = word_spans(spaced)
        counts = np.searchsorted(starts, inner + np.arange(last - first + 1), side="left")
        yield first, hash_spans(spaced, starts, ends), counts


def windows(words: np.ndarray, offsets: np.ndarray, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, and the n + 1 offsets of each text's windows.

    A text with fewer words has no window.
    """
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    total = len(words) - size + 1
    if total <= 0 or not ends[-1]:
        return np.empty(0, dtype=np.uint64), ends
    out = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        factor = ((seed * 2 + 1) * pow(_BASE, k + 1 + 7 * seed, 1 << 64)) & _MASK
        out += words[k:k + total] * np.uint64(factor | 1)
    keep = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    return mix(out[keep]), ends
