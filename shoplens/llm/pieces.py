"""Sampled SentencePiece segmentations that are the same on every run, and their lossless decoding.

All ways to cut a text into pieces form a lattice.  Forward filtering sums, for every
position, the weights of all segmentations that lead to it; backward sampling then draws
one piece after the other from the end, each with its exact probability.  Random numbers
come from the row's key alone, so a text keeps its segmentation in any partition, batch or
rerun.  No piece joins the end of a word to the next one, so each distinct word's lattice is
filtered once per batch.

Piece weights: a unigram model's scores are log probabilities.  A byte-pair model scores
pieces by merge order; here the n-th merge weighs 1 / (n + 1), as word frequencies fall with
their rank.  ``alpha`` sharpens (above 1) or flattens the choice.

Characters without a piece become byte pieces.  A null or empty text has no pieces, and is
decoded to an empty text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import plain_text
from shoplens.llm.wordhash import blocks, hash_spans, mix, utf8
from shoplens.sources.tables import read_table

SPACE = 0x20
CERTAIN = 1 << 32
# Texts of about so many bytes share the lattices of their words.
BLOCK_BYTES = 1 << 20


def read_pieces(model_file: str) -> tuple[list[bytes], np.ndarray, list[int]]:
    """Each piece's bytes (with a space for the word mark), its log weight, and the ids of the 256 byte pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spelled, scores, single = [], [], [-1] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[1:-1], 16)] = i
            spelled.append(bytes([int(piece[1:-1], 16)]))
        else:
            unusable = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            spelled.append(b"" if unusable else piece.replace("▁", " ").encode())
        scores.append(model.get_score(i))
    scores = np.array(scores)
    merges = bool((scores == np.round(scores)).all())
    return spelled, -np.log1p(1 - np.minimum(scores, 0)) if merges else scores, single


class Lattice:
    """Cuts texts into pieces of one vocabulary."""

    def __init__(self, spelled: list[bytes], weights: np.ndarray, single: list[int], alpha: float = 1.0):
        self.weights, self.single = weights * alpha, np.array(single)
        self.weights[self.single[self.single >= 0]] = self.weights.min()
        words = [(i, x) for i, x in enumerate(spelled) if x and i not in set(single) and b" " not in x.lstrip(b" ")]
        children: list[dict[int, int]] = [{}]
        ends = {}
        for i, piece in words:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = i
        self.next = np.zeros((len(children), 256), dtype=np.int32)
        for node, found in enumerate(children):
            for byte, child in found.items():
                self.next[node, byte] = child
        self.piece = np.full(len(children), -1, dtype=np.int32)
        self.piece[list(ends)] = list(ends.values())

    def _edges(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every edge; ``stop`` is the end of the word at each byte."""
        starts, ends, pieces = [], [], []
        at = np.arange(len(data))
        node, length = np.zeros(len(data), dtype=np.int32), 0
        single_char = np.zeros(len(data), dtype=bool)
        lead = data >= 0xC0
        width = np.where(lead, 2 + (data >= 0xE0).astype(np.int64) + (data >= 0xF0), 1)
        while len(at):
            node = self.next[node, data[at + length]]
            length += 1
            piece = self.piece[node]
            found = piece >= 0
            starts.append(at[found])
            ends.append(at[found] + length)
            pieces.append(piece[found])
            single_char[at[found & (width[at] == length)]] = True
            going = (node > 0) & (at + length < stop[at])
            at, node = at[going], node[going]
        head = (data & 0xC0) != 0x80
        unknown = ~single_char[np.maximum.accumulate(np.where(head, np.arange(len(data)), 0))]
        lone = np.flatnonzero(unknown)
        return (np.concatenate([*starts, lone]), np.concatenate([*ends, lone + 1]),
                np.concatenate([*pieces, self.single[data[lone]]]))

    def _filter(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Edges by end, the running sums of their chances to end there, and the first edge into each byte's start."""
        lengths = ends - starts
        first, stop = np.repeat(starts, lengths), np.repeat(ends, lengths)
        a, b, piece = self._edges(data, stop)
        # All edges that end as many bytes into their word are summed up together.
        depth = b - first[b - 1]
        # Keys of 16 bits are sorted in linear time; edges into one byte stay in order of their length.
        order = np.lexsort(((b & 0xFFFF).astype(np.uint16), (b >> 16).astype(np.int32 if len(data) >> 32 else np.uint16),
                            depth.astype(np.uint16) if depth.max() < 1 << 16 else depth))
        a, b, piece, depth = a[order], b[order], piece[order], depth[order]
        weight = self.weights[piece]
        new = np.r_[True, b[1:] != b[:-1]]
        group = np.flatnonzero(new)
        bounds = np.searchsorted(depth[group], np.arange(1, depth[-1] + 2))
        # Paths to a word's first byte weigh 1; the entry of a byte is that of paths that end just before it.
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[starts] = True
        total = np.zeros(len(data) + 1)
        paths = np.empty(len(a))
        group_end = np.append(group, len(a))
        for low, high in zip(bounds, bounds[1:]):
            x, y = group_end[low], group_end[high]
            if x == y:
                continue
            paths[x:y] = weight[x:y] + np.where(begins[a[x:y]], 0.0, total[a[x:y]])
            # A word's end is the next one's begin, so ends are read through ``begins`` above.
            total[b[group[low:high]]] = np.logaddexp.reduceat(paths[x:y], group[low:high] - x)
        # Chances are whole numbers, so their sums don't depend on what else is in the batch.
        run = np.cumsum((np.exp(paths - total[b]) * CERTAIN).astype(np.int64))
        before = np.append(0, run)[group]
        upto = run - np.repeat(before, np.diff(group_end))
        upto[group_end[1:] - 1] = CERTAIN
        into = np.zeros(len(data) + 1, dtype=np.int64)
        into[b[group]] = group
        return a, piece, upto, into

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and their n + 1 offsets."""
        data, offsets = utf8(texts)
        out, counts = [np.empty(0, dtype=np.int32)], [np.empty(0, dtype=np.int64)]
        for low, high in blocks(offsets, BLOCK_BYTES):
            part, inner = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
            filled = np.diff(inner) > 0
            n_before = np.cumsum(filled) - filled
            # Every text that is not empty starts with a space, as its words do.
            size = np.diff(inner) + filled
            heads = np.cumsum(size) - size
            spaced = np.full(int(size.sum()), SPACE, dtype=np.uint8)
            spaced[np.arange(len(part)) + np.repeat(n_before + 1, np.diff(inner))] = part
            if not len(spaced):
                counts.append(np.zeros(high - low, dtype=np.int64))
                continue
            space = spaced == SPACE
            begin = space & ~np.r_[False, space[:-1]]
            begin[heads[filled]] = True
            starts = np.flatnonzero(begin)
            ends = np.append(starts[1:], len(spaced))
            text = np.searchsorted(heads[filled], starts, side="right") - 1
            place = np.arange(len(starts)) - np.searchsorted(starts, heads[filled])[text]
            seeds = mix(mix(keys[low:high][filled][text]) + place.astype(np.uint64))
            pieces, word = self._sample(spaced, starts, ends, seeds)
            out.append(pieces)
            per_text = np.zeros(high - low, dtype=np.int64)
            per_text[filled] = np.bincount(text, weights=word, minlength=int(filled.sum())).astype(np.int64)
            counts.append(per_text)
        return np.concatenate(out), np.r_[0, np.cumsum(np.concatenate(counts))]

    def _sample(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray):
        """Pieces of all words in order, and how many each word has."""
        _, sample, same = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        lengths = (ends - starts)[sample]
        word_ends = np.cumsum(lengths)
        word_starts = word_ends - lengths
        own = data[np.arange(word_ends[-1]) + np.repeat(starts[sample] - word_starts, lengths)]
        a, piece, upto, into = self._filter(own, word_starts, word_ends)
        at, first, word = word_ends[same], word_starts[same], np.arange(len(same))
        drawn, state = [], seeds
        while len(word):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            chance, edge = (state >> np.uint64(32)).astype(np.int64), into[at]
            later = np.flatnonzero(upto[edge] <= chance)
            while len(later):
                edge[later] += 1
                later = later[upto[edge[later]] <= chance[later]]
            drawn.append((word, piece[edge]))
            at = a[edge]
            going = at > first
            at, first, word, state = at[going], first[going], word[going], state[going]
        counts = reduce(np.add, (np.bincount(w, minlength=len(same)) for w, _ in drawn))
        last, out = np.cumsum(counts) - 1, np.empty(int(counts.sum()), dtype=np.int32)
        for back, (w, found) in enumerate(drawn):
            out[last[w] - back] = found
        return out, counts


def _arrow_schema(df: DataFrame, drop: set[str]) -> list[str]:
    return [f"`{name}` {kind}" for name, kind in df.dtypes if name not in drop]


def _spell(pieces: pa.ListArray, spelled: list[bytes]) -> pa.Array:
    ids = pieces.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(pieces).fill_null(0).to_numpy(zero_copy_only=False))
    return pa.array([b"".join(map(spelled.__getitem__, ids[a:b].tolist()))[1:].decode(errors="replace")
                     for a, b in zip([0, *ends], ends)], pa.string())


def encode_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text_col: str = "text",
                  alpha: float = 1.0, decoded: str | None = None) -> DataFrame:
    """Add ``pieces`` (array of ids), drawn from all segmentations of the text by the row's key.

    ``decoded`` names a column for the text that the pieces spell; it may replace the text itself.
    """
    docs = docs.drop("pieces", "_seed").withColumn("_seed", F.xxhash64(key)).withColumn(text_col, plain_text(text_col))
    if decoded and decoded != text_col:
        docs = docs.drop(decoded)
    model = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    kept = [name for name in docs.columns if name not in ("_seed", decoded)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, spelled = Lattice(*model.value, alpha), model.value[0]
        for batch in batches:
            # Small blocks go back as they are done, so a worker never holds the pieces of a whole batch.
            for low, high in blocks(utf8(batch.column(text_col))[1], BLOCK_BYTES):
                part = batch.slice(low, high - low)
                pieces, offsets = lattice.encode(part.column(text_col), part.column("_seed").to_numpy().view(np.uint64))
                added = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pieces, pa.int32()))]
                if decoded:
                    added.append(_spell(added[0], spelled))
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *added],
                                                 [*kept, "pieces", *([decoded] if decoded else [])])

    more = ["pieces array<int>", *([f"`{decoded}` string"] if decoded else [])]
    return docs.mapInArrow(encode, ", ".join([*_arrow_schema(docs, {"_seed", decoded}), *more]))


def decode_pieces(encoded: DataFrame, model_file: str, name: str = "decoded") -> DataFrame:
    """Add the text that ``pieces`` spell.  Null pieces count as none."""
    encoded = encoded.drop(name)
    model = encoded.sparkSession.sparkContext.broadcast(read_pieces(model_file)[0])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _spell(batch.column("pieces"), model.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, name])

    return encoded.mapInArrow(decode, ", ".join([*_arrow_schema(encoded, set()), f"`{name}` string"]))


def piece_ids_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sampled piece ids of every document, and whether they decode to the very same text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model, decoded="decoded").select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.col("text")).alias("lossless"))
