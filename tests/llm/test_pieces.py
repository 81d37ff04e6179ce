import itertools
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm.pieces import Lattice, decode_pieces, encode_pieces, piece_ids_job

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "  two  spaces\n\nnew ", "▁ mark ▁▁", "漢字😀é\t", "x" * 4000, "same text", "same text", "\x00\r\n"]


def test_segmentations_have_their_exact_chances():
    spelled = [b"", b" ", b"a", b"b", b" a", b"ab", b" ab", b"aba"]
    weights = np.log(np.array([1, 4, 3, 2, 5, 6, 1, 2]) / 24)
    lattice = Lattice(spelled, weights, [-1] * 256)
    wanted = {}
    for size in range(1, 6):
        for cut in itertools.product(range(1, 8), repeat=size):
            if b"".join(spelled[i] for i in cut) == b" abab":
                wanted[cut] = math.exp(sum(weights[i] for i in cut))
    n = 40000
    ids, offsets = lattice.encode(pa.array(["abab"] * n), np.arange(n, dtype=np.uint64))
    drawn = Counter(tuple(int(i) for i in ids[a:b]) for a, b in zip(offsets, offsets[1:]))
    assert set(drawn) <= set(wanted)
    for cut, weight in wanted.items():
        assert drawn[cut] / n == pytest.approx(weight / sum(wanted.values()), abs=0.012)


def test_round_trip_and_the_same_pieces_in_any_batch(spark):
    docs = spark.createDataFrame([(i, t, "p", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces string, n int")
    encoded = encode_pieces(docs, MODEL)
    assert encoded.columns == ["doc_id", "text", "n", "pieces"]
    rows = {r.doc_id: r for r in decode_pieces(encoded, MODEL).collect()}
    assert [rows[i].decoded for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
    again = encode_pieces(docs.orderBy(F.desc("doc_id")).coalesce(1), MODEL).collect()
    assert {r.doc_id: r.pieces for r in again} == {i: r.pieces for i, r in rows.items()}


def test_the_model_itself_decodes_the_pieces(spark):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(i, f"Some  words, {i} of them\n") for i in range(20)], "doc_id long, text string")
    for row in encode_pieces(docs, MODEL).collect():
        assert model.decode(row.pieces) == row.text


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_job_is_lossless(spark, data_root):
    got = piece_ids_job(spark, f"{data_root}/sf0.001")
    assert got.where("not lossless or lossless is null").count() == 0 and got.count() > 0
