"""Segmentation against the SentencePiece library with a small unigram model written by hand."""

from __future__ import annotations

import os
import struct

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from chronomart.llm import pieces


def varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def field(number: int, value: bytes | int) -> bytes:
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def unigram_model() -> bytes:
    """A model file with made-up pieces and scores: unknown, begin, end, 256 bytes, then text pieces."""
    rng = np.random.default_rng(2)
    texts = {"▁", "▁▁", "é", "².", ",", "▁("} | set("abcdehnorst²")
    texts |= {"".join(rng.choice(list("abcdehnorst"), rng.integers(2, 6))) for _ in range(300)}
    texts |= {"▁" + t for t in list(texts) if t.isalpha()}
    entries = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    entries += [(t, -float(rng.uniform(2, 12)), 1) for t in sorted(texts)]
    body = b"".join(field(1, field(1, t.encode()) + varint(2 << 3 | 5) + struct.pack("<f", s) + field(3, kind)) for t, s, kind in entries)
    trainer = field(3, 1) + field(35, 1)
    normalizer = field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1)
    return body + field(2, trainer) + field(3, normalizer)


def made_up_texts() -> list[str]:
    rng = np.random.default_rng(4)
    letters = list("abcdehnorst") * 4 + list("  \n\té².,(xÜ漢🙂")
    return ["".join(rng.choice(letters, rng.integers(0, 200))) for _ in range(300)] + ["", " ", "  a  ", "a" * 5000, "²." * 30]


def test_pieces_and_round_trip_equal_the_library():
    content = unigram_model()
    model, library = pieces.PieceModel(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    texts = made_up_texts()
    score = lambda ids: sum(model.scores[i] for i in ids)
    for text, ids in zip(texts, model.encode(texts)):
        want = library.encode(text)
        assert ids.tolist() == want or len(ids) == len(want) and abs(score(ids) - score(want)) < 1e-3, text
        assert model.decode(ids) == text


def test_units_do_not_part_pieces_around_underscores():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = pieces.PieceModel(file.read())
    rng = np.random.default_rng(5)
    texts = ['_("Hello")'] + ["".join(rng.choice(list('__(("").,;:=->*/[]ab1 '), 30)) for _ in range(300)]
    whole = model.segment([(" " + t).replace(" ", pieces.MARKER) for t in texts])
    for text, ids, want in zip(texts, model.encode(texts), whole):
        assert abs(model.scores[ids].sum() - model.scores[want].sum()) < 1e-6 and model.decode(ids) == text, text


def test_column_keeps_nulls_and_repeats_as_rows(spark, tmp_path):
    path = tmp_path / "small.model"
    path.write_bytes(unigram_model())
    docs = spark.createDataFrame([(1, "to be"), (2, None), (2, None), (None, "")], "doc_id long, text string")
    got = docs.select("doc_id", pieces.encoded(spark, str(path), F.col("text")).alias("e")).select("doc_id", F.size("e.piece_ids"), "e.decoded").collect()
    assert [tuple(r)[0] for r in got] == [1, 2, 2, None] and all(r[2] for r in got) and [r[1] for r in got][1:] == [0, 0, 0]
