"""Byte-level BPE against the tokenizer library, with exact round trips."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronomart.llm import byte_pairs
from chronomart.llm.queries import byte_pair_encoding


@pytest.fixture(scope="module")
def file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    alphabet = [*"abcdefgh  \n\t'st0123,.!?é漢🙂_-\x1c\x85  \0½", "the ", "ing", "'ll", "<|endoftext|>", "\r\n", "  "]
    texts = ["".join(rng.choice(alphabet, rng.integers(0, 150))) for _ in range(400)]
    return [*texts, "", None, "again", "again", "x" * 30_000, " " * 50_000 + "x", "<|endoftext|>" * 3]


def test_tokens_and_decoded_texts_equal_the_library(spark, file):
    library, texts = Tokenizer.from_file(file), made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = docs.select("doc_id", byte_pairs.token_ids(spark, file, F.col("text")).alias("tokens"))
    rows = {r.doc_id: r for r in found.select("*", byte_pairs.text_of(spark, file, F.col("tokens")).alias("back")).collect()}
    for i, text in enumerate(texts):
        assert rows[i].tokens == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].back == (text or "")


def test_cut_characters_decode_like_the_library(file):
    library, rng = Tokenizer.from_file(file), np.random.default_rng(4)
    with open(file, encoding="utf-8") as f:
        pairs = byte_pairs.BytePairs(f.read())
    for _ in range(500):
        ids = rng.integers(0, 50257, 12).tolist()
        assert pairs.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_forgetting_known_parts_changes_nothing(file, monkeypatch):
    with open(file, encoding="utf-8") as f:
        pairs = byte_pairs.BytePairs(f.read())
    texts = [t or "" for t in made_up_texts()[:100]]
    before = [pairs.encode(t) for t in texts]
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 2)
    assert [pairs.encode(t) for t in texts] == before


def test_digests_of_documents(spark, tmp_path, file):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts, library = ["Some words, and more.", None, "é 漢\n"], Tokenizer.from_file(file)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    want = [(i, len(t), sha(",".join(map(str, t))), sha(texts[i] or "")) for i, t in enumerate(ids)]
    assert sorted(map(tuple, byte_pair_encoding(spark, str(tmp_path)).collect())) == want
    assert byte_pair_encoding(spark, str(tmp_path)).limit(0).count() == 0


def test_files_of_another_kind_are_refused(file):
    with open(os.path.join(os.path.dirname(file), "word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        byte_pairs.BytePairs(f.read())


def test_empty_table(spark, file):
    docs = spark.createDataFrame([], "text string").select(byte_pairs.token_ids(spark, file, F.col("text")).alias("ids"))
    assert docs.select(byte_pairs.text_of(spark, file, F.col("ids"))).count() == 0
