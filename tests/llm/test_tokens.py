"""Cached token counts against the tokenizer library."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from chronomart.llm.queries import token_counts
from chronomart.llm.tokens import count_tokens
from chronomart.session import cache_dir


def test_counts_equal_the_library_and_known_texts_are_not_encoded_again(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(6)
    alphabet = list("abcdefgh  \n\t'st0123,.!?é漢🙂  _-") + ["the ", "ing", "'ll", "<|endoftext|>", "\r\n", "  "]
    texts = ["".join(rng.choice(alphabet, rng.integers(0, 150))) for _ in range(300)] + ["", None, "x" * 20_000, "<|endoftext|>", "again", "again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cache = str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    want = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    assert {tuple(r) for r in count_tokens(docs, path, cache).collect()} == want
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in texts})
    assert {tuple(r) for r in count_tokens(docs, path, cache).collect()} == want
    assert spark.read.parquet(cache).count() == stored
    assert count_tokens(docs.limit(0), path, cache).count() == 0


def test_endless_white_space_is_counted(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" " * 1_000_000 + "x", "\t" * 900_000 + "x<|endoftext|>", "a" + "\n " * 500_000 + "x"]
    library = Tokenizer.from_file(path)
    counts = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, str(tmp_path / "cache"))
    assert {r.doc_id: r.n_tokens for r in counts.collect()} == {i: len(library.encode(t, add_special_tokens=False)) for i, t in enumerate(texts)}


def test_later_runs_find_the_stored_counts(spark, tmp_path):
    folder = str(tmp_path)
    texts = [f"{folder} {i}" for i in range(20)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    first = sorted(token_counts(spark, folder).collect())
    stored = spark.read.parquet(cache_dir(spark, "token-counts")).count()
    assert stored >= len(texts) and sorted(token_counts(spark, folder).collect()) == first
    assert spark.read.parquet(cache_dir(spark, "token-counts")).count() == stored
