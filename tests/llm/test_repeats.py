"""Repeated passages against a count of every window of every text."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from chronomart.llm import repeats


def brute_kept(texts: list[str | None], length: int = 200) -> list[tuple[bytes, int]]:
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((bytes(x for x, g in zip(b, gone) if not g), runs))
    return out


def found_kept(spark, texts: list[str | None]) -> list[tuple[bytes, int]]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    cut = repeats.mark_repeats(docs).select("doc.doc_id", repeats.cut(F.col("doc.text"), F.col("spans")).alias("cut"))
    return [(bytes(r.cut.kept), len(r.cut.spans)) for r in cut.orderBy("doc_id").collect()]


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(11)
    syllables = ["er", "on", "é", "th", "ñ ", "in ", "as", "to ", "\n", "x", "ing "]

    def prose(n: int) -> str:
        return "".join(rng.choice(syllables, n))

    shared = [prose(n) for n in (60, 90, 101, 130, 200, 400)]
    texts: list[str | None] = [prose(int(n)) for n in rng.integers(0, 400, 12)]
    for _ in range(40):  # passages in different company, and cut short at either end
        parts = [prose(int(rng.integers(0, 60)))]
        for k in rng.integers(0, len(shared), 2):
            passage = shared[k]
            parts += [passage[int(rng.integers(0, 30)) : len(passage) - int(rng.integers(0, 30))], prose(int(rng.integers(0, 5)))]
        texts.append("".join(parts))
    edited = list(prose(700))
    for _ in range(12):  # near copies
        copy = list(edited)
        copy[int(rng.integers(0, len(copy)))] = "#"
        texts.append("".join(copy))
    once = prose(500)
    return texts + [once, once, None, "", "", "a" * 1000, "a" * 199, "a" * 199, "ab " * 900, prose(30) + "ab " * 90, "\0" * 230 + prose(50), "x" + "\0" * 215]


def test_removed_bytes_match_a_count_of_all_windows(spark):
    texts = made_up_texts()
    assert found_kept(spark, texts) == brute_kept(texts)


def test_crowded_anchors_are_settled_by_windows_alike(spark, monkeypatch):
    texts = made_up_texts()
    monkeypatch.setattr(repeats, "CROWDED", 2)
    assert found_kept(spark, texts) == brute_kept(texts)


def test_long_texts_have_the_same_anchors_in_pieces(monkeypatch):
    text = " ".join(t or "" for t in made_up_texts()).encode()
    whole = repeats.anchors(text, 200)
    monkeypatch.setattr(repeats, "PIECE", 1000)
    pieces = repeats.anchors(text, 200)
    assert all((a == b).all() for a, b in zip(whole, pieces)) and len(whole[0]) < len(text) / 20


def test_marks_stay_with_their_texts_when_files_are_split_anew(spark, tmp_path):
    """Files are dealt out by the cores at hand, which may change between marking and reading."""
    texts = made_up_texts() * 2
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12).write.parquet(f"{tmp_path}/docs")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        marked = repeats.mark_repeats(spark.read.parquet(f"{tmp_path}/docs"))
        spark.conf.set(setting, "4k")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        cut = marked.select("doc.doc_id", repeats.cut(F.col("doc.text"), F.col("spans")).alias("cut"))
        found = [(bytes(r.cut.kept), len(r.cut.spans)) for r in cut.orderBy("doc_id").collect()]
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == brute_kept(texts)


def test_empty_table(spark):
    assert found_kept(spark, []) == []
