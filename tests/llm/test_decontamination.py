"""Benchmark passages found by the shift-table search against a plain scan of every position."""

from __future__ import annotations

import re

import numpy as np

from chronomart.llm import decontamination
from chronomart.llm.decontamination import contamination


def brute(text: str | None, items: list[tuple]) -> tuple:
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    w, hit, found = words(text), set(), set()
    for item, body in items:
        b = words(body)
        size = min(10, len(b))
        if item is None or not size:
            continue
        for s in range(len(b) - size + 1):
            for i in range(len(w) - size + 1):
                if w[i : i + size] == b[s : s + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(w), sorted(hit), sorted(found)


def made_up_rows():
    rng = np.random.default_rng(3)
    vocabulary = ["a", "of", "the", "in", "Ü8", "x-y", "é", "ten"]
    items = [(i, " ".join(rng.choice(vocabulary, n))) for i, n in enumerate([30, 25, 12, 10, 9, 4, 2, 1, 0])]
    items += [(1, "of of the the of of the the of of"), (None, "a a a"), (77, None), (10, items[0][1])]
    docs = [(i, " ".join(rng.choice(vocabulary, 60))) for i in range(30)]
    docs += [(100 + i, "zzz " + body.upper() + "! " + "ten. " * i) for i, (_, body) in enumerate(items) if body]
    return docs + [(200, None), (201, ""), (202, "..."), (202, "..."), (203, "the, of; " * 4000)], items


def found(spark, docs, items):
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame = contamination(spark.createDataFrame(docs, "doc_id long, text string"), bench)
    return sorted(((*r.doc, r.found.n_words, r.found.hit_words, r.found.item_ids) for r in frame.collect()), key=str)


def test_hits_match_a_plain_scan(spark):
    docs, items = made_up_rows()
    assert found(spark, docs, items) == sorted(((i, t, *brute(t, items)) for i, t in docs), key=str)


def test_a_benchmark_in_several_blocks_gives_the_same_hits(spark, monkeypatch):
    docs, items = made_up_rows()
    whole = found(spark, docs, items)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    assert found(spark, docs, items) == whole


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert found(spark, [(1, "a b")], []) == [(1, "a b", 2, [], [])]
