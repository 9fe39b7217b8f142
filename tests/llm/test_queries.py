"""Every column of the corpus queries against plain Python, over a small folder of made-up documents."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from zlib import crc32

import pytest
import xxhash

from chronomart.llm import queries
from tests.llm.test_repeats import brute_kept

WORDS = ["Alpha", "beta", "été", "GAMMA", "x1", "don't", "delta,", "漢字", "a-b", "Ω", "end."]


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + str(rng.randrange(50)) + rng.choice([" ", "  ", "\n", " "]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, root = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    items = [("b2", prose(rng, 14)), ("b10", prose(rng, 10)), ("short", "only three words"), ("none", " ,. "), (None, prose(rng, 12)), ("null", None)]
    texts: list[str | None] = [prose(rng, rng.randrange(0, 120)) for _ in range(60)]
    texts += [None, "", " \n", "one", "Two words", texts[3], texts[3].upper(), texts[4] + " tail"]
    texts += [f"{prose(rng, 20)}{items[0][1]}{prose(rng, 5)}{items[1][1]}", f"x {items[2][1]} y", f"{texts[5]} {texts[6]}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), int(i % 7 == 0)) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, texts, items


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0d]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, corpus):
    root, texts, _ = corpus
    prints = [fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest id along the links
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, root).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}


def test_repeated_passages(spark, corpus):
    root, texts, _ = corpus
    want = {i: (len((t or "").encode()), len((t or "").encode()) - len(kept), runs, sha256(kept).hexdigest()) for i, (t, (kept, runs)) in enumerate(zip(texts, brute_kept(texts)))}
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in queries.repeated_passages(spark, root).collect()} == want


def test_benchmark_leaks(spark, corpus):
    root, texts, items = corpus
    split = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    for row in queries.benchmark_leaks(spark, root).collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        names = sorted(i for i in found if i is not None)
        assert (row.n_words, row.n_hit, row.contaminated) == (len(words), len(hit), bool(hit)), row
        assert (row.n_items, row.items_sha256) == (len(names), sha256(",".join(names).encode()).hexdigest())


def test_scores_hold_out_their_fold(spark, corpus):
    root, texts, _ = corpus
    for query, folds, kept in ((queries.document_quality, 5, 0), (queries.toxicity, 4, 2)):
        rows = query(spark, root).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        for r in rows:
            assert r.held_out == (crc32(str(r.doc_id).encode()) % folds == kept)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
