"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from chronomart.llm import simhash
from chronomart.llm.frames import connected_components

SCHEMA = "doc_id long, text string, component_id string, fp string"


def brute_fingerprint(text: str | None, shingle: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows: list[tuple], shingle: int, radius: int) -> list[tuple]:
    prints = [brute_fingerprint(r[1], shingle) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, r in zip(group, rows):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    return sorted(((r[0], f"{p:016x}", least.get(g)) for r, p, g in zip(rows, prints, group)), key=str)


def found_groups(spark, rows, shingle=3, radius=2):
    # Two input columns carry names the operator uses for its own results.
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = simhash.near_duplicate_groups(docs, shingle, radius).collect()
    return sorted(((r.doc_id, f"{r.fp % 2**64:016x}", r.component_id) for r in got), key=str)


def made_up_texts() -> list[tuple]:
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Straße", "ÀB"]
    rows, n = [], 0
    for _ in range(12):
        base = list(rng.choice(vocabulary, 220))
        for _ in range(7):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 4)):
                copy[at] = str(rng.choice(vocabulary))
            rows.append((n := n + 1, " ".join(copy).title()))
    return rows


def test_groups_match_all_pairs(spark):
    rows = made_up_texts()
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, "one"), (503, "one"), (None, "one"), (504, "Two words"), (505, "x " * 5000)]
    want = brute_groups(rows, 3, 2)
    assert found_groups(spark, rows) == want
    assert any(c != i for i, _, c in want) and len({c for _, _, c in want}) > 12


def test_crowded_shards_are_keyed_again_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 2)
    rows = made_up_texts()
    assert found_groups(spark, rows) == brute_groups(rows, 3, 2)


def test_empty_table(spark):
    assert found_groups(spark, []) == []


def test_bk_tree_finds_every_value_in_the_radius():
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.integers(0, 2**10, 300)]
    tree = simhash.BKTree()
    for i, v in enumerate(values):
        assert sorted(tree.add_and_find(v, 2)) == sorted(x for x in values[:i] if (x ^ v).bit_count() <= 2)


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100 + i, 99) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {99: 99} | {100 + i: 99 for i in range(1, 30)}
