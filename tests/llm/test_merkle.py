"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from chronomart.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string"
sha = lambda text: sha256(text.encode()).hexdigest()


def plain_leaf(doc) -> str:
    doc_id, text, lang, source, n_chars, _ = doc
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return sha("".join(map(written, (doc_id, source, lang, n_chars, text))))


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root of a list of nodes and, per node, the digests beside its way."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = range(k - k % 3, min(k - k % 3 + 3, len(nodes)))
            beside[i] += "".join(nodes[j] for j in run if j != k)
        nodes, at = [sha("".join(nodes[j : j + 3])) for j in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], beside


def plain_proofs(docs) -> dict[int, tuple]:
    sources = sorted({d[3] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        members = sorted((d for d in docs if d[3] == source), key=lambda d: d[0])
        trees[source] = ([d[0] for d in members], *plain_tree([plain_leaf(d) for d in members]))
    root, upper = plain_tree([trees[s][1] for s in sources])
    return {i: (trees[s][1], root, sha(below + up)) for s, up in zip(sources, upper) for i, below in zip(trees[s][0], trees[s][2])}


def made_up(n: int) -> list[tuple]:
    rng = random.Random(n)
    ids = rng.sample([*range(-40_000, 40_000), *range(10**12, 10**12 + 200)], n)
    sources = ["hot", "hot", "hot", None, "", "é", "z", "Z", "one\n"]
    return [(i, rng.choice(["", None, "text é", "a\nb"]), rng.choice(["en", None]), rng.choice(sources), rng.choice([None, 7, 12]), "x") for i in ids]


@pytest.mark.parametrize("n,levels", [(1, 7), (3, 7), (500, 7), (500, 1), (700, 2)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, n, levels):
    monkeypatch.setattr(merkle, "SLOTS", 3**levels)
    docs = made_up(n)
    tree = merkle.manifest(spark.createDataFrame(docs, SCHEMA).repartition(5))
    found = merkle.proofs(tree).select("doc_id", "subroot", "root", merkle.proof_digest("proof").alias("digest"), "leaf").collect()
    assert {r.doc_id: (r.subroot, r.root, r.digest) for r in found} == plain_proofs(docs)
    assert {r.doc_id: r.leaf for r in found} == {d[0]: plain_leaf(d) for d in docs}


def test_changed_missing_and_new_documents(spark):
    docs = made_up(60)
    tree = merkle.manifest(spark.createDataFrame(docs, SCHEMA))
    changed, gone = docs[0], docs[1]
    now = [(changed[0], "changed", *changed[2:]), *docs[2:], (5 * 10**12, "new", "en", "hot", 3, "x")]
    rows = {r.doc_id: r for r in merkle.verify(tree, spark.createDataFrame(now, SCHEMA)).collect()}
    assert set(rows) == {d[0] for d in docs}
    assert {i for i, r in rows.items() if not r.verified} == {changed[0], gone[0]}
    assert rows[gone[0]].folded_root is None and rows[changed[0]].folded_root not in (None, rows[gone[0]].root)


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    docs = [(1, "a", "en", "s", 1, "x"), (1, "a", "en", "s", 1, "x"), (2, "b", "en", "s", 1, "x"), (None, "c", "en", "s", 1, "x")]
    df = spark.createDataFrame(docs, SCHEMA)
    tree = merkle.manifest(df)
    assert {(r.doc_id, r.verified) for r in merkle.verify(tree, df).collect()} == {(1, True), (2, True)}
    differing = spark.createDataFrame([*docs, (1, "other", "en", "s", 1, "x")], SCHEMA)
    assert {(r.doc_id, r.verified) for r in merkle.verify(tree, differing).collect()} == {(1, False), (2, True)}
    empty = merkle.manifest(df.limit(0))
    assert merkle.proofs(empty).count() == 0 and merkle.verify(empty, df).count() == 0
