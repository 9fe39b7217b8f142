"""Quality, toxicity and licence operators on made-up texts."""

from __future__ import annotations

from collections import Counter
from math import exp

import numpy as np
from pyspark.sql import functions as F

from chronomart.llm import quality, toxicity
from chronomart.llm.frames import words
from chronomart.llm.licenses import NOTICES, license_matches

RNG = np.random.default_rng(12)
VOCABULARY = ["".join(RNG.choice(list("aeioulmnrst"), RNG.integers(2, 9))) for _ in range(600)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n)) + "."


def test_quality_separates_held_out_texts(spark):
    rows = [(i, prose(60) if i % 3 else prose(40).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "x"), (902, "long " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(900, None), (None, 1)], "doc_id long, quality int")
    scored = docs.select("doc_id", quality.quality_score(spark, quality.train(docs, labels), F.col("text")).alias("s")).collect()
    assert len(scored) == len(rows) + 4 and all(0 <= r.s <= 1 for r in scored)
    held = {r.doc_id: r.s for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600}
    assert np.mean([(held[i] >= 0.5) == y for i, _, y in rows[400:]]) > 0.98


def test_linear_time_score_equals_the_sum_over_pairs():
    model = quality.FactorisationMachine(0.1, RNG.normal(size=20), RNG.normal(size=(20, 3)))
    ids, x = np.array([1, 5, 7, 19]), np.array([0.5, 1.0, -2.0, 0.3])
    z = 0.1 + model.weights[ids] @ x + sum(model.factors[ids[i]] @ model.factors[ids[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert abs(model.score(ids, x) - 1 / (1 + exp(-z))) < 1e-9


def terms(low: int, high: int, n: int) -> toxicity.Terms:
    return np.unique(RNG.integers(low, high, n), return_counts=True)


def test_nearest_examples_equal_a_scan_of_all():
    """Examples of eight topics and some without any, so that block maxima close many blocks but not all."""
    for size in (0, 3, 40, 1500):
        examples = [(i, i % 2, terms(i % 8 * 100, i % 8 * 100 + 130, RNG.integers(0, 12))) for i in range(size)]
        index = toxicity.ExampleIndex(RNG.uniform(1, 5, 1000), examples)
        vectors = {i: index.vector(c) for i, _, c in examples}
        queries = [terms(at % 9 * 100, at % 9 * 100 + 100, at % 7) for at in range(120)]
        for query, found in zip(queries, index.nearest(queries), strict=True):
            v = index.vector(query)
            cosines = sorted((s for e in vectors.values() if (s := sum(w * e.get(t, 0) for t, w in v.items())) > 0), reverse=True)[:15]
            assert len(found) == len(cosines) and np.allclose([s for s, _ in found], cosines, atol=1e-6)
            assert np.allclose([sum(w * vectors[index.ids[at]].get(t, 0) for t, w in v.items()) for _, at in found], cosines, atol=1e-6)


def test_terms_are_whole_words_and_telling_beginnings():
    vocabulary = {"foul$": 0, "foul": 1, "mouth$": 2, "fouls$": 3}
    counts = toxicity.TermCounts(vocabulary)
    for _ in range(2):  # the second time from memory
        assert dict(zip(*(a.tolist() for a in counts.count("Foul, fouls; FOULED mouth x9 mouth")))) == {0: 1, 3: 1, 2: 2, 1: 3}
    assert not len(counts.count("")[0])


def test_toxic_texts_are_found_and_others_left_alone(spark):
    rows = [(i, prose(80) + (f" {RNG.choice(['zzfoul', 'zzvile', 'zznasty'])} " + prose(20) if i % 6 == 0 else ""), int(i % 6 == 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600], "doc_id long, toxic int")
    vocabulary, index = toxicity.build_index(docs, labels)
    got = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity_score(spark, vocabulary, index, F.col("text")).alias("t")).collect()}
    assert all((got[i].score >= 0.3) == bool(y) for i, _, y in rows[600:])
    assert got[600].evidence and all(e % 6 == 0 for e in got[600].evidence[:5]) and got[1000].score == got[1001].score < 0.3
    empty_vocabulary, empty = toxicity.build_index(docs, labels.limit(0))
    assert docs.limit(3).select(toxicity.toxicity_score(spark, empty_vocabulary, empty, F.col("text")).alias("t")).where("t.score between 0 and 1").count() == 3


def test_examples_count_with_all_their_words(spark):
    """Too few toxic examples for any significant word: copies and shared insults (made up) still find them."""
    insults = ["zzfoul", "zzvile", "zznasty", "zzmean"]
    rows = [(i, prose(60) + (" " + " ".join(insults) if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(32)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(100, rows[8][1]), (101, prose(60) + " " + " ".join(insults)), (102, prose(60)), (103, rows[9][1])], "doc_id long, text string")
    vocabulary, index = toxicity.build_index(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    got = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity_score(spark, vocabulary, index, F.col("text")).alias("t")).where("doc_id >= 100").collect()}
    assert got[100].evidence[0] == 8 and got[103].evidence[0] == 9
    assert got[100].score >= 0.3 and got[101].score >= 0.3 and got[102].score < 0.3 and got[103].score < 0.3


def test_licence_notices_are_found_by_bigram_similarity(spark):
    edited = "Licensed under the new Apache License, Version 2.0."
    rows = [(i, f"{prose(30)}\n{texts[0].upper()} {prose(9)}") for i, texts in enumerate(NOTICES.values())]
    rows += [(50, prose(20) + edited), (51, None), (52, ""), (53, "the license of the version"), (54, prose(9000)), (0, rows[0][1])]
    found = license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found if r.doc_id < 50) == sorted([*enumerate(NOTICES), (0, "Apache-2.0")])
    assert all(r.dice == 1 for r in found if r.doc_id < 50)
    a, b = (Counter(zip(w, w[1:])) for w in (words(edited.encode()), words(NOTICES["Apache-2.0"][0].encode())))
    near = [r for r in found if r.doc_id >= 50]
    assert [(r.doc_id, r.license) for r in near] == [(50, "Apache-2.0")] and abs(near[0].dice - 2 * (a & b).total() / (a.total() + b.total())) < 1e-9


def test_related_licences_are_told_apart(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    bsd += "1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce it. "
    texts = {
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    }
    texts |= {name: f"{prose(20)} {NOTICES[name][1]}, {prose(20)}" for name in ("LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "GPL-3.0", "GPL-2.0", "ISC", "0BSD", "CC0-1.0", "EPL-2.0", "EPL-1.0", "Unlicense")}
    found = license_matches(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name in texts)
