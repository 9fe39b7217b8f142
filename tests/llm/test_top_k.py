"""Top-k search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from chronomart.llm import top_k


def brute(rows, k):
    ok = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, qv in ok:
        if q % 5 == 0:
            near = sorted((-sum(a * b for a, b in zip(qv, v)), i) for i, v in ok if i != q and len(v) == len(qv))[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(near)]
    return sorted(out)


def test_ranks_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.3, 6)]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 360)]  # many copies, queries among them
    rows += [(400, None), (405, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (410, [float("nan")] * 6), (415, [float("inf")] * 6), (None, rows[0][1]), rows[7], (420, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = lambda df: sorted(tuple(r) for r in top_k.top_k(df, F.col("vec_id") % 5 == 0, 5).collect())
    assert found(frame) == brute(rows, 5)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 17)
    assert found(frame) == brute(rows, 5)
    few = rows[:4]
    assert found(spark.createDataFrame(few, frame.schema)) == brute(few, 5)
    assert found(frame.limit(0)) == []
