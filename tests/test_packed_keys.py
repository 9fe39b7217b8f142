"""Packed keys: half the size for digests, and every text comes back."""

from __future__ import annotations

from pyspark.sql import functions as F

from chronomart.functions.columns import packed, unpacked

DIGEST = "0123456789abcdef" * 2


def test_packed_texts_come_back_and_stay_different(spark):
    """Keys made up for the test."""
    texts = [
        DIGEST, f"br:{DIGEST}", f"br:{DIGEST}:12", f"br_seller:{DIGEST}", f"br:{DIGEST.upper()}", f"br:{DIGEST[:-1]}", f"br:{DIGEST[:-1]}g", f"{DIGEST}:br",
        f"{DIGEST}{DIGEST}", f":{DIGEST}", f"é—:{DIGEST}ü", "x" * 200 + f":{DIGEST}", "us:KD-00004089", "", " ", ":", "\x00", "\x01", "no key", None,
    ]
    found = spark.createDataFrame([(t,) for t in texts], "t string").repartition(3).select("t", packed("t").alias("p")).repartition(2, "p").select("t", "p", unpacked("p").alias("u")).collect()
    assert all(r.t == r.u for r in found) and len({r.p and bytes(r.p) for r in found}) == len(texts)
    assert all(len(r.p) <= 32 for r in found if r.t in texts[:4])
