"""Text quality by a factorisation machine over hashed words, structure statistics and length.

The model sums a bias, a weight per feature and the pairwise interactions of all
features, whose strengths are inner products of low-rank factors.  With
``s_f = sum(v_if * x_i)`` the interactions of a text cost one pass over its
features: ``sum_f (s_f^2 - sum(v_if^2 * x_i^2)) / 2``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chronomart.llm.frames import utf8

#: Hash buckets for words; the structure statistics follow them in the feature space.
BUCKETS = 1 << 15
FACTORS = 8
#: Rows a model is fitted on at most.
FIT_ROWS = 6000

#: Byte classes: lower-case letters, capitals, digits, ASCII symbols, non-ASCII.
_CLASS = bytes(
    1 if 97 <= c <= 122 else 2 if 65 <= c <= 90 else 3 if 48 <= c <= 57 else 5 if c >= 128 else 0 if c in b" \t\n\r\x0b\x0c" else 4
    for c in range(256)
)
_SYMBOL_RUN = re.compile(rb"[^\sA-Za-z0-9\x80-\xff]{2,}")
STATISTICS = 14


def _statistics(text: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Shares and means in about 0..1 that describe how a text is built, and its length."""
    n, size = len(words), len(text)
    if not n:
        return [1.0] + [0.0] * (STATISTICS - 1)
    kinds = np.bincount(np.frombuffer(text.translate(_CLASS), np.uint8), minlength=6) / size
    lines = text.count(b"\n") + 1
    repeats = sum(map(bytes.__eq__, words[1:], words)) if n > 1 else 0
    return [
        0.0,
        *kinds[1:6].tolist(),
        min(1.0, len(_SYMBOL_RUN.findall(text)) / n),
        repeats / n,
        distinct / n,
        min(1.0, size / n / 20),
        min(1.0, lines / n),
        min(1.0, text.count(b"|") / n),
        min(1.0, np.log1p(n) / 12),
        min(1.0, (text.count(b".") + text.count(b",")) / n),
    ]


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids and values of a text; word counts are damped and scaled to unit length."""
    words = text.lower().split()
    ids, counts = np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS, return_counts=True)
    values = np.log1p(counts)
    values /= max(1e-9, np.sqrt((values * values).sum()))
    stats = np.array(_statistics(text, words, len(ids)))
    return np.concatenate((ids, BUCKETS + np.arange(STATISTICS))).astype(np.int32), np.concatenate((values, stats)).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, feature weights and low-rank factors; ``score`` is the probability of label 1."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, ids: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[ids] * values[:, None]
        total = scaled.sum(axis=0)
        z = self.bias + self.weights[ids] @ values + 0.5 * float((total * total - (scaled * scaled).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], batch: int = 32, seed: int = 7) -> FactorisationMachine:
    """Fit by mini-batch AdaGrad on the logistic loss; without both labels the score is the constant share of 1."""
    rng = np.random.default_rng(seed)
    y = np.array(labels, np.float32)
    size = BUCKETS + STATISTICS
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size, np.float32), rng.normal(0, 0.01, (size, FACTORS)).astype(np.float32))
    if len(set(labels)) < 2:
        model.factors[:] = 0
        return model
    seen_w, seen_v, seen_b = np.full(size, 1e-3, np.float32), np.full((size, FACTORS), 1e-3, np.float32), 1e-3
    epochs = max(12, min(200, 60_000 // len(y)))  # small samples are gone over more often
    for epoch in range(epochs):
        rate = 0.1 / (1 + 6 * epoch / epochs)
        order = rng.permutation(len(y))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            starts = np.cumsum([0] + [len(examples[r][0]) for r in rows[:-1]])
            ids = np.concatenate([examples[r][0] for r in rows])
            x = np.concatenate([examples[r][1] for r in rows])
            row = np.repeat(np.arange(len(rows)), np.diff(np.append(starts, len(ids))))
            vx = model.factors[ids] * x[:, None]
            total = np.add.reduceat(vx, starts)
            z = model.bias + np.add.reduceat(model.weights[ids] * x, starts) + 0.5 * (total**2 - np.add.reduceat(vx**2, starts)).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) / len(rows)
            touched, place = np.unique(ids, return_inverse=True)
            g_w, g_v = np.zeros(len(touched), np.float32), np.zeros((len(touched), FACTORS), np.float32)
            np.add.at(g_w, place, error[row] * x)
            np.add.at(g_v, place, (error[row] * x)[:, None] * (total[row] - vx))
            g_w += 1e-5 * model.weights[touched]
            g_v += 1e-5 * model.factors[touched]
            seen_w[touched] += g_w**2
            seen_v[touched] += g_v**2
            model.weights[touched] -= rate * g_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= rate / 4 * g_v / np.sqrt(seen_v[touched])
            seen_b += float(error.sum()) ** 2
            model.bias -= rate * float(error.sum()) / seen_b**0.5
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents, the same ones on every run.

    The sample of ids is bounded by ``rows``, so it is broadcast and the texts
    are never shuffled.  Rows without an id or a label are left out.
    """
    ids = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = ids.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows)
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("id", "text", "label")


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = FIT_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents; features are computed on the executors."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t) for t in utf8(batch.column("text"))]
            yield pa.record_batch(
                [batch.column("id"), pa.array([i.tobytes() for i, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary()), batch.column("label")],
                names=["id", "ids", "xs", "label"],
            )

    sample = labelled_sample(docs, labels, label, rows)
    found = sample.withColumn("id", F.xxhash64("id")).mapInArrow(extract, "id long, ids binary, xs binary, label int").toArrow().sort_by("id").to_pydict()
    examples = [(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32)) for i, v in zip(found["ids"], found["xs"])]
    return fit(examples, found["label"])


def quality_score(spark, model: FactorisationMachine, text: Column) -> Column:
    """Probability of label 1 for a text column; null and empty texts are scored as texts without words."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.score(*features(t)) for t in utf8(batch)], pa.float64())

    return score(text)
