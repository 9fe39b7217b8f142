"""Exact top-k search by inner product with a three-phase uniform threshold.

A vector's components are cut into ``LISTS`` equal parts, and each part scores
by itself: a total is the sum of its part scores.

1. Every task gathers the best entries of its local score lists, one list per
   part.  Their exact totals give a cutoff that ``k`` vectors are known to reach.
2. With the cutoff broadcast, a vector can only reach it if one of its part scores
   is at least the cutoff divided by the number of lists; all others are passed over.
3. The remaining vectors are scored exactly, and those at or above the cutoff
   are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.llm.frames import stored

LISTS = 2
#: Query vectors that are searched for together; a bound on what is broadcast.
QUERY_BLOCK = 2048
#: Vectors scored at once, which bounds the score matrices.
ROWS = 1024


def quantised(vectors: DataFrame, vec_id: str, embedding: str, scale: float) -> DataFrame:
    """``(vec_id, v)`` with ``floor(scale * x)`` per component, without unusable rows and repeated ones."""
    x = F.transform(F.col(embedding), lambda c: c.cast("double"))
    usable = F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return (
        vectors.where(usable)
        .select(F.col(vec_id).alias("vec_id"), F.transform(x, lambda c: F.floor(c * F.lit(scale))).alias("v"))
        .distinct()
    )


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(object ids, integer vectors) of equal length, a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            lengths = part.column("v").value_lengths().to_numpy(zero_copy_only=False)
            for n in np.unique(lengths):
                rows = part.filter(pa.array(lengths == n))
                yield rows.column("object").to_numpy(), rows.column("v").flatten().to_numpy().reshape(len(rows), n)


def _part_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores of every list, query and vector; whole numbers below 2^53 are exact in doubles."""
    parts = np.array_split(np.arange(queries.shape[1]), LISTS)
    return np.stack([queries[:, p].astype(np.float64) @ vectors[:, p].astype(np.float64).T for p in parts])


def _search(objects: DataFrame, queries: list[tuple[int, list[int]]], k: int) -> DataFrame:
    """``(query, object, score)`` of at least the ``k`` highest scores of each query vector, all ties of the last included."""
    sc = objects.sparkSession.sparkContext
    by_length: dict[int, tuple[list, list]] = {}
    for number, v in queries:
        numbers, rows = by_length.setdefault(len(v), ([], []))
        numbers.append(number)
        rows.append(v)
    block = sc.broadcast({n: (np.array(ids), np.array(rows, np.int64).reshape(len(ids), n)) for n, (ids, rows) in by_length.items()})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: np.full((len(ids), k), -np.inf) for n, (ids, _) in block.value.items()}
        for _, vectors in _matrices(batches):
            if (n := vectors.shape[1]) in best:
                scores = _part_scores(vectors, block.value[n][1])
                total = scores.sum(axis=0)
                top = min(k, len(vectors))
                chosen = np.zeros(total.shape, bool)
                for part in scores:
                    np.put_along_axis(chosen, np.argpartition(-part, top - 1, axis=1)[:, :top], True, axis=1)
                known = np.concatenate((best[n], np.where(chosen, total, -np.inf)), axis=1)
                best[n] = -np.partition(-known, k - 1, axis=1)[:, :k]
        for n, top in best.items():
            yield pa.record_batch([pa.array(block.value[n][0]), pa.array(top.tolist(), pa.list_(pa.float64()))], names=["query", "totals"])

    lists = objects.select("object", "v").mapInArrow(gather, "query long, totals array<double>")
    merged = lists.groupBy("query").agg(F.element_at(F.sort_array(F.flatten(F.collect_list("totals")), asc=False), k).alias("cutoff"))
    cutoffs = sc.broadcast({r["query"]: r["cutoff"] for r in merged.collect()})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _matrices(batches):
            if vectors.shape[1] in block.value:
                numbers, rows = block.value[vectors.shape[1]]
                least = np.array([cutoffs.value[q] for q in numbers])
                least = least - 1e-9 * np.where(np.isfinite(least), np.abs(least), 0)  # room for rounding beyond 2^53
                scores = _part_scores(vectors, rows)
                q, o = np.nonzero((scores >= least[:, None] / LISTS).any(axis=0))
                exact = np.einsum("ij,ij->i", rows[q], vectors[o])
                q, o, exact = (x[exact >= least[q]] for x in (q, o, exact))
                yield pa.record_batch([pa.array(numbers[q]), pa.array(ids[o]), pa.array(exact)], names=["query", "object", "score"])

    return objects.select("object", "v").mapInArrow(collect, "query long, object long, score long")


def top_k(vectors: DataFrame, is_query, k: int, scale: float = 256.0, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other rows for every row that ``is_query`` selects.

    ``is_query`` is a condition on ``vec_id``.  Ties go to the smaller id.  Equal vectors
    are searched once: only their ``k + 1`` smallest ids can be in any answer.
    Rows whose vector is null or holds a null or a non-finite component take no part,
    and vectors of different lengths are not compared.
    """
    rows = stored(quantised(vectors, vec_id, embedding, scale), "quantised")
    first = Window.partitionBy("v").orderBy("vec_id")
    objects = stored(
        rows.withColumn("n", F.row_number().over(first))
        .where(F.col("n") <= k + 1)
        .groupBy("v")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("object", F.monotonically_increasing_id()),
        "different-vectors",
    )
    queries = stored(rows.where(is_query).join(objects.select("v", "object"), "v").select(F.col("vec_id").alias("query_id"), F.col("object").alias("query")), "queries")
    searched = objects.join(queries.select(F.col("query").alias("object")).distinct(), "object", "left_semi").select("object", "v")
    found, block = [], []

    def search() -> None:
        found.append(stored(_search(objects, block, k + 1), "entries"))
        block.clear()

    for r in searched.toLocalIterator():
        block.append((r["object"], r["v"]))
        if len(block) == QUERY_BLOCK:
            search()
    if block or not found:
        search()
    entries = found[0]
    for more in found[1:]:
        entries = entries.union(more)
    # A query's own row and ties beyond the k-th rank fall away only here, where ids are known.
    near = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = (
        entries.join(objects.select("object", "ids"), "object")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("n", F.row_number().over(near))
        .where(F.col("n") <= k + 1)
        .drop("n")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.join(ranked, "query")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
