"""Shared steps of the corpus operators: stored intermediates, texts as bytes, connected components."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.session import work_dir

#: Lower-cases A-Z and blanks every other ASCII character that is not a letter or digit.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_FOLD).split()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared storage folder and read it back, which cuts its lineage.

    The copy survives the loss of any executor, and expensive columns are
    computed once however often the result is used.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes; a null is an empty text."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def text_digest(text) -> F.Column:
    """SHA-256 of a text's UTF-8 bytes; a null counts as an empty text."""
    return F.unhex(F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``edges(a, b)``; root is the smallest node reachable.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours likewise.
    Both keep the components and shrink them to stars in O(log² n) rounds.
    Minima are partial aggregates and are joined back by key, so a node with a
    third of all edges never has its neighbours gathered in one task.  Each
    round is stored, so a lost executor costs at most one round.
    """

    def point(pairs: DataFrame, keep) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return pairs.join(least, "u").where(keep)

    def signature(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = signature(current)
    while before[0]:
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            current.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = point(both, "v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        small = point(large, "true")
        current = stored(
            small.select(F.explode(F.array(F.struct(F.col("u").alias("a"), F.col("m").alias("b")), F.struct(F.col("v").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct(),
            "links",
        )
        after = signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
