"""Near-duplicate groups by SimHash fingerprints within a small Hamming distance.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
hashes of the text's word shingles.  Texts whose fingerprints differ in at most
``max_bits`` bits are linked, and links are followed to whole groups.

Finding the links: two fingerprints at distance ``max_bits`` agree on at least
two of ``max_bits + 2`` equal blocks, so every linked pair meets in a shard keyed
by two block values.  Each shard builds a BK-tree (children keyed by their
distance to the parent) and follows only edges within the radius.  A shard
reports a spanning forest of its links, never all pairs.  A shard with too many
fingerprints is keyed again by two blocks of its remaining bits, after which at
most 2^16 different fingerprints can share a shard (for two differing bits).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chronomart.llm.frames import connected_components, stored, utf8

SEED = 42
#: A shard with more different fingerprints than this is keyed again by more bits.
SHARD_SIZE = 4096
BITS = 64


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased text's word shingles (the whole sequence if shorter; 0 without words)."""
    words = text.lower().split()
    n = len(words)
    if not n:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if n <= shingle:
        return int.from_bytes(digest(joined, SEED), "big")
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[: n - shingle + 1].tolist(), ends[shingle - 1 :].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def fingerprint(text: Column, shingle: int) -> Column:
    """64-bit SimHash of a text column as a signed long; a null text has fingerprint 0."""

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = np.fromiter((fingerprint_of(t, shingle) for t in utf8(batch)), np.uint64, len(batch))
            yield pa.array(values.view(np.int64))

    return simhash(text)


class BKTree:
    """Fingerprints arranged so that each child hangs at its distance to the parent."""

    def __init__(self):
        self.root: list | None = None

    def add_and_find(self, value: int, radius: int) -> list[int]:
        """Insert ``value`` and return the earlier values within ``radius`` of it."""
        if self.root is None:
            self.root = [value, {}]
            return []
        near, todo = [], [self.root]
        while todo:
            node = todo.pop()
            distance = (node[0] ^ value).bit_count()
            if distance <= radius:
                near.append(node[0])
            children = node[1]
            if len(children) <= 2 * radius + 1:
                todo += [child for edge, child in children.items() if abs(edge - distance) <= radius]
            else:
                todo += [children[edge] for edge in range(distance - radius, distance + radius + 1) if edge in children]
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = [value, {}]
                return near
            node = child


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly the values joined by chains of steps within ``radius``."""
    tree, parent = BKTree(), {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    links = []
    for value in values:
        for other in tree.add_and_find(value & (2**BITS - 1), radius):
            other = other - 2**BITS if other >= 2 ** (BITS - 1) else other
            a, b = top(value), top(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((value, other))
    return links


def _block_masks(bits: list[int], blocks: int) -> list[int]:
    """Masks over ``bits`` that each keep two of ``blocks`` equal blocks."""
    parts = [sum(1 << b for b in part) for part in np.array_split(np.array(bits, dtype=object), blocks)]
    return [a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask


def _keyed(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    keys = F.array(*[F.struct(F.lit(_signed(m)).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key")) for m in masks])
    return fingerprints.select("fp", F.explode(keys).alias("k")).select("fp", "k.mask", "k.key")


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``fp`` values joined by steps of at most ``max_bits`` bits."""
    masks = _block_masks(list(range(BITS)), max_bits + 2)
    shards = _keyed(fingerprints, masks)
    full = stored(shards.groupBy("mask", "key").count().where(F.col("count") > SHARD_SIZE).drop("count"), "full-shards")
    if not full.isEmpty():
        crowded = shards.join(full, ["mask", "key"], "left_semi")
        finer = F.create_map(
            *[
                part
                for m in masks
                for part in (
                    F.lit(_signed(m)),
                    F.array(*[F.lit(_signed(m | s)) for s in _block_masks([b for b in range(BITS) if not m >> b & 1], max_bits + 2)]),
                )
            ]
        )
        crowded = crowded.select("fp", F.explode(finer[F.col("mask")]).alias("mask")).select(
            "fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
        )
        shards = shards.join(full, ["mask", "key"], "left_anti").unionByName(crowded)
    groups = shards.groupBy("mask", "key").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for fps in batch.column("fps").to_pylist() for link in spanning_links(fps, max_bits)]
            yield pa.record_batch(
                [pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], names=["a", "b"]
            )

    return groups.mapInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``(doc_id, fp, component_id)`` per document; component_id is the smallest id of its group.

    Copies share a fingerprint and are never paired: each different
    fingerprint takes part in the search once.  Texts without words have
    fingerprint 0 and are linked like any other.  Repeated rows stay repeated;
    a null id gets a row and is ignored when the smallest id is chosen.
    """
    marked = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    per_print = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "fingerprint-ids")
    roots = stored(connected_components(near_links(per_print.select("fp"), max_bits)), "fingerprint-roots")
    members = per_print.join(roots.withColumnRenamed("node", "fp"), "fp")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "root").select("fp", "component_id")
    copied = per_print.where("copies > 1").join(roots, F.col("fp") == F.col("node"), "left_anti").select("fp", F.col("first_id").alias("component_id"))
    groups = stored(linked.union(copied), "fingerprint-groups")
    return marked.join(groups, "fp", "left").select("doc_id", "fp", F.coalesce("component_id", "doc_id").alias("component_id"))
