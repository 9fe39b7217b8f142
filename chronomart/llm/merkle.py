"""A Merkle manifest of a dataset: one root hash per source and one over all, with a proof for every document.

* ``manifest``  the tree over all documents, as rows of neighbouring leaves with their common way to the root
* ``proofs``    per document the digests beside its way to the root
* ``verify``    documents that may have changed since, folded up to the root again

A leaf's place is its document id's rank within its source.  Ids are bits of
bitmaps, one per source and range of ids, and a directory holds how many ids precede each
bitmap.  A place is then an entry of the directory plus the bits before the id,
so no source is sorted or gathered, however large.  Nodes go into slot
arrays by their place, and each array is reduced to a single node several levels up.

Rows without an id cannot be named and take no part.  Rows that share source and id are
one document: the manifest holds their least digest, and they are verified only if all have it.
Other nulls count as values of their own; empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.llm.frames import stored

#: Neighbouring nodes that are hashed together.
RUN = 3
#: Levels that a slot array is reduced by at once, and how many nodes it holds.
LEVELS = 7
SLOTS = RUN**LEVELS
#: Ids that one bitmap covers, as a power of two.
BITMAP_BITS = 15

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WAY = "array<struct<before:string,after:string>>"
_WAY = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digests(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``(tree, id, node)`` per row: its source, its id and the SHA-256 of its fields.

    A field is written as its size in bytes, a colon and its text, or as ``-`` if it is null.  ``tree`` is the
    source after an equals sign, or empty for a null, so that nulls come first.
    """

    def written(name: str) -> Column:
        text = docs[name].cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return docs.where(docs["doc_id"].isNotNull()).select(
        F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("")).alias("tree"),
        docs["doc_id"].cast("long").alias("id"),
        F.sha2(F.concat(*map(written, fields)), 256).alias("node"),
    )


def with_places(leaves: DataFrame) -> DataFrame:
    """Leaves with ``place``, their id's rank in the tree from 0, and ``n``, the tree's number of leaves."""
    leaves = leaves.select("*", F.shiftright("id", BITMAP_BITS).alias("range"), F.col("id").bitwiseAND(2**BITMAP_BITS - 1).cast("int").alias("bit"))
    bitmaps = stored(leaves.groupBy("tree", "range").agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bits")), "id-bitmaps")
    # One row per bitmap, which stands for up to 32,768 ids.
    counts = bitmaps.select("tree", "range", F.bitmap_count("bits").alias("held"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    directory = counts.select(
        "tree", "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"), F.sum("held").over(Window.partitionBy("tree")).alias("n")
    )
    # Whole bytes before the id's, then the lower bits of its own byte.
    own_byte = F.conv(F.hex(F.expr("substring(bits, bit div 8 + 1, 1)")), 16, 10).cast("int")
    lower = F.bit_count(own_byte.bitwiseAND(F.expr("shiftleft(1, bit % 8) - 1")))
    place = F.col("base") + F.bitmap_count(F.expr("substring(bits, 1, bit div 8)")) + lower
    return leaves.join(bitmaps.join(directory, ["tree", "range"]), ["tree", "range"]).select("tree", place.alias("place"), "n", "id", "node")


def slot_arrays(nodes: DataFrame) -> DataFrame:
    """``(tree, block, reach, n, slots)``: neighbouring nodes of a tree in one row, in order.

    ``reach`` is how many nodes a full array of the tree holds, ``n`` how many arrays the tree has.
    """
    return nodes.groupBy("tree", F.expr(f"place div {SLOTS}").alias("block")).agg(
        F.least(F.first("n"), F.lit(SLOTS)).alias("reach"),
        F.ceil(F.first("n") / SLOTS).alias("n"),
        F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "n")]))).alias("slots"),
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str], reach: int) -> list[list[str]]:
    """The nodes of a slot array and of every level above, up to its single node."""
    found, spanned = [nodes], 1
    while spanned < reach:
        found.append([digest("".join(found[-1][i : i + RUN])) for i in range(0, len(found[-1]), RUN)])
        spanned *= RUN
    return found


def way_up(found: list[list[str]], slot: int) -> list[dict[str, str]]:
    """What stands before and after a node in its run, on every level."""
    way = []
    for level in found[:-1]:
        start = slot - slot % RUN
        way.append({"before": "".join(level[start:slot]), "after": "".join(level[slot + 1 : start + RUN])})
        slot //= RUN
    return way


def fold(node: str | None, way: list[dict[str, str]]) -> str | None:
    """The root that a leaf and the digests beside its way give."""
    for step in way:
        node = node and digest(step["before"] + node + step["after"])
    return node


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every slot array as one node of the tree's next pass."""
    for batch in batches:
        arrays = zip(batch.column("slots").to_pylist(), batch.column("reach").to_pylist())
        tops = [levels([s["node"] for s in slots], reach)[-1][0] for slots, reach in arrays]
        yield pa.record_batch([batch.column("tree"), batch.column("block"), batch.column("n"), pa.array(tops, pa.string())], names=["tree", "place", "n", "node"])


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slot with its whole way to the top."""
    for batch in batches:
        for row in batch.to_pylist():
            found = levels([s["node"] for s in row["slots"]], row["reach"])
            rows = [{"tree": row["tree"], "place": s["place"], "way": way_up(found, i) + row["way"], "top": row["top"]} for i, s in enumerate(row["slots"])]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("tree", pa.string()), ("place", pa.int64()), ("way", _WAY), ("top", pa.string())]))


def above(blocks: DataFrame) -> DataFrame:
    """``(tree, block, way, top)``: from every slot array's single node to the top of its tree."""
    nodes = stored(blocks.mapInArrow(_reduced, "tree string, place bigint, n bigint, node string"), "tree-nodes")
    if nodes.where("n > 1").isEmpty():
        return nodes.select("tree", F.col("place").alias("block"), F.array().cast(WAY).alias("way"), F.col("node").alias("top"))
    return ways(slot_arrays(nodes)).withColumnRenamed("place", "block")


def ways(blocks: DataFrame) -> DataFrame:
    """``(tree, place, way, top)`` for every node of the slot arrays."""
    return blocks.join(above(blocks), ["tree", "block"]).mapInArrow(_ways, f"tree string, place bigint, way {WAY}, top string")


def in_order(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``place``, the rank of its unique ``key`` from 0, and ``n``, its number of rows; sorted over many tasks."""
    row = F.monotonically_increasing_id()
    ordered = stored(df.repartitionByRange(key).sortWithinPartitions(key).select("*", F.shiftright(row, 33).alias("part"), row.bitwiseAND(2**33 - 1).alias("row")), "ordered")
    # One row per partition.
    parts = ordered.groupBy("part").agg(F.count("*").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"), F.sum("held").over(Window.partitionBy()).alias("n"))
    return ordered.join(parts, "part").select(*df.columns, (F.col("before") + F.col("row")).alias("place"), "n")


def manifest(docs: DataFrame) -> DataFrame:
    """The stored tree: ``(tree, block, reach, slots, way, subroot, root)``.

    A row holds up to ``SLOTS`` neighbouring leaves of a source with their ids, their common way to
    the root, the source's own root and the root of all.
    """
    leaves = stored(leaf_digests(docs).groupBy("tree", "id").agg(F.min("node").alias("node")), "leaves")
    blocks = stored(slot_arrays(with_places(leaves)), "leaf-blocks")
    in_source = stored(above(blocks), "ways")
    sources = in_order(in_source.where("block = 0").select(F.col("tree").alias("member"), F.col("top").alias("node")), "member")
    sources = stored(sources.withColumn("tree", F.lit("sources")), "subroots")
    to_root = sources.join(ways(slot_arrays(sources)), ["tree", "place"]).select(
        F.col("member").alias("tree"), F.col("node").alias("subroot"), F.col("way").alias("last"), F.col("top").alias("root")
    )
    return stored(
        blocks.join(in_source.drop("top"), ["tree", "block"]).join(to_root, "tree").select("tree", "block", "reach", "slots", F.concat("way", "last").alias("way"), "subroot", "root"),
        "manifest",
    )


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            slots = row["slots"]
            found = levels([s["node"] for s in slots], row["reach"])
            all_ways = [way_up(found, i) + row["way"] for i in range(len(slots))]
            size = len(slots)
            yield pa.record_batch(
                [
                    pa.array([row["tree"][1:] if row["tree"] else None] * size, pa.string()),
                    pa.array([s["id"] for s in slots], pa.int64()),
                    pa.array([s["node"] for s in slots], pa.string()),
                    pa.array([row["subroot"]] * size, pa.string()),
                    pa.array([row["root"]] * size, pa.string()),
                    pa.array(all_ways, _WAY),
                    pa.array([fold(s.get("found"), way) for s, way in zip(slots, all_ways)], pa.string()),
                ],
                names=["source", "doc_id", "leaf", "subroot", "root", "proof", "folded_root"],
            )


_PROOF = f"source string, doc_id bigint, leaf string, subroot string, root string, proof {WAY}, folded_root string"


def proofs(tree: DataFrame) -> DataFrame:
    """``(source, doc_id, leaf, subroot, root, proof)`` for every document of a manifest, without any shuffle."""
    return tree.mapInArrow(_folded, _PROOF).drop("folded_root")


def verify(tree: DataFrame, docs: DataFrame) -> DataFrame:
    """The proofs of a manifest with ``folded_root``, the root that the document in ``docs`` leads to, and ``verified``.

    A document that is gone has no folded root and isn't verified; one that the manifest doesn't know is left out.
    """
    now = leaf_digests(docs).groupBy("tree", "id").agg(F.min("node").alias("least"), F.max("node").alias("greatest"))
    slots = tree.select("tree", "block", F.inline("slots")).join(now, ["tree", "id"], "left")
    found = F.when(F.col("least") == F.col("node"), F.col("greatest")).otherwise(F.col("least"))
    slots = slots.groupBy("tree", "block").agg(F.array_sort(F.collect_list(F.struct("place", "id", "node", found.alias("found")))).alias("slots"))
    folded = tree.drop("slots").join(slots, ["tree", "block"]).mapInArrow(_folded, _PROOF)
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
