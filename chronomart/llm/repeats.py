"""Passages that occur more than once in a corpus, found with anchored suffix arrays.

Every byte that lies in a string of ``length`` bytes with a second occurrence
anywhere is reported, in time and memory proportional to the texts:

1. *Anchors.*  Of all ``GRAM``-byte strings in a window of ``length`` bytes, the one
   with the smallest hash is its anchor.  The choice depends on the window's bytes
   alone, so both occurrences of a repeated window have the same anchor at the
   same place.  About one position in a hundred is an anchor.
2. *Equal surroundings.*  Anchors whose whole surroundings (as far as a window
   through the anchor reaches) occur twice lie in repeats entirely.  This settles
   copies and the inside of shared passages from hashes alone.
3. *Interval tree.*  The other occurrences of an anchor are sorted by the text that
   follows, which is the part of the corpus' suffix array at that anchor.  A stack scan over
   the common-prefix lengths visits its intervals from the deepest up.  Where
   intervals join, their members share exactly that prefix, and comparing the text to the left of
   members tells how far each repeat extends before it becomes diverse.  That
   gives every occurrence its maximal repeat, not only neighbours in the array.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chronomart.llm.frames import stored, utf8

GRAM = 32
#: An anchor with more different surroundings than this is settled by counting windows instead of in one task.
CROWDED = 50_000
#: Long texts are hashed in pieces of this many bytes.
PIECE = 1 << 20


def _sliding(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = combine(values[:-done], values[done:])
        done *= 2
    return combine(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all ``length``-byte windows of a text."""
    if len(text) > PIECE + length:
        parts = [(at, anchors(text[at : at + PIECE + length - 1], length)) for at in range(0, len(text) - length + 1, PIECE)]
        positions, first = np.unique(np.concatenate([at + p for at, (p, _) in parts]), return_index=True)
        return positions, np.concatenate([h for _, (_, h) in parts])[first]
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, base = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
    for step in (1, 2, 4, 8, 16):
        hashes = hashes[:-step] * np.uint64(pow(base, step, 1 << 64)) + hashes[step:]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    width = length - GRAM + 1
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    positions = np.flatnonzero(hashes == _sliding(np.concatenate((edge, least, edge)), width, np.maximum))
    return positions, hashes[positions]


def _mark(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Per text its anchors by hash ``h`` and hash ``c`` of their surroundings, with all positions."""
    before = length - GRAM
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        rows, h, c, first, others, n = [], [], [], [], [], []
        for row, text in zip(batch.column("row").to_pylist(), utf8(batch.column("text"))):
            positions, hashes = anchors(text, length)
            found: dict[tuple[int, int], list[int]] = {}
            for at, value in zip(positions.tolist(), hashes.view(np.int64).tolist()):
                start = max(0, at - before)
                found.setdefault((value, digest(text[start : at + length], at - start)), []).append(at)
            for (value, around), places in found.items():
                rows.append(row)
                h.append(value)
                c.append(around)
                first.append(places[0])
                others.append(places[1:] or None)
                n.append(len(places))
        yield pa.record_batch(
            [pa.array(rows, pa.int64()), pa.array(h, pa.int64()), pa.array(np.array(c, np.uint64).view(np.int64)), pa.array(first, pa.int32()), pa.array(others, pa.list_(pa.int32())), pa.array(n, pa.int32())],
            names=["row", "h", "c", "at", "others", "n"],
        )


def _common(a: int, b: int, width: int, most: int) -> int:
    """Length of the common prefix of two byte strings given as padded big-endian numbers."""
    return min(most, width - ((a ^ b).bit_length() + 7) // 8)


def repeat_extents(contexts: list[tuple[bytes, bytes]], length: int) -> list[tuple[int, int]]:
    """How far repeats of at least ``length`` bytes through the anchor extend, per occurrence of it.

    A context is the text before an occurrence (at most ``length - GRAM`` bytes) and
    from it on (at most ``length``).  The result is (bytes to the left, bytes to the right),
    (0, 0) where no repeat is long enough.
    """
    before = length - GRAM
    lefts = [left[::-1] for left, _ in contexts]
    left_numbers = [int.from_bytes(left.ljust(before, b"\0"), "big") for left in lefts]
    right_numbers = [int.from_bytes(right.ljust(length, b"\0"), "big") for _, right in contexts]
    reach = [(0, 0)] * len(contexts)

    def join(a: list[tuple[bytes, int]], b: list[tuple[bytes, int]], prefix: int) -> list[tuple[bytes, int]]:
        """Members of two intervals, ordered by the text to their left; ``prefix`` is what they share to the right."""
        if len(a) < len(b):
            a, b = b, a
        for entry in b:
            place = bisect_left(a, entry)
            i = entry[1]
            for _, j in a[max(0, place - 1) : place + 1]:
                shared = _common(left_numbers[i], left_numbers[j], before, min(len(lefts[i]), len(lefts[j])))
                if shared + prefix >= length:
                    for k in (i, j):
                        reach[k] = (max(reach[k][0], shared), max(reach[k][1], prefix))
            a.insert(place, entry)
        return a

    order = sorted(range(len(contexts)), key=lambda i: contexts[i][1])
    stack: list[tuple[int, list]] = []
    current: list[tuple[bytes, int]] = []
    for previous, i in zip([None, *order], order):
        if previous is not None:
            prefix = _common(right_numbers[previous], right_numbers[i], length, min(len(contexts[previous][1]), len(contexts[i][1])))
            while stack and stack[-1][0] >= prefix:
                depth, members = stack.pop()
                current = join(members, current, depth)
            stack.append((prefix, current))
        current = [(lefts[i], i)]
    while stack:
        depth, members = stack.pop()
        current = join(members, current, depth)
    return reach


def _contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The surroundings of the anchors that hashes could not settle; for crowded anchors every window through them."""
    before = length - GRAM
    for batch in batches:
        out: list[tuple] = []
        for row, text, open_anchors in zip(batch.column("row").to_pylist(), utf8(batch.column("doc").field("text")), batch.column("open").to_pylist()):
            for anchor in open_anchors:
                at = anchor["at"]
                start = max(0, at - before)
                if anchor["crowded"]:
                    for s in range(start, min(at, len(text) - length) + 1):
                        out.append((row, s, xxhash.xxh3_128_digest(text[s : s + length]), None, None))
                else:
                    out.append((row, at, anchor["h"].to_bytes(8, "big", signed=True), text[start:at], text[at : at + length]))
        columns = list(zip(*out)) or [()] * 5
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["row", "at", "key", "before", "after"])


def _extend(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts, ends = [], [], []
        for members in batch.column("members").to_pylist():
            extents = repeat_extents([(m["before"], m["after"]) for m in members], length)
            for m, (left, right) in zip(members, extents):
                if right:
                    rows.append(m["row"])
                    starts.append(m["at"] - left)
                    ends.append(m["at"] + right)
        yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["row", "start", "end"])


def mark_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc, spans)`` per row of ``docs``: all its columns as a struct, and its repeated passages.

    ``spans`` are byte ranges ``(start, end)`` of the UTF-8 ``text`` that may overlap; their union is
    every byte inside a string of ``length`` bytes that also starts elsewhere, in
    the same text or another.  Null, empty and shorter texts have none.
    """
    # Stored, since numbers given anew would follow the cores at hand and could name other texts after the loss of an executor.
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")), "numbered-texts")
    texts = texts.where("row IS NOT NULL")  # always true; an inner join asks for it, and with it everywhere the joins below share one shuffle of the texts
    found = stored(
        texts.select("row", F.col("doc.text").alias("text")).mapInArrow(
            lambda batches: _mark(batches, length), "row long, h long, c long, at int, others array<int>, n int"
        ),
        "anchors",
    )
    # Per anchor and surroundings; the minimum picks one occurrence that stands for equal ones.
    around = found.groupBy("h", "c").agg(F.sum("n").alias("n"), F.min(F.struct("row", "at")).alias("sample"))
    several = around.groupBy("h").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    around = stored(around.join(several.select("h", "kinds"), "h"), "repeated-anchors")
    settled = found.join(around, ["h", "c"]).select(
        "row",
        "h",
        F.concat(F.array("at"), F.coalesce("others", F.array().cast("array<int>"))).alias("places"),
        "at",
        (around["n"] > 1).alias("whole"),
        ((F.col("kinds") > 1) & (F.col("sample") == F.struct("row", "at"))).alias("open"),
        (F.col("kinds") > CROWDED).alias("crowded"),
    )
    settled = stored(settled.where("whole or open"), "anchor-places")
    open_anchors = settled.where("open").groupBy("row").agg(F.collect_list(F.struct("at", "h", "crowded")).alias("open"))
    contexts = texts.join(open_anchors, "row").mapInArrow(
        lambda batches: _contexts(batches, length), "row long, at int, key binary, before binary, after binary"
    )
    near = contexts.where("after is not null").groupBy("key").agg(F.collect_list(F.struct("row", "at", "before", "after")).alias("members"))
    spans = near.where(F.size("members") > 1).mapInArrow(lambda batches: _extend(batches, length), "row long, start int, end int")
    if not settled.where("open and crowded").isEmpty():
        windows = contexts.where("after is null").select("key", "row", "at")
        twice = windows.groupBy("key").agg(F.countDistinct("row", "at").alias("n")).where("n > 1").select("key")
        spans = spans.union(windows.join(twice, "key").select("row", F.col("at").alias("start"), (F.col("at") + length).alias("end")))
    whole = settled.where("whole").select("row", F.explode("places").alias("at"))
    spans = spans.union(whole.select("row", F.greatest(F.lit(0), F.col("at") - (length - GRAM)).alias("start"), (F.col("at") + length).alias("end")))
    per_text = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(per_text, "row", "left").select("doc", "spans")


def _merged(found: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order, none beyond ``size``."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], min(s["end"], size)) for s in found or []):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _outside(body: bytes, spans: list[tuple[int, int]]) -> bytes:
    return b"".join(body[a:b] for a, b in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(body)]))


def cut(text: Column, spans: Column) -> Column:
    """Struct ``(kept, spans, n_bytes)``: the bytes outside the spans, the spans merged and clipped, the text's size."""

    @arrow_udf("struct<kept:binary,spans:array<struct<start:int,end:int>>,n_bytes:bigint>")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            bodies = utf8(texts)
            merged = [_merged(found, len(body)) for body, found in zip(bodies, ranges.to_pylist())]
            kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.StructArray.from_arrays(
                [
                    pa.array([_outside(b, m) for b, m in zip(bodies, merged)], pa.binary()),
                    pa.array([[{"start": a, "end": b} for a, b in m] for m in merged], kinds),
                    pa.array([len(b) for b in bodies], pa.int64()),
                ],
                names=["kept", "spans", "n_bytes"],
            )

    return remove(text, spans)


def remaining_text(text: Column, spans: Column) -> Column:
    """The text outside the spans; a character that a span cuts through goes with the span."""

    @arrow_udf("string")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            yield pa.array([_outside(b, _merged(found, len(b))).decode("utf-8", "ignore") for b, found in zip(utf8(texts), ranges.to_pylist())], pa.string())

    return remove(text, spans)
