"""Repair of conversations whose turns are missing, repeated, cut off or have the wrong role.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.
A generalised LR parser reads the turns and may keep, rerole or delete each, and insert
empty ones.  All ways of reading share a graph-structured stack whose tops are the
grammar's states; ways with equal tops are merged into the one of least cost, on
equal costs the one whose audit (the edits' initials) comes first.

Long conversations are read in blocks of turns, from every state a block can start in;
joining the blocks' results gives what one pass over all turns would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.frames import stored

#: Initials of the roles that may follow each state; a state is the initial of the last turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: States in which a conversation may end.
COMPLETE = ("", "a")
#: Roles that a turn can be given.
GIVEN = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

WHITE = " \t\n\v\f\r"
#: Turns in a block at most, as a power of two.
BLOCK_BITS = 13

Tops = dict[str, tuple[int, str]]


def offer(tops: Tops, state: str, cost: int, audit: str) -> None:
    """Merge a way of reading into the stack top of its state."""
    if state not in tops or (cost, audit) < tops[state]:
        tops[state] = (cost, audit)


def with_inserts(tops: Tops) -> Tops:
    """The tops that are reached by inserting turns, with the given ones."""
    changed = True
    while changed:
        before = dict(tops)
        for state, (cost, audit) in before.items():
            for role in FOLLOWS[state]:
                if role in GIVEN:
                    offer(tops, role, cost + INSERT, audit + "I")
        changed = tops != before
    return tops


def read(tops: Tops, role: str, fault: str) -> Tops:
    """The stack tops after one more turn of a role (its initial) and fault."""
    found: Tops = {}
    for state, (cost, audit) in tops.items():
        offer(found, state, cost + DELETE, audit + "D")
        if fault in ("blank", "duplicate"):
            continue
        left = cost + (TRUNCATED if fault == "truncated" else 0)
        for follower in FOLLOWS[state]:
            if follower == role:
                offer(found, follower, left, audit + "K")
            elif follower in GIVEN:
                offer(found, follower, left + REROLE, audit + "R")
    return with_inserts(found)


def illegal(roles: list[str]) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    return sum(b not in FOLLOWS.get(a or "?", "") or not b for a, b in zip(roles, roles[1:]))


def read_block(turns: list[dict]) -> list[dict]:
    """The cheapest way from every state before a block of turns to every state after it."""
    ways = []
    for start in FOLLOWS:
        tops = with_inserts({start: (0, "")})
        for turn in turns:
            tops = read(tops, turn["initial"], turn["fault"])
        ways += [{"start": start, "end": end, "cost": cost, "audit": audit} for end, (cost, audit) in tops.items()]
    return ways


def join_blocks(blocks: list[dict]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of the cheapest repair, and per block its starting state and audit."""
    tops: Tops = {"": (0, "")}
    came = []
    for block in blocks:
        found: Tops = {}
        links: dict[str, tuple[str, str]] = {}
        for way in block["ways"]:
            if way["start"] in tops:
                cost, audit = tops[way["start"]]
                offer(found, way["end"], cost + way["cost"], audit + way["audit"])
                if found[way["end"]] == (cost + way["cost"], audit + way["audit"]):
                    links[way["end"]] = (way["start"], way["audit"])
        came.append(links)
        tops = found
    state = min((s for s in COMPLETE if s in tops), key=tops.get)
    cost, parts = tops[state][0], []
    for links in reversed(came):
        state, audit = links[state]
        parts.append((state, audit))
    return cost, parts[::-1]


def edits(start: str, audit: str, turns: list[dict]) -> Iterator[tuple[int | None, str, str | None]]:
    """Per edit the turn it concerns (none if inserted), its initial, and the role it gives."""
    state, rest = start, iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(rest)
        role = None
        if edit == "K":
            state = turn["initial"]
        elif edit != "D":
            state = next(r for r in FOLLOWS[state] if r in GIVEN)
            role = GIVEN[state]
        yield turn and turn["at"], edit, role


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ways = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        turns = batch.column("turns").to_pylist()
        roles = [[t["initial"] for t in block] for block in turns]
        yield pa.record_batch(
            [
                batch.column("conv_id"),
                batch.column("block"),
                pa.array([read_block(block) for block in turns], ways),
                pa.array([illegal(r) for r in roles], pa.int64()),
                pa.array([r[0] for r in roles], pa.string()),
                pa.array([r[-1] for r in roles], pa.string()),
            ],
            names=["conv_id", "block", "ways", "illegal", "first", "last"],
        )


def _join_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = pa.list_(pa.struct([("block", pa.int64()), ("start", pa.string()), ("audit", pa.string())]))
    for batch in batches:
        costs, parts, wrong = [], [], []
        for blocks in batch.column("blocks").to_pylist():
            cost, found = join_blocks(blocks)
            costs.append(cost)
            parts.append([{"block": b["block"], "start": start, "audit": audit} for b, (start, audit) in zip(blocks, found)])
            wrong.append(sum(b["illegal"] for b in blocks) + sum(illegal([a["last"], b["first"]]) for a, b in zip(blocks, blocks[1:])))
        audits = ["".join(p["audit"] for p in found) for found in parts]
        yield pa.record_batch(
            [batch.column("conv_id"), pa.array(wrong, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(parts, part)],
            names=["conv_id", "illegal", "cost", "audit", "parts"],
        )


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"conv_id": conversation, "block": block, "step": step, "at": at, "edit": edit, "given": role}
            for conversation, block, start, audit, turns in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "block", "start", "audit", "turns")))
            for step, (at, edit, role) in enumerate(edits(start, audit, turns))
        ]
        fields = [("conv_id", batch.schema.field("conv_id").type), ("block", pa.int64()), ("step", pa.int64()), ("at", pa.int64()), ("edit", pa.string()), ("given", pa.string())]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def with_faults(turns: DataFrame) -> DataFrame:
    """Stored turns in order: ``at`` numbers them, ``fault`` is blank, duplicate, truncated or null.

    A conversation's turns are sorted by ``turn`` (nulls first), then role and text.  They are dealt out by
    that order too, so a long conversation lies in several partitions.
    """
    spread = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"], turns["turn"], *[F.coalesce(turns[c], F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    placed = spread.repartitionByRange("conv_id", "turn", F.left("role", F.lit(16)), F.left("text", F.lit(64))).sortWithinPartitions("conv_id", "turn", "role", "text")
    placed = stored(placed.withColumn("at", F.monotonically_increasing_id()), "turns")
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    body = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (
        F.when(body == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return placed.join(first, "at", "left").withColumn("fault", fault).drop("new")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation of ``turns(conv_id, turn, role, text)``.

    Returns a report with one row per conversation (``gaps`` in the turn numbers, turns that are
    ``blank``, ``duplicate`` or ``truncated``, ``illegal`` neighbours, ``cost`` and ``audit`` of the
    repair) and the edited turns: ``(conv_id, block, step, edit, role, text)``, to be read in
    the order of block and step; those with edit D are deleted.

    Blank turns and those whose role and text came before must go (3); other edits are rerole (2) and
    insert (2), and a truncated turn that stays costs 1.  Null roles and texts count as
    one space.  Turns without a conversation take no part; an empty table gives empty results.
    """
    marked = stored(with_faults(turns), "marked-turns")
    kinds = marked.select("conv_id", F.shiftright("at", BLOCK_BITS).alias("block"), F.struct("at", F.left("role", F.lit(1)).alias("initial"), "fault").alias("t"))
    blocks = stored(kinds.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("t")).alias("turns")), "turn-blocks")
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    ways = blocks.mapInArrow(
        _read_blocks, f"{conv}, block bigint, ways array<struct<start:string,end:string,cost:bigint,audit:string>>, illegal bigint, first string, last string"
    )
    whole = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "ways", "illegal", "first", "last"))).alias("blocks"))
    repaired = stored(
        whole.mapInArrow(_join_conversations, f"{conv}, illegal bigint, cost bigint, audit string, parts array<struct<block:bigint,start:string,audit:string>>"), "repairs"
    )
    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *map(count, ("blank", "duplicate", "truncated")),
    )
    parts = repaired.select("conv_id", F.inline("parts"))
    edited = parts.join(blocks, ["conv_id", "block"]).mapInArrow(_edits, f"{conv}, block bigint, step bigint, at bigint, edit string, given string")
    edited = edited.join(marked.select("at", "role", "text"), "at", "left").select(
        "conv_id", "block", "step", "edit", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return counts.join(repaired.drop("parts"), "conv_id"), edited


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per conversation from its turns in order, which arrive piece by piece."""
    conversation, state, kind = None, None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([conversation], kind), pa.array([state.hexdigest()])], names=["conv_id", "digest"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if state is None or key != conversation:
                if state is not None:
                    yield done()
                conversation, state = key, sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
    if state is not None:
        yield done()


def text_digests(edited: DataFrame) -> DataFrame:
    """``(conv_id, digest)``: SHA-256 of the repaired ``role:text`` lines of every conversation that has any left.

    A digest needs its bytes in order, so one task reads a conversation, but never holds it.
    """
    kept = edited.where("edit <> 'D'").repartition("conv_id").sortWithinPartitions("conv_id", "block", "step").select("conv_id", "role", "text")
    return kept.mapInArrow(_hashed, f"conv_id {edited.schema['conv_id'].dataType.simpleString()}, digest string")
