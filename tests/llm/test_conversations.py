"""Conversation repair against a search over all edits."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import pytest

from chronomart.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, block long"


def faults(turns: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in turns:
        body = re.sub(r"[\x20\x09-\x0d]+\Z", "", text)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def all_repairs(turns: list[tuple]):
    """Every repair with up to one insert between neighbours and two at the ends: (cost, audit, lines)."""
    options = []
    gap = lambda most: [(2 * n, "I" * n, [(r, "") for r in roles]) for n in range(most + 1) for roles in itertools.product(("user", "assistant"), repeat=n)]
    for (_, role, text), fault in zip(turns, faults(turns)):
        own = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            late = int(fault == "truncated")
            own += [(late, "K", [(role, text)])] + [(2 + late, "R", [(r, text)]) for r in ("user", "assistant")]
        options += [gap(1), own]
    for choice in itertools.product(*options, gap(1)):
        lines = [line for _, _, some in choice for line in some]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in lines)):
            yield sum(c for c, _, _ in choice), "".join(a for _, a, _ in choice), lines


def made_up(rng: random.Random, most: int) -> list[tuple]:
    """Damaged chats made up for the test."""
    texts = ["Hello.", "Why?", "and then", "", " \n", "Done!  ", "Ok.", "é", "No. "]
    return [(rng.choice([None, 0, 1, 2, 5, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(texts)) for _ in range(rng.randrange(1, most))]


@pytest.mark.parametrize("bits", [13, 1])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, bits):
    monkeypatch.setattr(C, "BLOCK_BITS", bits)  # small blocks join several results per conversation
    rng = random.Random(5)
    chats = {i: made_up(rng, 5) for i in range(60)}
    rows = [(i, *turn, 7) for i, chat in chats.items() for turn in chat] + [(None, 1, "user", "Lost.", 7)]
    rng.shuffle(rows)
    report, edited = C.repair(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.digest for r in C.text_digests(edited).collect()}
    assert set(found) == set(chats)
    for i, chat in chats.items():
        chat = sorted(chat, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, lines = min(all_repairs(chat))
        numbers = {t for t, _, _ in chat if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        roles, kinds = [r[:1] or "?" for _, r, _ in chat], faults(chat)
        wrong = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        row = found[i]
        assert (row.cost, row.audit, row.gaps, row.illegal) == (cost, audit, gaps, wrong), chat
        assert [row.blank, row.duplicate, row.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        text = "\n".join(f"{r}:{t}" for r, t in lines)
        assert digests.get(i) == (sha256(text.encode()).hexdigest() if lines else None)


def test_long_conversation_nulls_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_BITS", 6)
    chat = [(1, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.", 0) for n in range(3000) if n != 1500] + [(2, None, None, None, 0), (2, 3, "user", "x" * 200_000, 0)]
    report, edited = C.repair(spark.createDataFrame(chat, SCHEMA))
    found = {r.conv_id: r for r in report.collect()}
    assert (found[1].gaps, found[1].cost, found[1].audit.count("K"), found[1].audit.count("I")) == (1, 2, 2999, 1)
    assert (found[2].blank, found[2].truncated, found[2].cost, found[2].audit) == (1, 1, 6, "DD")
    assert edited.where("conv_id = 1").count() == 3000
    report, edited = C.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and C.text_digests(edited).count() == 0
