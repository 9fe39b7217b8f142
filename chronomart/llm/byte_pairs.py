"""Byte-level BPE: texts to token ids and back, as a tokenizer file's vocabulary and merges say.

A text is split into words, numbers, symbols and white space.  The bytes of each
part form a doubly linked list of symbols.  A priority queue holds the rank of
every pair of neighbours that has a merge; the lowest rank is merged first, the
leftmost on equal ranks.  Entries whose symbols have changed since are skipped.
Time grows with n log n for a part of n bytes, so long unbroken texts are no problem.
Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

#: Words, numbers, symbols and white space as byte-level BPE vocabularies split them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Different words a worker remembers the tokens of, and the longest it remembers.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40
#: Texts that are encoded at once.
TOGETHER = 1000
#: Stands for a symbol that has become part of its left neighbour, and for the end of a part.
END = 0xFFFFFFFF


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder of one byte-level BPE file (``.json``).

    Added tokens such as end-of-text marks become their own ids wherever a text spells them out.
    Files that normalise texts or split them in another way are refused.
    """

    def __init__(self, content: str):
        file = json.loads(content)
        model, split = file["model"], file.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        added = file.get("added_tokens", [])
        if not plain or file.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level BPE files are supported")
        to_byte, vocabulary = printable_bytes(), model["vocab"]
        self.added = {t["content"]: t["id"] for t in added}
        self.spelled = {i: t.encode() for t, i in self.added.items()}
        self.spelled |= {i: bytes(to_byte[c] for c in t) for t, i in vocabulary.items() if i not in self.spelled}
        self.byte_ids = [0] * 256
        for character, byte in to_byte.items():
            self.byte_ids[byte] = vocabulary[character]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        #: left id and right id in one number -> the merge's rank and the id of both together in one number
        self.merges = {vocabulary[a] << 32 | vocabulary[b]: rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(pairs)}
        self.parts = regex.compile(SPLIT)
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self.known = KnownParts(self)

    def merged(self, part: bytes) -> bytes:
        """Token ids of one part of a text, as four bytes each."""
        ids = [self.byte_ids[b] for b in part]
        n, merge = len(ids), self.merges.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ids.append(END)
        queue = [(found, at) for at in range(n - 1) if (found := merge(ids[at] << 32 | ids[at + 1])) is not None]
        heapify(queue)
        while queue:
            found, at = heappop(queue)
            right = after[at]
            if merge(ids[at] << 32 | ids[right]) != found:
                continue  # one of the two has been merged with another neighbour since
            ids[at], ids[right] = found & 0xFFFFFFFF, END
            following = after[at] = after[right]
            if following < n:
                before[following] = at
                if (new := merge(ids[at] << 32 | ids[following])) is not None:
                    heappush(queue, (new, at))
            left = before[at]
            if left >= 0 and (new := merge(ids[left] << 32 | ids[at])) is not None:
                heappush(queue, (new, left))
        return array("i", [i for i in ids if i != END]).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as four bytes each."""
        out, tokens = [], self.known.__getitem__
        for place, stretch in enumerate(self.marks.split(text) if self.marks else [text]):
            if place % 2:
                out.append(array("i", [self.added[stretch]]).tobytes())
            else:
                out += map(tokens, self.parts.findall(stretch))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")


class KnownParts(dict):
    """Tokens of the parts met so far; a new part is encoded when it is looked up."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs

    def __missing__(self, part: str) -> bytes:
        ids = self.pairs.merged(part.encode())
        if len(part) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


@lru_cache(maxsize=1)
def _loaded(content: str) -> BytePairs:
    """One coder per worker process, which keeps what it knows from task to task."""
    return BytePairs(content)


def token_ids(spark: SparkSession, tokenizer: str, text: Column) -> Column:
    """Token ids of a text column by the byte-level BPE file at ``tokenizer``; null and empty texts have none."""
    return token_ids_and_text(spark, tokenizer, text)["ids"]


def token_ids_and_text(spark: SparkSession, tokenizer: str, text: Column) -> Column:
    """Struct ``(ids, decoded)``: token ids of a text column and what they decode to, which shows any loss."""
    with open(tokenizer, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    @arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _loaded(content.value)
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                ids = [np.frombuffer(pairs.encode(text or ""), np.int32) for text in batch.slice(start, TOGETHER).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                arrays = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array([pairs.decode(i.tolist()) for i in ids], pa.string())]
                yield pa.StructArray.from_arrays(arrays, names=["ids", "decoded"])

    return encode(text)


def text_of(spark: SparkSession, tokenizer: str, ids: Column) -> Column:
    """The texts that arrays of token ids stand for; a null array is an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _loaded(content.value)
        for batch in batches:
            ids, ends = batch.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(batch), 0).to_numpy())
            yield pa.array([pairs.decode(part.tolist()) for part in np.split(ids, ends[:-1])][: len(batch)], pa.string())

    return decode(ids)
