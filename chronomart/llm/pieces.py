"""SentencePiece encoding and decoding by the most likely segmentation.

Pieces with log scores lie in a double-array trie; a Viterbi pass finds the
sequence of pieces with the highest total score.  Spaces are written as a marker
character, characters without a piece as their bytes, so decoding gives the text
back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MARKER = "▁"
#: A character without a piece costs this much more than the least likely piece.
UNKNOWN_PENALTY = 10.0
#: Different words a worker remembers the pieces of.
REMEMBERED = 600_000
#: Words up to this length are segmented many at once.
SHORT = 48
#: Characters of text whose words are looked up together.
CHUNK = 2_000_000


class DoubleArrayTrie:
    """Strings as paths in two arrays: from state ``s``, character code ``c`` leads to ``base[s] + c`` if ``check`` there is ``s``."""

    def __init__(self, entries: dict[str, int]):
        often = Counter(c for key in entries for c in key)  # frequent characters get small codes, which packs the arrays
        self.codes = {c: i + 1 for i, c in enumerate(sorted(often, key=lambda c: (-often[c], c)))}
        tree: dict = {}
        for key, value in entries.items():
            node = tree
            for c in key:
                node = node.setdefault(self.codes[c], {})
            node[0] = value
        self.base, self.check, self.value = [0], [0], [-1]
        todo, free = [(0, tree)], 2
        while todo:
            state, node = todo.pop()
            self.value[state] = node.pop(0, -1)
            if not node:
                continue
            codes = sorted(node)
            start = first = max(1, free - codes[0])
            while any(start + c < len(self.check) and self.check[start + c] >= 0 for c in codes):
                start += 1
            grow = start + codes[-1] + 1 - len(self.check)
            if grow > 0:
                self.base += [0] * grow
                self.check += [-1] * grow
                self.value += [-1] * grow
            self.base[state] = start
            for c in codes:
                self.check[start + c] = state
                todo.append((start + c, node[c]))
            if start - first > 32:  # few holes fit here any more: leave them
                free += (start - first) // 2
            while free < len(self.check) and self.check[free] >= 0:
                free += 1

        spare = max(self.codes.values(), default=0) + 1  # a step from any state stays inside the arrays
        self.base = np.array(self.base + [0] * spare)
        self.check = np.array(self.check + [-1] * spare)
        self.value = np.array(self.value + [-1] * spare)
        self.check[0] = -1

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which of the states have a child for their code, the children of those)."""
        following = self.base[states] + codes
        found = (codes > 0) & (self.check[following] == states)
        return found, following[found]


def _unit_pattern(pieces: list[str]) -> str:
    """A pattern for units of text that no piece reaches across, so that each can be segmented by itself.

    A unit is a run of letters and digits or of symbols, with the markers before
    it; where a piece joins the two kinds, the unit goes on with the whole next run.
    """
    if any(MARKER in p for p in pieces):
        return ".+"
    kind = re.compile(r"\w")
    joints = sorted({(a, b) for p in pieces for a, b in zip(p, p[1:]) if bool(kind.match(a)) != bool(kind.match(b))})
    if len(joints) > 50:
        return f"{MARKER}*[^{MARKER}]+|{MARKER}+"
    run = rf"(?:\w+|[^\w{MARKER}]+)"
    joined = "|".join(f"(?<={re.escape(a)})(?={re.escape(b)})" for a, b in joints)
    return rf"{MARKER}*{run}" + (f"(?:(?:{joined}){run})*" if joints else "") + f"|{MARKER}+"


class PieceModel:
    """Vocabulary of a SentencePiece model file, encoding by highest total log score.

    A file whose scores are merge ranks (whole numbers) has no likelihoods; its
    pieces then get the log frequency that Zipf's law gives their rank.
    """

    def __init__(self, content: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(source.get_piece_size())
        pieces = [source.id_to_piece(i) for i in ids]
        self.byte_ids = {int(pieces[i][3:-1], 16): i for i in ids if source.is_byte(i)}
        normal = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        scores = {i: source.get_score(i) for i in normal}
        if scores and all(s == int(s) for s in scores.values()):
            scores = {i: -log(2 - s) for i, s in scores.items()}
        self.unknown = source.unk_id()
        self.scores = np.array([scores.get(i, 0.0) for i in ids])
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.trie = DoubleArrayTrie({pieces[i]: i for i in normal})
        self.bytes = [b"" if source.is_control(i) else pieces[i].replace(MARKER, " ").encode() for i in ids]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.words = re.compile(_unit_pattern([pieces[i].lstrip(MARKER) for i in normal]), re.DOTALL)
        self.seen: dict[str, bytes] = {}

    def segment(self, words: list[str]) -> list[np.ndarray]:
        """Ids of the best segmentation of each word; among equal ones that with the longest last piece.

        All words advance together, one start position at a time.
        """
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        sizes = np.array([len(words[i]) for i in order])
        n, longest = len(words), int(sizes[0]) if words else 0
        codes = np.zeros((n, longest + 1), np.int64)
        for row, i in enumerate(order):
            codes[row, : sizes[row]] = [self.trie.codes.get(c, 0) for c in words[i]]
        best = np.full((n, longest + 1), -np.inf)
        back, last = np.zeros((n, longest + 1), np.int32), np.full((n, longest + 1), -1, np.int32)
        best[:, 0] = 0.0
        for start in range(longest):
            rows = np.arange(np.searchsorted(-sizes, -start))  # the words that are longer than start
            single, at, states = np.zeros(len(rows), bool), rows, np.zeros(len(rows), np.int64)
            for end in range(start + 1, longest + 1):
                found, states = self.trie.step(states, codes[at, end - 1])
                at = at[found]
                if not len(at):
                    break
                pieces = self.trie.value[states]
                whole = pieces >= 0
                if end == start + 1:
                    single[at[whole]] = True
                self._offer(best, back, last, at[whole], start, end, pieces[whole], self.scores[pieces[whole]])
            self._offer(best, back, last, rows[~single], start, start + 1, -1, self.unknown_score)
        result: list = [None] * n
        for row, i in enumerate(order):
            ids, end, starts, pieces = [], int(sizes[row]), back[row].tolist(), last[row].tolist()
            while end:
                start = starts[end]
                if pieces[end] >= 0:
                    ids.append(pieces[end])
                elif self.byte_ids:
                    ids += [self.byte_ids.get(b, self.unknown) for b in reversed(words[i][start:end].encode())]
                else:
                    ids.append(self.unknown)
                end = start
            result[i] = np.array(ids[::-1], np.int32)
        return result

    @staticmethod
    def _offer(best, back, last, rows, start, end, pieces, scores) -> None:
        """Take a piece from ``start`` to ``end`` in the rows where it gives a higher total."""
        total = best[rows, start] + scores
        better = total > best[rows, end]
        rows = rows[better]
        best[rows, end], back[rows, end] = total[better], start
        last[rows, end] = pieces if np.isscalar(pieces) else pieces[better]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        found, at = [], 0
        while at < len(texts):
            part, size = [], 0
            while at < len(texts) and (not part or size + len(texts[at]) <= CHUNK):
                part.append(self.words.findall((" " + texts[at]).replace(" ", MARKER)) if texts[at] else [])
                size += len(texts[at])
                at += 1
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
            new = {w for words in part for w in words if w not in self.seen}
            for words in ([w for w in new if len(w) <= SHORT], *([w] for w in new if len(w) > SHORT)):
                self.seen.update((w, ids.tobytes()) for w, ids in zip(words, self.segment(words)))
            found += [np.frombuffer(b"".join(map(self.seen.__getitem__, words)), np.int32) for words in part]
            for w in [w for w in new if len(w) > SHORT]:
                del self.seen[w]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids: bytes are joined, markers become spaces, the leading one is dropped."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _model(content: bytes) -> PieceModel:
    """The model of a worker process, kept between its tasks with the words it has seen."""
    return PieceModel(content)


def encoded(spark, model_file: str, text: Column) -> Column:
    """Struct ``(piece_ids, decoded)`` of a text column; a null text is empty.

    ``decoded`` tells whether decoding the ids gives exactly the text; only texts
    that hold the marker character themselves do not come back.
    """
    with open(model_file, "rb") as file:
        content = file.read()
    shared = spark.sparkContext.broadcast(content)

    @arrow_udf("struct<piece_ids:array<int>,decoded:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            ids = model.encode(texts)
            offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, values), pa.array([model.decode(i) == t for i, t in zip(ids, texts)])], names=["piece_ids", "decoded"]
            )

    return encode(text)
