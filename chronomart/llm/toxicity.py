"""Toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over all words of the labelled examples.  Words count
for more, the more clearly the examples tie them to toxicity, but none is left
out, so that a copy of an example always finds it.  The nearest examples by exact
cosine come from a block-max inverted index: similar examples lie in one block, a
long list knows its highest weight in every block, and a block is opened only if
these maxima leave room for a nearer neighbour.  The neighbours vote with their
similarities, and they are the evidence for the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chronomart.llm.quality import labelled_sample

#: Labelled examples an index is built from at most.
EXAMPLES = 8000
NEIGHBOURS = 15
#: Examples in a block of a long list; at least as many as the neighbours sought.
BLOCK = 64
#: So many of the most frequent terms have long lists with block maxima; the lists of all others are read whole.
FREQUENT = 768
#: Texts searched for at once; a block is read once for all of them that need it.
TOGETHER = 64
#: Telling word beginnings of these lengths are terms beside whole words, which covers inflected forms.
STEMS = range(4, 9)
#: Standard deviations by which a telling term is more frequent in toxic examples than chance explains.
ASSOCIATION = 6.0
#: Different words a worker remembers the terms of.
REMEMBERED = 400_000

_WORD = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list[str]:
    return [word + "$"] + [word[:n] for n in STEMS if n <= len(word)]


#: The different terms of a text and how often each occurs.
Terms = tuple[np.ndarray, np.ndarray]


class TermCounts(dict):
    """Counts a vocabulary's terms in texts; remembers the term of every word it has seen, -1 if it has none."""

    def __init__(self, vocabulary: dict[str, int]):
        self.vocabulary = vocabulary
        self.heads = {t[: STEMS[0]] for t in vocabulary if t[-1] != "$"}
        self.beginnings: dict[str, list[int]] = {}

    def __missing__(self, word: str) -> int:
        if word[: STEMS[0]] in self.heads:
            parts = [self.vocabulary[t] for t in word_terms(word)[1:] if t in self.vocabulary]
            if parts:
                self.beginnings[word] = parts
        self[word] = whole = self.vocabulary.get(word + "$", -1)
        return whole

    def count(self, text: str) -> Terms:
        if len(self) > REMEMBERED:
            self.clear()
            self.beginnings.clear()
        words = Counter(_WORD.findall(text.lower()))
        terms = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        counts = np.fromiter(words.values(), np.int64, len(words))[terms >= 0]
        parts: Counter = Counter()
        for word in filter(self.beginnings.__contains__, words):
            for term in self.beginnings[word]:
                parts[term] += words[word]
        return np.append(terms[terms >= 0], np.array(list(parts), np.int64)), np.append(counts, np.array(list(parts.values()), np.int64))


def association(hits: int, total: int, share: float) -> float:
    """Log-likelihood ratio of a term's own share of toxic examples to the ``share`` of all; 0 if it isn't higher."""
    own = hits / total
    if own <= share:
        return 0.0
    return hits * log(own / share) + ((total - hits) * log((1 - own) / (1 - share)) if hits < total else 0.0)


def example_terms(texts: list[str], labels: list[int]) -> tuple[dict[str, int], np.ndarray, set[int]]:
    """All words of the examples and their telling beginnings, numbered in alphabetical order.

    With them come their weights, 1 and the association with label 1, and the numbers of the telling
    terms: those significantly more frequent in examples with label 1.
    """
    total, positive = Counter(), Counter()
    for text, label in zip(texts, labels):
        terms = {t for w in set(_WORD.findall(text.lower())) for t in word_terms(w)}
        total.update(terms)
        if label:
            positive.update(terms)
    n, share = len(texts), sum(labels) / max(1, len(texts))
    telling = set()
    for term, hits in positive.items():
        expected = total[term] * share
        spread = sqrt(expected * (1 - share) * (1 - total[term] / (n + 1)) + 1e-9)
        if hits >= 3 and (hits - expected) / max(spread, 1e-9) >= ASSOCIATION:
            telling.add(term)
    vocabulary = {t: i for i, t in enumerate(sorted(t for t in total if t[-1] == "$" or t in telling))}
    weights = np.array([1 + association(positive[t], total[t], share) for t in vocabulary])
    return vocabulary, weights, {vocabulary[t] for t in telling}


class ExampleIndex:
    """Block-max inverted index over unit vectors of labelled examples ``(id, label, terms)``.

    ``weights`` has one number per term; ``prior`` is the score of a text that resembles no example.
    """

    def __init__(self, weights: np.ndarray, examples: list[tuple[int, int, Terms]], prior: float = 0.05):
        self.weights, self.prior = weights, prior
        told = [(i, y, *self._unit(c)) for i, y, c in examples if len(c[0])]
        # Examples with the same heaviest term lie side by side, and those of like length among them.
        told.sort(key=lambda e: (e[2][np.argmax(e[3])], len(e[2]), e[0]))
        self.ids = np.array([i for i, _, _, _ in told], np.int64)
        self.labels = np.array([y for _, y, _, _ in told], np.float64)
        self.blocks = -(-len(told) // BLOCK)
        terms = np.concatenate([np.zeros(0, np.int64), *(t for _, _, t, _ in told)])
        held = np.repeat(np.arange(len(told), dtype=np.int32), [len(t) for _, _, t, _ in told])
        values = np.concatenate([np.zeros(0), *(v for _, _, _, v in told)]).astype(np.float32)
        frequent = np.argsort(-np.bincount(terms, minlength=len(weights)), kind="stable")[:FREQUENT]
        self.row = np.full(len(weights), -1, np.int32)
        self.row[frequent] = np.arange(len(frequent))
        long = self.row[terms] >= 0
        lists = np.zeros((len(frequent), self.blocks * BLOCK), np.float32)
        lists[self.row[terms[long]], held[long]] = values[long]
        self.lists = np.ascontiguousarray(lists.reshape(len(frequent), self.blocks, BLOCK).swapaxes(0, 1))
        self.maxima = self.lists.max(axis=2).T
        terms, held, values = terms[~long], held[~long], values[~long]
        order = np.argsort(terms, kind="stable")
        self.held, self.values = held[order], values[order]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=len(weights)))))

    def _unit(self, counts: Terms) -> Terms:
        """Terms of a text and their weights, scaled to unit length."""
        terms, n = counts
        values = (1 + np.log(n)) * self.weights[terms]
        return terms, values / max(1e-300, sqrt(values @ values))

    def vector(self, counts: Terms) -> dict[int, float]:
        terms, values = self._unit(counts)
        return dict(zip(terms.tolist(), values.tolist()))

    def nearest(self, texts: list[Terms], k: int = NEIGHBOURS) -> list[list[tuple[float, int]]]:
        """Per text the ``k`` examples of highest cosine above 0, as (cosine, place), ties to the smaller id."""
        weights = np.zeros((len(texts), len(self.maxima)), np.float32)
        cosines = np.zeros((len(texts), self.blocks, BLOCK), np.float32)
        if not cosines.size:
            return [[] for _ in texts]
        for at, (terms, values) in enumerate(map(self._unit, texts)):
            rows = self.row[terms]
            weights[at, rows[rows >= 0]] = values[rows >= 0]
            first, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
            places = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            short = np.bincount(self.held[places], self.values[places] * np.repeat(values, sizes), self.blocks * BLOCK)
            cosines[at] = short.reshape(-1, BLOCK)
        bounds = weights @ self.maxima + cosines.max(axis=2)

        def read(needed: np.ndarray) -> None:
            for block in np.flatnonzero(needed.any(axis=0)):
                who = np.flatnonzero(needed[:, block])
                cosines[who, block] += weights[who] @ self.lists[block]

        # The most promising block tells how near an example must be for the other blocks to matter.
        best = bounds.argmax(axis=1)
        first = np.arange(self.blocks) == best[:, None]
        read(first)
        least = np.partition(cosines[np.arange(len(texts)), best], -k, axis=1)[:, [-k]]
        read(~first & (bounds > 0) & (bounds >= least - 1e-5))  # rounding must not close a block
        return [self._highest(row, k) for row in cosines.reshape(len(texts), -1)]

    def _highest(self, cosines: np.ndarray, k: int) -> list[tuple[float, int]]:
        least = np.partition(cosines, -k)[-k] - 1e-6
        places = np.flatnonzero((cosines >= least) & (cosines > 1e-9))
        order = np.lexsort((self.ids[places], -cosines[places].round(6)))[:k]
        return list(zip(cosines[places[order]].tolist(), places[order].tolist()))

    def score(self, texts: list[Terms]) -> list[tuple[float, list[int]]]:
        """Per text the similarity-weighted share of label 1 among the neighbours, drawn to the prior when they are far; their ids."""
        scores = []
        for start in range(0, len(texts), TOGETHER):
            for near in self.nearest(texts[start : start + TOGETHER]):
                weight = sum(s * s for s, _ in near)
                vote = sum(s * s * self.labels[at] for s, at in near)
                scores.append((float((vote + 0.5 * self.prior) / (weight + 0.5)), [int(self.ids[at]) for _, at in near]))
        return scores


def build_index(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = EXAMPLES) -> tuple[dict[str, int], ExampleIndex]:
    """Vocabulary and index from at most ``rows`` labelled examples; document frequencies count all of ``docs``."""
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, label, rows).orderBy("id").toArrow().to_pydict()
    texts = [t or "" for t in sample["text"]]
    vocabulary, weights, telling = example_terms(texts, sample["label"])
    shared = spark.sparkContext.broadcast(vocabulary)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, found = TermCounts(shared.value), np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            found[-1] += len(batch)
            for text in batch.column("text").to_pylist():
                found[terms.count(text or "")[0]] += 1
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(found[used])], names=["term", "n"])

    counted = docs.select(F.col("text")).mapInArrow(frequencies, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(vocabulary) + 1)
    found[counted["term"].to_numpy()] = counted["n"].to_numpy()
    idf = 1 + np.log((found[-1] + 1) / (found[:-1] + 1))
    terms = TermCounts(vocabulary)
    examples = [(i, y, terms.count(t)) for i, y, t in zip(sample["id"], sample["label"], texts)]
    silent = [y for _, y, c in examples if telling.isdisjoint(c[0].tolist())]
    return vocabulary, ExampleIndex(idf * weights, examples, (sum(silent) + 0.5) / (len(silent) + 10))


def toxicity_score(spark, vocabulary: dict[str, int], index: ExampleIndex, text: Column) -> Column:
    """Struct ``(score, evidence)`` of a text column: 0 to 1, and the ids of the neighbours that voted.

    Texts that share no word with any example, null and empty ones among them, have no
    neighbours and score what examples without telling terms were labelled on average.
    """
    shared = spark.sparkContext.broadcast((vocabulary, index))

    @arrow_udf("struct<score:double,evidence:array<bigint>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms, examples = TermCounts(shared.value[0]), shared.value[1]
        for batch in batches:
            texts = batch.to_pylist()
            found = [f for at in range(0, len(texts), TOGETHER) for f in examples.score([terms.count(t or "") for t in texts[at : at + TOGETHER]])]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))], names=["score", "evidence"]
            )

    return score(text)
