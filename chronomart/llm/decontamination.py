"""Benchmark decontamination: find benchmark passages in documents by multi-pattern search.

A benchmark item is cut into windows of ``WINDOW`` consecutive words; a shorter
item is one window.  Documents are searched for all windows at once with the
Wu-Manber scheme over words: a shift table on blocks of two words says how far
the search may jump, the last block of a window selects the few windows that
can end there, and direct comparison confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chronomart.llm.frames import stored, utf8, words

WINDOW = 10
#: Words of benchmark text whose search tables are shipped to the executors at once.
BLOCK_WORDS = 1_000_000


class WindowIndex:
    """Search tables for all windows of some items, one set of tables per window length."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW):
        patterns: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            w = words(text)
            size = min(window, len(w))
            for i in range(len(w) - size + 1 if size else 0):
                patterns[size][tuple(w[i : i + size])].add(item)
        self.tables = []
        for size, found in sorted(patterns.items()):
            block = min(2, size)
            shift: dict[tuple, int] = {}
            buckets: dict[tuple, dict[tuple, set[str]]] = defaultdict(dict)
            for pattern, items_of in found.items():
                for i in range(size - block + 1):
                    key = pattern[i : i + block]
                    shift[key] = min(shift.get(key, size), size - block - i)
                buckets[pattern[-block:]][pattern] = items_of
            self.tables.append((size, block, shift, dict(buckets)))

    def occurrences(self, text_words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, length, items) of every occurrence of every window."""
        n = len(text_words)
        for size, block, shift, buckets in self.tables:
            far, jump = size - block + 1, shift.get
            end = size
            while end <= n:
                key = (text_words[end - 2], text_words[end - 1]) if block == 2 else (text_words[end - 1],)
                step = jump(key, far)
                if step:
                    end += step
                    continue
                items = buckets[key].get(tuple(text_words[end - size : end]))
                if items:
                    yield end - size, size, items
                end += 1


def window_indexes(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> Iterator[WindowIndex]:
    """Search tables over all items, in blocks of bounded size.

    Items arrive one partition at a time, so the driver holds no more than a
    partition and a block's tables, however long the benchmark is.
    Items without an id or without words have no windows.
    """
    block, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(item_id).isNotNull() & F.col(text).isNotNull())
    for item, body in rows.toLocalIterator():
        block.append((item, body.encode()))
        size += len(words(block[-1][1]))
        if size >= BLOCK_WORDS:
            yield WindowIndex(block, window)
            block, size = [], 0
    if block:
        yield WindowIndex(block, window)


def _search(spark, index: WindowIndex):
    shared = spark.sparkContext.broadcast(index)

    @arrow_udf("struct<n_words:bigint,hit_words:array<int>,item_ids:array<string>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = shared.value
        for batch in batches:
            counts, hits, items = [], [], []
            for text in utf8(batch):
                w = words(text)
                hit, found = set(), set()
                for start, size, of in tables.occurrences(w):
                    hit.update(range(start, start + size))
                    found |= of
                counts.append(len(w))
                hits.append(sorted(hit))
                items.append(sorted(found))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=["n_words", "hit_words", "item_ids"],
            )

    return search


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` a struct ``doc`` of its columns and a struct ``found`` of ``(n_words, hit_words, item_ids)``.

    ``hit_words`` are the positions of the words inside any occurrence of a
    benchmark window, ``item_ids`` the items whose windows occur, sorted as
    strings.  A null or empty text, and an empty benchmark, give no hits.

    A benchmark of more than one block is searched for block by block, and the
    documents are stored in between, so workers hold one block's tables at a time.
    """
    spark, marked = docs.sparkSession, None
    for index in window_indexes(benchmark, window=window):
        marked = _with_block(docs, marked, text, _search(spark, index))
    return _with_block(docs, None, text, _search(spark, WindowIndex([]))) if marked is None else marked


def _with_block(docs: DataFrame, marked: DataFrame | None, text: str, search) -> DataFrame:
    """``marked`` (nothing before the first block) with the hits of one more block."""
    if marked is None:
        return docs.select(F.struct("*").alias("doc"), search(docs[text]).alias("found"))
    both = stored(marked, "searched-documents").select("doc", "found", search(F.col("doc")[text]).alias("more"))
    return both.select(
        "doc",
        F.struct(
            F.col("found.n_words").alias("n_words"),
            F.array_sort(F.array_union("found.hit_words", "more.hit_words")).alias("hit_words"),
            F.array_sort(F.array_union("found.item_ids", "more.item_ids")).alias("item_ids"),
        ).alias("found"),
    )
