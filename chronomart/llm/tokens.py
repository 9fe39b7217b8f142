"""Token counts with a cache of counts by content digest and tokenizer version.

A text is encoded once per tokenizer version, however often it occurs: digests
of all texts are joined to the stored counts, only the different texts that are
missing are encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronomart.llm.byte_pairs import SPLIT, BytePairs, printable_bytes
from chronomart.llm.frames import text_digest
from chronomart.storage import read_or_empty

CACHE_SCHEMA = "version string, digest binary, n_tokens bigint"

#: Part of every cached count's version; raised whenever this module may count the same text differently.
COUNTING = b"2"


def _byte_level(model: dict):
    """A tiktoken encoding with the same tokens as a byte-level BPE file, or None if the file is of another kind."""
    import tiktoken

    pre = model.get("pre_tokenizer") or {}
    plain = pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)
    if not plain or model.get("normalizer") or model["model"].get("type") != "BPE":
        return None
    vocabulary, to_byte = model["model"]["vocab"], printable_bytes()
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    # Ranks decide merges here, so the file's merges must come in the order of their results' ids.
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    if merged != sorted(merged) or len(ranks) != 256 + len(merged):
        return None
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts for a tokenizer file: ``.json``, ``.tiktoken`` or ``.model``."""
    if name.endswith(".tiktoken"):
        import tiktoken

        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [len(encoding.encode_ordinary(t)) for t in texts]
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if encoding := _byte_level(json.loads(content)):

        @lru_cache(maxsize=1)
        def patient() -> BytePairs:
            return BytePairs(content.decode())

        def count(text: str) -> int:
            try:
                return len(encoding.encode(text, allowed_special="all"))
            except ValueError:  # white space by the hundred thousand exhausts the stack of tiktoken's regular expressions
                return len(patient().encode(text)) // 4

        return lambda texts: [count(t) for t in texts]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` per row of ``docs``; ``tokenizer`` is a file's path, ``cache`` a shared folder.

    A null text counts as an empty one.  Copies shuffle one text per task and
    are encoded once.  Counting the same texts again with the same tokenizer
    encodes nothing.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    version = hashlib.sha256(COUNTING + content).hexdigest()
    model = spark.sparkContext.broadcast((os.path.basename(tokenizer), content))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(*model.value)
        for batch in batches:
            n = count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch([pa.array([version] * len(n)), batch.column("digest"), pa.array(n, pa.int64())], names=["version", "digest", "n_tokens"])

    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(text_digest(F.col(text)).alias("digest"), body.alias("text"))
    marked = docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest"), F.octet_length(body).cast("long").alias("n_bytes"))

    def known() -> DataFrame:
        return read_or_empty(spark, cache, StructType.fromDDL(CACHE_SCHEMA)).where(F.col("version") == version).select("digest", "n_tokens")

    missing = texts.groupBy("digest").agg(F.first("text").alias("text")).join(known(), "digest", "left_anti")
    missing.mapInArrow(encode, CACHE_SCHEMA).write.parquet(f"{cache}/run={uuid.uuid4().hex}")  # runs at once don't share an output folder
    # Two runs at once may both append a text's count; the counts are equal.
    counts = known().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return marked.join(counts, "digest", "left").select("doc_id", "n_bytes", "n_tokens")
