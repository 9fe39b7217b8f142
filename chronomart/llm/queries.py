"""The corpus operators applied to a folder of corpus tables.

Every function takes ``(spark, folder)`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.byte_pairs import token_ids_and_text
from chronomart.llm.decontamination import contamination
from chronomart.llm.html import page_text
from chronomart.llm.licenses import license_matches
from chronomart.llm.pieces import encoded
from chronomart.llm.quality import quality_score, train
from chronomart.llm.repeats import cut, mark_repeats
from chronomart.llm.simhash import near_duplicate_groups
from chronomart.llm.tokens import count_tokens
from chronomart.llm.top_k import top_k
from chronomart.llm.toxicity import build_index, toxicity_score
from chronomart.session import cache_dir

SIMHASH_SHINGLE = 3
SIMHASH_MAX_BITS = 2
#: Scores from here on count as the positive label.
ACCEPT = 0.3
#: Longest document in tokens that a training context takes whole.
TOKEN_LIMIT = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), SIMHASH_SHINGLE, SIMHASH_MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def fold(column: str, folds: int) -> F.Column:
    """Which of ``folds`` parts an id belongs to, by the CRC-32 of its text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of every fifth fold are never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document with the examples it rests on; one fold of four is never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    vocabulary, index = build_index(docs, labels.where(fold("doc_id", 4) != 2))
    scored = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity_score(spark, vocabulary, index, F.col("text")).alias("found"))
    score = F.col("found.score")
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= ACCEPT).cast("int").alias("predicted"), F.col("found.evidence").alias("evidence"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice inside a document with its similarity to the licence's template."""
    return license_matches(table(spark, folder, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context."""
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), cache_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its text."""
    found = encoded(spark, tokenizer_file("piece_bpe_32k.model"), F.col("text"))
    return (
        table(spark, folder, "documents")
        .select("doc_id", found.alias("found"))
        .select("doc_id", "found.piece_ids", F.size("found.piece_ids").alias("n_pieces"), "found.decoded")
    )


def byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the text that they decode to."""
    file = tokenizer_file("byte_bpe_50k.json")
    found = table(spark, folder, "documents").select("doc_id", token_ids_and_text(spark, file, F.col("text")).alias("found"))
    return found.select("doc_id", "found.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much of it lies in strings of 200 bytes that occur again, and a digest of the rest."""
    marked = mark_repeats(table(spark, folder, "documents").select("doc_id", "text"), length=200)
    cuts = marked.select("doc.doc_id", cut(F.col("doc.text"), F.col("spans")).alias("cut"))
    return cuts.select(
        "doc_id",
        F.col("cut.n_bytes").alias("n_bytes"),
        (F.col("cut.n_bytes") - F.octet_length("cut.kept")).alias("n_removed"),
        F.size("cut.spans").cast("long").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many of its words lie inside benchmark passages, and a digest of the items found."""
    hits = contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    n_hit = F.size("found.hit_words").cast("long")
    return hits.select(
        "doc.doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
