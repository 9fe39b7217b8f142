"""Stages of the training-data pipeline: each takes the documents its predecessor kept.

All but the last return the columns of their input.  Rows without a ``doc_id`` cannot
be told apart and stay; rows that share one are one document and stay or go
together.  Null texts are treated as empty ones, and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.decontamination import contamination
from chronomart.llm.pieces import encoded
from chronomart.llm.quality import quality_score, train
from chronomart.llm.queries import ACCEPT, SIMHASH_MAX_BITS, SIMHASH_SHINGLE, fold, table, tokenizer_file
from chronomart.llm.repeats import mark_repeats, remaining_text
from chronomart.llm.simhash import near_duplicate_groups


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train(docs, table(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    return docs.where(quality_score(spark, model, docs["text"]) >= ACCEPT)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = near_duplicate_groups(docs, SIMHASH_SHINGLE, SIMHASH_MAX_BITS)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages of 200 bytes or more that occur elsewhere; ``n_chars`` follows the text."""
    marked = mark_repeats(docs, length=200)
    kept = marked.select("doc", F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(remaining_text(F.col("doc.text"), F.col("spans"))).alias("kept"))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return kept.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return contamination(docs, table(spark, folder, "benchmark")).where(F.size("found.hit_words") == 0).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, ready for training."""
    found = encoded(spark, tokenizer_file("piece_bpe_32k.model"), docs["text"])
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.piece_ids", F.size("found.piece_ids").alias("n_pieces"))
