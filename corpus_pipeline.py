"""A training-data pipeline over a folder of corpus tables: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)`` with
the documents its predecessor kept and returns the documents it keeps; the
last one returns their token ids.  ``run`` applies them to ``documents`` and stores
the result of every stage as Parquet before the next one starts, so a lost
executor or a restart never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronomart.llm import stages
from chronomart.session import work_dir

STAGES = [
    ("quality classifier", stages.drop_low_quality),
    ("simhash near-dedup", stages.keep_one_of_near_duplicates),
    ("suffix-array dedup", stages.cut_repeated_passages),
    ("benchmark decontamination", stages.drop_contaminated),
    ("sentencepiece encoding", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document that passes all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
