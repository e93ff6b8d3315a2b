"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the documents that its predecessor kept and the folder of
the stored tables.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import byte_codec, decontaminate, quality, simhash
from tidemark.llm.batches import new_folder


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a test item of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the documents that are left."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_codec.encode_documents(docs, ranks)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on the documents table; each result is stored before the next begins."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
