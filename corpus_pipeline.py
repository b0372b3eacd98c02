"""Prepares a text corpus for training, from raw documents to packed token sequences.

Each stage takes the documents that the stage before it kept. Stages are
written as Parquet and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.packing import pack_documents
from tillstream.llm.quality import keep_good_documents
from tillstream.llm.secrets import mask_secrets
from tillstream.llm.tokens import tokenizer_path
from tillstream.session import new_work_dir
from tillstream.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of fixed length, with their ids."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("sequence packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences' pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
