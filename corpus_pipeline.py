"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on every document that the stage
before it kept, and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

import os
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import lines, packing, pii, quality, simhash, text
from vigil.session import store_path


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that several of them share."""
    return lines.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def pseudonymous(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data."""
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can undo pseudonyms made with the published example key", stacklevel=2)
    return pii.without_personal_data(docs, key or pii.EXAMPLE_KEY)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", good_quality),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("personal_data", pseudonymous),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = store_path(spark, "corpus", uuid.uuid4().hex)
    docs = text.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
