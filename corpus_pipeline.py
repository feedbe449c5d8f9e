"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns the columns of ``documents``; the last returns
where each piece of text lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.config import materialize
from gridtally.llm import mixing, ngram_join, packing, secrets, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not take for toxic."""
    return toxicity.keep_civil(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80% or more."""
    return ngram_join.one_of_each_group(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secrets.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeats are rows of their own."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
