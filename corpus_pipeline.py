"""Prepares a text corpus for language-model training, from raw documents to token records.

Stages run in order.  Each takes what the one before kept, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabvote.llm import contamination, mixing, quality, records, simhash
from tabvote.session import fresh_dir
from tabvote.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, quality.trusted_documents(spark, folder))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return contamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the source weights; some come twice."""
    return mixing.mix_sources(docs)


def token_records(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token records of all documents, read back from their files."""
    return records.tokenize_to_records(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token records", token_records),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``<folder>/documents.parquet``; each result is a table in the shared folder."""
    docs = read_table(spark, folder, "documents")
    out = fresh_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
