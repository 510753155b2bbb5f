"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept, as a table with the columns of
``documents``; the last returns the places of the remaining documents in training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ingestkit.llm.decontaminate import drop_contaminated
from ingestkit.llm.jaccard import keep_one_of_each
from ingestkit.llm.packing import pack_documents, packing_report, tokenizer_path
from ingestkit.llm.quality_model import fit_quality_model, keep_good_quality
from ingestkit.llm.secrets import redact_secrets
from ingestkit.session import run_dir
from ingestkit.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, accepts."""
    return keep_good_quality(docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets redacted."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents in sequences of 2048 tokens."""
    return packing_report(pack_documents(docs, tokenizer_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the stored result of the last."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
