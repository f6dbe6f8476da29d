"""From raw documents to training text: filter, deduplicate, decontaminate, mask secrets, tokenize."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsmith.llm.decontamination import without_contaminated
from barsmith.llm.near_duplicates import first_of_each_group
from barsmith.llm.quality import good_documents
from barsmith.llm.secret_scan import without_secrets
from barsmith.llm.subwords import sample_pieces
from barsmith.llm.tables import read
from barsmith.sources.workspace import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no noteworthy part of the benchmark."""
    return without_contaminated(docs, read(spark, tables_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return without_secrets(docs)


def subword_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return sample_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("subword_pieces", subword_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written to the shared folder and read again."""
    folder = run_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
