"""From raw documents to packed training sequences.

Each stage takes what the one before kept. ``run`` writes every stage's result as
a table of its own in the shared folder, so a stage is computed once and a failed
run has lost only the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm.credentials import redacted_documents
from strata.llm.decontamination import clean_documents
from strata.llm.near_duplicates import first_of_each_group
from strata.llm.packing import pack, token_pieces
from strata.llm.quality import kept_documents
from strata.llm.staging import read_table, stage
from strata.llm.tokens import TOKENIZER_FILE


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without short, repetitive and garbled documents."""
    return kept_documents(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return first_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that share ten words in a row with a benchmark item."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return redacted_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


STAGES = [
    ("quality rules", quality_rules),
    ("near deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
