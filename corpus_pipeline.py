"""Prepare a document table for language-model training.

The stages run in order, each on what the one before kept: toxic documents go,
recurring lines are dropped, one document of each near-duplicate group stays,
documents that hold benchmark items go, and the rest is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aloft.llm import benchmarks, lines, sentencepieces, simhash, toxicity
from aloft.llm.common import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, judged by a lexicon learned from the labelled ones."""
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit_lexicon(toxicity.labelled_texts(docs, labels)))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return lines.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return benchmarks.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining documents and check that they decode to the same text."""
    return sentencepieces.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
