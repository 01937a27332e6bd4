"""From raw documents to training batches: grade, clean, deduplicate, decontaminate, pack.

Every stage gets the documents that the one before it kept and returns those that it keeps; the last
one returns the batches. Stages are written as Parquet in between, so that a lost executor costs a
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.llm.decontamination import drop_contaminated
from tablewise.llm.near_duplicates import drop_near_duplicates
from tablewise.llm.packing import pack_by_length
from tablewise.llm.passages import drop_repeated_passages
from tablewise.llm.quality import keep_good_texts, train_on_labels
from tablewise.session import run_dir
from tablewise.sources.tables import read_table


def grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor and toxic documents, as a model of the labelled ones sees them."""
    return keep_good_texts(docs, train_on_labels(docs, read_table(spark, sf_dir, "labels")))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete long passages that an earlier document has."""
    return drop_repeated_passages(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every document into a batch of like lengths."""
    return pack_by_length(docs)


STAGES = [
    ("quality grades", grade),
    ("repeated passages", clean),
    ("near duplicates", deduplicate),
    ("benchmark passages", decontaminate),
    ("length batches", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents; returns the batches."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
