"""From raw documents to token files.

Each stage takes the documents that the one before kept, and the folder with the tables ``labels`` and ``benchmark``. All
but the last return documents with the same columns. ``run`` writes each result as Parquet to the shared folder and reads
it back, so a stage never repeats the work of those before it. The stages let the session hand texts to Python in small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.llm.contamination import drop_leaking
from metrolens.llm.mixture import sample_mixture
from metrolens.llm.near_duplicates import one_of_each_class
from metrolens.llm.tables import read_table, small_batches, stored
from metrolens.llm.token_files import tokens_of
from metrolens.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.5."""
    small_batches(spark)
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of copies and near copies."""
    small_batches(spark)
    return one_of_each_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    small_batches(spark)
    return drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with the wanted shares of sources, languages and topics."""
    return sample_mixture(docs).select("row.*")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the documents, and where each document lies in them."""
    small_batches(spark)
    return tokens_of(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark passages", without_benchmark),
    ("mixture", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
