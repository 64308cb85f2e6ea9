"""Preparation of a training corpus: from raw documents to sampled token sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last returns token sequences. Every stage's
result is written as Parquet to shared storage and read again by the next, so
a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, jobs, line_dedup, simhash_dedup, site_quality
from tillroll.session import work_dir
from tillroll.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose style, source and section speak for poor quality."""
    return site_quality.keep_good(docs, site_quality.train(docs, read_table(spark, data_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of repeated multi-line passages out of the texts."""
    return line_dedup.remove_repeated_lines(docs, length_col="n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def sample_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut each document into pieces in two random ways."""
    return jobs.sample_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding and decoding", sample_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the stored result of the last."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
