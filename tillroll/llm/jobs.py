"""The corpus operators over a folder of tables, with production settings.

Each job takes ``(spark, data_dir)``, reads whole tables ``<name>.parquet`` and
returns a DataFrame. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (collocations, decontamination, exact_search, hidden_markov, license_scan, line_dedup,
                          odd_sketches, piece_sampling, simhash_dedup, site_quality, token_counts, toxicity)
from tillroll.sources.tables import read_table

TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(of: int) -> Column:
    """Whether a document belongs to the held-out fold, one in ``of``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of == 1


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 exact best matches of every twentieth embedding among all others."""
    return exact_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~_fold(3)))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", _fold(3).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def piece_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document, and the length of the text each decodes to."""
    return sample_pieces(read_table(spark, data_dir, "documents"))


def sample_pieces(docs: DataFrame) -> DataFrame:
    """(doc_id, sample, log_prob, inclusion, pieces, n_chars) with two samples of each text."""
    model = tokenizer_file("piece_bpe_32k.model")
    sampled = piece_sampling.sample_segmentations(docs, model, decoded="decoded")
    return sampled.withColumn("n_chars", F.char_length("decoded").cast("long")).drop("decoded")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under independent words and under a hidden Markov model."""
    scored = hidden_markov.score_likelihood(read_table(spark, data_dir, "documents"), ~_fold(5))
    return scored.select("doc_id", _fold(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages inside documents, the best match for each document and item."""
    return decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of multi-line passages that repeat."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"), length_col="n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document; fingerprints within three bits link."""
    groups = simhash_dedup.simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its style and the standing of its source and language section."""
    docs = read_table(spark, data_dir, "documents")
    scored = site_quality.score_quality(docs, site_quality.train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", "source", "lang", "quality.*", (F.col("quality.score") >= 0.5).alias("keep"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best, among those that occur 100 times."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), least=100, top=2000)


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by shared five-word shingles, 85% or more of both texts, and whether it is the one to keep."""
    groups = odd_sketches.overlap_groups(read_table(spark, data_dir, "documents"), percent=85, shingle_words=5)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
