"""Shared inputs of the jobs: typed, cleaned and scored tables from a data folder.

Every function takes the folder holding the landed Parquet tables
(``invoice_lines``, ``excluded_codes``, ``segment_rules``, ``workbooks``) and
returns a lazy DataFrame; nothing is computed until a job acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_COUNTRY, DEFAULT_SNAPSHOT, NOTEBOOK, PIPELINE, Profile, profile_named
from tillroll.operators import cleaning, rfm
from tillroll.sources import tables


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.raw_transactions(tables.read_invoice_lines(spark, data_dir))


def cleaning_input(spark: SparkSession, data_dir: str, profile: Profile | str = PIPELINE) -> DataFrame:
    """The table a profile cleans: typed raw lines, or the notebook's unrounded lines."""
    p = profile_named(profile)
    lines = tables.read_invoice_lines(spark, data_dir)
    return cleaning.raw_transactions(lines) if p.cents else cleaning.notebook_lines(lines)


def excluded_codes(spark: SparkSession, data_dir: str, profile: Profile | str = PIPELINE) -> list[str]:
    return tables.read_excluded_codes(spark, data_dir) if profile_named(profile).product_rules else []


def cleaned(spark: SparkSession, data_dir: str, profile: Profile | str = PIPELINE,
            country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    p = profile_named(profile)
    return cleaning.clean_transactions(cleaning_input(spark, data_dir, p), excluded_codes(spark, data_dir, p),
                                       p, country)


def metrics(spark: SparkSession, data_dir: str, profile: Profile | str = PIPELINE,
            country: str = DEFAULT_COUNTRY, snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    return rfm.rfm_metrics(cleaned(spark, data_dir, profile, country), snapshot, profile)


def scores(spark: SparkSession, data_dir: str, profile: Profile | str = PIPELINE,
           country: str = DEFAULT_COUNTRY, snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    rules = tables.read_segment_rules(spark, data_dir)
    return rfm.score_rfm(metrics(spark, data_dir, profile, country, snapshot), rules, profile)


def notebook_scores(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
                    snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    return scores(spark, data_dir, NOTEBOOK, country, snapshot)
