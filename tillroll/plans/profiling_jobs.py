"""Profiling and validation jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import NOTEBOOK, SQL
from tillroll.operators import cleaning, names, profiling
from tillroll.plans import inputs
from tillroll.sources import tables


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values(inputs.raw_transactions(spark, data_dir))


def raw_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_overview(inputs.raw_transactions(spark, data_dir))


def describe_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of raw quantities and unrounded prices (NaN taken as null)."""
    lines = inputs.cleaning_input(spark, data_dir, NOTEBOOK)
    return profiling.describe(lines, ("quantity", "unit_price"))


def describe_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = inputs.scores(spark, data_dir, NOTEBOOK)
    return profiling.describe(scores, ("recency_days", "frequency", "monetary_value"))


def cancellation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cancellation_count(tables.read_invoice_lines(spark, data_dir))


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.violation_counts(inputs.cleaned(spark, data_dir, SQL))


def cleaned_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cleaned_overview(inputs.cleaned(spark, data_dir, SQL))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and SQL-cleaned row counts from one scan."""
    raw = inputs.raw_transactions(spark, data_dir)
    kept = cleaning.kept_condition(SQL, excluded_codes=inputs.excluded_codes(spark, data_dir, SQL))
    return profiling.row_counts(raw, kept)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.monthly_revenue(inputs.cleaning_input(spark, data_dir, NOTEBOOK))



def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions that look like a mistyped form of a more common one, to clean up product names."""
    return names.product_name_variants(tables.read_invoice_lines(spark, data_dir))
