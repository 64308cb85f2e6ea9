"""Cohort retention jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import NOTEBOOK, PIPELINE, SQL
from tillroll.operators import cohorts
from tillroll.plans import inputs, stages
from tillroll.session import work_dir


def first_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.first_purchase_month(inputs.cleaned(spark, data_dir, PIPELINE))


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.active_months(inputs.cleaned(spark, data_dir, PIPELINE))


def line_cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.line_cohort_index(inputs.cleaned(spark, data_dir, PIPELINE))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(inputs.cleaned(spark, data_dir, PIPELINE))


def _retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohort_counts(spark, data_dir), "half_even")


def _retention_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohorts.cohort_counts(inputs.cleaned(spark, data_dir, SQL)), "half_up")


def cohort_retention_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of each acquisition cohort in every country, for markets the default cleaning drops."""
    return cohorts.retention_by_country(inputs.cleaned(spark, data_dir, PIPELINE, country=None).select(
        "country", "customer_id", "invoice_date"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default retention table (2 places, half to even), stored and reported."""
    return stages.store_retention(_retention(spark, data_dir), work_dir(spark, "cohort-retention"), PIPELINE)


def cohort_retention_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention over SQL-cleaned lines (2 places, half away from zero), stored with its previews."""
    return stages.store_retention(_retention_sql(spark, data_dir), work_dir(spark, "cohort-retention-sql"), SQL)


def avg_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_curve(_retention(spark, data_dir), 2, "half_even")


def avg_retention_curve_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_curve(_retention_sql(spark, data_dir), 1, "half_up", round_extremes=True)


def average_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.average_retention(_retention_sql(spark, data_dir))


def average_retention_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.average_retention(_retention(spark, data_dir), limit=13).select(
        "months_since_acquisition", "avg_retention_pct")


def retention_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_preview(_retention_sql(spark, data_dir), 30)


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_overview(_retention(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = cohorts.cohort_counts(inputs.cleaned(spark, data_dir, NOTEBOOK))
    return cohorts.retention_matrix(counts)


def retention_curve_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.matrix_curve(retention_matrix(spark, data_dir))


def first_month_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.first_month_dropoff(retention_curve_notebook(spark, data_dir))
