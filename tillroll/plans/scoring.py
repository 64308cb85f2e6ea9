"""Cleaning, RFM scoring and segment report jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import NOTEBOOK, PIPELINE, SQL
from tillroll.operators import cleaning, rfm, segments
from tillroll.plans import inputs, stages
from tillroll.session import work_dir
from tillroll.sources import tables


def load_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines stored as the typed raw transaction table (ids trimmed, prices in cents)."""
    return stages.store_raw(spark, data_dir, work_dir(spark, "raw-transactions"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default cleaning, stored: cancellations, anonymous, non-positive, foreign, non-product and test lines go."""
    return stages.store_cleaned(inputs.raw_transactions(spark, data_dir), inputs.excluded_codes(spark, data_dir),
                                work_dir(spark, "cleaned-transactions"), PIPELINE)


def clean_transactions_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning under SQL null logic, stored with its validation reports."""
    return stages.store_cleaned(inputs.raw_transactions(spark, data_dir), inputs.excluded_codes(spark, data_dir),
                                work_dir(spark, "cleaned-transactions-sql"), SQL)


def clean_transactions_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory cleaning: fewer rules, unrounded prices, timestamps kept."""
    return inputs.cleaned(spark, data_dir, NOTEBOOK)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of every line the default cleaning drops, with the first rule it fails."""
    raw = inputs.raw_transactions(spark, data_dir)
    return stages.store_rejected(raw, inputs.excluded_codes(spark, data_dir, PIPELINE), work_dir(spark, "rejected-lines"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and customers left after each successive default rule."""
    raw = inputs.raw_transactions(spark, data_dir)
    return cleaning.cleaning_funnel(raw, inputs.excluded_codes(spark, data_dir, PIPELINE), PIPELINE)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer against the default snapshot."""
    return inputs.metrics(spark, data_dir, PIPELINE)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default quartile scores, RFM code and segment per customer, stored."""
    return stages.store_scores(inputs.scores(spark, data_dir, PIPELINE), work_dir(spark, "rfm-scores"), PIPELINE)


def rfm_scores_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with percentile thresholds where equal values share a score, stored."""
    return stages.store_scores(inputs.scores(spark, data_dir, SQL), work_dir(spark, "rfm-scores-sql"), SQL)


def rfm_scores_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the exploratory analysis: timestamp recency, numeric id tie order."""
    return inputs.scores(spark, data_dir, NOTEBOOK)


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique global rank of customers by order count, ties by customer id."""
    ranked = rfm.frequency_rank(inputs.metrics(spark, data_dir, PIPELINE))
    return ranked.select("customer_id", "frequency", "frequency_rank")


def quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartile edges behind the default scores."""
    return rfm.quartile_edges(inputs.metrics(spark, data_dir, PIPELINE))


def approx_quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartile edges for customer sets too large to sort."""
    return rfm.approx_quartile_edges(inputs.metrics(spark, data_dir, PIPELINE))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_counts(inputs.scores(spark, data_dir, PIPELINE))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_summary(inputs.scores(spark, data_dir, PIPELINE))


def segment_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_summary_sql(inputs.scores(spark, data_dir, SQL))


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = tables.read_segment_rules(spark, data_dir)
    return segments.segment_shares(inputs.scores(spark, data_dir, PIPELINE), rules)


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored customer in report order, stored and written as CSV."""
    report = segments.customer_report(inputs.scores(spark, data_dir, PIPELINE))
    return stages.store_customer_report(report, work_dir(spark, "customer-report"))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return segments.top_customers(inputs.metrics(spark, data_dir, PIPELINE), k)


def profile_segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segment under the default, SQL and notebook rules."""
    return segments.profile_segment_comparison(inputs.scores(spark, data_dir, PIPELINE),
                                               inputs.scores(spark, data_dir, SQL),
                                               inputs.scores(spark, data_dir, NOTEBOOK))


