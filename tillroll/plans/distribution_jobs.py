"""Distribution jobs over the notebook's scored customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import distributions as dist
from tillroll.plans import inputs


def rfm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty-bin histograms of recency, frequency and spend, each capped at its 99th percentile."""
    long = dist.stack_metrics(inputs.notebook_scores(spark, data_dir))
    return dist.histogram(dist.clip_upper(long, 0.99), 40)


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer R, F and M with spend capped at its own segment's 97th percentile."""
    scores = inputs.notebook_scores(spark, data_dir)
    spend = scores.select("customer_id", "segment", F.col("monetary_value").cast("double").alias("value"))
    capped = dist.clip_upper(spend, 0.97, by=["segment"])
    return (scores.select("customer_id", "recency_days", "frequency")
            .join(capped.select("customer_id", "segment", F.col("value").alias("monetary_capped")), "customer_id")
            .select("customer_id", "segment", "recency_days", "frequency", "monetary_capped"))


def _capped_long(spark: SparkSession, data_dir: str) -> DataFrame:
    long = dist.stack_metrics(inputs.notebook_scores(spark, data_dir), keep=["segment"])
    return dist.clip_upper(long, 0.95, by=["metric"])


def segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median R, F and M per segment after capping each metric at its overall 95th percentile."""
    return dist.group_medians(_capped_long(spark, data_dir), ["segment", "metric"]).select(
        "segment", "metric", "median")


def segment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density outline of each capped metric per segment at 100 points."""
    return dist.kernel_density(_capped_long(spark, data_dir), ["segment", "metric"], 100)
