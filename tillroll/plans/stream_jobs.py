"""Streaming jobs run to completion over everything landed so far.

Each call starts its query with a fresh output and checkpoint folder under the
session's shared checkpoint root and processes all available input
(``availableNow``); a production deployment reuses the same folders so a
restart resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import inputs
from tillroll.session import work_dir
from tillroll.streaming import streams


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = work_dir(spark, purpose)
    return f"{root}/table", f"{root}/checkpoint"


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-clean-lines")
    return streams.clean_lines(streams.line_stream(spark, data_dir), inputs.excluded_codes(spark, data_dir),
                               out, ckpt)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-monthly-revenue")
    return streams.monthly_revenue(streams.line_stream(spark, data_dir), out, ckpt)


def stream_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-rfm-metrics")
    return streams.rfm_metrics(streams.line_stream(spark, data_dir), inputs.excluded_codes(spark, data_dir),
                               out, ckpt)


def stream_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-cohort-counts")
    return streams.cohort_counts(streams.line_stream(spark, data_dir), inputs.excluded_codes(spark, data_dir),
                                 out, ckpt)


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _folders(spark, "stream-ingest-workbooks")
    return streams.ingest_workbooks(streams.workbook_stream(spark, data_dir), out, ckpt)
