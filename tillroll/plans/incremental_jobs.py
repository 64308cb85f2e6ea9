"""Incremental jobs: merge export files into per-customer tables run by run.

The registered queries replay the landed files as they arrived: files are
merged in two runs split at the middle of the landing period (each file goes
wholly to the run in which it finished landing), then the current table is
returned. Later runs only need the newly landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import incremental
from tillroll.plans import inputs
from tillroll.session import work_dir
from tillroll.sources import tables


def landed_in_order(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The landed lines cut into two arrivals by file: files landed by mid-period, then all."""
    lines = tables.read_invoice_lines(spark, data_dir)
    span = lines.agg(F.min("loaded_at").alias("a"), F.max("loaded_at").alias("b")).first()
    if span.a is None:
        return [lines]
    middle = span.a + (span.b - span.a) / 2
    early_files = (lines.groupBy("source_file").agg(F.max("loaded_at").alias("_landed"))
                   .where(F.col("_landed") <= F.lit(middle)).select("source_file"))
    return [lines.join(early_files, "source_file", "left_semi"), lines]


def incremental_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    state = work_dir(spark, "active-months")
    codes = inputs.excluded_codes(spark, data_dir)
    for arrival in landed_in_order(spark, data_dir):
        incremental.merge_active_months(arrival, codes, state)
    return incremental.active_months_table(spark, state)


def incremental_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    state = work_dir(spark, "rfm-metrics")
    codes = inputs.excluded_codes(spark, data_dir)
    for arrival in landed_in_order(spark, data_dir):
        incremental.merge_rfm_metrics(arrival, codes, state)
    return incremental.current_metrics(spark, state)
