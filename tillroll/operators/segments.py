"""Segment reports over scored customers.

Every report first reduces customers to one row per segment (a partial
aggregate), so shares and totals are computed over a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import round_ratio
from tillroll.operators.ordering import global_row_number

# Over the few aggregated segment rows only.

def _all_segments():
    return Window.partitionBy()


def share_of_total(groups: DataFrame, column: str, places: int = 1, mode: str = "half_even",
                   column_scale: int = 0) -> DataFrame:
    """Add ``<column>_share_pct``: each group's value as a percentage of the total over all groups.

    Meant for already aggregated rows (one per group); the total is a window
    over all of them. Exact to ``places`` decimals; ``column_scale`` is the
    number of decimals of ``column`` when it is a decimal.
    """
    total = F.sum(column).over(_all_segments())
    share = round_ratio(F.col(column) * 100, total, places, mode, numerator_scale=column_scale)
    return groups.withColumn(f"{column}_share_pct", share.cast("double"))


def segment_counts(scores: DataFrame) -> DataFrame:
    """Customers per segment present."""
    return scores.groupBy("segment").agg(F.count(F.lit(1)).cast("long").alias("customer_count"))


def _per_segment(scores: DataFrame) -> DataFrame:
    return scores.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        F.sum("recency_days").cast("long").alias("_recency_sum"),
        F.sum("frequency").cast("long").alias("_frequency_sum"),
        F.sum("monetary_value").alias("_monetary_sum"))


def segment_summary(scores: DataFrame) -> DataFrame:
    """Default segment report: means to 2 places and shares to 1 place, half to even.

    Means and shares are computed on exact integers and cents; the total
    revenue is the exact decimal sum.
    """
    seg = _per_segment(scores)
    all_rev = F.sum("_monetary_sum").over(_all_segments())
    all_cust = F.sum("customer_count").over(_all_segments())
    return seg.select(
        "segment", "customer_count",
        round_ratio(F.col("_recency_sum"), F.col("customer_count"), 2).cast("double").alias("avg_recency"),
        round_ratio(F.col("_frequency_sum"), F.col("customer_count"), 2).cast("double").alias("avg_frequency"),
        round_ratio(F.col("_monetary_sum"), F.col("customer_count"), 2, numerator_scale=2)
        .cast("double").alias("avg_monetary"),
        F.col("_monetary_sum").cast("decimal(18,2)").alias("total_revenue"),
        round_ratio(F.col("_monetary_sum") * 100, all_rev, 1, numerator_scale=2)
        .cast("double").alias("revenue_share_pct"),
        round_ratio(F.col("customer_count") * 100, all_cust, 1).cast("double").alias("customer_share_pct"),
    ).orderBy("segment")


def segment_summary_sql(scores: DataFrame) -> DataFrame:
    """Segment report of the SQL export: other names, roundings half away from zero."""
    seg = _per_segment(scores)
    all_rev = F.sum("_monetary_sum").over(_all_segments())
    all_cust = F.sum("customer_count").over(_all_segments())
    mode = "half_up"
    return seg.select(
        "segment", "customer_count",
        round_ratio(F.col("customer_count") * 100, all_cust, 1, mode).cast("decimal(5,1)").alias("customer_pct"),
        round_ratio(F.col("_recency_sum"), F.col("customer_count"), 1, mode)
        .cast("decimal(10,1)").alias("avg_recency_days"),
        round_ratio(F.col("_frequency_sum"), F.col("customer_count"), 1, mode)
        .cast("decimal(10,1)").alias("avg_orders"),
        round_ratio(F.col("_monetary_sum"), F.col("customer_count"), 2, mode, numerator_scale=2)
        .cast("decimal(18,2)").alias("avg_spend"),
        F.col("_monetary_sum").cast("decimal(18,2)").alias("total_revenue"),
        round_ratio(F.col("_monetary_sum") * 100, all_rev, 1, mode, numerator_scale=2)
        .cast("decimal(5,1)").alias("revenue_share_pct"),
    ).orderBy(F.col("total_revenue").desc(), F.col("segment"))


def rules_table(spark, rules: Sequence[tuple[str, int, int]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "segment string, position int, min_total int")


def segment_shares(scores: DataFrame, rules: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Customer and revenue share per rule segment in report order; absent segments are null."""
    seg = scores.groupBy("segment").agg(F.count(F.lit(1)).cast("long").alias("count"),
                                        F.sum("monetary_value").alias("_revenue"))
    all_rev = F.sum("_revenue").over(_all_segments())
    all_cust = F.sum("count").over(_all_segments())
    shares = seg.select(
        "segment", "count", F.col("_revenue").cast("decimal(18,2)").alias("revenue"),
        round_ratio(F.col("count") * 100, all_cust, 1).cast("double").alias("cust_pct"),
        round_ratio(F.col("_revenue") * 100, all_rev, 1, numerator_scale=2).cast("double").alias("rev_pct"))
    ordered = rules_table(scores.sparkSession, rules).select("segment", "position")
    return (ordered.join(shares, "segment", "left")
            .select("segment", "position", "count", "revenue", "cust_pct", "rev_pct").orderBy("position"))


def customer_report(scores: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every scored customer with ``report_row`` 1..n in report order.

    Order: segment name, then spend descending, then customer id. Numbered
    with the distributed global row number, never in one task.
    """
    order = [F.col("segment").asc(), F.col("monetary_value").desc(), F.col("customer_id").asc()]
    numbered = global_row_number(scores, order, "report_row", partitions)
    return numbered.select("report_row", *[c for c in scores.columns])


def top_customers(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending customers, ties by customer id.

    A distributed top-k: each task keeps its best ``k`` before the merge.
    """
    top = metrics.orderBy(F.col("monetary_value").desc(), F.col("customer_id").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("monetary_value").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("spend_rank"), "customer_id", "monetary_value", "frequency",
                      "recency_days")


def profile_segment_comparison(default: DataFrame, sql: DataFrame, notebook: DataFrame) -> DataFrame:
    """Segment of each customer under the three rule versions, and whether they agree."""
    a = default.select("customer_id", F.col("segment").alias("segment_default"))
    b = sql.select("customer_id", F.col("segment").alias("segment_sql"))
    c = notebook.select("customer_id", F.col("segment").alias("segment_notebook"))
    joined = a.join(b, "customer_id", "full_outer").join(c, "customer_id", "full_outer")
    agree = (F.col("segment_default").isNotNull() & F.col("segment_sql").isNotNull()
             & F.col("segment_notebook").isNotNull()
             & (F.col("segment_default") == F.col("segment_sql"))
             & (F.col("segment_default") == F.col("segment_notebook")))
    return joined.select("customer_id", "segment_default", "segment_sql", "segment_notebook",
                         F.coalesce(agree, F.lit(False)).alias("agree"))
