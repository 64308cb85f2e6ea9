"""Profiling and data-quality checks: one aggregate pass per input wherever possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import CANCELLATION_PREFIX
from tillroll.functions.columns import month_start, round_ratio
from tillroll.operators.ordering import EXACT_SCALE, exact_percentiles, percentile_column
from tillroll.schemas import RAW_COLUMNS

DESCRIBE_PROBS = (0.25, 0.5, 0.75)


def missing_values(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Null count and percentage (2 places, half to even) of each column that has nulls."""
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count"))
                                  for c in columns]))
    return (counts.select("_rows", stacked.alias("s"))
            .select(F.col("s.column_name").alias("column_name"),
                    F.col("s.missing_count").cast("long").alias("missing_count"),
                    round_ratio(F.col("s.missing_count") * 100, F.col("_rows"), 2).cast("double").alias("missing_pct"))
            .where(F.col("missing_count") > 0))


def raw_overview(raw: DataFrame) -> DataFrame:
    """Rows, date range, distinct countries and distinct non-empty customer ids."""
    cust = F.when(F.col("customer_id") != "", F.col("customer_id"))
    return raw.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                   F.min("invoice_date").alias("first_invoice_date"),
                   F.max("invoice_date").alias("last_invoice_date"),
                   F.count_distinct("country").cast("long").alias("countries"),
                   F.count_distinct(cust).cast("long").alias("customers"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column, rounded to 2 places half to even.

    Values are read at their shortest decimal text, so rounding ties are
    decided on the value as typed: the mean comes from an exact decimal sum,
    quartiles interpolate linearly at (count-1)p in decimals, and only the standard deviation is computed in
    floating point. The moments of all columns come from one aggregate.
    """
    def dec(c):
        return F.col(c).cast(f"decimal(38,{EXACT_SCALE})")
    moments = df.agg(*[agg for c in columns for agg in (
        F.count(F.col(c)).cast("long").alias(f"{c}__n"), F.sum(dec(c)).alias(f"{c}__sum"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
        F.min(dec(c)).alias(f"{c}__min"), F.max(dec(c)).alias(f"{c}__max"))])
    stats = ("count", "sum", "std", "min", "max")
    moments = moments.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("place"), F.lit(c).alias("column_name"),
                 *[F.col(f"{c}__{'n' if s == 'count' else s}").alias(s) for s in stats])
        for i, c in enumerate(columns)])).alias("m")).select("m.*")
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), dec(c).alias("value")) for c in columns])).alias("v")).select("v.*")
    quartiles = exact_percentiles(values, "value", DESCRIBE_PROBS, by=["column_name"], exact=True)
    return moments.join(quartiles, "column_name", "left").orderBy("place").select(
        "column_name", "count",
        round_ratio(F.col("sum"), F.col("count"), 2, numerator_scale=EXACT_SCALE).cast("double").alias("mean"),
        F.bround("std", 2).alias("std"), F.bround("min", 2).cast("double").alias("min"),
        *[F.bround(percentile_column(p), 2).cast("double").alias(n)
          for p, n in zip(DESCRIBE_PROBS, ("p25", "p50", "p75"))],
        F.bround("max", 2).cast("double").alias("max"))


def cancellation_count(lines: DataFrame) -> DataFrame:
    """Lines (not invoices) whose invoice number starts with an upper-case C."""
    return lines.agg(F.count_if(F.coalesce(F.col("invoice_no").startswith(CANCELLATION_PREFIX), F.lit(False)))
                     .cast("long").alias("cancelled_lines"))


def violation_counts(cleaned: DataFrame) -> DataFrame:
    """Lines with a missing customer, non-positive quantity or price; null on an empty table."""
    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    return cleaned.agg(flag(F.col("customer_id").isNull()).alias("null_customers"),
                       flag(F.col("quantity") <= 0).alias("bad_quantity"),
                       flag(F.col("unit_price") <= 0).alias("bad_price"))


def cleaned_overview(cleaned: DataFrame) -> DataFrame:
    """Date range, customers, invoices and exact revenue of the cleaned table."""
    return cleaned.agg(F.min("invoice_date").alias("earliest_date"), F.max("invoice_date").alias("latest_date"),
                       F.count_distinct("customer_id").cast("long").alias("unique_customers"),
                       F.count_distinct("invoice_no").cast("long").alias("unique_invoices"),
                       F.sum("line_revenue").cast("decimal(18,2)").alias("total_revenue"))


def row_counts(raw: DataFrame, kept) -> DataFrame:
    """Row counts of the raw and cleaned tables from a single scan of the raw lines.

    ``kept`` is the cleaning condition; both counts come from one aggregate.
    """
    counts = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(kept).alias("cleaned"))
    stacked = F.explode(F.array(
        F.struct(F.lit("raw_transactions").alias("source"), F.col("raw").alias("row_count")),
        F.struct(F.lit("cleaned_transactions").alias("source"), F.col("cleaned").alias("row_count"))))
    return counts.select(stacked.alias("s")).select("s.source", F.col("s.row_count").cast("long").alias("row_count"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per invoice month over all lines whose quantity x price is above zero.

    No country, customer or cancellation filter; two negatives make a positive.
    Amounts are summed as exact decimals, so the total does not depend on the
    order in which partitions meet.
    """
    amount = F.col("quantity").cast("double") * F.col("unit_price")
    return (lines.select(month_start("invoice_date").alias("_m"), amount.alias("_a"))
            .where(F.col("_a") > 0)
            .groupBy("_m").agg(F.sum(F.col("_a").cast(f"decimal(38,{EXACT_SCALE})")).cast("double").alias("revenue"))
            .select(F.date_format("_m", "yyyy-MM").alias("month"), "revenue").orderBy("month"))


def preview(df: DataFrame, n: int = 5, order_by: Sequence | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a distributed top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
