"""Monthly acquisition cohorts and retention.

The line table is reduced to distinct (customer, month) pairs before any join
or window: a customer with millions of lines becomes at most one row per
month, so no later step sees the skew of the line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_offset, month_start, round_ratio
from tillroll.operators.skew import join_splitting_hot_keys
from tillroll.session import reliable_checkpoint

# Over the small cohort-by-offset tables only (bounded by months squared).

def _everything():
    return Window.partitionBy()


def first_purchase_month(cleaned: DataFrame) -> DataFrame:
    """Each customer's acquisition month: first day of the month of the earliest cleaned line."""
    return cleaned.groupBy("customer_id").agg(F.min(month_start("invoice_date")).alias("cohort_month"))


def active_months(cleaned: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with at least one cleaned line."""
    return cleaned.select("customer_id", month_start("invoice_date").alias("activity_month")).distinct()


def cohort_activity(active: DataFrame) -> DataFrame:
    """Active pairs tagged with the customer's cohort month and the offset in months.

    The cohort month is the minimum over the customer's own pairs, taken with
    a window partitioned by customer over the already distinct pairs.
    """
    first = F.min("activity_month").over(Window.partitionBy("customer_id"))
    tagged = active.withColumn("cohort_month", first)
    return tagged.withColumn("cohort_index", month_offset("activity_month", "cohort_month"))


def cohort_counts(cleaned: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month 'yyyy-MM', month offset); empty cells have no row."""
    return counts_from_activity(cohort_activity(active_months(cleaned)))


def counts_from_activity(activity: DataFrame) -> DataFrame:
    return (activity.groupBy("cohort_month", "cohort_index")
            .agg(F.count(F.lit(1)).cast("long").alias("customer_count"))
            .select(F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"), "cohort_index",
                    "customer_count"))


def line_cohort_index(cleaned: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every cleaned line with its customer's cohort month and whole months since it.

    One aggregate gives each customer's first month and line count; the
    lines are then joined to it with hot customers split over several tasks
    (:func:`tillroll.operators.skew.join_splitting_hot_keys`), so a customer
    holding a large share of lines does not land in one task.
    """
    per_customer = reliable_checkpoint(cleaned.groupBy("customer_id").agg(
        F.min(month_start("invoice_date")).alias("cohort_month"), F.count(F.lit(1)).alias("_rows")))
    spread = [c for c in cleaned.columns]
    lines = cleaned.select("customer_id", "invoice_no", "invoice_date", *[F.col(c).alias(f"_s_{c}") for c in spread])
    joined = join_splitting_hot_keys(lines, per_customer.select("customer_id", "cohort_month"), "customer_id",
                                     per_customer.select("customer_id", "_rows"), [f"_s_{c}" for c in spread],
                                     "left", tasks)
    return joined.select("customer_id", "invoice_no", F.to_date("invoice_date").alias("invoice_date"),
                         "cohort_month",
                         month_offset("invoice_date", "cohort_month").alias("cohort_index"))


def cohort_retention(counts: DataFrame, mode: str = "half_even") -> DataFrame:
    """Retention percentage of each cell against its cohort's size at offset 0, to 2 places.

    ``mode`` is ``half_even`` (1 of 32 gives 3.12) or ``half_up`` (3.13);
    the quotient is exact. The cohort size is a window max over the small
    counts table partitioned by cohort.
    """
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customer_count"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "cohort_index", "customer_count",
        round_ratio(F.col("customer_count") * 100, size, 2, mode).cast("decimal(5,2)").alias("retention_pct"))


def retention_by_country(lines: DataFrame) -> DataFrame:
    """Retention of each country's cohorts from lines of country, customer_id and invoice_date.

    A customer who buys in two countries belongs to a cohort in each, by the
    first purchase there. Lines are reduced to distinct customer-months per
    country first, so a large customer costs one row per month.
    """
    active = lines.select("country", "customer_id", month_start("invoice_date").alias("activity_month")).distinct()
    first = F.min("activity_month").over(Window.partitionBy("country", "customer_id"))
    counts = (active.withColumn("cohort", first)
              .groupBy("country", "cohort", month_offset("activity_month", "cohort").alias("cohort_index"))
              .agg(F.count(F.lit(1)).cast("long").alias("customer_count")))
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customer_count"))).over(Window.partitionBy("country", "cohort"))
    return counts.select(
        "country", F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "cohort_index", "customer_count",
        round_ratio(F.col("customer_count") * 100, size, 2, "half_even").cast("decimal(5,2)").alias("retention_pct"))


def retention_curve(retention: DataFrame, scale: int = 2, mode: str = "half_even",
                    round_extremes: bool = False) -> DataFrame:
    """Mean, lowest and highest retention per offset over the cohorts that have that cell.

    The mean is unweighted, over the already rounded cells, and rounded again
    to ``scale`` places; missing cells are skipped, not zero.
    """
    curve = retention.groupBy("cohort_index").agg(
        F.sum("retention_pct").alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.min("retention_pct").alias("_min"), F.max("retention_pct").alias("_max"))
    dec = f"decimal(5,{scale})"
    lo, hi = F.col("_min"), F.col("_max")
    if round_extremes:
        lo = round_ratio(lo, F.lit(1), scale, mode, numerator_scale=2)
        hi = round_ratio(hi, F.lit(1), scale, mode, numerator_scale=2)
    return curve.select(
        F.col("cohort_index").alias("months_since_acquisition"),
        round_ratio(F.col("_sum"), F.col("_n"), scale, mode, numerator_scale=2).cast(dec).alias("avg_retention_pct"),
        lo.cast(dec).alias("min_retention_pct"), hi.cast(dec).alias("max_retention_pct"),
    ).orderBy("months_since_acquisition")


def average_retention(retention: DataFrame, limit: int | None = None) -> DataFrame:
    """Mean retention per offset to 1 place half away from zero, with contributing cohorts.

    With ``limit``, only the smallest ``limit`` offsets (a preview).
    """
    avg = retention.groupBy("cohort_index").agg(F.sum("retention_pct").alias("_sum"),
                                                F.count(F.lit(1)).cast("long").alias("cohorts_contributing"))
    out = avg.select(
        F.col("cohort_index").alias("months_since_acquisition"),
        round_ratio(F.col("_sum"), F.col("cohorts_contributing"), 1, "half_up", numerator_scale=2)
        .cast("decimal(5,1)").alias("avg_retention_pct"),
        "cohorts_contributing").orderBy("months_since_acquisition")
    return out.limit(limit) if limit is not None else out


def cohort_overview(retention: DataFrame) -> DataFrame:
    """Numbers of cohorts, month offsets and cells of the retention table."""
    return retention.agg(F.count_distinct("cohort_month").cast("long").alias("cohorts"),
                         F.count_distinct("cohort_index").cast("long").alias("offsets"),
                         F.count(F.lit(1)).cast("long").alias("cells"))


def retention_preview(retention: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` cells in cohort and offset order (a distributed top-k)."""
    return retention.orderBy("cohort_month", "cohort_index").limit(n)


def retention_matrix(counts: DataFrame) -> DataFrame:
    """One row per cohort with its size and a list of one-decimal percentages by offset.

    Element i is 100 x active / size rounded half to even, or null where no
    customer of the cohort bought at offset i. Every list is as long as
    1 + the largest offset of any cohort. Built from the counts table, which
    has at most (months)^2 rows.
    """
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customer_count"))).over(
        Window.partitionBy("cohort_month"))
    width = F.max("cohort_index").over(_everything())
    cells = counts.select(
        "cohort_month", "cohort_index", size.alias("cohort_size"), width.alias("_width"),
        round_ratio(F.col("customer_count") * 100, size, 1).cast("double").alias("_pct"))
    grouped = cells.groupBy("cohort_month", "cohort_size", "_width").agg(
        F.map_from_entries(F.collect_list(F.struct("cohort_index", "_pct"))).alias("_cells"))
    retention = F.transform(F.sequence(F.lit(0), F.col("_width")), lambda i: F.try_element_at(F.col("_cells"), i))
    return grouped.select("cohort_month", F.col("cohort_size").cast("long").alias("cohort_size"),
                          retention.alias("retention")).orderBy("cohort_month")


def matrix_curve(matrix: DataFrame) -> DataFrame:
    """Mean, lowest and highest non-null matrix cell per offset, unrounded."""
    cells = matrix.select(F.posexplode("retention").alias("months_since_acquisition", "v")).where(
        F.col("v").isNotNull())
    # The cells have one decimal: their exact sum, divided once, does not depend on row order.
    return (cells.groupBy("months_since_acquisition").agg(
        (F.sum(F.col("v").cast("decimal(30,1)")).cast("double") / F.count("v")).alias("avg_retention_pct"),
        F.min("v").alias("min_retention_pct"),
        F.max("v").alias("max_retention_pct"))
        .select(F.col("months_since_acquisition").cast("int"), "avg_retention_pct", "min_retention_pct",
                "max_retention_pct").orderBy("months_since_acquisition"))


def first_month_dropoff(curve: DataFrame) -> DataFrame:
    """Average retention at offsets 0 and 1, matched by offset value, as one row."""
    m = F.col("months_since_acquisition")
    return curve.agg(F.max(F.when(m == 0, F.col("avg_retention_pct"))).cast("double").alias("month_0_pct"),
                     F.max(F.when(m == 1, F.col("avg_retention_pct"))).cast("double").alias("month_1_pct"))
