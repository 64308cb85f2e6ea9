"""Customers over time: lapses, second purchases and moves between segments.

All take cleaned lines. A customer's purchases are the distinct days on which
they bought something, so repeated lines and several invoices a day count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_SNAPSHOT
from tillroll.operators.distributions import stack_metrics
from tillroll.operators.ordering import exact_percentiles, global_row_number, percentile_column
from tillroll.operators.rfm import QUARTILES, bin_of, with_code_and_segment
from tillroll.session import reliable_checkpoint

NEW = "New"


def purchase_days(cleaned: DataFrame, snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    """``customer_id, day``: the distinct days before the snapshot on which each customer bought."""
    return (cleaned.select("customer_id", F.to_date("invoice_date").alias("day"))
            .where(F.col("day") < F.lit(snapshot).cast("date")).distinct())


def winback_triggers(cleaned: DataFrame, snapshot: dt.date | str = DEFAULT_SNAPSHOT, days: int = 90) -> DataFrame:
    """Each time a customer went ``days`` days without a purchase, and the day they came back (null: not yet)."""
    later = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    due = F.date_add("last_purchase", days)
    return (purchase_days(cleaned, snapshot)
            .select("customer_id", F.col("day").alias("last_purchase"), later.alias("returned_on"))
            .select("customer_id", "last_purchase", due.alias("trigger_date"), "returned_on")
            .where((F.col("trigger_date") <= F.lit(snapshot).cast("date"))
                   & (F.col("returned_on").isNull() | (F.col("returned_on") >= F.col("trigger_date")))))


def rolling_active_customers(cleaned: DataFrame, days: int = 28) -> DataFrame:
    """For every calendar day, the customers who bought on it or in the ``days`` - 1 days before; who joined and dropped out.

    A customer joins with a purchase that no other precedes by less than ``days`` + 1 days, and drops out ``days`` days
    after a purchase that no other follows so soon. Counting these turns is exact and needs no set of
    customers per day.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    gaps = (cleaned.select("customer_id", F.col("invoice_date").cast("date").alias("day")).distinct()
            .select("day", F.datediff("day", F.lag("day").over(by_day)).alias("since"),
                    F.datediff(F.lead("day").over(by_day), "day").alias("until")))
    joins, drops = F.coalesce(F.col("since") > days, F.lit(True)), F.coalesce(F.col("until") > days, F.lit(True))
    turns = gaps.select(F.inline(F.array(
        F.struct(F.col("day"), joins.cast("long").alias("joined"), F.lit(0).cast("long").alias("dropped")),
        F.struct(F.date_add("day", days).alias("day"), F.lit(0).cast("long").alias("joined"), drops.cast("long").alias("dropped")))))
    # One row per day from here on.
    daily = reliable_checkpoint(turns.groupBy("day").agg(F.sum("joined").alias("joined"), F.sum("dropped").alias("dropped")))
    span = daily.agg(F.min("day").alias("first"), F.date_sub(F.max("day"), days).alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return (calendar.join(daily, "day", "left").fillna(0, ["joined", "dropped"])
            .select("day", F.sum(F.col("joined") - F.col("dropped")).over(Window.orderBy("day")).alias("active_customers"),
                    "joined", "dropped"))


def second_purchase_curve(cleaned: DataFrame, snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Share of customers who bought again within so many days of their first purchase (Kaplan-Meier).

    Customers without a second purchase count as waiting until the day before
    the snapshot and leave the estimate then, so recent ones don't lower it.
    """
    # At most one entry per calendar day is collected for a customer.
    days = purchase_days(cleaned, snapshot).groupBy("customer_id").agg(F.sort_array(F.collect_list("day")).alias("d"))
    first, second = F.get("d", F.lit(0)), F.get("d", F.lit(1))
    end = F.date_sub(F.lit(snapshot).cast("date"), 1)
    waits = days.select(F.datediff(F.coalesce(second, end), first).alias("days"), second.isNotNull().alias("back"))
    counts = waits.groupBy("days").agg(F.count(F.lit(1)).alias("left"), F.count_if("back").alias("returned"))
    # One row per number of days: the running figures fit one task whatever the number of customers.
    order = Window.orderBy("days")
    at_risk = F.sum("left").over(Window.orderBy(F.col("days").desc()))
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counts.withColumn("at_risk", at_risk).withColumn("returned_pct", 100 * (1 - stay))
            .where(F.col("returned") > 0).select("days", "at_risk", "returned", "returned_pct"))


def month_snapshots(first: dt.date = dt.date(2010, 1, 10), last: dt.date = dt.date(2011, 12, 10)) -> list[dt.date]:
    """The same day of every month from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, first.day) for m in months]


def metrics_at(cleaned: DataFrame, snapshots: Sequence[dt.date]) -> DataFrame:
    """Recency, frequency and spend of every customer as known at each snapshot (``at``: its place in the list).

    The lines are read once: each falls into the period before one snapshot,
    an invoice counts in the first period it shows up in, and running totals
    per customer give all snapshots.
    """
    dates = F.array(*[F.lit(d) for d in snapshots])
    day = F.to_date("invoice_date")
    lines = cleaned.where(day < F.lit(snapshots[-1])).select(
        "customer_id", "invoice_no", day.alias("day"), "line_revenue",
        F.size(F.filter(dates, lambda d: d <= day)).alias("at"))
    invoices = lines.groupBy("customer_id", "invoice_no", "at").agg(
        F.max("day").alias("day"), F.sum("line_revenue").alias("spend"))
    earlier = F.lag("at").over(Window.partitionBy("customer_id", "invoice_no").orderBy("at"))
    periods = (invoices.withColumn("new", earlier.isNull() & F.col("invoice_no").isNotNull())
               .groupBy("customer_id", "at").agg(F.max("day").alias("day"), F.sum("spend").alias("spend"),
                                                 F.count_if("new").alias("invoices")))
    by_time = Window.partitionBy("customer_id").orderBy("at")
    until = F.coalesce(F.lead("at").over(by_time), F.lit(len(snapshots))) - 1
    totals = periods.select(
        "customer_id", F.max("day").over(by_time).alias("last"), F.sum("invoices").over(by_time).alias("frequency"),
        F.sum("spend").over(by_time).alias("monetary_value"), F.sequence("at", until).alias("valid"))
    return totals.withColumn("at", F.explode("valid")).select(
        "customer_id", "at", F.datediff(F.get(dates, F.col("at")), "last").alias("recency_days"), "frequency",
        "monetary_value")


def segments_at(cleaned: DataFrame, rules: Sequence[tuple[str, int, int]], snapshots: Sequence[dt.date]) -> DataFrame:
    """``customer_id, at, segment``: the default scoring at each snapshot, against that snapshot's customers."""
    metrics = reliable_checkpoint(metrics_at(cleaned, snapshots))
    long = stack_metrics(metrics, ("recency_days", "monetary_value"), keep=["at"])
    edges = exact_percentiles(long, "value", QUARTILES, by=["at", "metric"])
    names = [percentile_column(p) for p in QUARTILES]
    edges = edges.groupBy("at").agg(*[
        F.max(F.when(F.col("metric") == m, F.col(n))).alias(f"{m}_{n}")
        for m in ("recency_days", "monetary_value") for n in names])
    ranked = global_row_number(metrics, ["at", "frequency", "customer_id"], "place")
    spans = ranked.groupBy("at").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    # Both tables have one row per snapshot.
    joined = ranked.join(F.broadcast(spans), "at").join(F.broadcast(edges), "at")
    rank, others = F.col("place") - F.col("first"), F.col("n") - 1
    scored = joined.select(
        "customer_id", "at",
        (5 - bin_of(F.col("recency_days"), *[F.col(f"recency_days_{n}") for n in names])).alias("r_score"),
        F.when(others == 0, 1).otherwise(F.greatest(F.lit(1), F.ceil(4 * rank / others))).cast("int").alias("f_score"),
        bin_of(F.col("monetary_value").cast("double"), *[F.col(f"monetary_value_{n}") for n in names])
        .alias("m_score"))
    return with_code_and_segment(scored, rules).select("customer_id", "at", "segment")


def segment_migration(cleaned: DataFrame, rules: Sequence[tuple[str, int, int]],
                      snapshots: Sequence[dt.date] | None = None) -> DataFrame:
    """Customers per pair of segments between each snapshot and the next; first-time customers come from ``New``."""
    snapshots = sorted(snapshots or month_snapshots())
    dates = F.array(*[F.lit(d) for d in snapshots])
    by_time = Window.partitionBy("customer_id").orderBy("at")
    moves = segments_at(cleaned, rules, snapshots).select(
        "at", F.when(F.lag("at").over(by_time).isNull(), F.lit(NEW)).otherwise(F.lag("segment").over(by_time))
        .alias("from_segment"), F.col("segment").alias("to_segment")).where(F.col("at") > 0)
    return moves.groupBy("at", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customer_count")).select(
        F.get(dates, F.col("at") - 1).alias("from_snapshot"), F.get(dates, F.col("at")).alias("to_snapshot"),
        "from_segment", "to_segment", "customer_count")
