"""Recency, frequency and monetary (RFM) metrics, quartile scores and segments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_SNAPSHOT, PIPELINE, Profile, profile_named
from tillroll.operators.distributions import stack_metrics
from tillroll.operators.ordering import exact_percentiles, global_row_number, percentile_column
from tillroll.session import reliable_checkpoint

QUARTILES = (0.25, 0.5, 0.75)
SCORE_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary_value", "r_score", "f_score",
                 "m_score", "rfm_total", "rfm_code", "segment")


def _date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def rfm_metrics(cleaned: DataFrame, snapshot: dt.date | str = DEFAULT_SNAPSHOT,
                profile: Profile | str = PIPELINE) -> DataFrame:
    """One row per customer: days since the last purchase, distinct invoices and spend.

    ``pipeline`` and ``sql`` count calendar days from the purchase date and sum
    cents exactly; ``notebook`` floors the elapsed time from the purchase
    timestamp to midnight of the snapshot and rounds the exact sum of the
    unrounded line revenues half to even. The aggregation is partial before the shuffle, so a customer
    with a large share of lines costs one row per task; the distinct invoice
    count is planned as a two-level aggregate for the same reason.
    """
    p = profile_named(profile)
    snap = _date(snapshot)
    if p.cents:
        recency = F.datediff(F.lit(snap), F.max("invoice_date"))
        monetary = F.sum("line_revenue").cast("decimal(18,2)")
    else:
        start = F.lit(dt.datetime.combine(snap, dt.time())).cast("timestamp_ntz")
        seconds = F.timestamp_diff("SECOND", F.max("invoice_date"), start)
        recency = F.floor(seconds / F.lit(86400))
        # Summed as exact decimals: a sum of doubles depends on the order rows meet in,
        # which differs between partitionings and can move a half-cent tie.
        monetary = F.bround(F.sum(F.col("line_revenue").cast("decimal(38,10)")), 2).cast("double")
    return cleaned.groupBy("customer_id").agg(
        recency.cast("int").alias("recency_days"),
        F.count_distinct("invoice_no").cast("long").alias("frequency"),
        monetary.alias("monetary_value"))


def frequency_order(numeric_ids: bool = False) -> list[Column]:
    """Tie order for the frequency rank: by frequency, then the id as text.

    ``numeric_ids`` first orders ids read as integers (non-numeric ids such as
    the empty one first), as when the ids were numbers.
    """
    keys = [F.col("frequency").asc()]
    if numeric_ids:
        keys.append(F.col("customer_id").try_cast("decimal(38,0)").asc_nulls_first())
    keys.append(F.col("customer_id").asc())
    return keys


def frequency_rank(metrics: DataFrame, numeric_ids: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Add ``frequency_rank``: 1..n without gaps over all customers at once."""
    return global_row_number(metrics, frequency_order(numeric_ids), "frequency_rank", partitions)


def bin_of(value: Column, q1, q2, q3) -> Column:
    """Quartile bin 1..4: right-closed bins, the first matching bin winning on equal edges."""
    return (F.when(value <= q1, 1).when(value <= q2, 2).when(value <= q3, 3).otherwise(4)).cast("int")


def f_score_from_rank(rank: Column, n: int) -> Column:
    """Quartile bin of a rank among 1..n, as cutting the ranks into four equal-frequency bins.

    ceil(4(rank-1)/(n-1)), at least 1, in integer arithmetic.
    """
    if n <= 1:
        return F.lit(1).cast("int")
    num = F.lit(4) * (rank - F.lit(1)) + F.lit(n - 2)
    return F.greatest(F.lit(1), F.floor(num / F.lit(n - 1))).cast("int")


def segment_label(total: Column, rules: Sequence[tuple[str, int, int]]) -> Column:
    """Segment of the rule with the largest ``min_total`` not above ``total``; null if none."""
    ordered = sorted(rules, key=lambda r: r[2], reverse=True)
    label = None
    for segment, _position, min_total in ordered:
        cond = total >= F.lit(min_total)
        label = F.when(cond, F.lit(segment)) if label is None else label.when(cond, F.lit(segment))
    return label if label is not None else F.lit(None).cast("string")


def with_code_and_segment(scored: DataFrame, rules: Sequence[tuple[str, int, int]]) -> DataFrame:
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return (scored.withColumn("rfm_total", total)
            .withColumn("rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                             F.col("m_score").cast("string")))
            .withColumn("segment", segment_label(F.col("rfm_total"), rules)))


def _edges(metrics: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Quartile edges of several columns in one pass; nulls without customers."""
    found = exact_percentiles(stack_metrics(metrics, columns), "value", QUARTILES, by=["metric"]).collect()
    none = dict.fromkeys(columns, (None, None, None))
    return none | {r.metric: tuple(r[percentile_column(p)] for p in QUARTILES) for r in found}


def score_rfm(metrics: DataFrame, rules: Sequence[tuple[str, int, int]],
              profile: Profile | str = PIPELINE) -> DataFrame:
    """Quartile scores, RFM code and segment per customer.

    ``pipeline`` / ``notebook``: R is the reversed bin of recency, M the bin of
    spend, F the bin of the unique frequency rank (ties split by id).
    ``sql``: thresholds at the percentiles, equal values share a score and a
    value on an edge scores high for F and M.

    The metrics are checkpointed once: they feed the edge aggregates, the
    rank and the final projection. Only the six edges and the customer count
    reach the driver.
    """
    p = profile_named(profile)
    metrics = reliable_checkpoint(metrics)
    n, edges = metrics.count(), _edges(metrics, ("recency_days", "frequency", "monetary_value"))
    r_edges, f_edges, m_edges = edges["recency_days"], edges["frequency"], edges["monetary_value"]
    if p.name == "sql":
        scored = metrics.select(
            "*",
            _at_least(F.col("recency_days"), r_edges, low_is_good=True).alias("r_score"),
            _at_least(F.col("frequency"), f_edges).alias("f_score"),
            _at_least(F.col("monetary_value").cast("double"), m_edges).alias("m_score"))
    else:
        ranked = frequency_rank(metrics, numeric_ids=(p.name == "notebook"))
        scored = ranked.select(
            "*",
            (F.lit(5) - bin_of(F.col("recency_days"), *r_edges)).cast("int").alias("r_score"),
            f_score_from_rank(F.col("frequency_rank"), n).alias("f_score"),
            bin_of(F.col("monetary_value").cast("double"), *m_edges).alias("m_score"))
    return with_code_and_segment(scored, rules).select(*SCORE_COLUMNS)


def _at_least(value: Column, edges: tuple, low_is_good: bool = False) -> Column:
    q1, q2, q3 = edges
    if low_is_good:
        return F.when(value <= q1, 4).when(value <= q2, 3).when(value <= q3, 2).otherwise(1).cast("int")
    return F.when(value >= q3, 4).when(value >= q2, 3).when(value >= q1, 2).otherwise(1).cast("int")


def quartile_edges(metrics: DataFrame) -> DataFrame:
    """Exact quartile edges of recency, frequency rank and spend that define the default scores.

    The frequency ranks are 1..n without gaps, so their quartiles are
    1 + (n-1)p exactly and need no sort.
    """
    spark = metrics.sparkSession
    metrics = reliable_checkpoint(metrics)
    n = metrics.count()
    edges = _edges(metrics, ("recency_days", "monetary_value"))
    rank = tuple(1.0 + (n - 1) * q for q in QUARTILES) if n else (None, None, None)
    rows = [("recency_days", n, *edges["recency_days"]), ("frequency_rank", n, *rank),
            ("monetary_value", n, *edges["monetary_value"])]
    return spark.createDataFrame(rows, "metric string, n long, p25 double, p50 double, p75 double")


def approx_quartile_edges(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles from mergeable sketches, one pass, for very large customer sets.

    Each edge is an actual value whose rank is within n/accuracy of the exact
    rank; n is exact.
    """
    cols = ("recency_days", "frequency", "monetary_value")
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(c) for c in cols]
    row = metrics.agg(F.count(F.lit(1)).alias("n"), *aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("q")) for c in cols]))
    return (row.select("n", stacked.alias("s"))
            .select(F.col("s.metric").alias("metric"), F.col("n").cast("long").alias("n"),
                    *[F.col("s.q")[i].alias(percentile_column(q)) for i, q in enumerate(QUARTILES)]))
