"""Distributions behind the charts: capped values, histograms, medians and kernel densities.

Quantile caps are exact (linear interpolation at (n-1)p). Values are stacked
into (metric, value) rows so one sort or aggregate serves all metrics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import exact_percentiles, percentile_column

RFM_METRICS = ("recency_days", "frequency", "monetary_value")


def stack_metrics(df: DataFrame, metrics: Sequence[str] = RFM_METRICS, keep: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per (row, metric) with the value as a double."""
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics]))
    return df.select(*keep, pairs.alias("_m")).select(*keep, "_m.metric", "_m.value")


def clip_upper(long: DataFrame, q: float, by: Sequence[str] = ("metric",)) -> DataFrame:
    """Cap ``value`` at its exact ``q`` quantile within each ``by`` group; no row is dropped.

    Nulls stay null (``least`` would replace them with the cap).
    """
    by = list(by)
    caps = exact_percentiles(long, "value", [q], by=by).withColumnRenamed(
        percentile_column(q), "_cap")
    joined = long.join(caps, by, "left")
    capped = F.when(F.col("value") > F.col("_cap"), F.col("_cap")).otherwise(F.col("value"))
    return joined.withColumn("value", capped).drop("_cap")


def histogram(long: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width bin counts per metric; empty bins are 0 and the last bin includes the maximum.

    With a constant metric the range is widened by 0.5 on each side.
    """
    stats = long.groupBy("metric").agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    stats = stats.select(
        "metric",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    # Metric count is fixed by the caller; the stats table has one row per metric.
    with_stats = long.where(F.col("value").isNotNull()).join(F.broadcast(stats), "metric")
    position = F.floor((F.col("value") - F.col("_lo")) * F.lit(bins) / (F.col("_hi") - F.col("_lo"))) + 1
    binned = with_stats.select("metric", F.least(F.greatest(position, F.lit(1)), F.lit(bins)).cast("int")
                               .alias("bin"))
    counts = binned.groupBy("metric", "bin").agg(F.count(F.lit(1)).cast("long").alias("_n"))
    grid = stats.select("metric", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (grid.join(counts, ["metric", "bin"], "left")
            .select("metric", "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_start"),
                    F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width)
                    .alias("bin_end"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("customers"))
            .orderBy("metric", "bin"))


def group_medians(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts)."""
    return exact_percentiles(long, "value", [0.5], by=by).withColumnRenamed(percentile_column(0.5), "median")


def kernel_density(long: DataFrame, by: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density per group at ``points`` evenly spaced points from min to max.

    Bandwidth is the sample standard deviation times n^(-1/5). Groups with
    fewer than two values or no spread still get all points, with null
    density. Values are first reduced to distinct (value, count) pairs; each
    pair then contributes to every grid point of its group, which is linear
    in the data (``points`` contributions per distinct value) and summed with
    a partial aggregate.
    """
    by = list(by)
    stats = long.where(F.col("value").isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_sd"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    usable = (F.col("_n") >= 2) & (F.col("_hi") > F.col("_lo")) & (F.col("_sd") > 0)
    stats = stats.withColumn("_h", F.when(usable, F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    grid = stats.select(*by, "_lo", "_hi", "_n", "_h",
                        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    grid = grid.withColumn("x", F.when(F.col("point") == points, F.col("_hi"))
                           .otherwise(F.col("_lo") + (F.col("point") - 1) * step))
    distinct = long.where(F.col("value").isNotNull()).groupBy(*by, "value").agg(F.count(F.lit(1)).alias("_c"))
    usable_stats = stats.where(F.col("_h").isNotNull()).select(*by, "_lo", "_hi", "_h")
    spread = distinct.join(usable_stats, by).select(
        *by, "value", "_c", "_lo", "_hi", "_h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.when(F.col("point") == points, F.col("_hi")).otherwise(F.col("_lo") + (F.col("point") - 1) * step)
    z = (x - F.col("value")) / F.col("_h")
    contrib = F.col("_c") * F.exp(F.lit(-0.5) * z * z)
    sums = spread.groupBy(*by, "point").agg(F.sum(contrib).alias("_s"))
    norm = F.lit(1.0 / math.sqrt(2 * math.pi)) / (F.col("_n") * F.col("_h"))
    return (grid.join(sums, [*by, "point"], "left")
            .select(*by, F.col("point").cast("int"), "x",
                    F.when(F.col("_h").isNotNull(), F.coalesce(F.col("_s"), F.lit(0.0)) * norm).alias("density"))
            .orderBy(*by, "point"))
