"""Global order statistics without a single-task window.

``Window.orderBy`` with no partition moves every row into one task. Here the
rows are cut into key ranges (``repartitionByRange``), sorted inside each
range, and numbered locally; the per-range counts (one row per partition, a
bound set by the partition count) give each range its offset. The ranged data
is checkpointed first because range partitioning samples its input and a
second evaluation could draw different boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint

# Local record numbers of monotonically_increasing_id occupy the low 33 bits.
_LOCAL_BITS = 33


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ascending keys).

    Rows equal on every key get distinct consecutive numbers in an arbitrary
    but fixed order; make ``order`` a strict order where that matters.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _partitions(df, partitions)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_slot", F.monotonically_increasing_id()))
    ranged = reliable_checkpoint(ranged)
    part = F.shiftright(F.col("_slot"), _LOCAL_BITS)
    local = F.col("_slot").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_range_rows"))
    # One row per range: a fixed, small bound, so a single-partition running sum is fine.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), part == F.col("_range"))
            .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long"))
            .drop("_slot", "_range", "_offset"))


def _interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    return F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac)


# Decimal places kept when percentiles are interpolated exactly.
EXACT_SCALE = 10


def _pname(p: float) -> str:
    text = f"{p * 100:g}".replace(".", "_")
    return f"p{text}"


def percentile_column(p: float) -> str:
    """Name of the output column holding percentile ``p`` (0.25 -> ``p25``)."""
    return _pname(p)


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                      partitions: int | None = None, exact: bool = False) -> DataFrame:
    """Percentiles with linear interpolation at position (n-1)p of the sorted values.

    Nulls are ignored. One row per ``by`` group (one row overall without
    ``by``, of nulls if there are no values), with a double column per
    probability named by :func:`percentile_column`.

    Values are first counted, so repeated ones cost one row. The distinct
    values of all groups are cut into ordered ranges; counts per range and a
    running count inside it give every value its positions, and the values at
    the wanted positions are picked in one aggregate. No task holds a group.

    With ``exact``, values are taken at their shortest decimal text and
    interpolated in decimal arithmetic, so a result that falls exactly on a
    rounding tie is not moved by binary floating point; the result is then
    decimal(38, EXACT_SCALE).
    """
    by, kind = list(by), f"decimal(38,{EXACT_SCALE})" if exact else "double"
    counted = (df.select(*by, F.col(value).cast(kind).alias("_v")).where(F.col("_v").isNotNull())
               .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranged = reliable_checkpoint(counted.repartitionByRange(_partitions(df, partitions), *by, "_v")
                                 .withColumn("_range", F.spark_partition_id()))
    # One row per range: a fixed, small bound, so a single-partition running sum is fine.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum("_c").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(*by, "_v")
    placed = (ranged.withColumn("_end", F.sum("_c").over(inside)).join(F.broadcast(offsets), "_range")
              .select(*by, "_v", (F.col("_offset") + F.col("_end") - F.col("_c")).alias("_from"),
                      (F.col("_offset") + F.col("_end")).alias("_to")))
    groups = placed.groupBy(*by).agg(F.min("_from").alias("_start"), F.max("_to").alias("_stop"))
    if by:
        groups = groups.select(*[F.col(b).alias(f"_by_{b}") for b in by], "_start", "_stop")
        same = [F.col(b).eqNullSafe(F.col(f"_by_{b}")) for b in by]
        joined = placed.join(groups, same)
    else:
        joined = placed.crossJoin(F.broadcast(groups))

    def at(position: Column) -> Column:
        place = F.col("_start") + position
        return F.max(F.when((F.col("_from") <= place) & (place < F.col("_to")), F.col("_v")))

    steps = [(F.col("_stop") - F.col("_start") - 1) * F.lit(float(p)) for p in probs]
    picked = joined.groupBy(*by).agg(*[c for i, h in enumerate(steps) for c in (
        at(F.floor(h)).alias(f"_lo{i}"), at(F.ceil(h)).alias(f"_hi{i}"),
        F.max(h - F.floor(h)).cast(kind).alias(f"_frac{i}"))])
    return picked.select(*by, *[
        _interpolate(F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_frac{i}")).cast(kind).alias(_pname(p))
        for i, p in enumerate(probs)])
