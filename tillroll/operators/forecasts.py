"""Monthly revenue of products, past and expected."""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_SNAPSHOT
from tillroll.session import reliable_checkpoint

log = logging.getLogger("tillroll")

MONTHS_AHEAD = 3
# How much a month counts less than the next: from nearly the plain mean of all months to mostly the latest ones.
FADES = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5)


def monthly_histories(cleaned: DataFrame, snapshot: dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """``stock_code, history``: revenue in each full month before the snapshot's, oldest first, 0 without sales.

    All histories start with the first month in which anything was sold.
    """
    end = snapshot.year * 12 + snapshot.month
    sold = (cleaned.where(F.col("stock_code").isNotNull() & (F.col("invoice_date") < F.lit(snapshot.replace(day=1))))
            .groupBy("stock_code", (12 * F.year("invoice_date") + F.month("invoice_date")).alias("month"))
            .agg(F.sum("line_revenue").cast("double").alias("revenue")))
    # One row per product and month from here on.
    sold = reliable_checkpoint(sold)
    first = sold.agg(F.min("month")).first()[0] or end - 1
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "revenue")))
    return sold.groupBy("stock_code").agg(by_month.alias("sold")).select("stock_code", F.transform(
        F.sequence(F.lit(first), F.lit(end - 1)), lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0))).alias("history"))


def expected_revenue(history: str) -> Column:
    """Exponentially smoothed level of an array of months, with the fade that would have foretold the product's own past best."""
    def level(fade: float) -> str:
        return f"""aggregate({history}, named_struct('error', 0D, 'total', 0D, 'weight', 0D), (s, x) -> named_struct(
            'error', s.error + if(s.weight > 0, pow(s.total / s.weight - x, 2), 0D),
            'total', s.total * {1 - fade}D + x, 'weight', s.weight * {1 - fade}D + 1),
            s -> named_struct('error', s.error, 'fade', {fade}D, 'level', s.total / s.weight))"""

    return F.expr(f"array_min(array({', '.join(map(level, FADES))})).level")


def forecast_errors(histories: DataFrame) -> dict[str, float]:
    """Mean squared errors over the last three months, had they been forecast: by this method and by repeating a month.

    NaN where no history reaches back far enough.
    """
    ahead = MONTHS_AHEAD
    known = F.slice("history", 1, F.size("history") - ahead)
    past = (histories.where(F.size("history") > ahead).select(known.alias("history"), F.slice("history", -ahead, ahead).alias("actual"))
            .where(F.exists("history", lambda x: x > 0)))
    guesses = past.select("actual", F.array_repeat(expected_revenue("history"), ahead).alias("forecast"),
                          F.when(F.size("history") >= 12, F.slice("history", -12, ahead)).alias("same month last year"),
                          F.array_repeat(F.element_at("history", -1), ahead).alias("latest month"))
    names = guesses.columns[1:]
    row = guesses.agg(*[F.avg(F.aggregate(F.zip_with("actual", n, lambda a, b: (a - b) ** 2), F.lit(0.0), lambda s, x: s + x) / ahead)
                        .alias(n) for n in names]).first()
    return {n: math.nan if row[n] is None else row[n] for n in names}


def revenue_forecast(cleaned: DataFrame, snapshot: dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """``stock_code, month, revenue`` expected in the snapshot's month and the two after it, for every product sold before.

    What the method would have missed in the last three full months is logged, beside two plain guesses.
    """
    histories = monthly_histories(cleaned, snapshot)
    log.info("mean squared errors over the last %d months: %s", MONTHS_AHEAD, forecast_errors(histories))
    months = [F.date_format(F.add_months(F.lit(snapshot.replace(day=1)), k), "yyyy-MM") for k in range(MONTHS_AHEAD)]
    return (histories.select("stock_code", expected_revenue("history").alias("revenue"))
            .select("stock_code", F.explode(F.array(*months)).alias("month"), "revenue"))
