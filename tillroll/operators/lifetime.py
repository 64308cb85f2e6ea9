"""Expected future purchases and spend of each customer.

The model (beta-geometric / negative binomial) takes customers to buy at a steady rate of their own until they drop
out for good, which may happen after any purchase. Rates follow a gamma law (r, alpha) and dropout chances
a beta law (a, b) over all customers. Three figures tell a customer's history: how often they bought again, from when to when,
and how long they have been known. Customers alike in these are one row of the fit, so it reads far fewer rows
than there are customers, and it reads them where they lie: each step sums a few numbers per partition.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_SNAPSHOT
from tillroll.session import reliable_checkpoint

log = logging.getLogger("tillroll")

HISTORY = ["repeat_purchases", "active_days", "age_days"]
START = (0.5, 30.0, 0.8, 2.5)
NUDGE = 1e-4  # for differences of the gradient, in logarithms of the parameters
SPREAD = 1e-9  # a gain in log-likelihood per customer that ends the fit


@dataclass(frozen=True)
class Model:
    r: float
    alpha: float
    a: float
    b: float
    log_likelihood: float


def purchase_histories(cleaned: DataFrame, snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    """``customer_id``, the history columns, purchases (distinct days) and total spend before the snapshot."""
    before = F.lit(snapshot).cast("date")
    days = (cleaned.where(F.col("invoice_date") < before).groupBy("customer_id", F.col("invoice_date").alias("day"))
            .agg(F.sum("line_revenue").alias("spend")))
    return days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("spend").cast("double").alias("spend"),
        (F.count(F.lit(1)) - 1).alias("repeat_purchases"), F.datediff(F.max("day"), F.min("day")).alias("active_days"),
        F.datediff(before, F.min("day")).alias("age_days"))


def _dropout_odds(x: np.ndarray, last: np.ndarray, age: np.ndarray, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """The odds that a customer has dropped out rather than not bought since; 0 without repeat purchases."""
    back = np.maximum(x, 1)
    return np.where(x > 0, a / (b + back - 1) * np.exp((r + x) * np.log((alpha + age) / (alpha + last))), 0.0)


def likelihood(x: np.ndarray, last: np.ndarray, age: np.ndarray, n: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Log-likelihood of histories that occur ``n`` times each, and its gradient, by the logarithms of the parameters."""
    r, alpha, a, b = np.exp(theta)
    i = np.arange(int(x.max(initial=0)))

    def total(values: np.ndarray) -> np.ndarray:
        return np.append(0.0, np.cumsum(values))[x]

    odds = _dropout_odds(x, last, age, r, alpha, a, b)
    gone, until_now, until_last = odds / (1 + odds), alpha + age, alpha + last
    value = (total(np.log(r + i) + np.log(b + i) - np.log(a + b + i)) + r * np.log(alpha) - (r + x) * np.log(until_now)
             + np.log1p(odds))
    by_r = total(1 / (r + i)) + np.log(alpha) - np.log(until_now) + gone * np.log(until_now / until_last)
    by_alpha = r / alpha - (r + x) / until_now + gone * (r + x) * (1 / until_now - 1 / until_last)
    by_a = -total(1 / (a + b + i)) + gone / a
    by_b = total(1 / (b + i) - 1 / (a + b + i)) - gone / (b + np.maximum(x, 1) - 1)
    return np.array([n @ value, *(np.array([n @ by_r, n @ by_alpha, n @ by_a, n @ by_b]) * np.exp(theta))])


def _evaluate(counted: DataFrame, points: np.ndarray) -> np.ndarray:
    """The likelihood and gradient at each point, summed over all histories."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(points), 5))
        for part in batches:
            x, last, age, n = (part[c].to_numpy() for c in [*HISTORY, "n"])
            sums += [likelihood(x, last, age, n, p) for p in points]
        yield pd.DataFrame({"point": range(len(points)), "sums": list(sums)})

    rows = counted.mapInPandas(work, "point int, sums array<double>").groupBy("point").agg(
        *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(5)]).collect()
    out = np.zeros((len(points), 5))
    for row in rows:
        out[row.point] = row[1:]
    return out


def fit(histories: DataFrame, most_steps: int = 60) -> Model:
    """The parameters that make all histories together most likely, by Newton's method with bounded steps."""
    counted = reliable_checkpoint(histories.groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("n")))
    customers = counted.agg(F.sum("n")).first()[0] or 0
    around = np.concatenate([np.zeros((1, 4)), NUDGE * np.eye(4), -NUDGE * np.eye(4)])
    theta, best, step = np.log(START), None, np.zeros(4)
    for _ in range(most_steps if customers else 0):
        found = _evaluate(counted, theta + step + around)
        if best is not None and not found[0, 0] >= best[0, 0]:
            step /= 4
            if np.abs(step).max() < 1e-7:
                break
            continue
        gain = np.inf if best is None else found[0, 0] - best[0, 0]
        theta, best = theta + step, found
        slope, bend = found[0, 1:], (found[1:5, 1:] - found[5:, 1:]) / (2 * NUDGE)
        if gain < SPREAD * customers and np.abs(step).max() < 1e-3:
            break
        # Where the surface doesn't bend down, its steepest way up is followed instead.
        down, ways = np.linalg.eigh(-(bend + bend.T) / 2)
        step = ways @ ((ways.T @ slope) / np.maximum(np.abs(down), 1e-9 * customers))
        step *= min(1.0, 1.0 / max(np.abs(step).max(), 1e-300))
    model = Model(*np.exp(theta).tolist(), float(best[0, 0]) if best is not None else 0.0)
    log.info("purchase model over %d customers: %s", customers, model)
    return model


def expected_purchases(x: np.ndarray, last: np.ndarray, age: np.ndarray, model: Model, horizon: int) -> np.ndarray:
    """Purchases expected in the ``horizon`` days after the snapshot.

    Given the number of purchases a customer would make if they never dropped out, which is negative binomial, the chance to still be
    there after each has a closed form; the sum over that number converges since its terms fall off geometrically.
    """
    r, alpha, b = model.r, model.alpha, model.b
    a = model.a if abs(model.a - 1) > 1e-6 else 1 + 1e-6  # the formula has a gap at one, where its limit holds
    size, z = r + x, horizon / (alpha + age + horizon)
    chance, ratio, total, k = np.exp(size * np.log1p(-z)), np.ones(len(x)), np.zeros(len(x)), 0
    seen = np.zeros(len(x))
    while k < 1_000_000 and np.any(1 - seen > 1e-13) and (k < 10 or chance.max(initial=0) > 1e-16):
        total += chance * (1 - ratio)
        seen += chance
        ratio *= (b + x + k) / (a + b + x - 1 + k)
        chance *= (size + k) / (k + 1) * z
        k += 1
    alive = 1 / (1 + _dropout_odds(x, last, age, r, alpha, model.a, b))
    return (a + b + x - 1) / (a - 1) * total * alive


def lifetime_value(cleaned: DataFrame, snapshot: dt.date | str = DEFAULT_SNAPSHOT, horizon: int = 90,
                   model: Model | None = None) -> DataFrame:
    """Each customer's history, the chance that they are still active, and purchases and spend expected in ``horizon`` days.

    The model is fitted to all customers unless one is given. An empty table gives an empty result.
    """
    customers = reliable_checkpoint(purchase_histories(cleaned, snapshot))
    model = model or fit(customers)

    @F.pandas_udf("p_alive double, expected_purchases double")
    def predict(x: pd.Series, last: pd.Series, age: pd.Series) -> pd.DataFrame:
        x, last, age = x.to_numpy(), last.to_numpy(), age.to_numpy()
        odds = _dropout_odds(x, last, age, model.r, model.alpha, model.a, model.b)
        return pd.DataFrame({"p_alive": 1 / (1 + odds), "expected_purchases": expected_purchases(x, last, age, model, horizon)})

    return (customers.withColumn("future", predict(*HISTORY))
            .select("customer_id", *HISTORY, "future.p_alive", "future.expected_purchases",
                    (F.col("future.expected_purchases") * F.col("spend") / F.col("purchases")).alias("predicted_value")))
