"""The purchase model against numeric integration and a plain search for its best parameters."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillroll.operators import lifetime
from tillroll.operators.lifetime import Model


def simulated(n: int, r: float, alpha: float, a: float, b: float, seed: int = 4) -> list[tuple]:
    """Made-up histories of customers who follow the model."""
    random, rows = np.random.default_rng(seed), []
    for _ in range(n):
        age, rate, leave = int(random.integers(20, 700)), random.gamma(r, 1 / alpha), random.beta(a, b)
        at, times = 0.0, []
        while random.random() >= leave or not times:
            at += random.exponential(1 / rate)
            if at > age:
                break
            times.append(at)
            if random.random() < leave:
                break
        days = sorted({math.ceil(t) for t in times if math.ceil(t) < age})
        rows.append((len(days), days[-1] if days else 0, age))
    return rows


def test_gradient_equals_differences():
    x, last, age = np.array([0, 1, 5, 40]), np.array([0, 3, 200, 390]), np.array([30, 10, 400, 400])
    n, theta = np.array([7, 2, 1, 3]), np.log([0.7, 20.0, 0.6, 3.0])
    got = lifetime.likelihood(x, last, age, n, theta)
    for i in range(4):
        step = np.eye(4)[i] * 1e-6
        up, down = (lifetime.likelihood(x, last, age, n, theta + s)[0] for s in (step, -step))
        assert got[i + 1] == pytest.approx((up - down) / 2e-6, rel=1e-5)


@pytest.mark.parametrize("a", [0.6, 1.0, 2.3])
def test_expected_purchases_equal_an_integral(a):
    model, horizon = Model(0.7, 20.0, a, 3.0, 0.0), 90
    x, last, age = np.array([0, 4, 30]), np.array([0, 90, 300]), np.array([40, 120, 320])
    got = lifetime.expected_purchases(x, last, age, model, horizon)
    days, p = (np.arange(3000) + 0.5) * horizon / 3000, (np.arange(20_000) + 0.5) / 20_000
    for i in range(3):
        size, known, b = model.r + x[i], model.alpha + age[i], model.b + x[i]
        # The rate at a later day, given the dropout chance p, averaged over p.
        weight = p ** (a - 1) * (1 - p) ** (b - 1)
        rates = [np.sum(weight * size * known ** size / (known + p * s) ** (size + 1)) / weight.sum() for s in days]
        odds = lifetime._dropout_odds(x[i:i + 1], last[i:i + 1], age[i:i + 1], model.r, model.alpha, a, model.b)[0]
        assert got[i] == pytest.approx(np.mean(rates) * horizon / (1 + odds), rel=5e-3)


def test_fit_finds_the_best_parameters(spark):
    rows = simulated(4000, 0.8, 40.0, 0.7, 2.5)
    frame = spark.createDataFrame(rows, "repeat_purchases long, active_days int, age_days int")
    model = lifetime.fit(frame)
    x, last, age = np.array(rows).T
    best = np.log([model.r, model.alpha, model.a, model.b])
    found = lifetime.likelihood(x, last, age, np.ones(len(x)), best)
    assert found[0] == pytest.approx(model.log_likelihood)
    assert np.abs(found[1:]).max() < 0.05  # of thousands of customers: the top is flat
    random = np.random.default_rng(0)
    for scale in (0.02, 0.2, 1.0):
        for _ in range(30):
            assert lifetime.likelihood(x, last, age, np.ones(len(x)), best + random.normal(0, scale, 4))[0] <= found[0] + 1e-6
    assert lifetime.fit(frame.limit(0)).log_likelihood == 0


def test_histories_count_days(spark):
    lines = spark.sql("""SELECT * FROM VALUES ('a', DATE '2011-01-01', 5.00), ('a', DATE '2011-01-01', 5.00),
        ('a', DATE '2011-03-02', 20.00), ('b', DATE '2011-12-09', 7.00), ('c', DATE '2011-12-10', 7.00)
        AS t(customer_id, invoice_date, line_revenue)""")
    model = Model(0.7, 20.0, 0.6, 3.0, 0.0)
    got = {r.customer_id: r for r in lifetime.lifetime_value(lines, model=model).collect()}
    assert {k: tuple(r[1:4]) for k, r in got.items()} == {"a": (1, 60, 343), "b": (0, 0, 1)}
    assert got["b"].p_alive == 1 and 0 < got["a"].p_alive < 1
    assert got["a"].predicted_value == pytest.approx(got["a"].expected_purchases * 15)
