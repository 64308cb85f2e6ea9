"""Revenue forecasts on constant and noisy products, and purchase orders against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tillroll.operators import forecasts, sequences


def test_constant_products_stay_constant(spark):
    months = [f"{2010 + m // 12}-{m % 12 + 1:02}-15" for m in range(23)]
    rows = [(p, d, r) for d in months for p, r in (("a", 10.0), ("b", 300.0))] + [("new", "2011-11-02", 50.0), (None, "2011-11-02", 1.0),
                                                                                  ("late", "2011-12-01", 70.0)]
    df = spark.createDataFrame(rows, "stock_code string, d string, line_revenue double").selectExpr("stock_code", "date(d) AS invoice_date", "line_revenue")
    got = {(r.stock_code, r.month): r.revenue for r in forecasts.revenue_forecast(df).collect()}
    ahead = ["2011-12", "2012-01", "2012-02"]
    assert set(got) == {(p, m) for p in ("a", "b", "new") for m in ahead}
    assert all(got["a", m] == pytest.approx(10) and got["b", m] == pytest.approx(300) and 0 < got["new", m] <= 50 for m in ahead)
    assert forecasts.revenue_forecast(df.limit(0)).count() == 0


def test_forecasts_beat_repeating_a_month(spark):
    draw = random.Random(4)
    rows = [(f"p{p}", [p + draw.expovariate(0.1) for _ in range(24)]) for p in range(50)]
    errors = forecasts.forecast_errors(spark.createDataFrame(rows, "stock_code string, history array<double>"))
    assert errors["forecast"] < 0.8 * min(errors["same month last year"], errors["latest month"])


def test_purchase_orders_equal_brute_force(spark):
    draw = random.Random(6)
    rows = [(f"c{c}", draw.choice("wxyz"), dt.date(2011, 1, draw.randint(1, 9))) for c in range(12) for _ in range(7)]
    rows += [("c0", None, dt.date(2011, 1, 1)), ("one", "only", dt.date(2011, 1, 1))]

    def follows(customer: str, pattern: tuple) -> bool:
        day = dt.date.min
        for product in pattern:
            day = min((d for c, p, d in rows if c == customer and p == product and d > day), default=None)
            if day is None:
                return False
        return True

    everyone, expected, level = {r[0] for r in rows}, {}, [()]
    while level:
        counts = {p + (x,): sum(follows(c, p + (x,)) for c in everyone) for p in level for x in "wxyz"}
        level = [p for p, n in counts.items() if n >= 3]
        expected |= {p: counts[p] for p in level}
    df = spark.createDataFrame(rows + rows[:20], "customer_id string, stock_code string, invoice_date date")
    got = sequences.next_purchases(df, least_customers=3).collect()
    assert {(*r.earlier, r.next_product): r.customers for r in got} == {p: n for p, n in expected.items() if len(p) > 1}
    assert len(got) == len({(*r.earlier, r.next_product) for r in got}) and max(map(len, expected)) > 2
    for r in got:
        assert r.customer_pct == pytest.approx(100 * r.customers / 13) and r.follow_pct == pytest.approx(100 * r.customers / expected[tuple(r.earlier)])
    assert sequences.next_purchases(df.limit(0)).count() == 0
