"""RFM recency, quartile scoring and segment rules, against hand-worked cases and pandas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tillroll.config import NOTEBOOK, PIPELINE, SQL
from tillroll.operators import rfm

RULES = [("Champions", 1, 10), ("Loyal", 2, 7), ("At-Risk", 3, 4), ("Dormant", 4, 3)]
METRICS = "customer_id string, recency_days int, frequency bigint, monetary_value decimal(18,2)"


def metrics_df(spark, rows):
    return spark.createDataFrame([(c, r, f, Decimal(m)) for c, r, f, m in rows], METRICS)


SIX = [("1", 160, 1, "100"), ("2", 80, 1, "200"), ("3", 40, 1, "200"), ("4", 20, 1, "400"),
       ("5", 10, 2, "500"), ("6", 5, 3, "600")]


def test_default_and_sql_scores_differ_as_designed(spark):
    df = metrics_df(spark, SIX)
    default = {r.customer_id: (r.rfm_code, r.segment) for r in rfm.score_rfm(df, RULES, PIPELINE).collect()}
    sql = {r.customer_id: (r.rfm_code, r.segment) for r in rfm.score_rfm(df, RULES, SQL).collect()}
    assert default == {"1": ("111", "Dormant"), "2": ("111", "Dormant"), "3": ("221", "At-Risk"),
                       "4": ("333", "Loyal"), "5": ("444", "Champions"), "6": ("444", "Champions")}
    assert sql == {"1": ("131", "At-Risk"), "2": ("132", "At-Risk"), "3": ("232", "Loyal"),
                   "4": ("333", "Loyal"), "5": ("444", "Champions"), "6": ("444", "Champions")}


def test_quartile_edges_of_the_example(spark):
    edges = {r.metric: (r.p25, r.p50, r.p75) for r in rfm.quartile_edges(metrics_df(spark, SIX)).collect()}
    assert edges["recency_days"] == (12.5, 30.0, 70.0)
    assert edges["monetary_value"] == (200.0, 300.0, 475.0)
    assert edges["frequency_rank"] == (2.25, 3.5, 4.75)


@pytest.mark.parametrize("n", list(range(2, 40)) + [97, 101, 250])
def test_rank_formula_matches_pandas_qcut(n):
    ranks = pd.Series(np.arange(1, n + 1), dtype=float)
    expected = pd.qcut(ranks, q=4, labels=[1, 2, 3, 4]).astype(int).tolist()
    got = [max(1, (4 * (r - 1) + n - 2) // (n - 1)) for r in range(1, n + 1)]
    assert got == expected


def test_frequency_ties_follow_text_or_numeric_ids(spark):
    df = metrics_df(spark, [("9", 5, 2, "10"), ("10", 5, 2, "10"), ("", 5, 2, "10")])
    text = {r.customer_id: r.frequency_rank for r in rfm.frequency_rank(df).collect()}
    numeric = {r.customer_id: r.frequency_rank for r in rfm.frequency_rank(df, numeric_ids=True).collect()}
    assert text == {"": 1, "10": 2, "9": 3}
    assert numeric == {"": 1, "9": 2, "10": 3}


def test_one_customer_and_all_equal_recency(spark):
    one = rfm.score_rfm(metrics_df(spark, [("1", 3, 1, "5")]), RULES).first()
    assert (one.r_score, one.f_score, one.m_score) == (4, 1, 1)
    same = rfm.score_rfm(metrics_df(spark, [(str(i), 7, i, str(i)) for i in range(1, 9)]), RULES).collect()
    assert {r.r_score for r in same} == {4}


def test_empty_input_scores_nothing(spark):
    assert rfm.score_rfm(metrics_df(spark, []), RULES).count() == 0


def test_recency_calendar_days_and_notebook_floor(spark):
    rows = [("a", dt.datetime(2011, 12, 9, 0, 0)), ("b", dt.datetime(2011, 12, 9, 12, 50)),
            ("c", dt.datetime(2011, 12, 10, 12, 50))]
    base = spark.createDataFrame([(c, "1", t) for c, t in rows], "customer_id string, invoice_no string, ts timestamp_ntz")
    days = base.selectExpr("customer_id", "invoice_no", "cast(ts as date) as invoice_date",
                           "cast(1.00 as decimal(18,2)) as line_revenue")
    stamps = base.selectExpr("customer_id", "invoice_no", "ts as invoice_date", "1.0D as line_revenue")
    pipeline = {r.customer_id: r.recency_days for r in rfm.rfm_metrics(days, profile=PIPELINE).collect()}
    notebook = {r.customer_id: r.recency_days for r in rfm.rfm_metrics(stamps, profile=NOTEBOOK).collect()}
    assert pipeline == {"a": 1, "b": 1, "c": 0}
    assert notebook == {"a": 1, "b": 0, "c": -1}


def test_approx_edges_are_actual_values_within_one_percent_of_rank(spark):
    rng = np.random.default_rng(9)
    n = 5000
    rec = rng.integers(0, 700, n)
    freq = rng.geometric(0.3, n)
    spend = np.round(rng.lognormal(7, 1.5, n), 2)
    df = metrics_df(spark, [(str(i), int(r), int(f), f"{m:.2f}") for i, (r, f, m) in enumerate(zip(rec, freq, spend))])
    out = {r.metric: r for r in rfm.approx_quartile_edges(df).collect()}
    for name, values in (("recency_days", rec), ("frequency", freq), ("monetary_value", spend)):
        row = out[name]
        assert row.n == n
        ordered = np.sort(values.astype(float))
        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert got in set(ordered.tolist())
            lo, hi = np.searchsorted(ordered, got, "left"), np.searchsorted(ordered, got, "right")
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
