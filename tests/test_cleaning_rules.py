"""Cleaning rules per profile on single-line variations of one base line."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.config import NOTEBOOK, PIPELINE, SQL
from tillroll.operators import cleaning
from tillroll.schemas import INVOICE_LINES

CODES = ["M", "BANK CHARGES", "POST", "D", "DOT"]
BASE = dict(invoice_no="1001", stock_code="A1", description="mug", quantity=2,
            invoice_date=dt.datetime(2011, 1, 15, 10, 0), unit_price=1.50, customer_id="7",
            country="United Kingdom", source_file="f1", loaded_at=dt.datetime(2011, 1, 16, 2, 0))

# change, pipeline, sql, notebook (True = kept)
CASES = [
    ({}, True, True, True),
    ({"invoice_no": "C1001"}, False, False, False),
    ({"invoice_no": "c1001"}, True, True, True),
    ({"stock_code": "m"}, True, True, True),
    ({"invoice_no": None}, True, False, True),
    ({"stock_code": None}, True, False, True),
    ({"description": None}, True, False, True),
    ({"customer_id": None}, False, False, False),
    ({"customer_id": ""}, False, False, True),
    ({"customer_id": " 7\t"}, True, True, True),
    ({"customer_id": "nan"}, False, False, False),
    ({"quantity": 0}, False, False, False),
    ({"quantity": -2}, False, False, False),
    ({"quantity": None}, False, False, False),
    ({"unit_price": 0.0}, False, False, False),
    ({"unit_price": -1.5}, False, False, False),
    ({"unit_price": None}, False, False, False),
    ({"unit_price": float("nan")}, False, False, False),
    ({"unit_price": 0.001}, False, False, True),
    ({"country": "France"}, False, False, False),
    ({"country": None}, False, False, False),
    ({"stock_code": "POST"}, False, False, True),
    ({"description": "LATEST MUG"}, False, False, True),
    ({"description": "Test item"}, False, False, True),
]


def lines_df(spark, rows):
    cols = [f.name for f in INVOICE_LINES.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], INVOICE_LINES)


def _kept(spark, change, profile):
    row = dict(BASE, **change)
    lines = lines_df(spark, [row])
    typed = cleaning.raw_transactions(lines) if profile.cents else cleaning.notebook_lines(lines)
    codes = CODES if profile.product_rules else []
    return cleaning.clean_transactions(typed, codes, profile).count() == 1


@pytest.mark.parametrize("change,pipeline,sql,notebook", CASES)
def test_rule_table(spark, change, pipeline, sql, notebook):
    assert _kept(spark, change, PIPELINE) is pipeline
    assert _kept(spark, change, SQL) is sql
    assert _kept(spark, change, NOTEBOOK) is notebook


def test_duplicates_are_kept_and_revenue_is_exact(spark):
    lines = lines_df(spark, [dict(BASE, unit_price=0.015), dict(BASE, unit_price=0.015)])
    out = cleaning.clean_transactions(cleaning.raw_transactions(lines), CODES).collect()
    assert len(out) == 2
    assert str(out[0].unit_price) == "0.02" and str(out[0].line_revenue) == "0.04"
    assert out[0].invoice_date == dt.date(2011, 1, 15)


def test_kept_plus_rejected_is_everything(spark):
    rows = [dict(BASE, **change) for change, *_ in CASES]
    raw = cleaning.raw_transactions(lines_df(spark, rows))
    kept = cleaning.clean_transactions(raw, CODES).count()
    rejected = cleaning.rejected_lines(raw, CODES)
    assert kept + rejected.count() == len(rows)
    reasons = {r.reject_reason for r in rejected.collect()}
    assert reasons == {"cancellation", "no_customer", "bad_quantity_or_price", "other_country",
                       "excluded_code", "test_item"}


def test_funnel_ends_at_cleaned_count(spark):
    rows = [dict(BASE, **change) for change, *_ in CASES]
    raw = cleaning.raw_transactions(lines_df(spark, rows))
    funnel = cleaning.cleaning_funnel(raw, CODES).collect()
    assert [r.step_no for r in funnel] == list(range(7))
    assert funnel[0].rows_left == len(rows)
    assert funnel[-1].rows_left == cleaning.clean_transactions(raw, CODES).count()
    assert all(a.rows_left >= b.rows_left for a, b in zip(funnel, funnel[1:]))


def test_customer_id_trim_and_nan(spark):
    lines = lines_df(spark, [dict(BASE, customer_id=v) for v in (" 12\n", "nan", "", "\t")])
    got = [r.customer_id for r in cleaning.raw_transactions(lines).select("customer_id").collect()]
    assert got == ["12", None, "", ""]


def test_price_rounding_half_away_from_zero(spark):
    lines = lines_df(spark, [dict(BASE, unit_price=v) for v in (0.015, 0.004, 1.005, 2.675)])
    got = [str(r.unit_price) for r in cleaning.raw_transactions(lines).select("unit_price").collect()]
    assert got == ["0.02", "0.00", "1.01", "2.68"]
    assert cleaning.raw_transactions(lines).where(F.col("unit_price").isNull()).count() == 0
