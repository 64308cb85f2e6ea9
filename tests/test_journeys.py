"""Lapses, second purchases, moves between segments and bundles on hand-worked lines."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.operators import bundles, journeys, prices, returns
from tillroll.sources import tables

RULES = [("High", 1, 8), ("Low", 2, 0)]


def lines(spark, rows):
    """Cleaned lines of (customer, invoice, product, date, revenue)."""
    return spark.createDataFrame([(c, i, p, dt.date.fromisoformat(d), r) for c, i, p, d, r in rows],
                                 "customer_id string, invoice_no string, stock_code string, invoice_date date, "
                                 "line_revenue double").withColumn(
        "line_revenue", F.col("line_revenue").cast("decimal(18,2)"))


def test_lapses_start_on_the_day_they_are_due(spark):
    df = lines(spark, [("a", "1", "x", "2011-01-01", 1.0), ("a", "1", "x", "2011-01-01", 1.0),
                       ("a", "2", "x", "2011-04-01", 1.0),  # the 90th day: a lapse and its return
                       ("a", "3", "x", "2011-06-29", 1.0),  # the 89th day: none
                       ("b", "4", "x", "2011-09-11", 1.0), ("c", "5", "x", "2011-09-12", 1.0)])
    got = {(r.customer_id, str(r.last_purchase), str(r.trigger_date), str(r.returned_on))
           for r in journeys.winback_triggers(df).collect()}
    assert got == {("a", "2011-01-01", "2011-04-01", "2011-04-01"), ("a", "2011-06-29", "2011-09-27", "None"),
                   ("b", "2011-09-11", "2011-12-10", "None")}


def test_waiting_customers_leave_the_curve(spark):
    df = lines(spark, [("a", "1", "x", "2011-01-01", 1.0), ("a", "2", "x", "2011-01-11", 1.0),
                       ("b", "3", "x", "2011-01-01", 1.0), ("b", "4", "x", "2011-01-21", 1.0),
                       ("c", "5", "x", "2011-11-24", 1.0),  # seen for 15 days only
                       ("d", "6", "x", "2011-12-10", 1.0)])  # on the snapshot: not seen at all
    got = [tuple(r) for r in journeys.second_purchase_curve(df).orderBy("days").collect()]
    assert [g[:3] for g in got] == [(10, 3, 1), (20, 1, 1)]
    assert [g[3] for g in got] == pytest.approx([100 / 3, 100.0])


def test_moves_count_every_customer_once(spark):
    rows = [(f"c{i}", f"{i}-{m}", "x", f"2011-0{m}-0{1 + i % 5}", float(i + m)) for i in range(20)
            for m in range(1, 5) if (i * m) % 3 != 1]
    df = lines(spark, rows)
    dates = [dt.date(2011, m, 10) for m in (1, 2, 3, 4)]
    got = journeys.segment_migration(df, RULES, dates).collect()
    for before, at in zip(dates, dates[1:]):
        known = {r[0] for r in rows if dt.date.fromisoformat(r[3]) < at}
        old = {r[0] for r in rows if dt.date.fromisoformat(r[3]) < before}
        moves = [r for r in got if r.to_snapshot == at]
        assert all(r.from_snapshot == before for r in moves)
        assert sum(r.customer_count for r in moves) == len(known)
        assert sum(r.customer_count for r in moves if r.from_segment == "New") == len(known - old)


def test_bundles_pair_numbers_within_an_invoice(spark):
    rows = [(f"i{i}", code) for i in range(3) for code in ("b", "a", "B", "é", "10")[i:]]
    found = bundles.product_bundles(spark.createDataFrame(rows, "invoice_no string, stock_code string"))
    assert {(r.product_a, r.product_b): r.invoices for r in found.collect()} == {
        ("10", "B"): 3, ("10", "a"): 2, ("10", "b"): 1, ("10", "é"): 3, ("B", "a"): 2, ("B", "b"): 1, ("B", "é"): 3,
        ("a", "b"): 1, ("a", "é"): 2, ("b", "é"): 1}


def test_a_task_passes_each_pair_on_once(monkeypatch):
    products = [[3, 1, 2], [5], [2, 3], [], [1, 2, 3, 5]] * 40
    batches = [pa.RecordBatch.from_arrays([pa.array(products[i:i + 50], pa.list_(pa.int64()))], names=["numbers"])
               for i in range(0, 200, 50)]
    expected = {(1, 2): 80, (1, 3): 80, (2, 3): 120, (1, 5): 40, (2, 5): 40, (3, 5): 40}
    for most in (bundles.PAIRS, 7):
        monkeypatch.setattr(bundles, "PAIRS", most)
        found = [row for batch in bundles._count_pairs(iter(batches)) for row in zip(*batch.to_pydict().values())]
        assert sorted(((p >> 32, p % 2 ** 32), n) for p, n in found) == sorted(expected.items())


def test_bundles_ignore_repeats(spark):
    df = lines(spark, [("a", "1", "x", "2011-01-01", 1.0), ("a", "1", "y", "2011-01-01", 1.0),
                       ("a", "1", "x", "2011-01-01", 1.0), ("b", "2", "x", "2011-01-01", 1.0),
                       ("b", "3", "z", "2011-01-01", 1.0), ("b", None, "z", "2011-01-01", 1.0),
                       ("b", "3", None, "2011-01-01", 1.0)])
    assert [tuple(r) for r in bundles.product_bundles(df).collect()] == [("x", "y", 1, 50.0, 100.0, 1.5)]


def test_many_excluded_codes(spark):
    codes = tables.excluded_codes_from(spark.range(5000).selectExpr("concat('P', id) AS stock_code"))
    df = spark.range(6000).selectExpr("concat('P', id) AS stock_code")
    assert len(codes) == 5000 and df.where(~df.stock_code.isin(codes)).count() == 1000


def test_cancellations_take_the_oldest_purchases_left(spark):
    rows = [("a", "p", "1", 5, "2011-01-01 09:00"), ("a", "p", "1", 1, "2011-01-01 09:00"), ("a", "p", "2", 4, "2011-02-01 09:00"),
            ("a", "p", "C3", -7, "2011-02-01 09:00"),  # six of the first, one of the second
            ("a", "p", "C4", -9, "2011-03-01 09:00"),  # three are left
            ("a", "p", "5", 3, "2011-04-01 09:00"), ("a", "p", "C6", -2, "2011-05-01 09:00"), ("b", "p", "C7", -1, "2011-05-01 09:00"),
            ("b", "p", "8", 1, "2011-06-01 09:00"), ("a", "", "9", 1, "2011-01-01 09:00"), ("a", "p", None, -1, "2011-06-01 09:00")]
    raw = spark.createDataFrame(rows, "customer_id string, stock_code string, invoice_no string, quantity int, d string").withColumn(
        "invoice_date", F.expr("to_timestamp_ntz(d)"))
    got = {(r.customer_id, r.cancellation_no, r.purchase_no, r.units) for r in returns.cancellation_matches(raw).collect()}
    assert got == {("a", "C3", "1", 6), ("a", "C3", "2", 1), ("a", "C4", "2", 3), ("a", "C4", None, 6), ("a", "C6", "5", 2),
                   ("b", "C7", None, 1)}


def test_price_periods_last_until_the_next_price(spark):
    rows = [("p", "2011-01-05", 2.0, 1), ("p", "2011-01-06", 2.0, 1), ("p", "2011-01-07", 1.5, 4), ("p", "2011-03-01", 2.0, 1),
            ("p", "2011-03-01", 1.0, 1), ("p", "2011-04-30", 3.0, 2), (None, "2011-04-30", 3.0, 2)]
    df = spark.createDataFrame(rows, "stock_code string, d string, p double, quantity int").selectExpr(
        "stock_code", "date(d) AS invoice_date", "CAST(p AS decimal(10,2)) AS unit_price", "quantity")
    got = [tuple(str(v) for v in r) for r in prices.price_history(df).orderBy("valid_from").collect()]
    assert got == [("p", "2011-01-01", "2011-03-31", "2.00", "5", "2", "0", "3.00"), ("p", "2011-04-01", "None", "3.00", "1", "0", "0", "0.00")]


def test_customers_stay_active_for_28_days(spark):
    df = lines(spark, [("a", "1", "x", "2011-01-01", 1.0), ("a", "2", "x", "2011-01-29", 1.0), ("b", "3", "x", "2011-01-02", 1.0),
                       ("b", "4", "x", "2011-01-31", 1.0)])
    got = {str(r.day): tuple(r)[1:] for r in journeys.rolling_active_customers(df).collect()}
    assert len(got) == 31 and got["2011-01-01"] == (1, 1, 0) and got["2011-01-29"] == (2, 0, 0)
    assert got["2011-01-30"] == (1, 0, 1) and got["2011-01-31"] == (2, 1, 0)
    assert journeys.rolling_active_customers(df.limit(0)).count() == 0
