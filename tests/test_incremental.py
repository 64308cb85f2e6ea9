"""Incremental merges: replaying a batch changes nothing and the result equals a full recompute."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.frames import assert_same_rows
from tillroll.operators import cleaning, cohorts, incremental, rfm
from tillroll.schemas import INVOICE_LINES

CODES = ["POST"]


def _line(inv, cust, day, src, price=1.5):
    return (inv, "A1", "mug", 2, day, price, cust, "United Kingdom", src, day + dt.timedelta(days=1))


ROWS = [_line("1", "7", dt.datetime(2011, 3, 5), "f1"), _line("1", "7", dt.datetime(2011, 3, 5), "f1"),
        _line("2", "8", dt.datetime(2011, 4, 2), "f2"), _line("2", "8", dt.datetime(2011, 4, 2), "f3"),
        _line("3", "7", dt.datetime(2011, 1, 9), "f3"), _line(None, "9", dt.datetime(2011, 2, 1), "f3")]


def test_merges_equal_full_recompute(spark):
    lines = spark.createDataFrame(ROWS, INVOICE_LINES)
    first = lines.where("source_file = 'f1'")
    state_a, state_m = tempfile.mkdtemp(prefix="inc-a-"), tempfile.mkdtemp(prefix="inc-m-")
    for batch in (first, lines, lines):  # the last merge replays everything: a no-op
        incremental.merge_active_months(batch, CODES, state_a)
        incremental.merge_rfm_metrics(batch, CODES, state_m)
    cleaned = cleaning.clean_transactions(cleaning.raw_transactions(lines), CODES)
    assert_same_rows(incremental.active_months_table(spark, state_a).collect(),
                     cohorts.active_months(cleaned).collect())
    full = rfm.rfm_metrics(cleaned).collect()
    got = {r.customer_id: (r.frequency, r.monetary_value) for r in incremental.current_metrics(spark, state_m).collect()}
    assert got == {r.customer_id: (r.frequency, r.monetary_value) for r in full}
    assert got["8"][0] == 1 and got["9"][0] == 0
    assert incremental.committed_runs(spark, state_m) == [1, 2, 3]


def test_snapshots_do_not_change_the_table(spark):
    lines = spark.createDataFrame(ROWS, INVOICE_LINES)
    state = tempfile.mkdtemp(prefix="inc-snap-")
    for src in ("f1", "f2", "f3"):
        incremental.merge_rfm_metrics(lines.where(f"source_file = '{src}'"), CODES, state, snapshot_every=2)
    cleaned = cleaning.clean_transactions(cleaning.raw_transactions(lines), CODES)
    got = {r.customer_id: (r.last_purchase, r.frequency, r.monetary_value)
           for r in incremental.current_metrics(spark, state).collect()}
    full = {r.customer_id: (r.frequency, r.monetary_value) for r in rfm.rfm_metrics(cleaned).collect()}
    assert {k: v[1:] for k, v in got.items()} == full
    assert spark.read.parquet(f"{state}/snapshots").select("run").distinct().collect()[0].run == 2
