"""Streaming jobs stopped and restarted over a landing folder equal the batch results."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tillroll.operators import cleaning, cohorts
from tillroll.schemas import INVOICE_LINES
from tillroll.streaming import streams

CODES = ["M", "BANK CHARGES", "POST", "D", "DOT"]


def _line(inv, cust, day, loaded, qty=2, price=1.5):
    return (inv, "A1", "mug", qty, day, price, cust, "United Kingdom", "f", loaded)


FIRST = [_line("1", "7", dt.datetime(2011, 3, 5, 10), dt.datetime(2011, 3, 6)),
         _line("1", "7", dt.datetime(2011, 3, 5, 10), dt.datetime(2011, 3, 6)),
         _line("2", "8", dt.datetime(2011, 4, 2, 9), dt.datetime(2011, 4, 3)),
         _line("C3", "8", dt.datetime(2011, 4, 2, 9), dt.datetime(2011, 4, 3))]
# A late line that moves customer 7 into an earlier cohort.
SECOND = [_line("4", "7", dt.datetime(2011, 1, 20, 11), dt.datetime(2011, 4, 20)),
          _line("5", "8", dt.datetime(2011, 5, 1, 12), dt.datetime(2011, 5, 2))]


def land(spark, folder, name, rows):
    # Each landing adds new part files to the table folder, as an export job would.
    spark.createDataFrame(rows, INVOICE_LINES).coalesce(1).write.mode("append").parquet(
        f"{folder}/invoice_lines.parquet")


def test_other_tables_beside_the_landed_one_are_not_read(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    land(spark, root, "part-1", FIRST)
    spark.createDataFrame(SECOND, INVOICE_LINES).write.parquet(f"{root}/invoice_lines.parquet.bak")
    query = (streams.line_stream(spark, root).writeStream.format("parquet").option("path", f"{root}/out")
             .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == len(FIRST)


def test_restart_gives_batch_results(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{root}/landing"
    land(spark, landing, "part-1", FIRST)
    clean_out, clean_ckpt = f"{root}/clean", f"{root}/clean-ckpt"
    counts_out, counts_ckpt = f"{root}/counts", f"{root}/counts-ckpt"
    rev_out, rev_ckpt = f"{root}/rev", f"{root}/rev-ckpt"
    rfm_out, rfm_ckpt = f"{root}/rfm", f"{root}/rfm-ckpt"

    def s():
        return streams.line_stream(spark, landing)

    def run_all():
        a = streams.clean_lines(s(), CODES, clean_out, clean_ckpt)
        b = streams.cohort_counts(s(), CODES, counts_out, counts_ckpt)
        c = streams.monthly_revenue(s(), rev_out, rev_ckpt)
        d = streams.rfm_metrics(s(), CODES, rfm_out, rfm_ckpt)
        return a, b, c, d

    run_all()
    land(spark, landing, "part-2", SECOND)
    run_all()
    clean, counts, revenue, metrics = run_all()  # a restart with nothing new changes nothing

    lines = spark.createDataFrame(FIRST + SECOND, INVOICE_LINES)
    batch = cleaning.clean_transactions(cleaning.raw_transactions(lines), CODES)
    assert_same_rows(clean.collect(), batch.collect())
    assert_same_rows(counts.collect(), cohorts.cohort_counts(batch).collect())
    assert {(r.cohort_month, r.cohort_index) for r in counts.collect()} == {("2011-01", 0), ("2011-01", 2),
                                                                             ("2011-04", 0), ("2011-04", 1)}
    assert {r.month for r in revenue.collect()} == {"2011-01", "2011-03", "2011-04", "2011-05"}
    got = {r.customer_id: (r.frequency, str(r.monetary_value)) for r in metrics.collect()}
    assert got == {"7": (2, "9.00"), "8": (2, "6.00")}
    assert clean.where(F.col("customer_id") == "7").count() == 3


def test_workbook_stream_reads_each_file_once(spark):
    from tests.test_workbooks import ROWS, STRINGS, make_workbook
    from tillroll.schemas import WORKBOOKS
    root = tempfile.mkdtemp(prefix="wb-stream-test-")
    landing, out, ckpt = f"{root}/landing", f"{root}/raw", f"{root}/ckpt"
    content = make_workbook({"Year 2010-2011": ROWS}, STRINGS)
    other = make_workbook({"Year 2009-2010": ROWS}, STRINGS)  # no wanted sheet: adds nothing

    def upload(name, data):
        spark.createDataFrame([(name, data, dt.datetime(2012, 1, 1))], WORKBOOKS).coalesce(1).write.mode(
            "append").parquet(f"{landing}/workbooks.parquet")

    upload("a.xlsx", content)
    streams.ingest_workbooks(streams.workbook_stream(spark, landing), out, ckpt)
    upload("b.xlsx", content)
    upload("c.xlsx", other)
    streams.ingest_workbooks(streams.workbook_stream(spark, landing), out, ckpt)
    result = streams.ingest_workbooks(streams.workbook_stream(spark, landing), out, ckpt)
    files = sorted(r.source_file for r in result.collect())
    assert files == ["a.xlsx"] * 3 + ["b.xlsx"] * 3


def test_rfm_stream_snapshots_give_the_same_metrics(spark):
    root = tempfile.mkdtemp(prefix="rfm-snap-test-")
    landing = f"{root}/landing"
    for i, rows in enumerate((FIRST, SECOND, [_line("1", "7", dt.datetime(2011, 6, 1), dt.datetime(2011, 6, 2))])):
        land(spark, landing, f"part-{i}", rows)
        got = streams.rfm_metrics(streams.line_stream(spark, landing), CODES, f"{root}/out", f"{root}/ckpt",
                                  compact_every=2)
    metrics = {r.customer_id: (r.recency_days, r.frequency, str(r.monetary_value)) for r in got.collect()}
    # Invoice 1 of customer 7 appears again in a later batch: counted once, its revenue and date updated.
    assert metrics == {"7": (192, 2, "12.00"), "8": (223, 2, "6.00")}
    assert spark.read.parquet(f"{root}/out/snapshots").select("batch_id").distinct().count() == 1
