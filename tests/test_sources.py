"""Readers and writers: CSV exports by position, JDBC round trip through an in-process database."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tests.frames import assert_same_rows
from tillroll.operators import cleaning
from tillroll.sources import jdbc, tables


def test_csv_export_maps_by_position_and_types_leniently(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up export lines; headers differ from the canonical names on purpose.
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write("Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n")
        fh.write("700101,40417K,MUG,6.0,2010-12-01 08:26:00,2.55, 90210 ,United Kingdom\n")
        fh.write("700102,40533,HAND WARMER,12 pcs,2010-12-01 08:28:00,abc,nan,France\n")
    df = tables.read_export_csv(spark, folder)
    assert df.columns == ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
                          "customer_id", "country"]
    raw = {r.invoice_no: r for r in cleaning.raw_transactions(df).collect()}
    assert raw["700101"].quantity == 6 and raw["700101"].unit_price == Decimal("2.55")
    assert raw["700101"].customer_id == "90210" and raw["700101"].invoice_date == dt.datetime(2010, 12, 1, 8, 26)
    assert raw["700102"].quantity is None and raw["700102"].unit_price is None and raw["700102"].customer_id is None


def test_rename_needs_eight_columns(spark):
    with pytest.raises(ValueError):
        cleaning.rename_by_position(spark.createDataFrame([(1, 2)], "a int, b int"))


def test_jdbc_full_refresh_and_partitioned_read(spark):
    url = "jdbc:derby:memory:tillroll_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(i, f"c{i % 7}", Decimal(f"{i}.25")) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "line_no int, customer_id string, amount decimal(10,2)")
    jdbc.write_jdbc(df, url, "LINES", props, batch_size=16)
    jdbc.write_jdbc(df, url, "LINES", props, batch_size=16)  # a rerun replaces, never appends
    back = jdbc.read_jdbc(spark, url, "LINES", props, partition_column="LINE_NO", partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert_same_rows(back.collect(), rows)
