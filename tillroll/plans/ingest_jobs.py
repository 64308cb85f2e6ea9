"""Ingest jobs: uploaded spreadsheets and delimited text exports become the raw transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_SHEET
from tillroll.plans import stages
from tillroll.session import work_dir
from tillroll.sources import sinks, tables, workbooks


def land_workbooks(spark: SparkSession, data_dir: str, out_path: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Decode ``sheet`` of every workbook, write the raw table as a full refresh and check the count.

    Raises if the stored row count differs from the number of rows decoded.
    """
    decoded = spark.sparkContext.accumulator(0)
    lines = workbooks.read_sheet(tables.read_workbooks(spark, data_dir), sheet, counter=decoded)
    with workbooks.file_batches(spark):
        stored = sinks.write_table(lines, out_path)
    n = stored.count()
    if n != decoded.value:
        raise RuntimeError(f"post-load check failed: decoded {decoded.value} rows, stored {n}")
    return stored


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the default sheet of every workbook in a fresh folder and return the stored lines."""
    return land_workbooks(spark, data_dir, work_dir(spark, "raw-transactions"))


def land_delimited_exports(spark: SparkSession, exports: str, out_path: str) -> DataFrame:
    """Write the lines of all delimited exports in a folder as the typed raw transaction table, a full refresh.

    Raises if the stored row count differs from the number of rows read.
    """
    return stages.store_lines(tables.read_export_csv(spark, exports, with_source=True), out_path, keep=["source_file"])
