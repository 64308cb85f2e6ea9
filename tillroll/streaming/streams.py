"""Streaming jobs over landed invoice lines and uploaded workbooks.

Sources are Spark file streams: progress (which files were read) lives in
the query's checkpoint folder, so a restarted query neither skips nor
repeats input. Sinks are exactly-once:

* plain appends use the Parquet file sink, whose commit log makes a batch
  visible once;
* stateful aggregates keep their state in the state store and write each
  micro-batch to a folder named by its batch id, overwritten if the batch
  is replayed after a failure, so replays are idempotent.

Nothing is dropped for lateness: there is no watermark, because a late line
must still update its month, customer or cohort. State is bounded by the
keys (months; customer-invoice pairs; customer-month pairs), not by lines.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.config import DEFAULT_COUNTRY, DEFAULT_SHEET, DEFAULT_SNAPSHOT, PIPELINE
from tillroll.functions.columns import month_start
from tillroll.operators import cleaning
from tillroll.session import exists
from tillroll.sources import workbooks


# The keyed-state function of this module runs inside Python workers; ship it by value so
# that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _glob(data_dir: str, name: str) -> str:
    # A pattern, so that a single Parquet file will do as well as a folder; it matches this one name only.
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def line_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.INVOICE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob(data_dir, "invoice_lines"))


def workbook_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.WORKBOOKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob(data_dir, "workbooks"))


def _run(writer, timeout: float | None = None):
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _cleaned(lines: DataFrame, excluded_codes: Sequence[str], country: str) -> DataFrame:
    return cleaning.clean_transactions(cleaning.raw_transactions(lines), excluded_codes, PIPELINE, country)


def clean_lines(lines: DataFrame, excluded_codes: Sequence[str], out_path: str, checkpoint: str,
                country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Append cleaned lines to a Parquet table as files land; returns the table."""
    spark = lines.sparkSession
    writer = (_cleaned(lines, excluded_codes, country).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_path).outputMode("append"))
    _run(writer)
    return spark.read.schema(schemas.CLEANED_TRANSACTIONS).parquet(out_path)


def ingest_workbooks(files: DataFrame, out_path: str, checkpoint: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Decode each uploaded workbook once and append its rows to the raw table."""
    spark = files.sparkSession
    writer = (workbooks.read_sheet(files, sheet).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_path).outputMode("append"))
    with workbooks.file_batches(spark):
        _run(writer)
    return spark.read.schema(schemas.LANDED_LINES).parquet(out_path)


def _versioned_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return write


def _latest_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the newest batch written under ``path`` (below ``before``); empty if there is none."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, "batch_id").drop("batch_id")


def monthly_revenue(lines: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Revenue per invoice month kept current as lines land; late lines update old months."""
    spark = lines.sparkSession
    amount = F.col("quantity").cast("double") * F.when(F.isnan("unit_price"), None).otherwise(F.col("unit_price"))
    revenue = (lines.select(F.date_format(month_start("invoice_date"), "yyyy-MM").alias("month"),
                            amount.alias("_a"))
               .where(F.col("_a") > 0).groupBy("month")
               .agg(F.sum(F.col("_a").cast("decimal(38,10)")).alias("_r"))
               .select("month", F.col("_r").cast("double").alias("revenue")))
    writer = (revenue.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_versioned_writer(out_path)))
    _run(writer)
    return _latest_version(spark, out_path, "month string, revenue double").orderBy("month")


_INVOICE_STATE = "customer_id string, invoice_no string, last_date date, revenue decimal(28,2)"


def newest_invoices(spark: SparkSession, updates: str, snapshots: str, upto: int | None = None) -> DataFrame:
    """Newest (latest date, revenue) of every invoice: the last snapshot plus the batches after it."""
    base_id = -1
    base = spark.createDataFrame([], _INVOICE_STATE)
    if exists(spark, snapshots):
        snaps = spark.read.parquet(snapshots)
        if upto is not None:
            snaps = snaps.where(F.col("batch_id") <= upto)
        last = snaps.agg(F.max("batch_id").alias("m")).first().m
        if last is not None:
            base_id = last
            base = snaps.where(F.col("batch_id") == last).drop("batch_id")
    parts = [base.withColumn("batch_id", F.lit(base_id).cast("long"))]
    if exists(spark, updates):
        log = spark.read.parquet(updates).where(F.col("batch_id") > base_id)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        parts.append(log.select("customer_id", "invoice_no", "last_date",
                                F.col("revenue").cast("decimal(28,2)").alias("revenue"),
                                F.col("batch_id").cast("long")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = rows.groupBy("customer_id", "invoice_no").agg(
        F.max_by(F.struct("last_date", "revenue"), "batch_id").alias("v"))
    return newest.select("customer_id", "invoice_no", "v.last_date", "v.revenue")


def rfm_metrics(lines: DataFrame, excluded_codes: Sequence[str], out_path: str, checkpoint: str,
                snapshot: dt.date = DEFAULT_SNAPSHOT, country: str = DEFAULT_COUNTRY,
                compact_every: int = 20) -> DataFrame:
    """Per-customer recency, frequency and spend kept current as lines land.

    State is keyed by (customer, invoice): the latest date and revenue of each
    invoice. Each micro-batch writes the invoices it changed; every
    ``compact_every`` batches a snapshot of the newest value per invoice is
    written, so reading the metrics never goes further back than the last
    snapshot. An invoice seen in several batches counts once.
    """
    spark = lines.sparkSession
    updates, snapshots = f"{out_path}/updates", f"{out_path}/snapshots"
    per_invoice = (_cleaned(lines, excluded_codes, country)
                   .groupBy("customer_id", "invoice_no")
                   .agg(F.max("invoice_date").alias("last_date"), F.sum("line_revenue").alias("revenue")))

    def write(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")
        if batch_id % compact_every == compact_every - 1:
            newest_invoices(spark, updates, snapshots, upto=batch_id).write.mode("overwrite").parquet(
                f"{snapshots}/batch_id={batch_id}")

    writer = (per_invoice.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    _run(writer)
    newest = newest_invoices(spark, updates, snapshots)
    return newest.groupBy("customer_id").agg(
        F.datediff(F.lit(snapshot), F.max("last_date")).cast("int").alias("recency_days"),
        F.count("invoice_no").cast("long").alias("frequency"),
        F.sum("revenue").cast("decimal(18,2)").alias("monetary_value"))


def _cells(months) -> set:
    """(cohort month 'yyyy-MM', offset) cells a customer with these active months occupies."""
    if not months:
        return set()
    first = min(months)
    return {(f"{first.year:04d}-{first.month:02d}", (m.year - first.year) * 12 + m.month - first.month)
            for m in months}


def _cohort_cell_deltas(key, batches, state):
    """Keyed state per customer: the set of active months; emits +1/-1 per cell that changes.

    A late month earlier than the customer's first one moves the customer to
    that cohort, so all of the customer's old cells are withdrawn and the new
    ones added. The state holds at most one date per calendar month.
    """
    old = set(state.get[0]) if state.exists else set()
    new = set(old)
    for pdf in batches:
        new.update(pd.to_datetime(pdf["activity_month"]).dt.date.tolist())
    if new == old:
        return
    state.update((sorted(new),))
    before, after = _cells(old), _cells(new)
    rows = [(c, i, -1) for c, i in before - after] + [(c, i, 1) for c, i in after - before]
    yield pd.DataFrame(rows, columns=["cohort_month", "cohort_index", "delta"]).astype(
        {"cohort_index": "int32", "delta": "int64"})


_COUNTS = "cohort_month string, cohort_index int, customer_count bigint"


def cohort_counts(lines: DataFrame, excluded_codes: Sequence[str], out_path: str, checkpoint: str,
                  country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cohort counts kept current as lines land, applying only the cells that change.

    Two chained streaming queries:

    1. a streaming aggregate per (customer, month) over cleaned lines (it
       combines map-side, so a customer with a large share of lines is
       reduced inside each task) writes the pairs each micro-batch touched;
    2. a stream over those pair files feeds keyed state per customer (its
       active months), which emits +1/-1 cell deltas; each micro-batch adds
       them to the previous counts (at most months-squared cells) and drops
       cells that reach zero.

    A replayed micro-batch of the first query rewrites its pairs, and the
    second query ignores months a customer already has, so replays change
    nothing. Nothing is recomputed from history.
    """
    spark = lines.sparkSession
    pairs_path, counts_path = f"{out_path}/pairs", f"{out_path}/counts"
    pairs = (_cleaned(lines, excluded_codes, country)
             .select("customer_id", month_start("invoice_date").alias("activity_month"))
             .groupBy("customer_id", "activity_month").agg(F.count(F.lit(1)).alias("lines")))

    def write_pairs(batch: DataFrame, batch_id: int):
        batch.select("customer_id", "activity_month").write.mode("overwrite").parquet(
            f"{pairs_path}/batch{batch_id}")

    _run(pairs.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/pairs")
         .foreachBatch(write_pairs))
    if not exists(spark, pairs_path):
        return spark.createDataFrame([], _COUNTS)
    touched = (spark.readStream.schema("customer_id string, activity_month date")
               .parquet(f"{pairs_path}/*/*.parquet"))
    deltas = touched.groupBy("customer_id").applyInPandasWithState(
        _cohort_cell_deltas, "cohort_month string, cohort_index int, delta long", "months array<date>",
        "append", "NoTimeout")

    def write_counts(batch: DataFrame, batch_id: int):
        previous = _latest_version(spark, counts_path, _COUNTS, before=batch_id)
        step = batch.select("cohort_month", "cohort_index", F.col("delta").alias("customer_count"))
        counts = (previous.unionByName(step).groupBy("cohort_month", "cohort_index")
                  .agg(F.sum("customer_count").cast("long").alias("customer_count"))
                  .where(F.col("customer_count") != 0))
        counts.write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")

    _run(deltas.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/cells")
         .foreachBatch(write_counts))
    return _latest_version(spark, counts_path, _COUNTS)
