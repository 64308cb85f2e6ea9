"""Incremental maintenance of per-customer tables from newly landed export files.

A state folder holds append-only Parquet logs partitioned by run number, and
a commit log written last:

* ``files/run=N``: the export files merged by run N;
* ``pairs/run=N`` (activity) or ``invoices/run=N`` + ``metrics/run=N``
  (metrics): only rows that are new or changed in run N;
* ``commits/run=N``: written once run N is complete.

A run reads only committed runs, skips lines of files already merged (so a
replayed batch changes nothing) and rewrites its own run folders on a retry
(so a stop before the commit resumes cleanly with the first unmerged files).
No run rewrites history: activity inserts only new pairs and metrics upsert
only the customers a batch touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_COUNTRY, PIPELINE
from tillroll.functions.columns import month_start
from tillroll.operators import cleaning
from tillroll.session import exists, reliable_checkpoint


def committed_runs(spark: SparkSession, state: str) -> list[int]:
    path = f"{state}/commits"
    if not exists(spark, path):
        return []
    return sorted(r.run for r in spark.read.parquet(path).select("run").distinct().collect())


def _log(spark: SparkSession, state: str, name: str, runs: list[int], schema: str) -> DataFrame:
    path = f"{state}/{name}"
    if not runs or not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).where(F.col("run").isin(runs)).drop("run")


def _pending(lines: DataFrame, state: str, runs: list[int]) -> DataFrame:
    merged = _log(lines.sparkSession, state, "files", runs, "source_file string")
    return lines.join(merged, "source_file", "left_anti")


def _commit(spark: SparkSession, state: str, run: int, files: DataFrame) -> None:
    files.select("source_file").distinct().write.mode("overwrite").parquet(f"{state}/files/run={run}")
    spark.createDataFrame([(run,)], "run int").write.mode("overwrite").parquet(f"{state}/commits/run={run}")


def _reduced(batch: DataFrame, excluded_codes: Sequence[str], country: str, by_month: bool) -> DataFrame:
    """One pass over a batch of lines, grouped by export file, customer and month or invoice.

    Per group: whether any line passed the cleaning rules, and for the kept
    lines the latest date and the revenue. Files whose lines were all
    rejected still appear, so they are recorded as merged. The result is far
    smaller than the lines and feeds every later step of the run, so it is
    checkpointed once.
    """
    typed = cleaning.raw_transactions(batch, keep=("source_file",))
    kept = cleaning.kept_condition(PIPELINE, country, excluded_codes)
    if by_month:
        reduced = (typed.select("source_file", "customer_id", month_start("invoice_date").alias("activity_month"),
                                kept.alias("_kept"))
                   .groupBy("source_file", "customer_id", "activity_month").agg(F.max("_kept").alias("kept")))
    else:
        revenue = (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)")
        reduced = (typed.select("source_file", "customer_id", "invoice_no", kept.alias("_kept"),
                                F.when(kept, F.to_date("invoice_date")).alias("_d"), F.when(kept, revenue).alias("_r"))
                   .groupBy("source_file", "customer_id", "invoice_no")
                   .agg(F.max("_kept").alias("kept"), F.max("_d").alias("last"), F.sum("_r").alias("revenue")))
    return reliable_checkpoint(reduced)


def merge_active_months(lines: DataFrame, excluded_codes: Sequence[str], state: str,
                        country: str = DEFAULT_COUNTRY) -> int:
    """Merge the unmerged export files of ``lines`` into the activity table; returns the run number."""
    spark = lines.sparkSession
    runs = committed_runs(spark, state)
    run = (runs[-1] + 1) if runs else 1
    reduced = _reduced(_pending(lines, state, runs), excluded_codes, country, by_month=True)
    pairs = reduced.where("kept").select("customer_id", "activity_month").distinct()
    known = _log(spark, state, "pairs", runs, "customer_id string, activity_month date")
    pairs.join(known, ["customer_id", "activity_month"], "left_anti").write.mode("overwrite").parquet(
        f"{state}/pairs/run={run}")
    _commit(spark, state, run, reduced)
    return run


def active_months_table(spark: SparkSession, state: str) -> DataFrame:
    return _log(spark, state, "pairs", committed_runs(spark, state), "customer_id string, activity_month date")


_METRICS = "customer_id string, last_purchase date, frequency bigint, monetary_value decimal(18,2)"


def current_metrics(spark: SparkSession, state: str, runs: list[int] | None = None) -> DataFrame:
    """Newest metrics row of each customer over the committed runs.

    Starts from the latest committed snapshot and applies only the upserts of
    later runs.
    """
    runs = committed_runs(spark, state) if runs is None else runs
    if not runs:
        return spark.createDataFrame([], _METRICS)
    base_run, base = 0, spark.createDataFrame([], _METRICS)
    snap_path = f"{state}/snapshots"
    if exists(spark, snap_path):
        snaps = spark.read.parquet(snap_path).where(F.col("run").isin(runs))
        last = snaps.agg(F.max("run").alias("m")).first().m
        if last is not None:
            base_run, base = last, snaps.where(F.col("run") == last).drop("run")
    rows = base.withColumn("run", F.lit(base_run))
    if exists(spark, f"{state}/metrics"):
        log = spark.read.parquet(f"{state}/metrics").where(F.col("run").isin([r for r in runs if r > base_run]))
        rows = rows.unionByName(log.select("customer_id", "last_purchase", "frequency", "monetary_value", "run"))
    newest = rows.groupBy("customer_id").agg(
        F.max_by(F.struct("last_purchase", "frequency", "monetary_value"), "run").alias("v"))
    return newest.select("customer_id", "v.last_purchase", "v.frequency", "v.monetary_value")


def merge_rfm_metrics(lines: DataFrame, excluded_codes: Sequence[str], state: str,
                      country: str = DEFAULT_COUNTRY, snapshot_every: int = 10) -> int:
    """Upsert the customers touched by unmerged export files; returns the run number.

    Frequency adds only invoices never seen before for the customer, so an
    invoice spread over several files counts once. Every ``snapshot_every``
    runs the full current table is written as a snapshot before the commit,
    so later reads start there.
    """
    spark = lines.sparkSession
    runs = committed_runs(spark, state)
    run = (runs[-1] + 1) if runs else 1
    reduced = _reduced(_pending(lines, state, runs), excluded_codes, country, by_month=False)
    kept = reduced.where("kept")
    seen = _log(spark, state, "invoices", runs, "customer_id string, invoice_no string")
    new_inv = (kept.where(F.col("invoice_no").isNotNull()).select("customer_id", "invoice_no").distinct()
               .join(seen, ["customer_id", "invoice_no"], "left_anti"))
    new_inv.write.mode("overwrite").parquet(f"{state}/invoices/run={run}")
    new_inv = spark.read.parquet(f"{state}/invoices/run={run}")
    added = new_inv.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_new"))
    touched = kept.groupBy("customer_id").agg(F.max("last").alias("_last"), F.sum("revenue").alias("_rev"))
    current = current_metrics(spark, state, runs)
    upsert = (touched.join(added, "customer_id", "left").join(current, "customer_id", "left")
              .select("customer_id",
                      F.greatest(F.col("last_purchase"), F.col("_last")).alias("last_purchase"),
                      (F.coalesce(F.col("frequency"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0)))
                      .cast("long").alias("frequency"),
                      (F.coalesce(F.col("monetary_value"), F.lit(0)) + F.col("_rev"))
                      .cast("decimal(18,2)").alias("monetary_value")))
    upsert.write.mode("overwrite").parquet(f"{state}/metrics/run={run}")
    if run % snapshot_every == 0:
        current_metrics(spark, state, runs + [run]).write.mode("overwrite").parquet(f"{state}/snapshots/run={run}")
    _commit(spark, state, run, reduced)
    return run
