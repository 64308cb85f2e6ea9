"""Stored stages of the jobs: each writes its table as a full refresh, checks and reports it.

A stage returns the table read back from storage, so later stages start from
what was stored and a rerun after a stop gives the same outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.config import DEFAULT_COUNTRY, PIPELINE, Profile, profile_named
from tillroll.operators import cleaning, cohorts, profiling, segments
from tillroll.sources import sinks, tables

log = logging.getLogger("tillroll")


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def store_raw(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Typed raw transactions of the landed lines, stored as by :func:`store_lines`."""
    return store_lines(tables.read_invoice_lines(spark, data_dir), path)


def store_lines(lines: DataFrame, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed raw transactions written as a full refresh, with the post-load row count check.

    The landed rows are counted as they flow into the write (an observed
    metric), so the check costs no second scan of the input. ``keep`` names
    landed text columns to store as well.
    """
    seen = Observation("landed")
    stored = sinks.write_table(cleaning.raw_transactions(lines, keep).observe(seen, F.count(F.lit(1)).alias("rows")), path)
    landed, got = seen.get["rows"], stored.count()
    if landed != got:
        raise RuntimeError(f"post-load check failed: {landed} lines landed, {got} stored")
    log.info("raw_transactions: %d rows", got)
    schema = T.StructType([*schemas.RAW_TRANSACTIONS.fields, *[T.StructField(c, T.StringType()) for c in keep]])
    return lines.sparkSession.read.schema(schema).parquet(path)


def store_cleaned(raw: DataFrame, excluded_codes: Sequence[str], path: str,
                  profile: Profile | str = PIPELINE, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cleaned lines written as a full refresh; rows and customers reported.

    The ``sql`` profile also reports the raw and cleaned row counts, the
    violation counts and the cleaned overview, as its validation step.
    """
    p = profile_named(profile)
    cleaned = cleaning.clean_transactions(raw, excluded_codes, p, country)
    if p.cents:
        cleaned = _typed(cleaned, schemas.CLEANED_TRANSACTIONS)
    stored = sinks.write_table(cleaned, path)
    stats = stored.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers")).first()
    log.info("cleaned_transactions (%s): %d rows, %d customers", p.name, stats.rows, stats.customers)
    if p.name == "sql":
        counts = profiling.row_counts(raw, cleaning.kept_condition(p, country, excluded_codes)).collect()
        log.info("row counts: %s", [tuple(r) for r in counts])
        log.info("violations: %s", tuple(profiling.violation_counts(stored).first()))
        log.info("cleaned overview: %s", tuple(profiling.cleaned_overview(stored).first()))
    return stored


def store_rejected(raw: DataFrame, excluded_codes: Sequence[str], path: str,
                   country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Quarantine of the lines the default cleaning drops, with the rule each fails first."""
    stored = sinks.write_table(cleaning.rejected_lines(raw, excluded_codes, PIPELINE, country), path)
    log.info("rejected lines: %s", [tuple(r) for r in stored.groupBy("reject_reason").count().collect()])
    return stored


def store_scores(scores: DataFrame, path: str, profile: Profile | str = PIPELINE) -> DataFrame:
    """Scores written as a full refresh; customers per segment (or the SQL summary) reported."""
    p = profile_named(profile)
    stored = sinks.write_table(scores, path)
    if p.name == "sql":
        log.info("segment summary: %s", [tuple(r) for r in segments.segment_summary_sql(stored).collect()])
    else:
        log.info("customers per segment: %s", [tuple(r) for r in segments.segment_counts(stored).collect()])
    return stored


def store_retention(retention: DataFrame, path: str, profile: Profile | str = PIPELINE) -> DataFrame:
    """Retention table written as a full refresh; size (or preview and averages) reported."""
    p = profile_named(profile)
    stored = sinks.write_table(_typed(retention, schemas.COHORT_RETENTION), path)
    log.info("cohort retention: %s cohorts/offsets/cells", tuple(cohorts.cohort_overview(stored).first()))
    if p.name == "sql":
        log.info("first cells: %d", cohorts.retention_preview(stored, 30).count())
        log.info("average by offset: %s", [tuple(r) for r in cohorts.average_retention(stored).collect()])
    else:
        log.info("average by offset: %s", [tuple(r) for r in cohorts.average_retention(stored, 13).collect()])
    return stored


def store_customer_report(report: DataFrame, path: str) -> DataFrame:
    """The numbered customer export: stored table plus a CSV (header, no index) in report order."""
    stored = sinks.write_table(report, f"{path}/table")
    sinks.write_numbered_csv(stored, f"{path}/csv")
    return stored
