"""End-to-end jobs: landed lines to stored tables, reports and analyses.

Every stage reads the stored output of the previous one, so each stage is a
full refresh that can be rerun after a stop and gives the same outputs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_COUNTRY, DEFAULT_SNAPSHOT, NOTEBOOK, PIPELINE, SQL
from tillroll.operators import (cleaning, clustering, cohorts, distributions, profiling, reports, rfm,
                                segments)
from tillroll.plans import inputs, stages
from tillroll.session import reliable_checkpoint, work_dir
from tillroll.sources import sinks, tables

log = logging.getLogger(__name__)


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str, country: str = DEFAULT_COUNTRY,
                 snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The default job: raw, cleaned, rejected, scores and retention tables, then the four reports.

    Returns the segment summary of the stored scores.
    """
    out = out_dir.rstrip("/")
    codes = tables.read_excluded_codes(spark, data_dir)
    rules = tables.read_segment_rules(spark, data_dir)
    raw = stages.store_raw(spark, data_dir, f"{out}/raw_transactions")
    cleaned = stages.store_cleaned(raw, codes, f"{out}/cleaned_transactions", PIPELINE, country)
    scores = stages.store_scores(rfm.score_rfm(rfm.rfm_metrics(cleaned, snapshot, PIPELINE), rules, PIPELINE),
                                 f"{out}/rfm_scores", PIPELINE)
    stages.store_rejected(raw, codes, f"{out}/rejected_lines", country)
    retention = stages.store_retention(cohorts.cohort_retention(cohorts.cohort_counts(cleaned), "half_even"),
                                       f"{out}/cohort_retention", PIPELINE)
    reports.export_reports(scores, retention, f"{out}/reports", "pipeline")
    return segments.segment_summary(scores)


def run_sql_pipeline(spark: SparkSession, data_dir: str, out_dir: str, database: str = "retail",
                     country: str = DEFAULT_COUNTRY, snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The SQL version: typed catalog tables refilled in place, validation reports, four reports."""
    out = out_dir.rstrip("/")
    codes = tables.read_excluded_codes(spark, data_dir)
    rules = tables.read_segment_rules(spark, data_dir)
    sinks.create_tables(spark, database, f"{out}/tables")
    raw = sinks.refresh_table(cleaning.raw_transactions(tables.read_invoice_lines(spark, data_dir)),
                              f"{database}.raw_transactions")
    cleaned = sinks.refresh_table(cleaning.clean_transactions(raw, codes, SQL, country),
                                  f"{database}.cleaned_transactions")
    log.info("row counts: %s", [tuple(r) for r in profiling.row_counts(
        raw, cleaning.kept_condition(SQL, country, codes)).collect()])
    log.info("violations: %s", tuple(profiling.violation_counts(cleaned).first()))
    log.info("cleaned overview: %s", tuple(profiling.cleaned_overview(cleaned).first()))
    scores = sinks.refresh_table(rfm.score_rfm(rfm.rfm_metrics(cleaned, snapshot, SQL), rules, SQL),
                                 f"{database}.rfm_scores")
    retention = sinks.refresh_table(cohorts.cohort_retention(cohorts.cohort_counts(cleaned), "half_up"),
                                    f"{database}.cohort_retention")
    log.info("retention preview: %d cells", cohorts.retention_preview(retention).count())
    reports.export_reports(scores, retention, f"{out}/reports", "sql")
    return segments.segment_summary_sql(scores)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard reports of the default job to a fresh folder; return the manifest."""
    cleaned = reliable_checkpoint(inputs.cleaned(spark, data_dir, PIPELINE))
    scores = reliable_checkpoint(rfm.score_rfm(rfm.rfm_metrics(cleaned), tables.read_segment_rules(spark, data_dir)))
    retention = reliable_checkpoint(cohorts.cohort_retention(cohorts.cohort_counts(cleaned)))
    return reports.export_reports(scores, retention, work_dir(spark, "reports"), "pipeline")


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_pipeline(spark, data_dir, work_dir(spark, "full-run"))


def full_run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_sql_pipeline(spark, data_dir, work_dir(spark, "full-run-sql"))


def notebook_summary(scores: DataFrame, rules) -> DataFrame:
    """Segment summary in report order, absent segments as rows of nulls, shares named as charted."""
    summary = segments.segment_summary(scores)
    ordered = segments.rules_table(scores.sparkSession, rules).select("segment", "position")
    return (ordered.join(summary, "segment", "left").orderBy("position").drop("position")
            .withColumnRenamed("revenue_share_pct", "revenue_share_%")
            .withColumnRenamed("customer_share_pct", "cust_share_%"))


def run_notebook(spark: SparkSession, data_dir: str, out_dir: str, restarts: int = 10,
                 country: str = DEFAULT_COUNTRY, snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The exploratory analysis in one session, each result written under ``out_dir``.

    Profiling, cleaning funnel, scoring, k sweep, segment charts' data,
    cohorts and the closing summary, which is returned.
    """
    out = out_dir.rstrip("/")
    rules = tables.read_segment_rules(spark, data_dir)
    lines = cleaning.notebook_lines(tables.read_invoice_lines(spark, data_dir))
    results = {
        "missing_values": profiling.missing_values(lines),
        "raw_overview": profiling.raw_overview(lines),
        "describe_raw_values": profiling.describe(lines, ("quantity", "unit_price")),
        "cancellation_count": profiling.cancellation_count(lines),
        "monthly_revenue": profiling.monthly_revenue(lines),
        "cleaning_funnel": cleaning.cleaning_funnel(lines, (), NOTEBOOK, country),
    }
    cleaned = reliable_checkpoint(cleaning.clean_transactions(lines, (), NOTEBOOK, country))
    scores = reliable_checkpoint(rfm.score_rfm(rfm.rfm_metrics(cleaned, snapshot, NOTEBOOK), rules, NOTEBOOK))
    long = distributions.stack_metrics(scores, keep=["segment"])
    capped = reliable_checkpoint(distributions.clip_upper(long, 0.95))
    features = reliable_checkpoint(clustering.scale_features(scores))
    counts = cohorts.cohort_counts(cleaned)
    matrix = reliable_checkpoint(cohorts.retention_matrix(counts))
    curve = cohorts.matrix_curve(matrix)
    results.update({
        "describe_rfm": profiling.describe(scores, distributions.RFM_METRICS),
        "rfm_histogram": distributions.histogram(distributions.clip_upper(distributions.stack_metrics(scores), 0.99)),
        "k_sweep": clustering.k_sweep(features, restarts=restarts, sample=clustering.SILHOUETTE_SAMPLE),
        "segment_shares": segments.segment_shares(scores, rules),
        "segment_medians": distributions.group_medians(capped, ["segment", "metric"]),
        "segment_density": distributions.kernel_density(capped, ["segment", "metric"]),
        "retention_matrix": matrix,
        "retention_curve": curve,
        "first_month_dropoff": cohorts.first_month_dropoff(curve),
    })
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    summary = notebook_summary(scores, rules)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary").join(
        segments.rules_table(spark, rules).select("segment", "position"), "segment").orderBy("position").drop(
        "position")


def notebook_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_notebook(spark, data_dir, work_dir(spark, "notebook"))


def run_clustering(spark: SparkSession, data_dir: str, out_dir: str, k: int = 4, restarts: int = 10,
                   country: str = DEFAULT_COUNTRY, snapshot: dt.date | str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Scale features, sweep k, fit k clusters, profile them and the segment shares; returns profiles."""
    out = out_dir.rstrip("/")
    rules = tables.read_segment_rules(spark, data_dir)
    scores = reliable_checkpoint(inputs.scores(spark, data_dir, PIPELINE, country, snapshot))
    features = reliable_checkpoint(clustering.scale_features(scores))
    sweep, centres = clustering.k_sweep_centres(features, sorted(set(range(2, 9)) | {k}), restarts=restarts,
                                                sample=clustering.SILHOUETTE_SAMPLE)
    sweep.write.mode("overwrite").parquet(f"{out}/k_sweep")
    # The sweep already holds the best fit for k; it is reused rather than fitted again.
    assigned = reliable_checkpoint(clustering.assign_clusters(features, scores, k, centres=centres[k]))
    assigned.write.mode("overwrite").parquet(f"{out}/clusters")
    segments.segment_shares(scores, rules).write.mode("overwrite").parquet(f"{out}/segment_shares")
    profiles = clustering.cluster_profiles(assigned, scores)
    profiles.write.mode("overwrite").parquet(f"{out}/cluster_profiles")
    return spark.read.parquet(f"{out}/cluster_profiles").orderBy("cluster")


def kmeans_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_clustering(spark, data_dir, work_dir(spark, "clustering"))
