"""End-to-end jobs: stored tables equal the single queries, reruns write identical reports."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tillroll.plans import cohort_jobs, runs, scoring
from tillroll.sources import sinks


def _csv_text(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    text = []
    for i, p in enumerate(parts):
        with open(p, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        text.extend(lines if i == 0 else lines[1:])
    return "\n".join(text)


def test_default_run_stores_what_the_queries_return(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-test-")
    summary = runs.run_pipeline(spark, sf001, out)
    assert_same_rows(summary.collect(), scoring.segment_summary(spark, sf001).collect())
    assert_same_rows(spark.read.parquet(f"{out}/cleaned_transactions").collect(),
                     scoring.clean_transactions(spark, sf001).collect())
    assert_same_rows(spark.read.parquet(f"{out}/rfm_scores").collect(), scoring.rfm_scores(spark, sf001).collect())
    assert_same_rows(spark.read.parquet(f"{out}/cohort_retention").collect(),
                     cohort_jobs.cohort_retention(spark, sf001).collect())
    first = {r: _csv_text(f"{out}/reports/{r}") for r in
             ("rfm_segments", "segment_summary", "cohort_retention", "avg_retention_curve")}
    header = first["segment_summary"].splitlines()[0]
    assert header == ("segment,customer_count,avg_recency,avg_frequency,avg_monetary,total_revenue,"
                      "revenue_share_pct,customer_share_pct")
    runs.run_pipeline(spark, sf001, out)
    again = {r: _csv_text(f"{out}/reports/{r}") for r in first}
    assert again == first
    rows = first["rfm_segments"].splitlines()
    assert rows[0].startswith("customer_id,")
    report = scoring.customer_report(spark, sf001).orderBy("report_row").collect()
    assert [r.split(",")[0] for r in rows[1:]] == [r.customer_id for r in report]


def test_numbered_files_are_the_same_on_every_run(spark):
    def parts(partitions: int) -> list[str]:
        out = tempfile.mkdtemp(prefix="numbered-")
        rows = spark.range(1, 1001, numPartitions=partitions).selectExpr("id AS report_row", "id * 7 AS value")
        assert sinks.write_numbered_csv(rows.orderBy(F.rand()), out, rows_per_file=300) == 1000
        texts = []
        for name in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
            with open(name, encoding="utf-8") as fh:
                texts.append(fh.read())
        return texts

    first = parts(3)
    assert parts(5) == first
    assert [len(t.splitlines()) for t in first] == [301, 301, 301, 101]
    assert [int(v) for t in first for v in t.splitlines()[1:]] == [7 * i for i in range(1, 1001)]


def test_sql_run_refills_catalog_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-sql-test-")
    first = runs.run_sql_pipeline(spark, sf001, out, database="retail_test").collect()
    second = runs.run_sql_pipeline(spark, sf001, out, database="retail_test").collect()
    assert_same_rows(first, second)
    assert_same_rows(first, scoring.segment_summary_sql(spark, sf001).collect())
    assert spark.table("retail_test.rfm_scores").count() == scoring.rfm_scores_sql(spark, sf001).count()
