"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows
from tillroll.plans import cohort_jobs, profiling_jobs, scoring


@pytest.mark.parametrize("job", [scoring.rfm_scores, scoring.customer_report, scoring.rfm_scores_notebook,
                                 cohort_jobs.cohort_retention, scoring.cleaning_funnel,
                                 profiling_jobs.monthly_revenue])
def test_same_rows_under_other_partition_counts(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1], rel=0, abs_tol=0)
