"""Dashboard report export: four sorted CSV files and a manifest of what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators import cohorts, segments
from tillroll.sources import sinks


def export_reports(scores: DataFrame, retention: DataFrame, out_dir: str, profile: str = "pipeline") -> DataFrame:
    """Write ``rfm_segments``, ``segment_summary``, ``cohort_retention`` and ``avg_retention_curve``.

    Existing files are replaced and the order is fully determined, so a rerun
    writes identical files. The customer export is cut into files of a fixed
    number of rows, in order; the three small reports go to one file each. Returns ``report, row_count`` counted from the written files.
    """
    spark = scores.sparkSession
    out = out_dir.rstrip("/")
    if profile == "sql":
        summary = segments.segment_summary_sql(scores)
        summary_order = ["total_revenue", "segment"]
        summary = summary.orderBy(summary.total_revenue.desc(), "segment")
        curve = cohorts.retention_curve(retention, 1, "half_up", round_extremes=True)
    else:
        summary = segments.segment_summary(scores)
        summary_order = ["segment"]
        curve = cohorts.retention_curve(retention, 2, "half_even")
    customers = segments.customer_report(scores)
    rows = [
        ("rfm_segments", sinks.write_numbered_csv(customers, f"{out}/rfm_segments")),
        ("segment_summary", sinks.write_csv(summary, f"{out}/segment_summary",
                                            [summary[c].desc() if c == "total_revenue" else summary[c]
                                             for c in summary_order])),
        ("cohort_retention", sinks.write_csv(retention, f"{out}/cohort_retention",
                                             ["cohort_month", "cohort_index"])),
        ("avg_retention_curve", sinks.write_csv(curve, f"{out}/avg_retention_curve",
                                                ["months_since_acquisition"])),
    ]
    return spark.createDataFrame(rows, "report string, row_count long")
