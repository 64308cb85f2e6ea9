"""Cohort months, offsets, exact retention rounding and curves on a hand-worked example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.functions.columns import round_ratio
from tillroll.operators import cohorts
from tillroll.plans import cohort_jobs

D = dt.date
PURCHASES = [("1", D(2010, 12, 31)), ("1", D(2011, 1, 1)), ("1", D(2011, 3, 5)), ("1", D(2011, 3, 5)),
             ("2", D(2010, 12, 1)), ("2", D(2010, 12, 20)), ("3", D(2011, 1, 10)), ("3", D(2011, 3, 1))]


def cleaned(spark):
    return spark.createDataFrame([(c, f"i{i}", d) for i, (c, d) in enumerate(PURCHASES)],
                                 "customer_id string, invoice_no string, invoice_date date")


def test_retention_cells(spark):
    ret = cohorts.cohort_retention(cohorts.cohort_counts(cleaned(spark)))
    got = sorted((r.cohort_month, r.cohort_index, r.customer_count, r.retention_pct) for r in ret.collect())
    assert got == [("2010-12", 0, 2, Decimal("100.00")), ("2010-12", 1, 1, Decimal("50.00")),
                   ("2010-12", 3, 1, Decimal("50.00")), ("2011-01", 0, 1, Decimal("100.00")),
                   ("2011-01", 2, 1, Decimal("100.00"))]


def test_retention_by_country(spark):
    # Made-up purchases: customer 1 buys in two countries and belongs to a cohort in each.
    lines = spark.createDataFrame(
        [("France", "1", D(2011, 1, 5)), ("France", "1", D(2011, 1, 9)), ("Spain", "1", D(2011, 3, 1)),
         ("France", "2", D(2011, 1, 7)), ("France", "2", D(2011, 2, 7))], "country string, customer_id string, invoice_date date")
    got = sorted(tuple(r) for r in cohorts.retention_by_country(lines).collect())
    assert got == [("France", "2011-01", 0, 2, Decimal("100.00")), ("France", "2011-01", 1, 1, Decimal("50.00")),
                   ("Spain", "2011-03", 0, 1, Decimal("100.00"))]


def test_default_country_has_the_default_retention(spark, sf001):
    by_country = cohort_jobs.cohort_retention_by_country(spark, sf001)
    default = cohort_jobs.cohort_retention(spark, sf001)
    home = by_country.where("country = 'United Kingdom'").select(default.columns)
    assert sorted(map(tuple, home.collect())) == sorted(map(tuple, default.collect()))
    assert by_country.where("country <> 'United Kingdom'").count() > 0


def test_curve_skips_missing_cells(spark):
    ret = cohorts.cohort_retention(cohorts.cohort_counts(cleaned(spark)))
    curve = {r.months_since_acquisition: r.avg_retention_pct for r in cohorts.retention_curve(ret).collect()}
    assert curve == {0: Decimal("100.00"), 1: Decimal("50.00"), 2: Decimal("100.00"), 3: Decimal("50.00")}


def test_line_index_counts_calendar_months(spark):
    idx = {(r.customer_id, r.invoice_date): r.cohort_index
           for r in cohorts.line_cohort_index(cleaned(spark), tasks=4).collect()}
    assert idx[("1", D(2011, 1, 1))] == 1 and idx[("1", D(2011, 3, 5))] == 3
    assert cohorts.line_cohort_index(cleaned(spark), tasks=4).count() == len(PURCHASES)


def test_exact_rounding_modes(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (20545, 1000), (1, 8)], "a long, b long")
    even = [r[0] for r in df.select(round_ratio(df.a * 100, df.b, 2, "half_even")).collect()]
    up = [r[0] for r in df.select(round_ratio(df.a * 100, df.b, 2, "half_up")).collect()]
    assert [str(v) for v in even] == ["3.12", "33.33", "66.67", "2054.50", "12.50"]
    assert [str(v) for v in up] == ["3.13", "33.33", "66.67", "2054.50", "12.50"]
    mean = df.select(round_ratio(df.a, df.b, 2, "half_even").alias("m")).collect()[3].m
    assert str(mean) == "20.54"


def test_matrix_lists_and_curve(spark):
    counts = cohorts.cohort_counts(cleaned(spark))
    matrix = {r.cohort_month: (r.cohort_size, r.retention) for r in cohorts.retention_matrix(counts).collect()}
    assert matrix == {"2010-12": (2, [100.0, 50.0, None, 50.0]), "2011-01": (1, [100.0, None, 100.0, None])}
    curve = {r.months_since_acquisition: r.avg_retention_pct
             for r in cohorts.matrix_curve(cohorts.retention_matrix(counts)).collect()}
    assert curve == {0: 100.0, 1: 50.0, 2: 100.0, 3: 50.0}
    drop = cohorts.first_month_dropoff(cohorts.matrix_curve(cohorts.retention_matrix(counts))).first()
    assert (drop.month_0_pct, drop.month_1_pct) == (100.0, 50.0)


def test_share_of_total_and_preview(spark):
    from tillroll.operators.profiling import preview
    from tillroll.operators.segments import share_of_total
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 5)], "g string, n long")
    shares = {r.g: r.n_share_pct for r in share_of_total(df, "n", 1).collect()}
    assert shares == {"a": 12.5, "b": 25.0, "c": 62.5}
    assert [r.g for r in preview(df, 2, [df.n.desc()]).collect()] == ["c", "b"]


def test_hot_customer_is_split_and_rows_are_whole(spark):
    from tillroll.operators.skew import hot_keys
    # One customer holds 60% of the lines.
    rows = [("hot", f"i{i}", D(2011, 1 + i % 12, 1)) for i in range(600)]
    rows += [(f"c{i}", f"j{i}", D(2011, 1 + i % 12, 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "customer_id string, invoice_no string, invoice_date date")
    counts = df.groupBy("customer_id").count().withColumnRenamed("count", "_rows")
    hot = {r.customer_id: r._salts for r in hot_keys(counts, "customer_id", 8).collect()}
    assert hot == {"hot": 5}
    out = cohorts.line_cohort_index(df, tasks=8)
    assert out.count() == 1000
    assert {r.cohort_month for r in out.where("customer_id = 'hot'").collect()} == {D(2011, 1, 1)}


def test_tasks_of_a_split_join_grow_with_the_rows(spark):
    from pyspark.sql import functions as F
    from tillroll.operators.skew import join_splitting_hot_keys
    rows = spark.range(4000).select(F.when(F.col("id") < 2000, -1).otherwise(F.col("id")).alias("key"), "id")
    counts = rows.groupBy("key").agg(F.count("*").alias("_rows"))
    joined = join_splitting_hot_keys(rows, counts.select("key"), "key", counts, ["id"], tasks=2, rows_per_task=100)
    sizes = joined.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 4000 and sizes.max() < 500
