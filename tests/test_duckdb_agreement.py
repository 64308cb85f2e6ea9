"""Every query that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import duckdb
import pytest

from tests.frames import assert_same_rows
from tillroll.plans import (clustering_jobs, cohort_jobs, customer_jobs, distribution_jobs, duckdb_sql, incremental_jobs,
                            profiling_jobs, runs, scoring, stream_jobs)

JOBS = {}
for module in (scoring, cohort_jobs, profiling_jobs, distribution_jobs, clustering_jobs, stream_jobs,
               incremental_jobs, customer_jobs, runs):
    for name in duckdb_sql.QUERIES:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

TABLES = ("invoice_lines", "excluded_codes", "segment_rules")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_query_matches_duckdb(spark, name, which, sf001, odd_dir):
    data_dir = sf001 if which == "sf0.001" else odd_dir
    df = JOBS[name](spark, data_dir)
    con = duck(data_dir)
    rel = con.sql(duckdb_sql.QUERIES[name])
    assert [c.lower() for c in rel.columns] == df.columns
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)
