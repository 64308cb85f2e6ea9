"""Distributed global numbering and exact percentiles against plain Python and NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.operators.ordering import exact_percentiles, global_row_number, percentile_column


def test_global_row_number_matches_a_sort(spark):
    rnd = random.Random(7)
    # A hot value holding a third of the rows, many ties, ids as text.
    rows = [(1 if i % 3 == 0 else rnd.randint(1, 50), str(rnd.randint(0, 10**9)) + f"-{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "frequency long, customer_id string").repartition(7)
    got = {r.customer_id: r.rn for r in global_row_number(df, ["frequency", "customer_id"], "rn", 5).collect()}
    expected = {cid: i + 1 for i, (_, cid) in enumerate(sorted(rows))}
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_percentiles_match_numpy(spark, partitions):
    rnd = np.random.default_rng(3)
    values = np.round(rnd.exponential(100, 1001), 2).tolist() + [None, None]
    groups = [("g" + str(i % 3), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(groups, "g string, v double")
    probs = [0.25, 0.5, 0.75, 0.97]
    out = {r.g: r for r in exact_percentiles(df, "v", probs, by=["g"], partitions=partitions).collect()}
    for g in ("g0", "g1", "g2"):
        vals = np.array([v for k, v in groups if k == g and v is not None])
        for p in probs:
            assert out[g][percentile_column(p)] == pytest.approx(np.percentile(vals, p * 100), rel=1e-12)
    total = exact_percentiles(df, "v", [0.5], partitions=partitions).first()
    assert total.p50 == pytest.approx(np.percentile([v for v in values if v is not None], 50))


def test_percentiles_of_empty_input_are_null(spark):
    df = spark.createDataFrame([], "v double")
    for partitions in (1, 7):
        row = exact_percentiles(df, "v", [0.25], partitions=partitions).collect()
        assert len(row) == 1 and row[0].p25 is None


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_decimal_percentiles_hit_ties(spark, partitions):
    # Quartile positions fall between 0.01 and 0.02: exactly 0.0125 and 0.015, ties at 3 places.
    values = [0.01, 0.01, 0.02, 0.02, 0.02, 0.03, None]
    df = spark.createDataFrame([(v, "a" if i % 2 else "b") for i, v in enumerate(values)], "v double, g string")
    row = exact_percentiles(df, "v", [0.25, 0.5, 0.75], partitions=partitions, exact=True).first()
    assert [str(row.p25), str(row.p50), str(row.p75)] == ["0.0125000000", "0.0200000000", "0.0200000000"]
    by = {r.g: r.p50 for r in exact_percentiles(df, "v", [0.5], by=["g"], partitions=partitions, exact=True).collect()}
    assert {k: str(v) for k, v in by.items()} == {"a": "0.0200000000", "b": "0.0200000000"}
