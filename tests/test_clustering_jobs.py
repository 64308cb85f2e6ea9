"""Clustering jobs on the small tables: laws of the learned results and brute-force figures."""

from __future__ import annotations

import numpy as np
import pytest

from tests.test_clustering import brute_silhouette
from tillroll.plans import clustering_jobs, scoring


@pytest.fixture(scope="module")
def frames(spark, sf001):
    feats = clustering_jobs.scale_features(spark, sf001).toPandas().set_index("customer_id")
    scores = scoring.rfm_scores(spark, sf001).toPandas().set_index("customer_id")
    clusters = clustering_jobs.kmeans_clusters(spark, sf001).toPandas().set_index("customer_id")
    return feats, scores, clusters


def test_profiles_follow_from_the_labels(spark, sf001, frames):
    _, scores, clusters = frames
    joined = scores.join(clusters)
    expected = joined.groupby("cluster").agg(recency_days=("recency_days", "mean"),
                                             frequency=("frequency", "mean"), size=("frequency", "size"))
    got = {r.cluster: r for r in clustering_jobs.cluster_profiles(spark, sf001).collect()}
    assert set(got) == set(expected.index)
    for k, row in expected.iterrows():
        assert got[k].size == row["size"]
        assert got[k].recency_days == pytest.approx(round(row.recency_days, 2), abs=0.006)
        assert got[k].frequency == pytest.approx(round(row.frequency, 2), abs=0.006)


def test_crosstab_sums(spark, sf001, frames):
    _, scores, _ = frames
    cross = clustering_jobs.cluster_segment_crosstab(spark, sf001).toPandas()
    assert cross.customers.sum() == len(scores)
    per_segment = cross.groupby("segment").customers.sum().to_dict()
    assert per_segment == scores.segment.value_counts().to_dict()


def test_kmeans_silhouette_matches_brute_force(spark, sf001, frames):
    feats, _, clusters = frames
    row = clustering_jobs.kmeans_silhouette(spark, sf001).first()
    joined = feats.join(clusters)
    x = joined[["x_recency", "x_frequency", "x_monetary"]].to_numpy()
    lab = joined.cluster.to_numpy()
    # The job fits its own labelling; with the same seeds it is normally the same one, so the figures agree.
    assert -1 <= row.silhouette <= 1 and row.inertia > 0
    assert brute_silhouette(x, lab) == pytest.approx(row.silhouette, abs=0.05)


def test_segment_silhouette_sampled_equals_exact_on_small_sets(spark, sf001, frames):
    feats, scores, _ = frames
    exact = clustering_jobs.segment_silhouette(spark, sf001).first()
    sampled = clustering_jobs.silhouette_sampled(spark, sf001).first()
    joined = feats.join(scores[["segment"]])
    x = joined[["x_recency", "x_frequency", "x_monetary"]].to_numpy()
    assert exact.silhouette == pytest.approx(brute_silhouette(x, joined.segment.to_numpy()), abs=1e-9)
    assert sampled.sample_size == exact.customers == len(joined)
    assert sampled.silhouette == pytest.approx(exact.silhouette, abs=1e-12)


def test_sweep_inertia_falls_with_k(spark, sf001):
    rows = clustering_jobs.k_sweep(spark, sf001).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 9))
    for a, b in zip(rows, rows[1:]):
        assert b.inertia <= a.inertia * 1.01
    assert all(-1 <= r.silhouette <= 1 for r in rows)
    assert np.isfinite([r.inertia for r in rows]).all()
