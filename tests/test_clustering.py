"""Inertia and Euclidean silhouette against brute force; K-Means on separated blobs."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.operators import clustering as cl


def points_df(spark, xyz, labels):
    rows = [(f"c{i}", float(p[0]), float(p[1]), float(p[2]), int(lab)) for i, (p, lab) in enumerate(zip(xyz, labels))]
    return spark.createDataFrame(rows, "customer_id string, x_recency double, x_frequency double, "
                                       "x_monetary double, label int")


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == g].mean() for g in set(lab) if g != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_one_dimensional_example(spark):
    xyz = [(v, 0, 0) for v in (0, 1, 4, 6, 7)]
    df = points_df(spark, xyz, [0, 0, 0, 1, 1])
    sil, n = cl.silhouette(df, "label")
    assert n == 5 and sil == pytest.approx(0.5096, abs=1e-4)
    assert cl.total_inertia(df, "label") == pytest.approx(9.1667, abs=1e-4)


def test_silhouette_matches_brute_force_in_chunks(spark):
    rng = np.random.default_rng(11)
    x = rng.random((300, 3))
    lab = rng.integers(0, 3, 300)
    lab[0] = 3  # a single-member group scores 0
    df = points_df(spark, x, lab)
    expected = brute_silhouette(x, lab)
    assert cl.silhouette(df, "label")[0] == pytest.approx(expected, abs=1e-9)
    assert cl.silhouette(df, "label", block=70)[0] == pytest.approx(expected, abs=1e-9)
    sampled, size = cl.silhouette(df, "label", sample=50)
    assert size == 50 and -1 <= sampled <= 1


def test_silhouettes_of_several_labellings_share_their_distances(spark):
    rng = np.random.default_rng(12)
    x, lab = rng.random((400, 3)), rng.integers(0, 3, 400)
    df = points_df(spark, x, lab).selectExpr("*", "label % 2 AS parity", "'one' AS single")
    means, n = cl.silhouettes(df, ["label", "single", "parity"], block=90)
    assert n == 400 and means[1] is None
    assert means[0] == pytest.approx(brute_silhouette(x, lab), abs=1e-9)
    assert means[2] == pytest.approx(brute_silhouette(x, lab % 2), abs=1e-9)


def test_exact_silhouette_measures_few_pairs_point_by_point(spark):
    # Most customers differ in recency only; some buy much more. A third have a twin, often in another group.
    rng = np.random.default_rng(13)
    x = np.column_stack([rng.integers(0, 700, 3000) / 700, rng.pareto(2, 3000) / 1e6, rng.pareto(2, 3000) / 1e6])
    x[2000:] = x[:1000]
    lab = rng.integers(0, 3, 3000)
    df = points_df(spark, x, lab)
    sil, n = cl.silhouette(df, "label")
    assert n == 3000 and sil == pytest.approx(brute_silhouette(x, lab), abs=1e-9)
    blocks = cl._neighbour_blocks(df.selectExpr(*cl.FEATURES, "label", "1 AS customers"), 300)
    pairs = cl._far_and_near(blocks, [3])[1]
    assert 0 < pairs.selectExpr("sum(length(points) / 40 * length(others) / 40) AS n").first().n < 3000 ** 2 / 4


def test_all_starts_share_each_pass_over_the_points(spark):
    def jobs():
        spark.range(1).count()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    x = np.random.default_rng(8).random((300, 3))
    df = points_df(spark, x, np.zeros(300)).drop("label")
    before = jobs()
    cl.assign_clusters(df, df.selectExpr("customer_id", "x_monetary AS monetary_value"), k=4, restarts=10).collect()
    assert jobs() - before < 100


def test_fewer_different_points_than_clusters(spark):
    x = np.repeat([[0.0, 0.0, 0.0], [1.0, 0.5, 0.2]], 5, axis=0)
    df = points_df(spark, x, np.zeros(10)).drop("label")
    rows = cl.assign_clusters(df, df.selectExpr("customer_id", "x_monetary AS monetary_value"), k=4, restarts=2).collect()
    assert len(rows) == 10 and {r.cluster for r in rows} == {0, 1}


def test_kmeans_finds_separated_blobs(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0.1, 0.1, 0.1], [0.9, 0.1, 0.1], [0.1, 0.9, 0.9], [0.9, 0.9, 0.5]])
    x = np.vstack([c + rng.normal(0, 0.02, (40, 3)) for c in centres])
    truth = np.repeat(np.arange(4), 40)
    df = points_df(spark, x, truth).drop("label")
    scores = df.selectExpr("customer_id", "x_monetary as monetary_value")
    got = {r.customer_id: r.cluster for r in cl.assign_clusters(df, scores, k=4, restarts=3).collect()}
    labels = np.array([got[f"c{i}"] for i in range(len(x))])
    for g in range(4):
        assert len(set(labels[truth == g])) == 1
    assert len(set(labels)) == 4


def test_scaling_flips_recency_and_handles_constants(spark):
    df = spark.createDataFrame([("a", 10, 1, 5.0), ("b", 20, 1, 15.0)],
                               "customer_id string, recency_days int, frequency long, monetary_value double")
    got = {r.customer_id: (r.x_recency, r.x_frequency, r.x_monetary) for r in cl.scale_features(df).collect()}
    assert got == {"a": (1.0, 0.0, 0.0), "b": (0.0, 0.0, 1.0)}


def test_kmeans_job_obeys_its_laws(spark, sf001):
    from tillroll.plans import clustering_jobs, scoring
    assigned = clustering_jobs.kmeans_clusters(spark, sf001)
    feats = clustering_jobs.scale_features(spark, sf001)
    spend = scoring.rfm_metrics(spark, sf001).select("customer_id", "monetary_value")
    pdf = feats.join(assigned, "customer_id").join(spend, "customer_id").toPandas()
    x = pdf[list(cl.FEATURES)].to_numpy()
    lab = pdf["cluster"].to_numpy()
    ks = sorted(set(lab.tolist()))
    assert ks == list(range(len(ks))) and len(ks) == min(4, len(np.unique(x, axis=0)))
    centres = np.array([x[lab == k].mean(0) for k in ks])
    nearest = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == lab).all()
    means = [pdf.monetary_value[lab == k].astype(float).mean() for k in ks]
    assert means == sorted(means, reverse=True)
