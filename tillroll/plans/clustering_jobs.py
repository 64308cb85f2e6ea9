"""Clustering jobs: scaled features, K-Means, quality figures and segment comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import PIPELINE
from tillroll.operators import clustering as cl
from tillroll.plans import inputs
from tillroll.session import reliable_checkpoint


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliable_checkpoint(inputs.scores(spark, data_dir, PIPELINE))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.scale_features(inputs.scores(spark, data_dir, PIPELINE))


def _segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _scores(spark, data_dir)
    return cl.scale_features(scores).join(scores.select("customer_id", "segment"), "customer_id")


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.inertia_by_group(_segment_points(spark, data_dir), "segment").select(
        "segment", "customers", "within_ss")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    sil, n = cl.silhouette(_segment_points(spark, data_dir), "segment")
    return spark.createDataFrame([(sil, n)], "silhouette double, customers long")


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    sil, n = cl.silhouette(_segment_points(spark, data_dir), "segment", sample=cl.SILHOUETTE_SAMPLE)
    return spark.createDataFrame([(sil, n)], "silhouette double, sample_size long")


def _clusters(spark: SparkSession, data_dir: str, k: int = 4):
    scores = _scores(spark, data_dir)
    features = reliable_checkpoint(cl.scale_features(scores))
    assigned = reliable_checkpoint(cl.assign_clusters(features, scores, k))
    return scores, features, assigned


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clusters(spark, data_dir)[2]


def kmeans_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    _, features, assigned = _clusters(spark, data_dir)
    pts = features.join(assigned, "customer_id")
    sil, _ = cl.silhouette(pts, "cluster")
    return spark.createDataFrame([(sil, cl.total_inertia(pts, "cluster"))], "silhouette double, inertia double")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _, assigned = _clusters(spark, data_dir)
    return cl.cluster_profiles(assigned, scores)


def cluster_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _, assigned = _clusters(spark, data_dir)
    return cl.cluster_segment_crosstab(assigned, scores)


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.k_sweep(cl.scale_features(_scores(spark, data_dir)))
