"""Queries for scaling and clustering feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.jobs import analyses
from fleetjolt.plans import clustering
from fleetjolt.queries.inputs import create_run_store, table


def whiten_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each feature to unit variance, without centring."""
    return clustering.whiten(table(spark, folder, "embeddings"))


def kmeans_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means (k=2) to the scaled vectors and return the centroids."""
    embeddings = table(spark, folder, "embeddings")
    return clustering.ClusterModel.fit(
        embeddings, ["vec_id"], "embedding", k=2
    ).describe(embeddings, "embedding")


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to the label with the nearest centroid."""
    return clustering.assign_nearest_label(table(spark, folder, "embeddings"))


def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full clustering job: scale features, fit k-means (k=2), save the model and label each vector."""
    return analyses.cluster_embeddings(
        create_run_store(spark, "clusters"), table(spark, folder, "embeddings")
    )
