"""Clustering of feature vectors, customers and crashes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.functions.sql import array_of, columns
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.operators.kmeans import Centroids, fit_centroids
from fleetjolt.operators.materialize import materialize
from fleetjolt.operators.vectors import (
    Scaling,
    assign_clusters,
    compute_mean_vectors,
    nearest,
    vector_literal,
)
from fleetjolt.plans import kinematics
from fleetjolt.plans.incidents import Incidents

DEFAULT_SEED = 7
CUSTOMER_FEATURES = ("recency_days", "frequency", "monetary")
CRASH_FEATURES = ("prev_max_speed", "prev_min_lonaccr", "magnitude")


@dataclass(frozen=True)
class ClusterModel:
    """A fitted k-means model, holding the feature scaling and the centroids in scaled units."""

    scaling: Scaling
    centroids: Centroids

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: Sequence[str],
        vector: str,
        k: int,
        seed: int = DEFAULT_SEED,
    ) -> "ClusterModel":
        """Scale the valid vectors to unit variance and fit ``k`` centroids to all of them."""
        scaling = Scaling.fit(df, vector)
        valid_df = df.filter(scaling.fits(vector))
        return cls(
            scaling, fit_centroids(valid_df, key, scaling.applied_to(vector), k, seed)
        )

    def label(self, df: DataFrame, vector: str) -> DataFrame:
        """Return the rows with a valid vector, adding the nearest ``cluster`` and its ``distance`` in scaled units."""
        prediction = nearest(
            df.sparkSession,
            self.scaling.applied_to(vector),
            dict(enumerate(self.centroids)),
        )
        return (
            df.filter(self.scaling.fits(vector))
            .withColumn("_best", prediction)
            .selectExpr("* EXCEPT (_best)", "_best.cluster", "_best.distance")
        )

    def unusable(self, df: DataFrame, vector: str) -> DataFrame:
        """Return the invalid rows that ``label`` drops, with a ``reason`` column."""
        reason = f"""CASE WHEN coalesce(array_size({vector}), 0) = 0 THEN 'no_vector'
                          WHEN size({vector}) <> {len(self.scaling.divisors)} THEN 'other_length'
                          ELSE 'not_finite' END"""
        return df.filter(f"NOT ({self.scaling.fits(vector)})").selectExpr(
            "*", f"{reason} AS reason"
        )

    def describe(self, df: DataFrame, vector: str) -> DataFrame:
        """Return the centroid, member count and mean distance of each cluster that has members in ``df``."""
        return (
            self.label(df, vector)
            .groupBy("cluster")
            .agg(*columns(members="count(*)", mean_distance="avg(distance)"))
            .selectExpr(
                "cluster",
                f"{self._centroid_array}[cluster] AS centroid",
                "members",
                "mean_distance",
            )
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        divisors = vector_literal(self.scaling.divisors)
        return spark.sql(
            f"SELECT {divisors} AS divisors, {self._centroid_array} AS centroids"
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "ClusterModel":
        """Load a model serialized by ``as_table``."""
        row = model_df.first()
        return cls(Scaling(row.divisors), row.centroids)

    @property
    def _centroid_array(self) -> str:
        return f"CAST({array_of(map(vector_literal, self.centroids))} AS ARRAY<ARRAY<DOUBLE>>)"


def whiten(embeddings: DataFrame) -> DataFrame:
    """Return the valid embeddings with each feature scaled to unit variance."""
    scaling = Scaling.fit(embeddings, "embedding")
    valid_df = embeddings.filter(scaling.fits("embedding"))
    return valid_df.selectExpr(
        "vec_id", f"{scaling.applied_to('embedding')} AS whitened"
    )


def assign_nearest_label(embeddings: DataFrame) -> DataFrame:
    """Assign each valid embedding to the label with the nearest mean vector, without scaling."""
    valid_df = embeddings.filter(Scaling.fit(embeddings, "embedding").fits("embedding"))
    codebook = compute_mean_vectors(valid_df, "label", "embedding")
    return assign_clusters(valid_df, "vec_id", "embedding", codebook)


def cluster_rows(
    df: DataFrame, key: Sequence[str], feature_cols: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Cluster rows by numeric feature columns, dropping rows with a null or non-finite feature."""
    features_df = materialize(df.select(*key, *feature_cols))
    vector = array_of(f"double({name})" for name in feature_cols)
    return ClusterModel.fit(features_df, key, vector, k, seed).label(
        features_df, vector
    )


def customer_segments(
    customers: DataFrame, k: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return cluster_rows(
        customers, ["o_custkey"], CUSTOMER_FEATURES, k, seed
    ).withColumnRenamed("cluster", "segment")


def cluster_crashes(
    incidents: Incidents, k: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster crashes by maximum speed, peak deceleration and impact magnitude."""
    features_df = incidents.measure(kinematics.envelope, kinematics.direction)
    return cluster_rows(features_df, VEHICLE_DAY_KEY, CRASH_FEATURES, k, seed)
