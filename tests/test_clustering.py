"""Tests for feature scaling and clustering, verified against NumPy."""

import numpy as np
import pytest

from fleetjolt.jobs import analyses
from fleetjolt.operators import kmeans, vectors
from fleetjolt.plans import clustering
from fleetjolt.queries.catalog import QUERIES
from fleetjolt.sources.warehouse import Warehouse
from tests.builders import NAN, collect_by_case, crashes, make_rows_per_second, make_df
from tests.comparing import assert_same_rows


def assert_converged(features, labels, distances, k: int) -> None:
    """Assert that no cluster is empty, points are nearest their own cluster mean, and inertia no longer improves."""
    points, labels = np.array(features, dtype=float), np.array(labels)
    points /= points.std(axis=0)
    assert set(labels) == set(range(k))
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in range(k)])
    distances_to_means = np.linalg.norm(points[:, None] - means, axis=2)
    np.testing.assert_allclose(distances, distances_to_means.min(axis=1), atol=0.02)
    assert (
        distances_to_means[np.arange(len(points)), labels] ** 2
    ).sum() >= 0.9999 * np.square(distances).sum()


@pytest.mark.parametrize(
    ("query", "features", "label"),
    [
        ("customer_segments", clustering.CUSTOMER_FEATURES, "segment"),
        ("incident_clusters", clustering.CRASH_FEATURES, "cluster"),
    ],
)
def test_clustering_queries_converge(spark, samples, query, features, label):
    rows = QUERIES[query](spark, str(samples / "sf0.01")).collect()
    points = [[row[name] for name in features] for row in rows]
    assert_converged(
        points, [row[label] for row in rows], [row.distance for row in rows], k=4
    )


def test_sample_embedding_labels_match_centroids(spark, samples):
    data_dir = str(samples / "sf0.01")
    embeddings = np.array(
        [
            row.embedding
            for row in sorted(Warehouse(spark, data_dir).read("embeddings").collect())
        ]
    )
    _, labels, distances = zip(
        *sorted(QUERIES["cluster_features"](spark, data_dir).collect()), strict=True
    )
    assert_converged(embeddings, labels, distances, k=2)

    centroid_rows = sorted(QUERIES["kmeans_centroids"](spark, data_dir).collect())
    scaled = embeddings / embeddings.std(axis=0)
    distances_to_centroids = np.linalg.norm(
        scaled[:, None] - np.array([row.centroid for row in centroid_rows]), axis=2
    )
    assert tuple(distances_to_centroids.argmin(axis=1)) == labels
    np.testing.assert_allclose(distances_to_centroids.min(axis=1), distances)
    for row in centroid_rows:
        member_distances = np.array(distances)[np.array(labels) == row.cluster]
        assert (row.members, row.mean_distance) == (
            len(member_distances),
            pytest.approx(member_distances.mean()),
        )


def test_invalid_vectors_are_quarantined_and_saved_model_labels_new_vectors(
    spark, store
):
    invalid_vectors = [
        None,
        [],
        [1.0, NAN],
        [1.0, None],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
        [4.0, 5.0, 6.0],
    ]
    embeddings_df = make_df(
        spark, "embeddings", enumerate([[2.0, 0.1], [6.0, 0.1], *invalid_vectors])
    )
    assert_same_rows(
        clustering.whiten(embeddings_df).collect(), [(0, [1.0, 0.1]), (1, [3.0, 0.1])]
    )
    assert_same_rows(
        analyses.cluster_embeddings(store, embeddings_df).collect(),
        [(0, 0, 0.0), (1, 1, 0.0)],
    )
    reasons = [
        row.reason
        for row in store.table("unusable_vectors").read().orderBy("vec_id").collect()
    ]
    assert reasons == ["no_vector"] * 2 + ["not_finite"] * 3 + ["other_length"] * 2

    new_embeddings_df = make_df(
        spark, "embeddings", [(20, [4.0, 0.1]), (21, [8.0, 0.1])]
    )
    assert_same_rows(
        analyses.label_embeddings(store, new_embeddings_df).collect(),
        [(20, 0, 1.0), (21, 1, 1.0)],
    )


@pytest.mark.parametrize(
    ("points", "members"),
    [([], []), ([[0.1]] * 3, [3]), ([[0.1]] * 300 + [[0.3]], [300, 1])],
)
def test_cluster_count_is_capped_by_distinct_points(spark, points, members):
    points_df = make_df(spark, "embeddings", enumerate(points))
    summary_df = clustering.ClusterModel.fit(
        points_df, ["vec_id"], "embedding", k=3
    ).describe(points_df, "embedding")
    assert [row.members for row in sorted(summary_df.collect())] == members


def test_four_distinct_customer_profiles_yield_four_segments_despite_skew(spark):
    schema = {
        "o_custkey": "bigint",
        "recency_days": "int",
        "frequency": "bigint",
        "monetary": "double",
    }
    profiles = [(5, 1, 0.0)] * 200 + [(-3, 1, 0.0), (5, 1, 0.01), (5, 1, 1e9)]
    customers_df = make_df(
        spark, schema, [(key, *profile) for key, profile in enumerate(profiles)]
    )
    segment_counts_df = (
        clustering.customer_segments(customers_df).groupBy("segment").count()
    )
    assert sorted(row["count"] for row in segment_counts_df.collect()) == [1, 1, 1, 200]


def test_crashes_without_finite_features_are_not_clustered(spark):
    def make_driving_rows(speed):
        return make_rows_per_second(
            -6000, vehspd=[speed] * 7, lonaccr=[-1] * 7, lataccr=[0] * 7
        )

    incidents = crashes(
        spark,
        {
            "slow": make_driving_rows(10),
            "fast": make_driving_rows(90),
            "endless": make_driving_rows(float("inf")),
            "silent": [],
        },
    )
    assert collect_by_case(
        clustering.cluster_crashes(incidents), "cluster", "distance"
    ) == {"slow": (0, 0), "fast": (1, 0)}


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    rows = list(enumerate(np.random.default_rng(0).uniform(size=(60, 2)).tolist()))
    baseline_centroids, repartitioned_centroids = (
        kmeans.fit_centroids(points_df, ["vec_id"], "embedding", k=5, seed=1)
        for points_df in (
            make_df(spark, "embeddings", rows),
            make_df(spark, "embeddings", rows[::-1]).repartition(3),
        )
    )
    assert baseline_centroids == repartitioned_centroids


def test_refine_centroids_reseeds_empty_cluster(spark):
    points_df = make_df(
        spark, {"point": "array<double>"}, [([x],) for x in (0.0, 1.0, 10.0, 11.0)]
    )
    assert sorted(kmeans.refine_centroids(points_df, [[1.0], [500.0]], k=2)) == [
        [0.5],
        [10.5],
    ]


def test_chunked_codebook_yields_same_assignments(spark):
    points_df = make_df(spark, "embeddings", [(x, [float(x)]) for x in range(11)])
    schema = {"cluster": "int", "centroid": "array<double>"}
    codebook_df = make_df(spark, schema, [(x, [float(x)]) for x in range(0, 11, 2)])
    expected = [(x, x - x % 2, float(x % 2)) for x in range(11)]
    for max_values in (100, 2):
        assigned_df = vectors.assign_clusters(
            points_df, "vec_id", "embedding", codebook_df, max_values
        )
        assert_same_rows(
            assigned_df.select("vec_id", "cluster", "distance").collect(), expected
        )
    unassigned_df = vectors.assign_clusters(
        points_df, "vec_id", "embedding", make_df(spark, schema, [])
    )
    assert unassigned_df.filter("cluster IS NULL AND distance IS NULL").count() == 11
