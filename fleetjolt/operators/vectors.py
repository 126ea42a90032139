"""Operators for feature vector columns stored as arrays of doubles."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, desc, expr, lit

from fleetjolt.functions.sql import array_of, columns, literal
from fleetjolt.operators.materialize import materialize_with_metrics

NEAREST_TYPE = "struct<distance: double, cluster: int>"
MAX_BROADCAST_VALUES = 4_000_000


def vector_literal(values: Sequence[float]) -> str:
    """Return a SQL ``ARRAY<DOUBLE>`` literal for ``values``."""
    return f"CAST({array_of(map(literal, values))} AS ARRAY<DOUBLE>)"


def _all_finite(vector: str) -> str:
    # array_contains returns null rather than false if the array has a null element, so IS FALSE rejects those too.
    return (
        f"array_contains({vector}, double('nan')) IS FALSE"
        f" AND array_min({vector}) > double('-inf') AND array_max({vector}) < double('inf')"
    )


@dataclass(frozen=True)
class Scaling:
    """Per-feature divisors that scale features to unit variance without centering them."""

    divisors: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, vector: str) -> "Scaling":
        """Fit the divisors in one pass, using the finite vectors of the most common length (the shortest on ties).

        Each divisor is the population standard deviation, or 1 for a constant feature.
        """
        most_common = (
            df.filter(_all_finite(vector))
            .selectExpr(
                f"size({vector}) AS width", f"posexplode({vector}) AS (place, value)"
            )
            .groupBy("width", "place")
            .agg(
                *columns(
                    vectors="count(*)",
                    divisor="IF(min(value) = max(value), 1, stddev_pop(value))",
                )
            )
            .groupBy("width", "vectors")
            .agg(
                *columns(
                    divisors="sort_array(collect_list(struct(place, divisor))).divisor"
                )
            )
            .orderBy(desc("vectors"), "width")
            .first()
        )
        return cls(most_common.divisors if most_common else [])

    def fits(self, vector: str) -> str:
        """Return a SQL predicate, never null, that checks that the vector is finite and has the fitted length."""
        return (
            f"(size({vector}) = {len(self.divisors)} AND {_all_finite(vector)}) IS TRUE"
        )

    def applied_to(self, vector: str) -> str:
        """Return a SQL expression for the scaled vector."""
        return f"zip_with({vector}, {vector_literal(self.divisors)}, (value, divisor) -> value / divisor)"


def compute_mean_vectors(df: DataFrame, group_col: str, vector: str) -> DataFrame:
    """Build a codebook with each non-null ``group_col`` value as ``cluster`` and its mean vector as ``centroid``."""
    return (
        df.filter(f"{group_col} IS NOT NULL")
        .selectExpr(
            f"{group_col} AS cluster", f"posexplode({vector}) AS (place, value)"
        )
        .groupBy("cluster", "place")
        .agg(*columns(mean="avg(value)"))
        .groupBy("cluster")
        .agg(*columns(centroid="sort_array(collect_list(struct(place, mean))).mean"))
    )


def _make_centroid_search() -> (
    Callable[[pa.Array, Sequence[int], np.ndarray], pa.StructArray]
):
    """Return a nearest-centroid search, defined locally so it is pickled with tasks. ``labels`` must be ascending."""

    def search(
        vectors: pa.Array, labels: Sequence[int], centroids: np.ndarray
    ) -> pa.StructArray:
        points = vectors.flatten().to_numpy().reshape(-1, centroids.shape[1])
        min_sq_distances = np.full(len(points), np.inf)
        nearest_labels = np.full(len(points), labels[0], dtype=np.int32)
        for label, centroid in zip(labels, centroids, strict=True):
            offsets = points - centroid
            sq_distances = np.einsum("ij,ij->i", offsets, offsets)
            nearest_labels[sq_distances < min_sq_distances] = label
            min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        return pa.StructArray.from_arrays(
            [np.sqrt(min_sq_distances), nearest_labels], ["distance", "cluster"]
        )

    return search


def nearest(
    spark: SparkSession, vector: str, centroids: Mapping[int, Sequence[float]]
) -> Column:
    """Return a struct of the nearest centroid's Euclidean ``distance`` and ``cluster`` ID (the lowest on ties)."""
    if not centroids:
        return lit(None).cast(NEAREST_TYPE)
    labels = sorted(centroids)
    search = _make_centroid_search()
    broadcast_centroids = spark.sparkContext.broadcast(
        (labels, np.array([centroids[label] for label in labels]))
    )

    @arrow_udf(NEAREST_TYPE)
    def nearest_centroid(vectors: pa.Array) -> pa.Array:
        return search(vectors, *broadcast_centroids.value)

    return nearest_centroid(expr(vector))


def assign_clusters(
    df: DataFrame,
    key: str,
    vector: str,
    codebook: DataFrame,
    max_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return the nearest centroid's ``cluster`` and ``distance`` for each unique ``key``, or nulls if there is none.

    A codebook with at most ``max_values`` values is broadcast. Otherwise both the codebook and the vectors are split
    into blocks of about that size. Each pair of blocks is compared in a task that emits only keys and candidates.
    """
    codebook, metrics = materialize_with_metrics(
        codebook, size="coalesce(sum(size(centroid)), 0)"
    )
    if metrics["size"] <= max_values:
        centroids = {entry.cluster: entry.centroid for entry in codebook.collect()}
        matches = df.select(
            key, nearest(df.sparkSession, vector, centroids).alias("best")
        )
    else:
        matches = _find_nearest_blockwise(
            df,
            key,
            vector,
            codebook,
            math.ceil(metrics["size"] / max_values),
            max_values,
        )
    return matches.select(key, "best.cluster", "best.distance")


def _find_nearest_blockwise(
    df: DataFrame,
    key: str,
    vector: str,
    codebook: DataFrame,
    num_shards: int,
    max_values: int,
) -> DataFrame:
    points, metrics = materialize_with_metrics(
        df.selectExpr(key, f"{vector} AS point"), size="sum(size(point))"
    )
    num_blocks = math.ceil((metrics["size"] or 1) / max_values)
    search = _make_centroid_search()

    def search_shard(point_block: pa.Table, codebook_shard: pa.Table) -> pa.Table:
        best = pa.nulls(
            len(point_block),
            pa.struct([("distance", pa.float64()), ("cluster", pa.int32())]),
        )
        if len(point_block) and len(codebook_shard):
            entries = codebook_shard.sort_by("cluster").to_pydict()
            best = search(
                point_block["point"].combine_chunks(),
                entries["cluster"],
                np.array(entries["centroid"]),
            )
        return pa.table({key: point_block[key], "best": best})

    def group_blocks(
        input_df: DataFrame, block_expr: str, shard_expr: str
    ) -> GroupedData:
        return input_df.selectExpr(
            "*", f"{block_expr} AS block", f"{shard_expr} AS piece"
        ).groupBy("block", "piece")

    return (
        group_blocks(
            points,
            f"pmod(hash({key}), {num_blocks})",
            f"explode(sequence(0, {num_shards - 1}))",
        )
        .cogroup(
            group_blocks(
                codebook,
                f"explode(sequence(0, {num_blocks - 1}))",
                f"pmod(hash(cluster), {num_shards})",
            )
        )
        .applyInArrow(
            search_shard, f"{key} {dict(points.dtypes)[key]}, best {NEAREST_TYPE}"
        )
        .groupBy(key)
        .agg(*columns(best="min(best)"))
    )
