"""Exact top-k search over vectors, with a KD-tree per shard.

Queries are broadcast in blocks of bounded size, so the trees are never shuffled. Shards are searched in waves of
increasing size. Each query's k-th best match so far is the initial pruning bound for the next wave, so most shards
of a large table return no candidates.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import IntegralType

from fleetjolt.llm.batches import flat_map_batches, split_batch, values
from fleetjolt.llm.kd_tree import METRICS, NO_MATCH, KdTree, Metric
from fleetjolt.llm.parcels import serialize_fields, deserialize_fields
from fleetjolt.operators.materialize import (
    WORD_BYTES,
    materialize,
    materialize_with_metrics,
)
from fleetjolt.operators.ordered import aggregate_preceding, first_per_key

WAVE_GROWTH = 16
TREE_BYTES = 16 * 2**20
"""Maximum bytes of vector data per tree, exceeded by at most one vector. Padding at most doubles the size."""

_ROW_BYTES = f"{WORD_BYTES}L * (size(vector) + 4)"
_MAX_SCORE = 2**63 - 1


def is_valid_vector(column: str) -> str:
    """Return a SQL predicate, never null, that checks a vector is non-null and has only finite components."""
    return f"forall({column}, x -> abs(double(x)) < double('inf')) IS TRUE"


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    *,
    skip_own_id: bool = False,
    shard_rows: int = 8192,
    block_bytes: int = 16 * 2**20,
    leaf_rows: int = 256,
) -> DataFrame:
    """Find the top ``k`` ``vectors`` (``vec_id``, ``vector``) for each row of ``queries`` (``query_id``, ``vector``).

    The score is the inner product, or the negated squared distance for the 'euclidean' metric. Ties go to the
    smaller id. If both inputs have integer components, scores are exact bigints, clamped on overflow; otherwise
    they are doubles. Shorter vectors are treated as zero-padded. Only vectors of similar length share a tree, so a
    very long vector does not inflate the padding of the others.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Duplicate vector rows are
    separate candidates. Queries are deduplicated by id, keeping the smallest vector.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with fewer than ``k`` rows for a query that
    has fewer candidates.
    """
    if metric not in METRICS or min(k, shard_rows, block_bytes, leaf_rows) < 1:
        raise ValueError(
            f"the metric must be one of {', '.join(METRICS)}, and k and all sizes positive"
        )
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    element_type = "bigint" if is_integral else "double"
    trees, num_shards = _build_shard_trees(
        _filter_valid_vectors(vectors, "vec_id", element_type), shard_rows, leaf_rows
    )
    match_schema = f"query_id bigint, vec_id bigint, score {element_type}"

    def search_block(block: DataFrame) -> DataFrame:
        top_matches = vectors.sparkSession.createDataFrame(
            [], f"{match_schema}, rank int"
        ).limit(0)
        start, end = 0, 1
        while start < num_shards:
            query_table = block.join(
                top_matches.filter(f"rank = {k}"), "query_id", "left"
            ).toArrow()
            broadcast_queries = vectors.sparkSession.sparkContext.broadcast(query_table)

            def search(
                batch: pa.RecordBatch, broadcast: Broadcast = broadcast_queries
            ) -> Iterator[tuple]:
                for tree in values(batch["tree"]):
                    yield from _search_tree(
                        KdTree(*deserialize_fields(tree)),
                        broadcast.value,
                        k,
                        METRICS[metric],
                        skip_own_id,
                    )

            candidates = flat_map_batches(
                trees.filter(f"shard >= {start} AND shard < {end}"),
                search,
                match_schema,
            )
            rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
            top_matches = materialize(
                top_matches.drop("rank")
                .union(candidates)
                .selectExpr("*", rank)
                .filter(f"rank <= {k}")
            )
            broadcast_queries.unpersist()
            start = end
            end = min(end * WAVE_GROWTH, num_shards)
        return top_matches.select("query_id", "rank", "vec_id", "score")

    return reduce(
        DataFrame.union,
        map(
            search_block,
            _split_query_blocks(
                _filter_valid_vectors(queries, "query_id", element_type), block_bytes
            ),
        ),
    )


def _filter_valid_vectors(df: DataFrame, key: str, element_type: str) -> DataFrame:
    valid_df = df.filter(f"{key} IS NOT NULL AND {is_valid_vector('vector')}")
    return valid_df.selectExpr(
        f"bigint({key}) AS {key}", f"CAST(vector AS ARRAY<{element_type}>) AS vector"
    )


def _split_query_blocks(queries: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate queries by id and split them into blocks that exceed ``block_bytes`` by at most one query."""
    deduplicated = first_per_key(queries, ["query_id"], "vector").selectExpr(
        "*", "0 AS whole", "hash(query_id) AS ticket"
    )
    ordering = {"order": "ticket, query_id", "slice_by": "shiftright(ticket, 20)"}
    with_offsets = aggregate_preceding(
        deduplicated,
        ["whole"],
        **ordering,
        function="sum",
        value=_ROW_BYTES,
        name="before",
    )
    with_blocks = with_offsets.selectExpr(
        "query_id", "vector", f"coalesce(before, 0) div {block_bytes} AS block"
    )
    with_blocks, metrics = materialize_with_metrics(
        with_blocks, blocks="collect_set(block)"
    )
    return [
        with_blocks.filter(f"block = {block}") for block in metrics["blocks"] or [0]
    ]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    components = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(), 1)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _build_shard_trees(
    vectors: DataFrame, shard_rows: int, leaf_rows: int
) -> tuple[DataFrame, int]:
    """Return the KD-trees of each ``shard`` and the shard count. Round-robin partitioning keeps shards balanced."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (shard_batches := list(batches)):
            return
        shard = pa.Table.from_batches(shard_batches)
        lengths = shard["vector"].combine_chunks().value_lengths()
        length_buckets = np.frexp(lengths.to_numpy())[1]
        for mask in (length_buckets == bucket for bucket in np.unique(length_buckets)):
            for chunk in split_batch(
                shard.filter(mask), lengths.filter(mask), TREE_BYTES // WORD_BYTES
            ):
                tree = KdTree.of(
                    chunk["vec_id"].to_numpy(), _to_matrix(chunk["vector"]), leaf_rows
                )
                yield pa.record_batch({"tree": [serialize_fields(tree)]})

    num_rows, total_bytes = vectors.selectExpr(
        "count(*)", f"coalesce(sum({_ROW_BYTES}), 0)"
    ).first()
    num_shards = max(
        math.ceil(num_rows / shard_rows), math.ceil(total_bytes / TREE_BYTES), 1
    )
    trees = vectors.repartition(num_shards).mapInArrow(build_trees, "tree binary")
    return materialize(trees.withColumn("shard", spark_partition_id())), num_shards


def _search_tree(
    tree: KdTree, block: pa.Table, k: int, metric: Metric, skip_own_id: bool
) -> Iterator[tuple]:
    num_dims = tree.points.shape[1]
    max_abs = _max_abs(tree.points)
    for vector, query in zip(
        block["vector"],
        block.select(["query_id", "score", "vec_id"]).to_pylist(),
        strict=True,
    ):
        point = vector.values.to_numpy()
        point = np.append(point, np.zeros(max(num_dims - len(point), 0), point.dtype))
        may_overflow = (
            point.dtype == np.int64
            and len(point) * (max_abs + _max_abs(point)) ** 2 > _MAX_SCORE
        )
        point = point.astype(object) if may_overflow else point
        kth_best = (
            NO_MATCH if query["score"] is None else (-query["score"], query["vec_id"])
        )
        excluded_id = query["query_id"] if skip_own_id else None
        for neg_score, vec_id in tree.search(
            point[:num_dims],
            k,
            _with_extra_dimensions(metric, point[num_dims:]),
            excluded_id,
            kth_best,
        ):
            score = (
                max(-_MAX_SCORE, min(-neg_score, _MAX_SCORE))
                if may_overflow
                else -neg_score
            )
            yield query["query_id"], vec_id, score


def _max_abs(components: np.ndarray) -> float:
    return max(-components.min().item(), components.max().item())


def _with_extra_dimensions(metric: Metric, extra_components: np.ndarray) -> Metric:
    """Adjust the metric for query components beyond the tree's dimensions, which add a constant to every score."""
    if not len(extra_components):
        return metric
    (offset,) = metric.score(np.zeros_like(extra_components)[None], extra_components)
    return metric._replace(
        score=lambda points, query: metric.score(points, query) + offset
    )
