"""Near-duplicate detection using b-bit MinHash.

Documents with identical shingle sets collapse into one *node*. Nodes that match in an LSH band share a bucket and are
candidates. The packed signatures prune most candidates, and the rest are verified against their full shingle sets.

Bucket sizes are not capped, and buckets are not compared all-pairs. Only the connected components are needed, so a
pair can be skipped once a path connects it:

1. Compare each member with its bucket's pivot. This merges most near duplicates, regardless of bucket size.
2. Members outside their bucket's largest group are *outsiders*. If there are few, compare each with all other members.
3. Many outsiders indicate a passage shared by dissimilar texts. Re-bucket these members by their rarest shingles, of
   which near duplicates must share at least one (prefix filtering; Xiao et al., 2008), and repeat the first two steps.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from fleetjolt.functions.sql import columns
from fleetjolt.llm.batches import split_text_batches
from fleetjolt.llm.components import connected_components, node_priority
from fleetjolt.llm.corpus import (
    DOCUMENT_KEY,
    keep_first_per_group,
    checkpoint_with_metrics,
    text_bytes,
)
from fleetjolt.llm.signatures import SIGNATURE_SCHEMA, MinHash
from fleetjolt.operators.bloom import KeyFilter, bloom_filter_join
from fleetjolt.operators.materialize import prepare_lookup
from fleetjolt.operators.ordered import first_per_key

MAX_OUTSIDERS = 8
"""Buckets with more outsiders than this are re-bucketed. This affects performance only, not the result."""

_BLOCK_BYTES = 2**21
_DEFAULT_MINHASH = MinHash()


def near_duplicate_groups(
    docs: DataFrame, sketch: MinHash = _DEFAULT_MINHASH
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id; null only if all its ids are) and
    ``kept``, which is true when the two ids are equal. Null texts and texts without words are never matched.
    """
    return _assign_representatives(docs, sketch).selectExpr(
        "doc.id AS doc_id",
        "size AS n_shingles",
        "first.id AS component_id",
        "doc.id <=> first.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, sketch: MinHash = _DEFAULT_MINHASH
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``: the smallest id, with ties broken by hash."""
    return keep_first_per_group(docs, _assign_representatives(docs, sketch))


def _assign_representatives(docs: DataFrame, sketch: MinHash) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                {"doc": block["doc"], **sketch.sign(sketch.shingle_sets(block["text"]))}
            )

    texts = docs.select(expr(f"{DOCUMENT_KEY} AS doc"), text_bytes().alias("text"))
    signatures, _ = checkpoint_with_metrics(
        texts.mapInArrow(
            compute_signatures,
            f"doc struct<id: bigint, text_hash: bigint>, {SIGNATURE_SCHEMA}",
        )
    )
    deduplicated = first_per_key(
        signatures.filter("size > 0"), ["digest"], "doc.id NULLS LAST, doc.text_hash"
    )
    nodes, _ = checkpoint_with_metrics(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )

    with_leaders = bloom_filter_join(
        nodes.select("node", "digest", "doc"),
        _find_group_representatives(nodes, texts, sketch),
        ["node"],
    )
    earliest = with_leaders.groupBy("leader").agg(
        *columns(earliest="min(struct(doc.id IS NULL, doc)).doc")
    )
    linked = with_leaders.join(prepare_lookup(earliest), "leader").select(
        "digest", "earliest"
    )
    representatives = nodes.join(linked.hint("merge"), "digest", "left").selectExpr(
        "digest", "coalesce(earliest, doc) AS first"
    )
    return signatures.join(
        prepare_lookup(representatives), "digest", "left"
    ).selectExpr("doc", "size", "coalesce(first, doc) AS first")


def _find_group_representatives(
    nodes: DataFrame, texts: DataFrame, sketch: MinHash
) -> DataFrame:
    """Return the group representative (``leader``) for each ``node`` that has candidates."""
    max_size_expr = _max_match_size("size", sketch)
    buckets = _filter_candidate_postings(
        nodes.selectExpr("explode(bands) AS bucket", "node", "size", max_size_expr),
        node_priority("node"),
    )
    candidates, _ = checkpoint_with_metrics(
        bloom_filter_join(
            nodes.drop("bands", "digest"), buckets.select("node").distinct(), ["node"]
        )
    )
    singletons = candidates.selectExpr("node", "signature", "node AS leader")
    groups = _Groups(
        sketch, _build_shingle_sets(texts, candidates, sketch), singletons
    ).joined_to_pivots(buckets)

    unresolved, metrics = groups.undecided(buckets)
    if metrics["crowded"]:
        nodes_to_rebucket = (
            unresolved.filter(f"outsiders > {MAX_OUTSIDERS}").select("node").distinct()
        )
        buckets = _bucket_by_rare_shingles(
            bloom_filter_join(groups.sets, nodes_to_rebucket, ["node"]), sketch
        )
        groups = groups.joined_to_pivots(buckets)
        remaining_buckets = unresolved.filter(f"outsiders <= {MAX_OUTSIDERS}").select(
            buckets.columns
        )
        unresolved, metrics = groups.undecided(buckets.union(remaining_buckets))
    if metrics["count"]:
        groups = groups.joined_with_outsiders(unresolved)
    return groups.members.select("node", "leader")


def _max_match_size(overlap: str, sketch: MinHash) -> str:
    """Return SQL for ``room``: the maximum size of a near-duplicate set, given an upper bound on the overlap."""
    return f"{overlap} * {100 + sketch.min_percent}L div {sketch.min_percent} - size AS room"


def _filter_candidate_postings(postings: DataFrame, pivot_order: str) -> DataFrame:
    """Keep the postings (``bucket``, ``node``, ``size``, ``room``) that could have a match and add their ``pivot``."""
    aggregations = columns(
        members="count(*)",
        pivot=f"min_by(node, {pivot_order})",
        min_size="min(size)",
        max_room="max(room)",
    )
    candidates = bloom_filter_join(
        postings,
        postings.groupBy("bucket").agg(*aggregations).filter("members > 1"),
        ["bucket"],
    )
    return checkpoint_with_metrics(
        candidates.filter("min_size <= room AND size <= max_room").select(
            *postings.columns, "pivot"
        )
    )[0]


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, sketch: MinHash
) -> DataFrame:
    """Recompute ``shingles`` for the given nodes only, since shingle sets are larger than their texts."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                {"node": block["node"], "shingles": sketch.shingle_sets(block["text"])}
            )

    candidate_texts = first_per_key(
        KeyFilter.of(nodes, ["doc"], nodes.count()).sift(texts, ["doc"]),
        ["doc"],
        "doc.id",
    )
    node_texts = candidate_texts.join(
        nodes.select("doc", "node").hint("merge"), "doc"
    ).select("node", "text")
    return checkpoint_with_metrics(
        node_texts.mapInArrow(compute_shingles, "node bigint, shingles array<bigint>")
    )[0]


def _bucket_by_rare_shingles(shingle_sets: DataFrame, sketch: MinHash) -> DataFrame:
    """Bucket each set by every shingle that could be the rarest one it shares with a near duplicate.

    The overlap is then bounded by the shingle's rank in its set, in descending order of frequency. The pivot is the
    set with the most slack (``room - size``), since it is the most likely to match all the others.
    """
    shingles = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS bucket"
    )
    repeated = bloom_filter_join(
        shingles, shingles.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    postings = (
        repeated.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node ORDER BY count DESC, bucket) AS place",
        )
        .filter(f"100L * place >= {sketch.min_percent} * size")
        .selectExpr("bucket", "node", "size", _max_match_size("place", sketch))
    )
    return _filter_candidate_postings(
        checkpoint_with_metrics(postings)[0],
        f"shiftleft(size - room, 32) + shiftright({node_priority('node')}, 32)",
    )


@dataclass(frozen=True)
class _Groups:
    """Current group assignments. ``members`` holds each node's ``signature`` and ``leader``."""

    sketch: MinHash
    sets: DataFrame
    members: DataFrame

    def joined_to_pivots(self, buckets: DataFrame) -> "_Groups":
        """Compare each bucket member with its pivot and return the merged groups."""
        pairs = (
            buckets.filter("node <> pivot")
            .selectExpr("node AS a", "pivot AS b")
            .distinct()
        )
        left = self.members.selectExpr("node AS a", "struct(*) AS one").hint("merge")
        right = self.members.selectExpr("node AS b", "struct(*) AS other").hint("merge")
        return self._joined(pairs.join(left, "a").join(right, "b"))

    def undecided(self, buckets: DataFrame) -> tuple[DataFrame, dict]:
        """Return the buckets whose non-pivot members still span multiple groups, and the ``crowded`` row count."""
        members = buckets.filter("node <> pivot").join(
            self.members.hint("merge"), "node"
        )
        unresolved = (
            members.groupBy("bucket", "leader")
            .count()
            .groupBy("bucket")
            .agg(
                *columns(
                    largest="max_by(leader, count)", outsiders="sum(count) - max(count)"
                )
            )
            .filter("outsiders > 0")
        )
        return checkpoint_with_metrics(
            bloom_filter_join(members, unresolved, ["bucket"]),
            crowded=f"count_if(outsiders > {MAX_OUTSIDERS})",
        )

    def joined_with_outsiders(self, unresolved: DataFrame) -> "_Groups":
        """Compare each outsider with the size-compatible members of its bucket and return the merged groups."""
        member_expr = (
            "struct(node, size, room, signature, leader, leader = largest AS inside)"
        )
        left = unresolved.filter("leader <> largest").selectExpr(
            "bucket", f"{member_expr} AS one"
        )
        right = unresolved.selectExpr("bucket", f"{member_expr} AS other").hint("merge")
        pairs = left.join(right, "bucket").filter(
            "one.size <= other.room AND other.size <= one.room"
        )
        return self._joined(pairs.filter("other.inside OR one.node < other.node"))

    def _joined(self, pairs: DataFrame) -> "_Groups":
        estimate = self.sketch.estimate("one.signature", "other.signature")
        candidates = pairs.filter(
            f"one.leader <> other.leader AND {estimate} > {self.sketch.least_estimate}D"
        )
        edge_columns = [
            "one.node AS one",
            "other.node AS other",
            "one.leader AS a",
            "other.leader AS b",
        ]
        candidates, metrics = checkpoint_with_metrics(
            candidates.selectExpr(*edge_columns).distinct()
        )
        if metrics["count"]:
            edges, metrics = checkpoint_with_metrics(
                self._confirmed(candidates, metrics["count"]).select("a", "b")
            )
        if not metrics["count"]:
            return self
        with_components = self.members.join(
            connected_components(edges).toDF("leader", "merged"), "leader", "left"
        )
        members, _ = checkpoint_with_metrics(
            with_components.selectExpr(
                "node", "signature", "coalesce(merged, leader) AS leader"
            )
        )
        return replace(self, members=members)

    def _confirmed(self, pairs: DataFrame, num_pairs: int) -> DataFrame:
        with_sets = pairs
        for side in ("one", "other"):
            shingle_sets = KeyFilter.of(pairs, [side], num_pairs).sift(
                self.sets, ["node"]
            )
            with_sets = with_sets.join(
                shingle_sets.toDF(side, f"{side}_set").hint("merge"), side
            )
        percent = self.sketch.min_percent
        overlap = "size(array_intersect(one_set, other_set))"
        return with_sets.filter(
            f"{100 + percent}L * {overlap} >= {percent}L * (size(one_set) + size(other_set))"
        )
