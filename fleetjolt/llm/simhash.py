"""Near-duplicate detection by SimHash (Charikar, 2002) with pigeonring filtering (Qin and Xiao, 2018).

The bits of a fingerprint are split into a ring of m segments. If two fingerprints differ in at most t bits, there is
a starting segment from which every chain of l consecutive segments differs in at most l * t / m bits. The shortest
chains must match exactly and form the bucket key; the longer ones prune candidates before the Hamming distance check.

Oversized buckets are split recursively instead of being truncated or compared pairwise. A bucket's members agree on
its key bits, so the same principle applies to a ring of the remaining bits and no matching pair is lost.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from fleetjolt.functions.sql import array_of, columns
from fleetjolt.llm.batches import flat_map_batches, map_texts, split_batch, values
from fleetjolt.llm.components import connected_components
from fleetjolt.llm.corpus import DOCUMENT_KEY, keep_first_per_group
from fleetjolt.operators.materialize import (
    prepare_lookup,
    prepare_lookup_with_metrics,
    materialize,
)

BITS = 64
_HASH_BATCH_SIZE = 2**16


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash whose bits are those set in over half of the shingles' XXH64 hashes (seed 42).

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    produces a single shingle. The fingerprint is 0 if the text is null or has no words.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
        num_shingles = len(words) - width + 1
        bit_counts = np.zeros(BITS, np.int64)
        for _ in range(0, num_shingles, _HASH_BATCH_SIZE):
            chunk = np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.int32)
            )
        return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()

    return map_texts(text, lambda texts: map(compute_simhash, values(texts)), "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the group, which is null only if
    all its ids are null. Texts with no words share a fingerprint and therefore a group. Buckets larger than
    ``max_bucket`` are split, which does not affect the result.
    """
    grouped = _assign_representatives(docs, shingle_words, max_distance, max_bucket)
    return grouped.selectExpr(
        "doc.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``: the smallest id, with ties broken by hash."""
    return keep_first_per_group(
        docs, _assign_representatives(docs, shingle_words, max_distance, max_bucket)
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprints = materialize(
        docs.select(
            expr(f"{DOCUMENT_KEY} AS doc"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints so that each is a single graph node, however many documents share it.
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            *columns(own="min(struct(doc.id IS NULL, doc))")
        )
    )
    edges = find_spanning_edges(nodes, max_distance, max_bucket)
    labeled = nodes.join(
        connected_components(edges).toDF("fingerprint", "leader"), "fingerprint", "left"
    )
    earliest = (
        labeled.filter("leader IS NOT NULL")
        .groupBy("leader")
        .agg(*columns(earliest="min(own)"))
    )
    representatives = (
        labeled.withColumn("leader", coalesce("leader", "fingerprint"))
        .join(prepare_lookup(earliest), "leader", "left")
        .selectExpr("fingerprint", "coalesce(earliest, own).doc AS first")
    )
    return fingerprints.join(prepare_lookup(representatives), "fingerprint")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    Values in the ``fingerprint`` column must be distinct. Each bucket produces fewer edges than it has members.
    """
    num_segments = 2 * max_distance + 1
    if not 1 <= num_segments <= BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")
    thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]
    buckets, chains = _build_buckets(fingerprints, thresholds, max_bucket)
    # Only the longest chain for each threshold needs checking. The bucket key already covers threshold 0.
    chain_filters = [
        (chains[:, thresholds.index(threshold + 1) - 1], threshold)
        for threshold in range(1, max_distance)
    ]

    def find_close_pairs(chunk: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        sizes = chunk["members"].value_lengths().to_numpy()
        members = chunk["members"].flatten().to_numpy()
        chain_ids = np.repeat(chunk["chain"].to_numpy(), sizes)
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        active = np.arange(len(members))
        for offset in count(1):
            left = active = active[active + offset < bucket_ends[active]]
            if not len(left):
                return
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            for masks, threshold in chain_filters:
                is_candidate = (
                    np.bitwise_count(diff_bits & masks[chain_ids[left]]) <= threshold
                )
                left = left[is_candidate]
                diff_bits = diff_bits[is_candidate]
            left = left[np.bitwise_count(diff_bits) <= max_distance]
            yield from zip(
                members[left].tolist(), members[left + offset].tolist(), strict=True
            )

    def build_edges(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        for chunk in split_batch(
            batch, batch["members"].value_lengths(), _HASH_BATCH_SIZE
        ):
            yield from _to_star_edges(find_close_pairs(chunk))

    return flat_map_batches(buckets, build_edges, "a bigint, b bigint")


def _build_ring_masks(fixed_mask: int, num_segments: int) -> list[list[int]]:
    """Split the bits outside ``fixed_mask`` into a ring and return chain masks by starting segment and length."""
    free_bits = [1 << bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    masks = [
        sum(
            free_bits[
                len(free_bits)
                * i
                // num_segments : len(free_bits)
                * (i + 1)
                // num_segments
            ]
        )
        for i in range(num_segments)
    ]
    return [
        [fixed_mask | chain for chain in accumulate(masks[start:] + masks[:start])]
        for start in range(num_segments)
    ]


def _build_buckets(
    fingerprints: DataFrame, thresholds: list[int], max_bucket: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the buckets (``chain`` id and ``members``) and the chain masks indexed by chain id."""
    num_segments = len(thresholds)
    key_index = thresholds.count(0) - 1
    chains = _build_ring_masks(0, num_segments)
    pending = fingerprints.selectExpr("fingerprint", "0 AS ring")
    levels = []
    while True:
        key_masks = np.array([chain[key_index] for chain in chains], np.uint64).view(
            np.int64
        )
        mask = f"{array_of(f'{value}L' for value in key_masks)}[chain]"
        exploded = pending.selectExpr(
            "fingerprint",
            f"explode(sequence(ring, ring + {num_segments - 1})) AS chain",
        )
        keyed = exploded.selectExpr("*", f"fingerprint & {mask} AS key")
        # A bucket with fewer free bits than segments cannot be split, but having so few bits also bounds its size.
        sizes = keyed.groupBy("chain", "key").count()
        oversized = sizes.filter(
            f"count > {max_bucket} AND bit_count(~{mask}) >= {num_segments}"
        ).drop("count")
        oversized, metrics = prepare_lookup_with_metrics(
            oversized, chains="sort_array(collect_set(chain))"
        )
        levels.append(keyed.join(oversized, ["chain", "key"], "left_anti"))
        if not metrics["chains"]:
            break
        ring_entries = []
        for chain in metrics["chains"]:
            ring_entries.append(f"{chain}, {len(chains)}")
            chains += _build_ring_masks(chains[chain][key_index], num_segments)
        members = keyed.join(oversized, ["chain", "key"], "left_semi")
        pending = materialize(
            members.selectExpr(
                "fingerprint", f"map({', '.join(ring_entries)})[chain] AS ring"
            )
        )

    grouped = (
        reduce(DataFrame.union, levels)
        .groupBy("chain", "key")
        .agg(*columns(members="collect_list(fingerprint)"))
    )
    return grouped.filter("size(members) > 1").select("chain", "members"), np.array(
        chains, np.uint64
    )


def _to_star_edges(pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Run union-find on the pairs and return an edge from each non-root node to its component's root."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for pair in pairs:
        low, high = sorted(map(find_root, pair))
        if low != high:
            parents[high] = low
    return ((node, find_root(node)) for node in parents)
