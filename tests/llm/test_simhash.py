"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re

import pytest
import xxhash

from fleetjolt.llm.components import connected_components
from fleetjolt.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from fleetjolt.operators.materialize import BROADCAST_SETTING
from tests.comparing import assert_same_rows
from tests.llm.builders import make_documents, make_prose


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and distance(a, b) <= max_distance
    ]


def brute_force(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 2)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints, strict=True)
            if other_fingerprint in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (other_id for other_id in ids if other_id is not None), default=None
        )


@pytest.fixture(scope="module")
def rows():
    texts = [
        f"{make_prose(seed % 4, 700)} {make_prose(seed, seed % 5)}"
        for seed in range(40)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É two",
        "é two",
        "a b c d",
        "a b\vc\fd",
        make_prose(99, 70_000),
    ]
    return [
        *enumerate(texts, 5),
        (7, texts[2]),
        (7, "same id"),
        (None, texts[0]),
        (None, "no id"),
        (None, "no id"),
    ]


def test_groups_match_brute_force(spark, rows):
    expected = list(brute_force(rows))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5
    assert_same_rows(
        near_duplicate_groups(make_documents(spark, rows)).collect(), expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows):
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row
        for row, (doc_id, _, canonical_id) in zip(rows, brute_force(rows), strict=True)
        if doc_id == canonical_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 9), (1, 1000), (2, 12), (3, 40)]
)
def test_splitting_skewed_buckets_preserves_connectivity(
    spark, max_distance, max_bucket
):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(500)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, max_distance, max_bucket).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, configure):
    configure({BROADCAST_SETTING: "-1"})
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(1000, i) for i in range(1001, 1400)]
        + [(-1, -2), (-2, -1), (-1, -1)]
    )
    component_ids = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(component_ids, component_ids.items()) == expected
    assert len(set(component_ids.values())) == 3


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
