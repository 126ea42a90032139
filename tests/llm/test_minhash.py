"""Tests for MinHash near-duplicate grouping against an all-pairs comparison of shingle sets."""

import random
import re
from itertools import combinations
from statistics import fmean

import pyarrow as pa
import pytest

from fleetjolt.llm import minhash
from fleetjolt.llm.signatures import MinHash
from fleetjolt.operators.materialize import BROADCAST_SETTING
from tests.comparing import assert_same_rows
from tests.llm.builders import make_documents, make_distinct_words, make_prose

SKETCH = MinHash(shingle_words=3, min_percent=85)


def brute_force(rows: list[tuple], sketch: MinHash) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        width = sketch.shingle_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= sketch.min_percent * (
            len(left) + len(right) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    result = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label and row[0] is not None
        ]
        result.append(
            (
                doc_id,
                len(shingles),
                min(ids, default=None),
                doc_id == min(ids, default=None),
            )
        )
    return result


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(
            ["", f"new{rng.randrange(10**9)}", f"{words[index]} more"]
        )
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    long_text = make_distinct_words("long", 100_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "one",
        "ONE",
        "one two",
        "One\ttwo",
        "one two three",
        "É",
        "é",
        long_text,
        f"{long_text} end",
    ]
    # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
    texts += [
        make_distinct_words("a", 22),
        make_distinct_words("a", 19),
        make_distinct_words("b", 21),
        make_distinct_words("b", 18),
        "x y " * 9,
        "y x " * 30,
    ]
    texts += [
        " ".join(f"c{i}" for i in range(start, start + 60)) for start in range(0, 80, 4)
    ]
    texts += [
        apply_random_edits(make_prose(seed % 6, 120), rng.randrange(6), rng)
        for seed in range(90)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "nameless"),
        (500, "twice"),
        (500, "twice"),
        (500, "one two"),
    ]
    assert_same_rows(
        minhash.near_duplicate_groups(make_documents(spark, rows), SKETCH).collect(),
        brute_force(rows, SKETCH),
    )


def test_skewed_buckets_match_brute_force_with_few_comparisons(
    spark, configure, monkeypatch
):
    configure({BROADCAST_SETTING: "-1"})
    rng = random.Random(2)
    comparison_counts = []
    original_confirmed = minhash._Groups._confirmed
    monkeypatch.setattr(
        minhash._Groups,
        "_confirmed",
        lambda *args: comparison_counts.append(args[-1]) or original_confirmed(*args),
    )
    templated = [
        f"{make_distinct_words('form', 100)} {make_distinct_words(f'own{i}x', 12)}"
        for i in range(300)
    ]
    texts = [*templated, *(apply_random_edits(text, 1, rng) for text in templated[:40])]
    texts += [
        apply_random_edits(make_distinct_words("copy", 150), rng.randrange(1, 4), rng)
        for _ in range(300)
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        minhash.near_duplicate_groups(make_documents(spark, rows), SKETCH).collect(),
        brute_force(rows, SKETCH),
    )
    assert sum(comparison_counts) < 20 * len(rows)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_corrects_for_hash_collisions(spark, bits):
    sketch = MinHash(shingle_words=1, bits=bits)
    pairs = []
    for overlap in (0, 100, 180, 200):
        for trial in range(40):
            texts = [
                f"{make_distinct_words(f'{trial}s', overlap)} {make_distinct_words(f'{trial}{side}', 200 - overlap)}"
                for side in "ab"
            ]
            pair_signatures = sketch.sign(
                sketch.shingle_sets(pa.array(texts, pa.binary()))
            )
            pairs.append(
                (overlap / (400 - overlap), *pair_signatures["signature"].to_pylist())
            )
    assert len(pairs[0][1]) == 5 * bits
    signatures_df = spark.createDataFrame(
        pairs, "similarity double, a array<bigint>, b array<bigint>"
    )
    rows = signatures_df.selectExpr("similarity", sketch.estimate("a", "b")).collect()
    for similarity in {row[0] for row in rows}:
        assert fmean(row[1] for row in rows if row[0] == similarity) == pytest.approx(
            similarity, abs=0.03
        )
    assert all(
        estimate > sketch.least_estimate
        for similarity, estimate in rows
        if similarity >= 0.8
    )
    assert all(
        estimate < sketch.least_estimate
        for similarity, estimate in rows
        if similarity < 0.4
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = make_distinct_words("w", 50)
    docs = make_documents(
        spark,
        [
            (2, text),
            (1, f"{text} more"),
            (1, f"{text} more"),
            (3, "other"),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = minhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5]


def test_empty_input_returns_no_groups(spark):
    assert minhash.near_duplicate_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"min_percent": 0}, {"min_percent": 30}, {"bits": 9}, {"shingle_words": 0}],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must be"):
        MinHash(**settings)
