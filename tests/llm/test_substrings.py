"""Tests for substring deduplication against a brute-force reference."""

import random
from itertools import count, repeat

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetjolt.llm import substrings
from fleetjolt.llm.parcels import serialize_fields, deserialize_fields
from fleetjolt.llm.substrings import remove_duplicate_substrings
from fleetjolt.llm.suffix_automaton import SuffixAutomaton
from fleetjolt.operators.materialize import BROADCAST_SETTING
from tests.comparing import assert_same_rows
from tests.llm.builders import make_documents, make_distinct_words
from tests.measuring import collect_plan_metric, count_rows_per_partition


def brute_force(texts, min_words):
    seen = set()
    for doc_id, text in enumerate(texts):
        words, removed = text.split(), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed.update(range(start, start + min_words))
            seen.add(window)
        yield doc_id, [
            word for index, word in enumerate(words) if index not in removed
        ], len(removed)


def longest_matching_suffix_length(text, reference):
    return max(
        length
        for length in range(len(text) + 1)
        if text[len(text) - length :] in reference
    )


@given(st.text("abc", max_size=40), st.text("abcd", max_size=20), st.integers(0, 40))
def test_matching_statistics(reference, query, limit):
    automaton = SuffixAutomaton(
        *deserialize_fields(serialize_fields(SuffixAutomaton.of(reference)))
    )
    assert len(automaton.links) <= 2 * len(reference) + 1
    assert list(automaton.matching_statistics(query, repeat(limit))) == [
        longest_matching_suffix_length(query[: end + 1], reference[:limit])
        for end in range(len(query))
    ]
    assert list(automaton.matching_statistics(reference, count())) == [
        longest_matching_suffix_length(reference[: end + 1], reference[:end])
        for end in range(len(reference))
    ]


@given(st.text("abc", max_size=25))
def test_automaton_has_one_state_per_endpos_set(text):
    positions = range(len(text) + 1)
    all_substrings = {text[start:end] for start in positions for end in positions}
    endpos_sets = {
        frozenset(end for end in positions if text[:end].endswith(substring))
        for substring in all_substrings
    }
    assert len(SuffixAutomaton.of(text).links) == len(endpos_sets)


def test_automaton_of_distinct_words_branches_only_at_root():
    root_branches, *other_branches = SuffixAutomaton.of(
        make_distinct_words("w", 100).split()
    ).branches
    assert len(root_branches) == 99 and not any(other_branches)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_many_small_shards_match_brute_force(
    spark, configure, monkeypatch, broadcast_limit
):
    configure({BROADCAST_SETTING: broadcast_limit})
    monkeypatch.setattr(substrings, "SECTIONS_PER_VISIT", 5)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("aAbé", k=rng.randint(0, 60))) for _ in range(50)]
    texts += [texts[7]] * 25 + ["x " * 40, "x y " * 20]
    rng.shuffle(texts)
    rows = rng.sample(list(enumerate(texts)), len(texts))
    actual = remove_duplicate_substrings(
        make_documents(spark, rows), min_words=6, section_windows=7, shard_words=150
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text.split(), row.n_removed) for row in actual],
        brute_force(texts, 6),
    )


def test_handles_length_threshold_whitespace_and_edge_cases(spark):
    passage = make_distinct_words("p", 20)
    other_passage = make_distinct_words("q", 20)
    rows = [
        (1, passage),
        (1, passage),
        (2, f" before\n{passage.replace(' ', chr(9))}  after that\n"),
        (3, make_distinct_words("p", 19)),
        (4, None),
        (5, ""),
        (None, f"{passage} last"),
        (6, f"one {other_passage}"),
        (6, f"two {other_passage}"),
    ]
    actual = remove_duplicate_substrings(make_documents(spark, rows)).collect()
    assert_same_rows(
        [row for row in actual if row.doc_id != 6],
        [
            *[(1, passage, [], 0)] * 2,
            (2, " before\nafter that\n", [(1, 21)], 20),
            (3, make_distinct_words("p", 19), [], 0),
            (4, None, [], 0),
            (5, "", [], 0),
            (None, "last", [(0, 20)], 20),
        ],
    )
    assert sorted(row.n_removed for row in actual if row.doc_id == 6) == [0, 20]


def test_duplicate_at_end_of_long_text_is_removed_as_one_maximal_span(spark):
    (row,) = remove_duplicate_substrings(
        make_documents(
            spark,
            [
                f"{make_distinct_words('w', 300_000)} {make_distinct_words('w', 1000)} end"
            ],
        )
    ).collect()
    assert row.removed == [(300_000, 301_000)]
    assert row.text == f"{make_distinct_words('w', 300_000)} end"


def test_documents_without_duplicates_are_not_shuffled(spark, configure):
    configure({BROADCAST_SETTING: "-1"})
    texts = [
        *(make_distinct_words(f"w{i}-", 25) for i in range(1000)),
        make_distinct_words("w7-", 25),
        None,
    ]
    deduplicated_df = remove_duplicate_substrings(make_documents(spark, texts))
    assert (
        max(collect_plan_metric(deduplicated_df, "Exchange", "shuffleRecordsWritten"))
        < 20
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        *texts[:1000],
        "",
        None,
    ]


def test_probes_of_hot_shard_are_spread_across_tasks(spark, configure, monkeypatch):
    configure(
        {
            BROADCAST_SETTING: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(substrings, "SECTIONS_PER_VISIT", 10)
    sections_df = spark.range(400).selectExpr(
        "id AS doc", "id AS rank", "0 AS start", "'' AS text", "array(0L) AS visits"
    )
    automata_df = spark.range(1).selectExpr("id AS shard", "X'00' AS automaton")
    batches_per_partition = count_rows_per_partition(
        substrings._build_probe_batches(sections_df, automata_df)
    )
    assert sum(batches_per_partition) == 40 and max(batches_per_partition) <= 12


def test_size_estimate_uses_length_column_and_falls_back_to_byte_length(spark):
    rows = [("abc", 100), ("é", None), ("abcd", -7), ("ab", 0), (None, None)]
    docs = spark.createDataFrame(rows, "text string, n_chars bigint")
    assert substrings._estimate_total_bytes(docs, "n_chars") == 108
    assert substrings._estimate_total_bytes(docs, None) == 11


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
