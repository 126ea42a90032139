"""Test the filter audit against a brute-force Python implementation that runs every filter ordering."""

import math
import re
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from fleetjolt.llm import text_ranges
from fleetjolt.llm.filter_audit import HEURISTICS, FilterSet
from fleetjolt.llm.radix_trie import RadixTrie
from fleetjolt.llm.text_ranges import TextRanges
from tests.comparing import assert_same_rows
from tests.llm.builders import (
    make_documents,
    make_distinct_words,
    get_physical_plan,
    make_prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def get_failed_filters(row, rows) -> set[str]:
    text = row.text or ""
    rank = math.inf if row.doc_id is None else row.doc_id
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = [
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search("[#$%&*|]", text),
        any(
            other.doc_id is not None
            and other.doc_id < rank
            and (other.text or "") == text
            for other in rows
        ),
    ]
    return {name for name, failed in zip("ABCDE", conditions, strict=True) if failed}


def brute_force(rows, good_ids: set, toxic_ids: set) -> list[tuple]:
    steps, totals = [], Counter()
    for lang in {row.lang or "" for row in rows}:
        filter_results = [
            (row.doc_id, get_failed_filters(row, rows))
            for row in rows
            if (row.lang or "") == lang
        ]
        for order in permutations("ABCDE"):
            remaining = filter_results
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                num_redundant = sum(
                    name in failed for _, failed in filter_results
                ) - len(removed)
                num_unique = sum(failed == {name} for _, failed in filter_results)
                removed_per_label = [
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        name,
                        (
                            lang,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            num_redundant,
                            num_unique,
                            *removed_per_label,
                        ),
                    )
                )
                totals[lang, name] += len(removed)
    return [(*row, totals[row[0], name]) for name, row in steps]


@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(0, 4))))
def test_trie_separates_originals_from_duplicates(rows):
    trie, duplicates = RadixTrie(), Counter()
    for row in rows:
        duplicates.update(dict(trie.insert(row[0].encode(), row[1], row, 1)))
    originals = Counter(
        {row: count for text, row, count in trie.originals() if text == row[0].encode()}
    )
    assert originals + duplicates == Counter(rows)
    assert set(originals) == {
        min(row for row in rows if row[0] == text) for text, _ in rows
    }


def test_audit_matches_brute_force(spark):
    long_text = make_distinct_words("w", 50_000)
    texts = [
        *(
            None,
            "",
            " \t",
            "a",
            "ab",
            "a",
            "a b\x0bc",
            "A" + "é" * 9,
            "A" + "🚗" * 8,
            "5 %",
            long_text,
            long_text + ".",
            long_text,
        ),
        *(
            make_distinct_words("w", 99),
            make_distinct_words("w", 100),
            make_distinct_words("w", 80) + " w0" * 20,
            make_distinct_words("w", 79) + " w0" * 21,
        ),
        *(
            (
                make_prose(seed % 25, 120).upper()
                if seed % 7 == 0
                else make_prose(seed % 25, 120)
            )
            for seed in range(60)
        ),
    ]
    rows = [
        *reversed(list(enumerate(texts))),
        (3, "a"),
        (3, "other"),
        (None, "ab"),
        (None, "new"),
        (None, "new"),
    ]
    docs = make_documents(spark, rows, 4).withColumn(
        "lang", expr("get(array('en', 'fr', '', NULL), int(doc_id % 4))")
    )
    docs = docs.withColumns(
        dict.fromkeys(["part", "mask", "copies", "range", "good"], lit("clash"))
    )
    labels = [
        (0, 1, 1),
        (3, 1, 0),
        (3, 0, 1),
        (5, None, 1),
        (12, 1, None),
        (50, 1, 0),
        (None, 1, 1),
        (999, 1, 1),
    ]
    audit_df = FilterSet(HEURISTICS).audit(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert_same_rows(
        audit_df.collect(), brute_force(docs.collect(), {0, 3, 12, 50}, {0, 3, 5})
    )


def test_empty_input_produces_empty_audit(spark):
    audit_df = FilterSet(HEURISTICS).audit(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA), part="'all'"
    )
    assert audit_df.collect() == [] and len(audit_df.columns) == 10


def test_ranges_stay_balanced_with_common_prefix_and_many_duplicates(spark):
    texts = ["flood"] * 3000 + [f"{'heading ' * 40}{i}" for i in range(3000)]
    texts += [make_prose(seed, 5) for seed in range(3000)]
    ranges = TextRanges.of(make_documents(spark, texts))
    sizes = Counter(ranges.place(text.encode()) for text in set(texts))
    assert max(sizes.values()) < 6000 / 8
    assert (
        min(map(len, ranges.separators)) < 5
        and max(map(len, ranges.separators)) > text_ranges.MAX_PREFIX_BYTES
    )


def test_oversized_range_is_sharded_with_duplicates_colocated(spark, monkeypatch):
    monkeypatch.setattr(text_ranges, "SHARD_BYTES", 500)
    docs = make_documents(spark, [make_prose(i % 200, 30) for i in range(600)], 6)
    assert min(TextRanges.of(docs).shards[:-1]) > 1
    masks_df = FilterSet(
        {"odd": "doc_id % 2 = 1", "unknown": "NULL = 1"}, "copy"
    ).masks(docs, "'all'")
    assert get_physical_plan(masks_df).count("Exchange") == 1
    assert_same_rows(
        masks_df.collect(), [(i, "all", i % 2 + 4 * (i >= 200), 1) for i in range(600)]
    )


def test_rejects_duplicate_filter_names():
    with pytest.raises(ValueError, match="different names"):
        FilterSet(HEURISTICS, "A")
