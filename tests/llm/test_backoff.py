"""Test Stupid Backoff scores against a recursive reference implementation and a hand-computed example."""

import math
import random
import re
from collections import Counter

import pytest

from fleetjolt.llm import parcels
from fleetjolt.llm.backoff import score_documents
from tests.comparing import assert_same_rows
from tests.llm.builders import make_documents, make_distinct_words


def tokenize(text):
    return tuple(re.findall(r"[a-z0-9é]+", (text or "").lower()))


def log_score(words, corpus, order):
    counts = Counter(
        text[i : i + n]
        for text in corpus
        for n in range(1, order + 1)
        for i in range(len(text) - n + 1)
    )
    counts[()] = max(sum(map(len, corpus)), 1)

    def score(ngram):
        if not ngram:
            return 1 / counts[()]
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    return math.fsum(
        math.log(score(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def test_backoff_levels_match_hand_computed_scores(spark):
    reference_df = make_documents(spark, ["a b c", "a b d", "c a"])
    (row,) = score_documents(
        make_documents(spark, ["A b, c a d z"]), reference_df
    ).collect()
    scores = [3 / 8, 2 / 3, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 1 / 8, 0.4**3 / 8]
    assert (row.n_words, row.n_unknown) == (6, 1)
    assert row.log_score == pytest.approx(math.log(math.prod(scores)))
    assert row.mean_log_score == pytest.approx(row.log_score / 6)
    assert row.perplexity == pytest.approx(math.prod(scores) ** (-1 / 6))


@pytest.mark.parametrize(("order", "hop_bits"), [(4, 10), (2, 2)])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, order, hop_bits):
    monkeypatch.setattr(parcels, "HOP_BITS", hop_bits)
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.choices(["a", "B", "c.", "é", f"x{i}"], k=rng.randint(0, 25))))
        for i in range(30)
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, "..."),
        (None, "a b c"),
        rows[3],
        (3, "only here"),
    ]
    texts = [tokenize(text) for _, text in rows]
    expected = [
        (
            doc_id,
            len(texts[i]),
            log_score(texts[i], texts[:i] + texts[i + 1 :], order),
            not texts[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    ]
    scores_df = score_documents(make_documents(spark, rows, parts=5), order=order)
    assert_same_rows(
        scores_df.selectExpr(
            "doc_id", "n_words", "log_score", "perplexity IS NULL"
        ).collect(),
        expected,
    )


def test_text_longer_than_block_is_scored_in_full(spark):
    docs = make_documents(
        spark, [make_distinct_words("w", 900_000), "w899999"], parts=1
    )
    long_doc, short_doc = score_documents(docs).sort("doc_id").collect()
    assert (long_doc.n_words, long_doc.n_unknown, short_doc.n_unknown) == (
        900_000,
        899_999,
        0,
    )


def test_handles_empty_input_and_empty_reference(spark):
    assert score_documents(make_documents(spark, []), order=1).collect() == []
    (row,) = score_documents(
        make_documents(spark, ["a"]), make_documents(spark, []), order=1
    ).collect()
    assert (row.n_unknown, row.log_score) == (1, math.log(0.4))
