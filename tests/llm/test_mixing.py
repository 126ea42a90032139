"""Tests for raking against closed-form solutions, and for sampling against the fitted rates."""

import random
from collections import Counter

import pytest

from fleetjolt.llm import mixing, queries
from fleetjolt.llm.corpus import DOCUMENT_KEY
from fleetjolt.llm.mixing import Mixture, with_words_and_topic
from fleetjolt.operators.materialize import BROADCAST_SETTING
from tests.llm.builders import make_documents, make_prose
from tests.measuring import collect_plan_metric

CORPUS_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, topic int, tokens bigint"
)


def make_corpus(spark, cells):
    df = spark.createDataFrame(
        [(i, f"text {i}", *cell) for i, cell in enumerate(cells)], CORPUS_SCHEMA
    )
    return df.selectExpr(
        "*", "'x' AS cell", "'x' AS row", "'x' AS chance", "'x' AS rate", "'x' AS drawn"
    )


def rates(mixture):
    return {tuple(row.cell): row.rate for row in mixture.cells.collect()}


@pytest.mark.parametrize("max_local_cells", [100, 0])
def test_raking_matches_both_marginals_and_preserves_odds_ratio(
    spark, monkeypatch, max_local_cells
):
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", max_local_cells)
    docs = make_corpus(
        spark,
        [
            ("a", "en", 0, 900),
            ("a", None, 0, 200),
            ("b", "en", 0, 200),
            ("b", None, 0, 100),
        ],
    )
    mixture = Mixture.rake(
        docs,
        {"source": 0, "lang": {"en": 3, None: 3}},
        "tokens",
        100 / 1400,
        tolerance=1e-3,
    )
    # The input odds ratio is 9 / 4. With all marginals at 50, only the cell totals 30, 20, 20, 30 preserve it.
    expected = {
        ("a", "en"): 30 / 900,
        ("a", None): 20 / 200,
        ("b", "en"): 20 / 200,
        ("b", None): 30 / 100,
    }
    assert rates(mixture) == pytest.approx(expected, rel=2e-3)
    assert mixture.error <= 1e-3


def test_sample_matches_target_shares_regardless_of_partitioning(spark):
    rng = random.Random(6)
    sources = rng.choices("abc", [6, 2, 2], k=12_000)
    cells = [
        (s, rng.choice(["en", "de", "en" if s == "a" else "de"]), rng.randrange(2), 20)
        for s in sources
    ]
    docs = make_corpus(spark, cells)
    targets = {
        "source": {"a": 0.3, "b": 0.3, "c": 0.4},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"0": 0.4, "1": 0.6},
    }
    mixture = Mixture.rake(docs, targets, "tokens", 0.3)
    sample = mixture.sample(docs).toPandas()
    assert (
        list(sample.columns) == docs.columns
        and sample.doc_id.is_unique
        and sample.rate.between(0, 1).all()
    )
    assert sample.tokens.sum() == pytest.approx(0.3 * 20 * len(cells), rel=0.04)
    for dimension, shares in targets.items():
        actual_shares = (
            sample.groupby(sample[dimension].astype(str)).tokens.sum()
            / sample.tokens.sum()
        )
        assert actual_shares.to_dict() == pytest.approx(shares, abs=0.02)
    assert set(mixture.sample(docs.repartition(7)).toPandas().doc_id) == set(
        sample.doc_id
    )
    assert set(mixture.sample(docs, seed=1).toPandas().doc_id) != set(sample.doc_id)


def test_small_source_is_oversampled_only_if_max_rate_allows(spark):
    docs = make_corpus(
        spark,
        [
            ("a", "en", 0, 10),
            ("b", "en", 0, 30),
            ("c", "en", 0, 20),
            ("b", "en", 0, None),
        ],
    )
    targets = {"source": {"a": 1, "b": 1, "absent": 5}}
    oversampled = Mixture.rake(docs, targets, "tokens", 1, max_rate=4)
    assert sorted(row.doc_id for row in oversampled.sample(docs).collect()) == [
        0,
        0,
        0,
        1,
        3,
    ]
    capped = Mixture.rake(docs, targets, "tokens", 1)
    assert rates(capped) == {("a",): 1, ("b",): 1, ("c",): 0}
    assert capped.error == pytest.approx(2 / 3)


def test_exponent_target_redistributes_shortfall_of_exhausted_categories(spark):
    docs = make_corpus(
        spark,
        [
            (source, "en", 0, tokens)
            for source, tokens in zip("abcd", (10, 110, 280, 400))
        ],
    )
    mixture = Mixture.rake(docs, {"source": 0}, "tokens", 0.5)
    # An equal split is 100 tokens each. Exhausting a raises that to 130, which exhausts b, leaving 140 each for c and d.
    assert rates(mixture) == pytest.approx(
        {("a",): 1, ("b",): 1, ("c",): 140 / 280, ("d",): 140 / 400}
    )
    assert mixture.error <= 1e-4


def test_error_reflects_budget_exceeding_corpus_size(spark):
    docs = make_corpus(spark, [("a", "en", 0, 10), ("b", "en", 0, 30)])
    mixture = Mixture.rake(docs, {"source": 0}, "tokens", 2)
    assert rates(mixture) == {("a",): 1, ("b",): 1}
    assert mixture.error == pytest.approx(0.5)


@pytest.mark.parametrize("max_local_cells", [100, 0])
def test_all_cells_of_exhausted_category_reach_max_rate_in_one_sweep(
    spark, monkeypatch, max_local_cells
):
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", max_local_cells)
    docs = make_corpus(
        spark,
        [
            ("a", "en", 0, 1),
            ("a", "de", 0, 19),
            ("b", "en", 0, 1480),
            ("b", "de", 0, 500),
        ],
    )
    cell_rates = rates(
        Mixture.rake(docs, {"lang": 0, "source": 0}, "tokens", 0.2, max_sweeps=1)
    )
    assert cell_rates["en", "a"] == cell_rates["de", "a"] == 1
    assert 1480 * cell_rates["en", "b"] + 500 * cell_rates["de", "b"] == pytest.approx(
        380
    )


def test_word_counts_and_topics_handle_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (None, "First engine, engine"),
        (5, "first " * 9 + "Engine " * 200_000),
    ]
    docs = make_documents(spark, [*rows, rows[3]])
    enriched_df = with_words_and_topic(docs, topics=2)
    assert enriched_df.columns == [*docs.columns, "n_words", "topic"]
    actual = {row.doc_id: (row.n_words, row.topic) for row in enriched_df.collect()}
    assert actual == {
        1: (0, None),
        2: (0, None),
        3: (2, 1),
        None: (3, 0),
        5: (200_009, 0),
    }
    assert (
        Mixture.rake(enriched_df, {"topic": 1}, "n_words", 1)
        .sample(enriched_df)
        .count()
        == 6
    )


def test_reuses_existing_input_columns(spark):
    enriched_df = with_words_and_topic(
        make_documents(spark, ["wheel, brake"]).selectExpr("*", "'cars' AS Topic")
    )
    assert enriched_df.select("topic", "n_words").collect() == [("cars", 2)]
    extra_columns = [
        "'en' AS lang",
        "'web' AS source",
        "IF(doc_id < 20, 'medicine', 'sport') AS topic",
        "'x' AS rate",
    ]
    docs = make_documents(spark, ["some text"] * 400).selectExpr(
        "*", *extra_columns, "IF(doc_id > 0, '10', 'many') AS n_words"
    )
    sample_df = queries.sample_mixture(docs)
    assert sample_df.columns == docs.columns and set(sample_df.collect()) < set(
        docs.collect()
    )


def test_query_matches_reference_raking_and_sampling(spark, samples):
    docs = with_words_and_topic(
        queries.table(spark, str(samples / "sf0.01"), "documents")
    ).where("topic IS NOT NULL")
    rows = docs.selectExpr("*", f"xxhash64(0L, {DOCUMENT_KEY}) AS ticket").collect()
    budget, row_rates = sum(row.n_words for row in rows) / 2, [0.5] * len(rows)
    for dimension, exponent in [*queries.MIXTURE_TARGETS.items()] * 100:
        corpus_words, sampled_words = Counter(), Counter()
        for row, rate in zip(rows, row_rates, strict=True):
            corpus_words[row[dimension]] += row.n_words
            sampled_words[row[dimension]] += row.n_words * rate
        scale = budget / sum(words**exponent for words in corpus_words.values())
        factors = {
            value: scale * words**exponent / sampled_words[value]
            for value, words in corpus_words.items()
        }
        row_rates = [
            min(rate * factors[row[dimension]], 1)
            for row, rate in zip(rows, row_rates, strict=True)
        ]
    expected = {
        row.doc_id: rate
        for row, rate in zip(rows, row_rates, strict=True)
        if row.ticket % 2**64 / 2**64 < rate
    }
    assert dict(
        queries.sample_mixture(docs).select("doc_id", "rate").collect()
    ) == pytest.approx(expected, rel=1e-3)


def test_query_does_not_shuffle_text(spark, configure, tmp_path):
    configure({BROADCAST_SETTING: "-1"})
    texts = [make_prose(seed, 2000) for seed in range(40)]
    docs = make_documents(spark, texts).selectExpr(
        "*", "'en' AS lang", "'web' AS source"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sample_df = queries.raked_sample(spark, str(tmp_path))
    assert (
        sum(collect_plan_metric(sample_df, "Exchange", "dataSize"))
        < sum(map(len, texts)) / 10
    )
    assert 10 < len(sample_df.collect()) < 30


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, [])
    assert (
        Mixture.rake(docs, {"source": 0.5, "lang": 0.5}, "tokens", 0.5)
        .sample(docs)
        .collect()
        == []
    )
