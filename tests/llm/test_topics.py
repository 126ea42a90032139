"""Tests that topic fitting recovers the ground-truth topics of a synthetic corpus."""

import random
from collections import defaultdict

import pytest

from fleetjolt.llm.topics import Topics
from fleetjolt.operators.materialize import BROADCAST_SETTING
from tests.comparing import assert_same_rows
from tests.llm.builders import make_documents

TOPIC_SIZES = (160, 90, 50, 25)


def make_topic_text(language: str | None, topic: int, rng: random.Random) -> str:
    """Generate text in which two thirds of the words are common to the language and the rest are topic-specific."""
    common_words = [f"{language}common{rng.randrange(150)}" for _ in range(120)]
    return " ".join(
        [
            *common_words,
            *(f"{language}theme{topic}x{rng.randrange(100)}" for _ in range(60)),
        ]
    )


def test_recovers_topics_per_language_in_size_order_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(3)
    rows = [
        (language, true_topic, make_topic_text(language, true_topic, rng))
        for language in ("en", None)
        for true_topic, size in enumerate(TOPIC_SIZES)
        for _ in range(size)
    ]
    # A third of all rows are duplicates of one text.
    rows += [rows[0]] * (len(rows) // 2) + [
        ("xx", None, " ... "),
        ("yy", 0, "alone"),
        ("yy", 0, "Alone!"),
    ]
    docs = spark.createDataFrame(rows, "lang string, theme int, text string").coalesce(
        2
    )
    labelled_rows = Topics(4).label(docs, "lang").collect()
    predicted_topics = defaultdict(set)
    for row, _, topic in labelled_rows:
        predicted_topics[row.theme].add(topic)
    assert len(labelled_rows) == len(rows) and predicted_topics == {
        true_topic: {true_topic} for true_topic in (0, 1, 2, 3, None)
    }

    configure({BROADCAST_SETTING: "-1"})
    repartitioned_rows = Topics(4).label(docs.repartition(3), "lang").collect()
    assert_same_rows(
        *(
            [(*row, *label) for row, *label in result]
            for result in (repartitioned_rows, labelled_rows)
        )
    )


def test_empty_input_returns_no_topics(spark):
    assert Topics().label(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings", [{"count": 0}, {"count": 41}, {"max_iterations": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must be"):
        Topics(**settings)
