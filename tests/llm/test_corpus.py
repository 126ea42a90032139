"""Test that deduplication shuffles only duplicate candidates and that checkpointing cleans up shuffle files."""

from fleetjolt.llm import corpus
from fleetjolt.llm.corpus import (
    DOCUMENT_KEY,
    SHUFFLE_CLEANUP_SETTING,
    keep_first_per_group,
)
from fleetjolt.operators.materialize import BROADCAST_SETTING
from tests.comparing import assert_same_rows
from tests.llm.builders import make_documents
from tests.measuring import collect_plan_metric


def test_only_duplicates_and_repeated_rows_are_shuffled(spark, configure):
    configure({BROADCAST_SETTING: "-1"})
    unique_rows = [*((i, f"text {i}") for i in range(2000)), (None, None)]
    docs = make_documents(
        spark,
        [*unique_rows, (3000, "text 1"), (3000, "text 1"), (2, "text 2"), (None, None)],
    )
    groups_df = docs.selectExpr(
        f"{DOCUMENT_KEY} AS doc",
        f"min({DOCUMENT_KEY}) OVER (PARTITION BY text) AS first",
    )
    deduplicated_df = keep_first_per_group(docs, groups_df)
    assert deduplicated_df.columns == docs.columns
    assert (
        max(collect_plan_metric(deduplicated_df, "Exchange", "shuffleRecordsWritten"))
        < 20
    )
    assert_same_rows([row[:2] for row in deduplicated_df.collect()], unique_rows)


def test_shuffle_cleanup_applies_only_to_checkpointed_dataframe(spark, monkeypatch):
    original_materialize = corpus.materialize
    observed = []

    def get_cleanup_mode(df) -> str:
        return df._jdf.queryExecution().shuffleCleanupMode().toString()

    def materialize_spy(df):
        observed.extend(
            [
                get_cleanup_mode(df),
                get_cleanup_mode(spark.range(1)),
                spark.conf.get(SHUFFLE_CLEANUP_SETTING),
            ]
        )
        return original_materialize(df)

    monkeypatch.setattr(corpus, "materialize", materialize_spy)
    assert corpus.checkpoint_with_metrics(spark.range(10).repartition(3))[1] == {
        "count": 10
    }
    assert observed == ["RemoveShuffleFiles", "DoNotCleanup", "false"]
