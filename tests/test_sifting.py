"""Verify that non-broadcast joins prefilter rows before the shuffle and distribute them across all tasks."""

import pytest

from fleetjolt.layouts import CONFIG_LINES
from fleetjolt.operators import bloom
from fleetjolt.operators.bloom import KeyFilter, bloom_filter_join
from fleetjolt.operators.keys import Keys
from fleetjolt.operators.materialize import BROADCAST_SETTING, written
from fleetjolt.plans import vehicle
from fleetjolt.plans.incidents import Incidents
from fleetjolt.rules import AT_IMPACT, Span
from fleetjolt.sources import text_lists
from tests.builders import T0, make_df, make_steady_fleet
from tests.comparing import assert_same_rows
from tests.measuring import collect_plan_metric, count_rows_per_partition


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure(
        {
            BROADCAST_SETTING: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 1_000_000, 100).selectExpr(
        "int(id) AS id", "IF(id % 3 = 0, NULL, 'a') AS tag"
    )
    df = spark.range(1_000_000).selectExpr(
        "id AS number", "IF(id % 3 = 0, NULL, 'A') AS tag"
    )
    filtered_df = KeyFilter.of(keys_df, ["id", "tag"], 10_000).sift(
        df, ["number", "lower(tag)"]
    )
    assert filtered_df.columns == df.columns
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(number % 100 = 0)", "count_if(number % 100 > 0)"
    ).first()
    assert true_positives == 10_000 and false_positives < 2_000


def test_bloom_filter_respects_size_limit_and_handles_empty_key_set(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 64)
    df = spark.range(5000)
    saturated_filter = KeyFilter.of(df, ["id"], 5000)
    assert (
        saturated_filter.size == 8 and saturated_filter.sift(df, ["id"]).count() == 5000
    )
    assert KeyFilter.of(df.limit(0), ["id"], 0).sift(df, ["id"]).count() == 0


def test_lookups_shuffle_few_unmatched_rows(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 200)
    for matched_df in (
        bloom_filter_join(df, keys_df, ["id"]),
        Keys.of(keys_df, ["id"]).select(df),
    ):
        assert (
            max(collect_plan_metric(matched_df, "Exchange", "shuffleRecordsWritten"))
            < 800
        )
        assert_same_rows(matched_df.collect(), keys_df.collect())


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_unmatched_rows_bypass_shuffle(spark, how):
    df = spark.range(10_000).selectExpr("id AS number", "nullif(id div 2, 0) AS key")
    lookup_df = spark.range(0, 5000, 100).selectExpr(
        "nullif(id, 0) AS key", "-id AS found"
    )
    joined_df = bloom_filter_join(df, lookup_df, ["key"], how)
    assert (
        max(collect_plan_metric(joined_df, "Exchange", "shuffleRecordsWritten")) < 200
    )
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("span", [AT_IMPACT, Span(-10_000, 0), Span(-3_500, 10_001)])
def test_shuffles_only_rows_near_impact(spark, span):
    # The second vehicle's timestamps precede the Unix epoch, and the third's window crosses it.
    fleet_df = make_steady_fleet(spark, vehicles=100, seconds=661)
    shifted_ts_expr = f"ts - CASE upper(vin) WHEN 'CAR1' THEN {2 * T0} WHEN 'CAR2' THEN {T0 - 1} ELSE 0 END AS ts"
    incidents = Incidents.detect(fleet_df.selectExpr("* EXCEPT (ts)", shifted_ts_expr))
    window_df = incidents.rows(span).select("seq", "dt")
    expected_count = 100 * sum(dt % 1000 == 0 for dt in range(span.start, span.end + 1))
    assert (
        max(collect_plan_metric(window_df, "Exchange", "shuffleRecordsWritten"))
        < 1.3 * expected_count + 400
    )
    assert len(window_df.collect()) == expected_count


def test_short_lists_avoid_shuffle_and_long_lists_avoid_skew(spark, monkeypatch):
    lists = text_lists.load_lists(
        make_df(spark, CONFIG_LINES, [(1, "team", "a"), (2, "team", "b")]), ["team"]
    )
    df = spark.range(0, 800, 1, 4)
    expected = [(row_id, "a,b" if row_id else "nobody") for row_id in range(800)]
    inlined_df = text_lists.with_list(
        df, lists, "IF(id > 0, 'team', NULL)", "readers", "nobody"
    )
    assert collect_plan_metric(inlined_df, "Exchange", "shuffleRecordsWritten") == []
    monkeypatch.setattr(text_lists, "MAX_INLINE_BYTES", 2)
    joined_df = text_lists.with_list(
        df, lists, "IF(id > 0, 'team', NULL)", "readers", "nobody"
    )
    assert max(count_rows_per_partition(joined_df)) < 800 / 3
    for result_df in (inlined_df, joined_df):
        assert_same_rows(result_df.collect(), expected)


def test_timeline_rows_are_distributed_across_partitions(spark, configure):
    incidents = Incidents.detect(make_steady_fleet(spark, vehicles=10, seconds=661))
    signals_df = make_df(
        spark, {"value": "string"}, [("VehSpd",), ("vehspd",), ("unknown",), ("",)]
    )
    salted_df = vehicle.build_timeline(incidents, signals_df)
    partition_sizes = count_rows_per_partition(salted_df)
    assert (
        sum(partition_sizes) == 10 * 21 * 3
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
    salted_rows = salted_df.collect()
    configure({BROADCAST_SETTING: "1m"})
    assert_same_rows(
        vehicle.build_timeline(incidents, signals_df).collect(), salted_rows
    )


def test_writing_intermediate_results_resets_size_estimates_in_iterative_joins(
    spark, tmp_path
):
    df = spark.range(5)
    for iteration in range(4):
        df = written(df.join(df, "id").join(df, "id"), str(tmp_path / str(iteration)))
    assert (
        df.count() == 5
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    )
