"""Tests that wide rows are processed in partitions of bounded size."""

import pytest

from fleetjolt.operators import frames, slices
from tests.builders import T0, make_steady_fleet
from tests.measuring import collect_plan_metric, count_rows_per_partition


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(slices, "SAMPLE_SHARE", 0.1)


def make_fleet_with_stuck_clock(spark):
    stuck_clock_df = make_steady_fleet(spark, vehicles=1, seconds=5000)
    stuck_clock_df = stuck_clock_df.selectExpr(
        "* EXCEPT (seq, vin, ts)", "seq + 900 AS seq", "'STUCK' AS vin", f"{T0} AS ts"
    )
    return make_steady_fleet(spark, vehicles=2, seconds=50).unionByName(stuck_clock_df)


def test_partition_size_stays_bounded_as_input_grows(spark):
    for num_vehicles in (400, 1600):
        partition_sizes = count_rows_per_partition(
            frames.deduplicate_by_first_arrival(
                make_steady_fleet(spark, num_vehicles, seconds=10)
            ).select("seq")
        )
        assert sum(partition_sizes) == 10 * num_vehicles and max(partition_sizes) < 1000


def test_hot_key_is_deduplicated_before_shuffle(spark):
    deduplicated_df = frames.deduplicate_by_first_arrival(
        make_fleet_with_stuck_clock(spark)
    ).select("vin", "seq")
    assert (
        sum(collect_plan_metric(deduplicated_df, "Exchange", "shuffleRecordsWritten"))
        < 150
    )
    assert sorted(row.seq for row in deduplicated_df.collect()) == [*range(100), 900]


def test_merge_frames_bounds_partition_size_and_shuffle_bytes(spark):
    fleet_df = make_steady_fleet(spark, vehicles=1600, seconds=10)
    merged_df = frames.merge_frames(fleet_df)
    assert max(count_rows_per_partition(merged_df.select("vehspd"))) < 1000
    (baseline_bytes,) = collect_plan_metric(
        fleet_df.repartition(2), "Exchange", "dataSize"
    )
    assert (
        sum(collect_plan_metric(merged_df, "Exchange", "dataSize"))
        < 1.25 * baseline_bytes
    )


def test_hot_key_is_merged_before_shuffle(spark):
    fleet_df = make_fleet_with_stuck_clock(spark)
    merged_df = frames.merge_frames(fleet_df.union(fleet_df)).select(
        "vin", "source_rows", "vehspd"
    )
    assert (
        sorted(collect_plan_metric(merged_df, "Exchange", "shuffleRecordsWritten"))[-2]
        <= 200
    )
    assert merged_df.count() == 101
    assert merged_df.filter("source_rows > 1").collect() == [("STUCK", 5000, 4999 % 90)]
