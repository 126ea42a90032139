"""Tests that backfill steps stay bounded in size, regardless of skew across crash dates."""

import pytest

from fleetjolt.functions.times import INVALID_DATE_PARTITION
from fleetjolt.jobs.backfill import backfill
from fleetjolt.jobs.reports import ReportService
from fleetjolt.jobs.steps import Step, plan_steps
from fleetjolt.plans import publishing
from fleetjolt.sources.warehouse import Warehouse
from fleetjolt.streaming import retention
from tests.builders import DAY, T0, at, deliver, make_df, make_case_telemetry
from tests.comparing import assert_same_rows

SCHEMA = "vin string, crash_date int"


def test_plan_steps_combines_small_partitions_and_splits_large_ones_by_vin(spark):
    counts_by_day = {
        77: 2,
        99: 2,
        DAY: 3,
        DAY + 1: 1,
        DAY + 2: 1,
        DAY + 3: 250,
        DAY + 4: 1,
        DAY + 5: 99,
        DAY + 6: 100,
    }
    rows = [
        (f"'{i:03d}", day) for day, count in counts_by_day.items() for i in range(count)
    ]
    crashes_df = spark.createDataFrame(rows, SCHEMA)
    steps = plan_steps(crashes_df, max_dates=3, max_crashes=100)
    assert steps == [
        Step((INVALID_DATE_PARTITION, DAY, DAY + 1), 8),
        Step((DAY + 2,), 1),
        Step((DAY + 3,), 100, ("'000", "'099")),
        Step((DAY + 3,), 100, ("'100", "'199")),
        Step((DAY + 3,), 50, ("'200", "'249")),
        Step((DAY + 4, DAY + 5), 100),
        Step((DAY + 6,), 100),
    ]
    step_matches = crashes_df.selectExpr(*(step.condition for step in steps)).collect()
    assert all(sum(row) == 1 for row in step_matches)
    assert [sum(matches) for matches in zip(*step_matches, strict=True)] == [
        step.crashes for step in steps
    ]


def test_plan_steps_handles_empty_input_and_rejects_zero_limit(spark):
    crashes_df = spark.createDataFrame([], SCHEMA)
    assert plan_steps(crashes_df, 1, 1) == []
    with pytest.raises(ValueError, match="room"):
        plan_steps(crashes_df, 1, 0)


def test_backfill_interrupted_mid_partition_resumes_with_remaining_vehicles(
    spark, store, tmp_path, monkeypatch
):
    speeds = {"a": 10, "B": 20, "c": 30}
    telemetry = make_case_telemetry(
        {vin: [at(-1000, vehspd=speed)] for vin, speed in speeds.items()}
    )
    folder = deliver(
        tmp_path,
        telemetry=telemetry,
        dtc_mapping=[],
        report_categories=[],
        config_lines=[],
    )
    service = ReportService(Warehouse(spark, folder), store)
    alarms_df = make_df(
        spark, "crash_alarms", [(f"alarm-{vin}", vin, None, T0) for vin in speeds]
    )
    attempts = []
    original_file_reports = ReportService.file_reports

    def fail_on_second_step(self, crashes, delivery):
        attempts.append(sorted(row.vin for row in crashes.collect()))
        if len(attempts) == 2:
            raise OSError("stopped on purpose")
        return original_file_reports(self, crashes, delivery)

    monkeypatch.setattr(ReportService, "file_reports", fail_on_second_step)
    monkeypatch.setattr(retention, "MAX_TABLE_VERSIONS", 1)
    with pytest.raises(OSError, match="stopped"):
        backfill(service, alarms_df, publishing.PRODUCTION, crashes_per_step=2)
    outcomes_df = backfill(
        service, alarms_df, publishing.PRODUCTION, crashes_per_step=2
    )

    assert attempts == [["A", "B"], ["C"], ["C"]]
    expected = [
        (vin.upper(), "reported", float(speed)) for vin, speed in speeds.items()
    ]
    assert_same_rows(
        outcomes_df.selectExpr("vin", "outcome", "double(prev_vehspd)").collect(),
        expected,
    )
    assert store.table("reports").read().count() == 3
    assert store.table("backfill_progress").versions()[-1].endswith("-compacted")
