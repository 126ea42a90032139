"""Verify that all jobs share one report table, regardless of execution order."""

from decimal import Decimal

import pytest

from fleetjolt.jobs import maintenance
from fleetjolt.jobs.reports import ReportService
from fleetjolt.plans.publishing import PRODUCTION, STAGING
from fleetjolt.sources.store import Store
from fleetjolt.sources.warehouse import Warehouse
from tests.builders import DAY, deliver, write_small_fleet, make_df
from tests.comparing import assert_same_rows
from tests.test_reports import EARLIER, make_stored_report


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    draft = {"vin": "crashed", "env_weather": "rain", "user_list": "old"}
    extra_fields = {"post_summary": "draft", "basic_swrt": "old"}
    production, staging = (
        {**draft, "reportid": report_id} for report_id in ("w-CRASHED", "w-CRASHED_pre")
    )
    deliver(
        tmp_path,
        stored_reports=[
            make_stored_report(5, **production, **extra_fields),
            make_stored_report(6, **production, **extra_fields),
            make_stored_report(7),
        ],
        legacy_reports=[
            make_stored_report(row_id, **row)
            for row_id, row in enumerate([production, staging, staging])
        ],
        analysis_requests=[
            (1, "CRASHED", DAY, 1),
            (2, "CRASHED", DAY, 0),
            (2, "CRASHED", DAY, 0),
            (3, "NONE", DAY, 2),
        ],
    )
    return Warehouse(spark, write_small_fleet(tmp_path))


def test_request_processing_and_migration_are_order_independent(
    spark, tmp_path, warehouse
):
    stored_df, legacy_df, requests_df = map(
        warehouse.read, ("stored_reports", "legacy_reports", "analysis_requests")
    )
    steps = {
        "answer": lambda store: ReportService(warehouse, store).answer(requests_df),
        "migrate": lambda store: maintenance.migrate_legacy_reports(
            store, stored_df, legacy_df
        ),
    }
    results = []
    for order in (["migrate", "answer"], ["answer", "migrate", "migrate"]):
        store = Store(spark, str(tmp_path / order[0]))
        for name in order:
            steps[name](store)
        preexisting_expr = f"create_time = TIMESTAMP_NTZ '{EARLIER}' AS adopted"
        reports_df = store.table("reports").read()
        results.append(
            reports_df.selectExpr(
                "* EXCEPT (create_time, update_time)", preexisting_expr
            ).collect()
        )
    assert_same_rows(*results)
    requested_reports = [row for row in results[1] if row.request_id]
    assert all(
        row.post_summary.startswith("Vehicle CRASHED") and row.basic_swrt is None
        for row in requested_reports
    )
    assert_same_rows(
        [
            (
                row.id,
                row.legacy_id,
                row.reportid,
                row.user_list,
                row.env_weather,
                row.adopted,
            )
            for row in requested_reports
        ],
        [
            (5, None, "w-CRASHED", "old", "rain", True),
            (None, 1, "w-CRASHED_pre", "report_owner", "rain", True),
            (None, None, "w-CRASHED_dev", "tester", None, False),
        ],
    )


def test_refresh_recipients_updates_stored_reports_when_store_is_not_empty(
    spark, store, warehouse
):
    stored_df = warehouse.read("stored_reports")
    partial_report = make_stored_report(
        None, vin="CRASHED", reportid="w-CRASHED", prev_vehspd=Decimal(9)
    )
    updates_df = make_df(spark, "stored_reports", [partial_report]).select(
        "vin", "crash_date", "reportid", "ts", "prev_vehspd"
    )
    maintenance.update_reports(store, stored_df.limit(0), updates_df)
    maintenance.refresh_recipients(
        store, stored_df, warehouse.read("config_lines"), PRODUCTION
    )
    assert_same_rows(
        store.table("reports")
        .read()
        .selectExpr("id", "user_list", "int(prev_vehspd)", "post_summary")
        .collect(),
        [
            (5, "analyst", 9, "draft"),
            (6, "analyst", None, "draft"),
            (7, "analyst", None, None),
        ],
    )


def test_maintenance_writes_only_new_or_changed_reports(spark, store, warehouse):
    table = store.table("reports")
    config_df = warehouse.read("config_lines")
    current_reports = [
        make_stored_report(row_id, user_list="analyst") for row_id in range(10)
    ]
    stored_df = make_df(
        spark,
        "stored_reports",
        [
            *current_reports,
            make_stored_report(10, user_list="old"),
            make_stored_report(11),
        ],
    )

    def get_write_history() -> list[tuple[str, int]]:
        version_paths = (f"{table.path}/{version}" for version in table.versions())
        return [
            (path.rpartition("-")[2], spark.read.parquet(path).count())
            for path in version_paths
        ]

    maintenance.insert_missing_reports(
        store, make_df(spark, "stored_reports", current_reports)
    )
    for expected_changes in (2, 0):
        assert (
            maintenance.refresh_recipients(store, stored_df, config_df, PRODUCTION)
            .filter("changed")
            .count()
            == expected_changes
        )
        assert get_write_history() == [("full", 10), ("added", 2), ("added", 2)]
    assert_same_rows(
        table.read().select("id", "user_list").collect(),
        [(row_id, "analyst") for row_id in range(12)],
    )

    maintenance.refresh_recipients(store, stored_df, config_df, STAGING)
    assert get_write_history()[3:] == [("full", 12)]


def test_maintenance_recovers_from_failure_and_is_idempotent(
    store, warehouse, fail_once
):
    service = ReportService(warehouse, store)
    maintenance.migrate_legacy_reports(
        store, warehouse.read("stored_reports"), warehouse.read("legacy_reports")
    )
    fail_once("reports")
    with pytest.raises(OSError, match="stopped"):
        maintenance.maintain_reports(service)
    assert store.table("reports").read().filter("request_id IS NULL").count() == 6

    rows = maintenance.maintain_reports(service).collect()
    assert sorted(row.action for row in rows) == [
        "inserted",
        *["kept"] * 4,
        *["updated"] * 2,
    ]
    assert all(row.user_list == "analyst" and row.update_time > EARLIER for row in rows)
    assert all(
        (row.create_time > EARLIER) == (row.action == "inserted") for row in rows
    )
    assert_same_rows(maintenance.maintain_reports(service).collect(), rows)
    assert store.table("alerts").read().select("request_id").collect() == [(3,)]
