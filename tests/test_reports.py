"""Tests for building, storing, publishing and maintaining complete reports."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from fleetjolt.jobs import maintenance
from fleetjolt.jobs.assessments import assess_reports
from fleetjolt.jobs.backfill import backfill
from fleetjolt.jobs.late_refresh import replay_late_rows
from fleetjolt.jobs.reports import ReportService
from fleetjolt.plans import (
    assessment,
    categories,
    drift,
    publishing,
    report,
    report_table,
    safety,
)
from fleetjolt.queries.catalog import QUERIES
from fleetjolt.sources.store import Store
from fleetjolt.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    T0,
    at,
    collect_by_case,
    assert_cases,
    crashes,
    write_small_fleet,
    make_df,
    make_case_telemetry,
)
from tests.comparing import assert_same_rows

EARLIER = datetime(2020, 1, 1)
NOW = datetime(2025, 1, 1)


def make_stored_report(row_id: int | None, **overrides) -> dict:
    key = {"vin": "CAR", "crash_date": DAY, "reportid": f"r{row_id}", "ts": T0}
    return {
        "id": row_id,
        **key,
        "create_time": EARLIER,
        "update_time": EARLIER,
        **overrides,
    }


def test_builds_complete_report(spark):
    baseline_signals = {
        **dict.fromkeys(safety.WHEELS.values(), 250),
        **{
            "vehspd": 62.5,
            "vcuactgearlvr": 3,
            "brkpedlperct": 40,
            "vcuaccrpedlrat": 0,
            "drvrbucsts": 0,
        },
        **{
            "driving_mode": "eco",
            "doorpasssts": 2,
            "doorlerests": 2,
            "stsofindcr": 3,
            "vcuhvst": 1,
        },
    }
    rows = [
        *(at(dt, **baseline_signals) for dt in range(-10_000, 10_001, 1000)),
        at(-6000, dtc_code='{"C1":"BCP"}'),
        at(0, lonaccr=-2.675, lataccr=-0.001, ambtraw=-0.5, totodoacrt=1e15),
        at(1000, frntletyrepval=90),
        at(12_500, doordrvrsts=1, drvrocupcysts=0),
    ]
    findings_df = report.build_findings(
        crashes(spark, {"TESTCAR1": rows}), make_df(spark, "dtc_mapping", [])
    )
    delivery = publishing.Delivery(
        "grade", publishing.load_recipients(make_df(spark, "config_lines", []))
    )
    (row,) = publishing.build_reports(
        findings_df, delivery, publishing.STAGING
    ).collect()
    assert row.post_summary == (
        "Vehicle TESTCAR1 crashed on 20240101. Drive mode: eco; seat belt: worn; driving style: very_steady. "
        "Motion before the impact: forward at 63 km/h, with the accelerator at up to 0 % and the brake at up to 40 %. "
        "Acceleration at the impact: -2.68 g lengthwise and 0.00 g sideways. Pedals pressed: brake_only. "
        "Findings before the impact: brake. Findings after the impact: high_voltage, tyre. "
        "Doors: driver opened after 12.5 s; passenger,rear_left stayed_closed; rear_right unknown. "
        "Person at the wheel: left after 12.5 s."
    )
    assert (row.reportid, row.user_list, row.level) == (
        "w-TESTCAR1_pre",
        "report_owner",
        "grade",
    )
    assert row.card_title == "[Update] Automated crash analysis VIN-STCAR1"
    assert (row.prev_vehspd, row.basic_totodoacrt, row.env_ambrawt) == (
        Decimal("62.5"),
        None,
        "-0.5000",
    )
    assert (row.post_impact_doa, row.post_failure_tire_list) == (
        0,
        "FL low down to 90.0 kPa",
    )


def test_weather_uses_latest_valid_response_in_the_hour(spark):
    # All responses, including the truncated one, are synthetic.
    bodies = [
        '{"cod":200,"weather":[{"description":"older"}],"visibility":900}',
        '{"cod":200,"weather":[],"main":{"humidity":55},"wind":"calm"}',
        '{"cod":"200","main":{"humidity":1}}',
        '{"cod":200,"main":{"humidity":2}',
        '{"cod":200,"main":{"humidity":3}},null] junk',
    ]
    responses = [
        (index, "Town", datetime(2024, 1, 1, 0, 59), body)
        for index, body in enumerate(bodies)
    ]
    weather_df = make_df(
        spark,
        "weather_responses",
        [*responses, (9, "Town", datetime(2024, 1, 1, 1), bodies[0])],
    )
    cases = {
        "covered": ([at(0, position="Town")], (None, 55, None)),
        "nowhere": ([], (None, None, None)),
    }
    columns = ["env_weather", "env_wet", "env_visibility"]
    assert_cases(
        spark,
        lambda incidents: report.build_environment_section(incidents, weather_df),
        columns,
        cases,
    )


def test_audit_timestamps_track_inserts_and_changes(spark):
    stored_df = make_df(
        spark,
        "stored_reports",
        [make_stored_report(1, vin="car", level="a"), make_stored_report(2, level="a")],
    )
    incoming_rows = [
        make_stored_report(1, level="b"),
        make_stored_report(2, level="a"),
        make_stored_report(3),
    ]
    incoming_df = make_df(spark, "stored_reports", incoming_rows).select(
        "vin", "crash_date", "reportid", "ts", "level"
    )
    assert_same_rows(
        report_table.merge_reports(stored_df, incoming_df, NOW)
        .select("id", "level", "create_time", "update_time")
        .collect(),
        [(1, "b", EARLIER, NOW), (2, "a", EARLIER, EARLIER), (None, None, NOW, NOW)],
    )


def test_refresh_recipients_is_idempotent(spark, store):
    stored_df = make_df(
        spark,
        "stored_reports",
        [make_stored_report(1, user_list="a,b"), make_stored_report(2, level="kept")],
    )
    config_df = make_df(
        spark,
        "config_lines",
        [(2, "recipients_pro", "b"), (1, "recipients_pro", "'a'")],
    )
    first_run_df = maintenance.refresh_recipients(
        store, stored_df, config_df, publishing.PRODUCTION
    )
    assert_same_rows(
        first_run_df.select("id", "changed").collect(), [(1, False), (2, True)]
    )
    written_df = store.table("reports").read()
    assert_same_rows(
        written_df.selectExpr(
            "id", "user_list", "level", "update_time > create_time"
        ).collect(),
        [(1, "a,b", None, False), (2, "a,b", "kept", True)],
    )
    maintenance.refresh_recipients(store, stored_df, config_df, publishing.PRODUCTION)
    assert_same_rows(store.table("reports").read().collect(), written_df.collect())
    assert (
        maintenance.refresh_recipients(store, stored_df, config_df, publishing.STAGING)
        .first()
        .user_list
        == "report_owner"
    )


def test_migrates_each_legacy_report_exactly_once(spark, store):
    expected_flags = {
        " 1": 1,
        "0": 0,
        "1.0": 1,
        "9": 1,
        "4": 0,
        "4, 8, 9": 1,
        "1, 19": 0,
        "none": None,
        "": None,
        "1.5": None,
    }
    legacy_rows = [
        make_stored_report(row_id, post_remotmodsts=text)
        for row_id, text in enumerate(expected_flags, 1)
    ]
    duplicates = [
        make_stored_report(50, reportid="r1", vin="car"),
        make_stored_report(51, reportid="current"),
    ]
    stored_df = make_df(
        spark, "stored_reports", [make_stored_report(1, reportid="current")]
    )
    store.table("reports").replace(
        make_df(
            spark, "stored_reports", [make_stored_report(None, reportid="streamed")]
        )
    )
    for _ in range(2):
        maintenance.migrate_legacy_reports(
            store,
            stored_df,
            make_df(spark, "legacy_reports", [*legacy_rows, *duplicates]),
        )
    migrated_rows = [
        (None, row_id, f"r{row_id}", flag)
        for row_id, flag in enumerate(expected_flags.values(), 1)
    ]
    migrated_rows += [(None, 50, "r1", None), (None, 51, "current", None)]
    assert_same_rows(
        store.table("reports")
        .read()
        .select("id", "legacy_id", "reportid", "post_remotmodsts")
        .collect(),
        [(1, None, "current", None), (None, None, "streamed", None), *migrated_rows],
    )

    reports_df = make_df(
        spark,
        "stored_reports",
        [make_stored_report(0, reportid=report_id) for report_id in ("r1", "current")],
    )
    updates_df = reports_df.selectExpr(
        "vin", "crash_date", "reportid", "ts", "'new' AS level"
    )
    assert (
        maintenance.update_reports(store, stored_df, updates_df).count()
        == len(migrated_rows) + 2
    )
    written_df = spark.read.parquet(store.path("reports/*3-added")).select(
        "id", "legacy_id", "level"
    )
    assert_same_rows(written_df.collect(), [(1, None, "new"), (None, 1, "new")])


def test_stored_reports_preserve_weather_and_are_independent_of_batching(
    spark, tmp_path
):
    warehouse = Warehouse(spark, write_small_fleet(tmp_path))
    prod_request = (1, "CRASHED", DAY, 2)
    dev_request = (2, "CRASHED", DAY, 0)
    draft = make_stored_report(
        1, vin="CRASHED", reportid="w-CRASHED_dev", env_weather="rain"
    )
    results = []
    for batches in (
        [[prod_request, dev_request]],
        [[prod_request], [dev_request]],
        [[dev_request], [prod_request]],
    ):
        service = ReportService(
            warehouse, Store(spark, str(tmp_path / f"store-{len(results)}"))
        )
        service.store.table("reports").replace(
            make_df(spark, "stored_reports", [draft])
        )
        for batch in batches:
            service.answer(make_df(spark, "analysis_requests", batch))
        results.append(
            service.store.table("reports")
            .read()
            .drop("create_time", "update_time")
            .sort("reportid")
            .collect()
        )
    assert results[0] == results[1] == results[2]
    assert [
        (row.request_id, row.card_title, row.user_list, row.env_weather)
        for row in results[0]
    ] == [
        (2, "[Update] Automated crash analysis VIN-RASHED", "analyst", None),
        (2, "[Update] Automated crash analysis VIN-RASHED", "tester", "rain"),
    ]


def test_drift_detects_changed_and_missing_values(spark):
    recomputed = make_stored_report(
        0, vid="v", warningid="w", prev_lonaccr=Decimal("-0.5"), basic_drive_mode="eco"
    )
    changed_fields = {
        "prev_lonaccr": None,
        "prev_vehspd": Decimal(0),
        "basic_drive_mode": "Eco",
        "ts": T0 + 1,
    }
    ignored_fields = {
        "post_summary": "x",
        "prev_dtc_list": "x",
        "env_weather": "x",
        "level": "x",
    }
    stored_rows = [
        {**recomputed, "id": 1, **ignored_fields},
        {**recomputed, "id": 2, "vin": "car", **changed_fields},
        make_stored_report(3, vin="B"),
    ]
    findings_df = make_df(
        spark, "stored_reports", [recomputed, {**recomputed, "vin": "B", "vid": None}]
    )
    drift_df = drift.detect_report_drift(
        make_df(spark, "stored_reports", stored_rows), findings_df
    )
    assert_same_rows(
        drift_df.drop("crash_date", "reportid").collect(),
        [
            (2, "ts", "CAR", str(T0 + 1), str(T0)),
            (2, "prev_lonaccr", "CAR", None, "-0.5000"),
            (2, "prev_vehspd", "CAR", "0.0000", None),
            (2, "basic_drive_mode", "CAR", "Eco", "eco"),
        ],
    )


def test_register_categories_preserves_first_level(spark, store):
    entries = [
        (row_id, 1, "old", f"level {row_id}", "old", "old", "fleet_pro.stored_reports")
        for row_id in (2, 1)
    ]
    stored_df = make_df(spark, "report_categories", entries)
    for _ in range(2):
        maintenance.register_categories(
            store,
            stored_df,
            make_df(spark, "config_lines", []),
            ["fleet_pro", "fleet_dev"],
        )
    registry_df = store.table("report_categories").read()
    signals = "VehSpd,LonAccr,LatAccr"
    assert_same_rows(
        registry_df.select("id", "level", "signal_list").collect(),
        [
            (1, "level 1", signals),
            (2, "level 2", "old"),
            (None, "airbag_deployed", signals),
        ],
    )
    assert categories.get_crash_level(registry_df) == "level 1"
    assert categories.get_crash_level(registry_df, "fleet_dev") == "airbag_deployed"


def test_interrupted_backfill_resumes_without_duplicates(
    spark, store, tmp_path, fail_once
):
    service = ReportService(Warehouse(spark, write_small_fleet(tmp_path)), store)
    alarm_rows = [
        (f"alarm-{vin}", vin, None, T0)
        for vin in ("crashed", "CRASHED", "NAMELESS", "UNHARMED", "ABSENT", None)
    ]
    alarms_df = make_df(
        spark,
        "crash_alarms",
        [*alarm_rows, *alarm_rows, ("next", "CRASHED", None, T0 + 86_400_000)],
    )

    fail_once("backfill_progress")
    with pytest.raises(OSError, match="stopped"):
        backfill(service, alarms_df, publishing.DEVELOPMENT, dates_per_step=1)
    assert store.table("reports").read().count() == 2
    outcomes_df = backfill(service, alarms_df, publishing.DEVELOPMENT, dates_per_step=1)

    assert_same_rows(
        outcomes_df.select(
            "vin", "alarms", "outcome", "reportid", "prev_vehspd"
        ).collect(),
        [
            ("CRASHED", 2, "reported", "w-CRASHED_dev", Decimal("50.0000")),
            ("CRASHED", 1, "reported", "w-next_dev", None),
            ("NAMELESS", 1, "unreportable", None, None),
            ("UNHARMED", 1, "no_data", None, None),
            ("ABSENT", 1, "no_data", None, None),
        ],
    )
    assert_same_rows(
        store.table("reports").read().select("reportid", "user_list").collect(),
        [
            ("w-CRASHED_dev", "tester"),
            ("w-CRASHED", None),
            ("w-next_dev", "tester"),
            ("w-next", None),
        ],
    )
    alerts_df = store.table("backfill_alerts").read().select("vin", "reason")
    assert_same_rows(
        alerts_df.collect(), [("UNHARMED", "no_impact"), ("ABSENT", "no_rows")]
    )
    assert [row.reason for row in store.table("rejected_alarms").read().collect()] == [
        "no_vin"
    ]


def test_reprocesses_only_days_with_late_rows(spark, store):
    cases = {
        "punctual": [at(59_000), at(-1000, vehspd=10)],
        "faster": [at(-2000, vehspd=10), at(59_001), at(-1000, vehspd=80)],
        "moved": [at(-60_001, impctevntsts=1)],
    }
    result_df = replay_late_rows(
        store, make_df(spark, "telemetry", make_case_telemetry(cases))
    )
    assert collect_by_case(
        result_df, "late_rows", "early_max_speed", "t0", "prev_max_speed", "changed"
    ) == {
        "punctual": (0, 10, T0, 10, False),
        "faster": (1, 10, T0, 80, True),
        "moved": (1, None, T0 - 60_001, None, True),
    }
    assert set(
        collect_by_case(spark.read.parquet(store.path("impact_speeds/*-added")), "t0")
    ) == {"faster", "moved"}


def test_prompt_includes_known_facts_and_omits_identifiers(spark):
    rows = [
        make_stored_report(
            1,
            vin="TESTCAR1",
            prev_vehspd=Decimal(42),
            post_vcuhvst=0,
            post_impact_doa=360,
        )
    ]
    prompt = (
        assessment.build_prompts(make_df(spark, "stored_reports", rows)).first().prompt
    )
    facts = prompt.removesuffix("\nAssessment:").rpartition("Facts: ")[2]
    assert json.loads(facts) == {
        "speed_before_impact_kmh": 42,
        "findings_after": "high_voltage",
    }
    assert "TESTCAR1" not in prompt


def test_every_sample_report_gets_a_prompt(spark, samples):
    data_dir = str(samples / "sf0.01")
    prompts_df = QUERIES["assessment_prompts"](spark, data_dir).filter(
        "prompt IS NOT NULL"
    )
    assert (
        prompts_df.count() == Warehouse(spark, data_dir).read("stored_reports").count()
    )


def test_assessments_are_cached_and_only_failures_are_retried(spark, store):
    def make_stub_loader(response: str, fail_on: str):
        """Return a loader for a stub model that gives a fixed response and raises if any prompt contains `fail_on`."""

        def model(prompts):
            if any(fail_on in prompt for prompt in prompts):
                raise TimeoutError("no answer")
            return [response] * len(prompts)

        return lambda: model

    rows = [
        make_stored_report(1, env_weather="sleet"),
        make_stored_report(2, env_weather="sleet"),
        make_stored_report(3),
    ]
    reports_df = make_df(spark, "stored_reports", rows)
    assess_reports(
        store, reports_df.filter("id = 1"), make_stub_loader("first", fail_on="hail")
    )
    failed_run_df = assess_reports(
        store, reports_df, make_stub_loader("unused", fail_on="Facts")
    )
    assert [
        row.id for row in failed_run_df.filter("error LIKE '%no answer%'").collect()
    ] == [3]
    retried_df = assess_reports(
        store, reports_df, make_stub_loader("second", fail_on="sleet")
    )
    assert_same_rows(
        retried_df.select("id", "assessment").collect(),
        [(1, "first"), (2, "first"), (3, "second")],
    )
