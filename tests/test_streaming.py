"""Tests that streaming results match batch results regardless of input order, batch boundaries and restarts."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetjolt.cli import main
from fleetjolt.jobs.reports import ReportService
from fleetjolt.operators.frames import HAS_FRAME_KEY
from fleetjolt.sources import shelves, versioned
from fleetjolt.sources.store import Store
from fleetjolt.sources.warehouse import Warehouse
from fleetjolt.streaming import alarms, fault_mapping, requests, retention, telemetry
from fleetjolt.streaming import replay as history
from fleetjolt.streaming.running import (
    JOIN_STATE_FORMAT_SETTING,
    PROVIDER_SETTING,
    await_queries,
)
from tests.builders import (
    DAY,
    T0,
    at,
    deliver,
    write_small_fleet,
    make_df,
    make_case_telemetry,
)
from tests.comparing import assert_matches_reference_sql, assert_same_rows

HOUR_MS = 3_600_000


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def sample(samples):
    return samples / "sf0.001"


@pytest.fixture
def inbox(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def replay(sample, tmp_path, inbox):
    """Write randomly ordered sample rows in three chunks, restarting the stream for each chunk."""

    def run(start_queries, *tables: str) -> None:
        rows_by_table = {
            name: pq.read_table(sample / f"{name}.parquet").to_pylist()
            for name in tables
        }
        for rows in rows_by_table.values():
            random.Random(3).shuffle(rows)
        for chunk_index in range(3):
            deliver(
                tmp_path,
                **{name: rows_by_table[name][chunk_index::3] for name in tables},
            )
            await_queries(start_queries(*map(inbox.stream, tables)))

    return run


def test_incidents_match_reference_sql(replay, store, sample):
    replay(
        lambda stream: telemetry.start_detecting_incidents(stream, store), "telemetry"
    )
    assert_matches_reference_sql(
        store.table("incidents").read(), sample, "stream_first_impact"
    )


def test_frames_match_reference_sql(spark, replay, store, sample, inbox):
    replay(lambda stream: telemetry.start_merging_frames(stream, store), "telemetry")
    assert_matches_reference_sql(
        store.table("frames").read(), sample, "stream_merge_frames"
    )
    unkeyed_rows = inbox.read("telemetry").filter(f"NOT ({HAS_FRAME_KEY})").collect()
    assert unkeyed_rows
    assert_same_rows(
        spark.read.parquet(store.path("unkeyed_telemetry")).collect(), unkeyed_rows
    )


def test_alarm_windows_match_reference_sql(replay, store, sample):
    replay(
        lambda *streams: alarms.start_alarm_telemetry_join(*streams, store),
        "crash_alarms",
        "telemetry",
    )
    assert_matches_reference_sql(
        alarms.read_alarm_windows(store), sample, "stream_incident_window"
    )


def test_open_alerts_match_reference_sql(replay, store, sample):
    replay(
        lambda *streams: alarms.start_impact_monitor(*streams, store),
        "crash_alarms",
        "telemetry",
    )
    assert_matches_reference_sql(
        store.table("open_alerts").read(), sample, "stream_missing_telemetry"
    )


def test_dtc_mapping_matches_reference_sql(spark, replay, store, sample):
    initial_mapping = Warehouse(spark, str(sample)).read("dtc_mapping")
    replay(
        lambda replies: fault_mapping.start_merging_replies(
            replies, initial_mapping, store
        ),
        "dtc_responses",
    )
    assert_matches_reference_sql(
        store.table("dtc_mapping").read(), sample, "stream_dtc_mapping"
    )


def test_watermark_evicts_join_state(tmp_path, inbox, store):
    def run_and_count_state_rows(dt: int, readings: int) -> int:
        rows = make_case_telemetry(
            {"CAR": [at(dt - step, seq=dt + step) for step in range(readings)]},
            crash=False,
        )
        deliver(
            tmp_path, telemetry=rows, crash_alarms=[(str(dt), "CAR", None, T0 + dt)]
        )
        sources = inbox.stream("crash_alarms"), inbox.stream("telemetry")
        (query,) = alarms.start_alarm_telemetry_join(*sources, store, "1 hour")
        await_queries([query])
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert 500 < run_and_count_state_rows(0, readings=500) < 550
    assert run_and_count_state_rows(5 * HOUR_MS, readings=1) < 50
    assert alarms.read_alarm_windows(store).count() == 501


@pytest.mark.parametrize(
    ("begun_with", "stores_per_partition"),
    [
        ({}, 1),
        ({JOIN_STATE_FORMAT_SETTING: "2"}, 4),
        (
            {
                PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
            },
            4,
        ),
    ],
)
def test_join_resumes_with_original_state_stores(
    spark, tmp_path, inbox, store, begun_with, stores_per_partition
):
    def run(dt: int) -> None:
        rows = make_case_telemetry({"CAR": [at(dt, seq=dt)]}, crash=False)
        deliver(
            tmp_path, telemetry=rows, crash_alarms=[(str(dt), "CAR", None, T0 + dt)]
        )
        await_queries(
            alarms.start_alarm_telemetry_join(
                inbox.stream("crash_alarms"), inbox.stream("telemetry"), store
            )
        )

    try:
        for name, value in begun_with.items():
            spark.conf.set(name, value)
        run(0)
    finally:
        for name in begun_with:
            spark.conf.unset(name)
    run(5)
    assert sorted(row.dt for row in alarms.read_alarm_windows(store).collect()) == [
        -5,
        0,
        0,
        5,
    ]
    state_dir = Path(store.path("checkpoints/alarm_windows/state"))
    stores = [
        {first_commit.parent for first_commit in operator.glob("1/**/1.*")}
        for operator in state_dir.iterdir()
    ]
    assert max(map(len, stores)) == stores_per_partition


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_microsecond_timestamp_does_not_make_other_rows_late(
    tmp_path, inbox, store, caplog, lateness
):
    def run(rows: list[dict], *alarm_times: int) -> None:
        alarm_rows = [(str(ts), "CAR", None, ts) for ts in alarm_times]
        deliver(
            tmp_path,
            telemetry=make_case_telemetry({"CAR": rows}, crash=False),
            crash_alarms=alarm_rows,
        )
        await_queries(
            telemetry.start_merging_frames(inbox.stream("telemetry"), store, lateness)
            + alarms.start_alarm_telemetry_join(
                inbox.stream("crash_alarms"), inbox.stream("telemetry"), store, lateness
            )
        )

    run(
        [at(0, seq=1, vehspd=1), {"seq": 2, "ts": T0 * 1000, "vehspd": 2}],
        T0,
        T0 * 1000,
    )
    run(
        [
            at(0, seq=3, vehspd=3),
            at(0, seq=1, vehspd=1),
            {"seq": 4, "ts": T0 * 1000, "lonaccr": 4},
        ],
        T0 + 1,
    )
    run([at(1000, seq=5, vehspd=5), at(5 * HOUR_MS, seq=6)], T0 + 2, T0 + 5 * HOUR_MS)
    assert_matches_reference_sql(
        store.table("frames").read(), tmp_path, "stream_merge_frames"
    )
    assert_matches_reference_sql(
        alarms.read_alarm_windows(store), tmp_path, "stream_incident_window"
    )
    if lateness:
        run([at(2000, seq=7)])
        assert caplog.text.count("1 rows dropped as late") == 2
        assert "2 stamped in the future" in caplog.text

        def read_quarantine(table: str, key_column: str) -> dict:
            return dict(
                store.table(table).read().select(key_column, "reason").collect()
            )

        run(
            [at(4 * HOUR_MS, seq=8), at(4 * HOUR_MS + 1, seq=9)],
            T0 + 4 * HOUR_MS,
            T0 + 4 * HOUR_MS + 1,
        )
        assert read_quarantine("late_frame_rows", "seq") == {7: "late", 8: "late"}
        assert read_quarantine("untimely_readings", "seq") == {
            2: "future",
            4: "future",
            7: "late",
            8: "late",
        }
        assert read_quarantine("untimely_alarms", "alarm_ts") == {
            T0 * 1000: "future",
            T0 + 4 * HOUR_MS: "late",
        }
        assert store.table("frames").read().filter("last_seq > 6").select(
            "last_seq"
        ).collect() == [(9,)]
        assert alarms.read_alarm_windows(store).filter("seq > 6").select(
            "seq", "dt"
        ).collect() == [(9, 0)]

    main(["catch-up", "--data", str(tmp_path), "--store", store.folder])
    assert_matches_reference_sql(
        store.table("frames").read(), tmp_path, "stream_merge_frames"
    )
    assert_matches_reference_sql(
        alarms.read_alarm_windows(store), tmp_path, "stream_incident_window"
    )


def test_time_ordered_replay_evicts_state_without_data_loss(
    spark, store, sample, tmp_path, inbox
):
    tables = {
        name: pq.read_table(sample / f"{name}.parquet").to_pylist()
        for name in ("crash_alarms", "telemetry")
    }
    future_row = {
        "seq": -1,
        "vin": "CAR",
        "crash_date": 21000101,
        "ts": 4_102_444_800_000,
    }
    deliver(tmp_path, **tables)
    deliver(
        tmp_path,
        telemetry=[future_row],
        crash_alarms=[("w", "CAR", None, future_row["ts"])],
    )
    (alarm_stream, telemetry_stream), lateness = history.create_replay(
        store.path("history"),
        (inbox.read("crash_alarms"), "alarm_ts"),
        (inbox.read("telemetry"), "ts"),
    )
    queries = alarms.start_alarm_telemetry_join(
        alarm_stream, telemetry_stream, store, lateness
    )
    queries += telemetry.start_merging_frames(telemetry_stream, store, lateness)
    await_queries(queries)

    for query in queries[:2]:
        state_row_counts = [
            sum(op.numRowsTotal for op in batch.stateOperators)
            for batch in query.recentProgress
        ]
        assert len(state_row_counts) > history.MIN_BATCHES
        assert (
            state_row_counts[-1]
            < 30
            < max(state_row_counts)
            < 0.6 * len(tables["telemetry"])
        )
    assert_matches_reference_sql(
        alarms.read_alarm_windows(store), tmp_path, "stream_incident_window"
    )
    assert_matches_reference_sql(
        store.table("frames").read(), tmp_path, "stream_merge_frames"
    )
    assert not any(
        store.table(name).exists()
        for name in ("untimely_alarms", "untimely_readings", "late_frame_rows")
    )


def test_replay_has_no_lateness_bound_when_files_cannot_be_ordered(
    spark, store, monkeypatch
):
    monkeypatch.setattr(history, "stamp_in_order", lambda *_: False)
    assert (
        history.create_replay(store.path("history"), (spark.range(0), "id")).lateness
        is None
    )


def test_retention_bounds_listings_and_keeps_preexisting_versions(
    spark, tmp_path, inbox, store, monkeypatch
):
    existing_table = Store(spark, store.folder).table("impact_frames")
    existing_table.add(
        make_df(
            spark,
            {"vin": "string", "crash_date": "int", "ts": "bigint"},
            [("CAR", DAY, T0 - 1)],
        )
    )
    (first_version,) = existing_table.versions()
    for dt in range(12):
        deliver(
            tmp_path, telemetry=make_case_telemetry({"CAR": [at(dt, impctevntsts=1)]})
        )

    listing_counts = [0]
    list_names = versioned.matching_names
    after_batch = retention.Retention.after_batch

    def list_names_spy(*args) -> list[str]:
        names = list_names(*args)
        listing_counts[-1] += len(names)
        return names

    monkeypatch.setattr(versioned, "matching_names", list_names_spy)
    monkeypatch.setattr(shelves, "matching_names", list_names_spy)
    monkeypatch.setattr(
        retention.Retention,
        "after_batch",
        lambda self: after_batch(self) or listing_counts.append(0),
    )
    monkeypatch.setattr(retention, "MAX_TABLE_VERSIONS", 2)
    monkeypatch.setattr(retention, "GRACE_BATCHES", 1)
    await_queries(
        telemetry.start_detecting_incidents(
            inbox.stream("telemetry", files_per_batch=1), store
        )
    )

    assert listing_counts[6:9] == listing_counts[9:12]
    assert (
        len(existing_table.versions()) <= 7
        and Path(existing_table.path, first_version).is_dir()
    )
    assert store.table("incidents").read().collect() == [
        ("CAR", DAY, T0 - 1, T0 + 11, 13)
    ]


def test_incident_detection_is_stateless_and_compacts_tables(
    tmp_path, inbox, store, monkeypatch
):
    monkeypatch.setattr(retention, "MAX_TABLE_VERSIONS", 1)
    for dt in (5, -5):
        deliver(
            tmp_path,
            telemetry=make_case_telemetry({"CAR": [at(dt, impctevntsts=1)] * 100}),
        )
    (query,) = telemetry.start_detecting_incidents(
        inbox.stream("telemetry", files_per_batch=1), store
    )
    await_queries([query])
    assert not query.lastProgress.stateOperators
    assert store.table("incidents").read().collect() == [
        ("CAR", DAY, T0 - 5, T0 + 5, 3)
    ]
    assert len(store.table("incidents").read().inputFiles()) == 1


def test_requests_are_processed_exactly_once_despite_failure_and_redelivery(
    tmp_path, inbox, store, fail_once
):
    write_small_fleet(tmp_path)
    service = ReportService(inbox, store)

    def run() -> None:
        await_queries(
            requests.start_processing_requests(
                inbox.stream("analysis_requests"), service
            )
        )

    def collect_rows(table: str, *exprs: str):
        return store.table(table).read().selectExpr(*exprs).collect()

    initial = [
        (1, "crashed", DAY, 2),
        (2, "NAMELESS", DAY, 2),
        (3, "UNHARMED", DAY, 2),
        (4, "CRASHED", DAY, None),
    ]
    deliver(tmp_path, analysis_requests=[*initial, initial[0]])
    fail_once("answers")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run()
    run()
    late_reading = make_case_telemetry(
        {"CRASHED": [at(-500, seq=200, vehspd=70)]}, crash=False
    )
    reruns = [(5, "CRASHED", DAY, 0), (6, "CRASHED", DAY, 7)]
    deliver(tmp_path, analysis_requests=[*initial, *reruns], telemetry=late_reading)
    run()

    outcomes = [
        "reported",
        "unreportable",
        "no_data",
        "rejected",
        "reported",
        "reported",
    ]
    assert_same_rows(
        collect_rows("answers", "request_id", "outcome"), enumerate(outcomes, 1)
    )
    assert_same_rows(
        collect_rows(
            "reports",
            "reportid",
            "user_list",
            "int(prev_vehspd)",
            "update_time > create_time",
        ),
        [
            ("w-CRASHED", "analyst", 70, True),
            ("w-CRASHED_dev", "tester", 70, False),
            ("w-CRASHED_branch", "report_owner", 70, False),
        ],
    )
    assert collect_rows("alerts", "request_id", "reason") == [(3, "no_impact")]
    assert collect_rows("rejected_requests", "request_id", "reason") == [
        (4, "no_environment")
    ]
    events = sorted(collect_rows("outbox", "request_id", "payload"))
    assert [event.request_id for event in events] == [1, 5, 6]
    assert json.loads(events[0].payload) == {
        "businessType": 1,
        "reportId": "w-CRASHED",
        "vin": "CRASHED",
        "level": "airbag_deployed",
        "triggerTime": T0,
        "happenLocation": None,
        "cardTitle": "Automated crash analysis VIN-RASHED",
        "userList": "analyst",
    }


def get_max_state_rows(query) -> int:
    return max(
        sum(operator.numRowsTotal for operator in batch.stateOperators)
        for batch in query.recentProgress
    )


def test_replayed_join_groups_readings_in_state_and_includes_window_boundaries(
    store, tmp_path, inbox
):
    offsets = [*range(-700_000, 700_000, 250), -600_001, 60_001]
    rows = make_case_telemetry(
        {"car": [at(dt, vehspd=dt % 7 or float("nan")) for dt in offsets]}, crash=False
    )
    deliver(
        tmp_path,
        telemetry=rows + rows[::9],
        crash_alarms=[("w", "CAR", None, T0), ("x", "Car", None, T0 + 250)],
    )
    streams, lateness = history.create_replay(
        store.path("history"),
        (inbox.read("crash_alarms"), "alarm_ts"),
        (inbox.read("telemetry"), "ts"),
    )
    (query,) = alarms.start_alarm_telemetry_join(*streams, store, lateness)
    await_queries([query])
    assert get_max_state_rows(query) < 100
    assert alarms.read_alarm_windows(store).count() == 2 * (660_000 // 250 + 1) + 1
    assert_matches_reference_sql(
        alarms.read_alarm_windows(store), tmp_path, "stream_incident_window"
    )


def test_replayed_frames_share_state_rows_and_recover_from_failure(
    spark, store, tmp_path, inbox, fail_once
):
    speeds = random.Random(5).choices([None, float("nan"), -10000, 1, 2, 3], k=6000)
    regular_rows = [
        at(100 * (step % 2000), vehspd=speed) for step, speed in enumerate(speeds)
    ]
    same_ts_rows = [
        at(70_000, lonaccr=1),
        *[at(70_000, lataccr=step) for step in range(3000)],
        at(70_000),
    ]
    edge_case_rows = [
        {"ts": -5},
        {"ts": 2**63 - 1},
        {"ts": None, "position": "nowhere"},
    ]
    rows = make_case_telemetry(
        {"car": [*regular_rows, *same_ts_rows, *edge_case_rows]}, crash=False
    )
    for chunk in (rows[1::2], rows[::2], rows[::7]):
        deliver(tmp_path, telemetry=chunk)
    readings = inbox.read("telemetry").select(
        "seq", "vin", "crash_date", "ts", *telemetry.MOTION_SIGNALS
    )
    (stream,), lateness = history.create_replay(store.path("history"), (readings, "ts"))

    def run():
        queries = telemetry.start_merging_frames(
            stream, store, lateness, whole_rows=inbox.stream("telemetry")
        )
        await_queries(queries)
        return queries[0]

    fail_once("frames")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run()
    assert get_max_state_rows(run()) < 10
    assert_matches_reference_sql(
        store.table("frames").read(), tmp_path, "stream_merge_frames"
    )
    assert spark.read.parquet(store.path("unkeyed_telemetry")).select(
        "position"
    ).collect() == [("nowhere",)]
    assert not store.table("late_frame_rows").exists()
