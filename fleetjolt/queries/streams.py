"""Queries that run the streaming jobs until all available input has been processed.

Stateful jobs replay historical data in event-time order so that they can evict state incrementally.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.jobs.reports import HEADLINE_FINDINGS, ReportService
from fleetjolt.layouts import FRAME_KEY
from fleetjolt.plans.alarms import EVENT_KEY
from fleetjolt.queries.inputs import create_run_store, table
from fleetjolt.sources.warehouse import Warehouse
from fleetjolt.streaming import alarms, fault_mapping, requests, telemetry
from fleetjolt.streaming.replay import create_replay
from fleetjolt.streaming.running import await_queries


def _read_streams(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [Warehouse(spark, folder).stream(name) for name in names]


def stream_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Process a stream of requests, writing either a report and an event, or an alert, for each one."""
    service = ReportService(
        Warehouse(spark, folder), create_run_store(spark, "report-stream")
    )
    await_queries(
        requests.start_processing_requests(
            service.warehouse.stream("analysis_requests"), service
        )
    )
    return service.with_stored_findings(
        service.store.table("answers").read().drop("dev_pre_pro"), *HEADLINE_FINDINGS
    )


def stream_first_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Detect crashes in streaming telemetry, updating the first impact when late data contains an earlier one."""
    store = create_run_store(spark, "incident-stream")
    await_queries(
        telemetry.start_detecting_incidents(
            *_read_streams(spark, folder, "telemetry"), store
        )
    )
    return store.table("incidents").read()


def stream_merge_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally merge out-of-order partial rows, corrections and duplicates into clean motion frames."""
    store = create_run_store(spark, "frame-stream")
    readings = table(spark, folder, "telemetry").select(
        "seq", *FRAME_KEY, *telemetry.MOTION_SIGNALS
    )
    streams, watermark_delay = create_replay(store.path("history"), (readings, "ts"))
    (raw_telemetry,) = _read_streams(spark, folder, "telemetry")
    await_queries(
        telemetry.start_merging_frames(
            *streams, store, watermark_delay, whole_rows=raw_telemetry
        )
    )
    return store.table("frames").read()


def stream_incident_window(spark: SparkSession, folder: str) -> DataFrame:
    """Join the alarm and telemetry streams, from ten minutes before each alarm to one minute after."""
    store = create_run_store(spark, "window-stream")
    alarm_events = table(spark, folder, "crash_alarms").select(EVENT_KEY)
    readings = table(spark, folder, "telemetry").select(
        "seq", *FRAME_KEY, *alarms.ATTACHED_SIGNALS
    )
    streams, watermark_delay = create_replay(
        store.path("history"), (alarm_events, "alarm_ts"), (readings, "ts")
    )
    await_queries(alarms.start_alarm_telemetry_join(*streams, store, watermark_delay))
    return alarms.read_alarm_windows(store)


def stream_missing_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the alarm and telemetry streams, keeping an alert open for each alarm without impact data."""
    store = create_run_store(spark, "alert-stream")
    await_queries(
        alarms.start_impact_monitor(
            *_read_streams(spark, folder, "crash_alarms", "telemetry"), store
        )
    )
    return store.table("open_alerts").read()


def stream_dtc_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a stream of lookup service responses into the fault mapping."""
    store = create_run_store(spark, "mapping-stream")
    initial_mapping = table(spark, folder, "dtc_mapping")
    await_queries(
        fault_mapping.start_merging_replies(
            *_read_streams(spark, folder, "dtc_responses"), initial_mapping, store
        )
    )
    return store.table("dtc_mapping").read()
