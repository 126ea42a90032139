"""Run the queries, batch jobs and streaming jobs of the crash analytics library."""

import argparse
import pkgutil
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from fleetjolt.jobs import (
    analyses,
    assessments,
    catch_up,
    exports,
    fault_tables,
    maintenance,
)
from fleetjolt.jobs.backfill import CRASHES_PER_STEP, DATES_PER_STEP, backfill
from fleetjolt.jobs.reports import REQUEST_KEY, ReportService
from fleetjolt.layouts import FAULT_DICTIONARY
from fleetjolt.operators.keys import Keys
from fleetjolt.plans.clustering import DEFAULT_SEED
from fleetjolt.plans.incidents import Incidents
from fleetjolt.plans.publishing import DEFAULT_RECIPIENT, RECIPIENT_LISTS
from fleetjolt.queries.catalog import QUERIES
from fleetjolt.session import build_session
from fleetjolt.sources import csv_exports
from fleetjolt.sources.signal_store import SignalStore
from fleetjolt.sources.store import Store
from fleetjolt.sources.text_lists import read_list_file
from fleetjolt.sources.warehouse import Warehouse
from fleetjolt.streaming import alarms, fault_mapping, requests, telemetry
from fleetjolt.streaming.retention import Retention
from fleetjolt.streaming.running import await_queries

ENVIRONMENT_HELP = "0 development, 1 staging, 2 production, any other a branch"


@dataclass(frozen=True)
class CommandContext:
    """Parsed arguments and table access for one CLI invocation."""

    args: argparse.Namespace
    warehouse: Warehouse

    @property
    def store(self) -> Store:
        return Store(self.warehouse.spark, self.args.store)

    @property
    def desk(self) -> ReportService:
        return ReportService(self.warehouse, self.store, with_weather=self.args.weather)

    def read(self, *tables: str) -> list[DataFrame]:
        return [self.warehouse.read(table) for table in tables]

    def stream(self, *tables: str) -> list[DataFrame]:
        return [
            self.warehouse.stream(table, self.args.files_per_batch) for table in tables
        ]


def run_query(run: CommandContext) -> None:
    """Run a predefined query, and write its result or show the first rows."""
    result = QUERIES[run.args.name](run.warehouse.spark, run.args.data)
    if run.args.output:
        result.write.parquet(run.args.output)
    else:
        result.show()


def report_one(run: CommandContext) -> None:
    """Analyse one vehicle-day, then save the report and notify recipients, or raise an alert."""
    request_id = run.args.request_id or time.time_ns()
    request = run.warehouse.spark.sql(
        "SELECT bigint(?) AS request_id, ? AS vin, int(?) AS crash_date, int(?) AS dev_pre_pro",
        [request_id, run.args.vin, run.args.date, run.args.environment],
    )
    run.desk.answer(request)
    response = run.store.table("answers").lookup(Keys.of(request, REQUEST_KEY))
    run.desk.with_stored_findings(response, "post_summary").show(
        truncate=False, vertical=True
    )
    Retention(run.store, *requests.REQUEST_OUTPUT_TABLES).after_batch()


def refresh_reports(run: CommandContext) -> None:
    """Reprocess the requests whose vehicle-day has received late telemetry."""
    run.desk.reconsider(run.warehouse.spark.read.parquet(*run.args.arrivals))


def run_backfill(run: CommandContext) -> None:
    """Generate a report for every crash in the crash_alarms table; rerun to resume."""
    options = {
        name: getattr(run.args, name)
        for name in ("name", "dates_per_step", "crashes_per_step")
    }
    outcomes = backfill(
        run.desk, *run.read("crash_alarms"), run.args.environment, **options
    )
    outcomes.groupBy("outcome").count().show()


def refresh_recipients(run: CommandContext) -> None:
    """Update every stored report with the current recipients of one environment."""
    if run.args.list_file:
        list_name = RECIPIENT_LISTS[run.args.environment]
        config_lines = read_list_file(
            run.warehouse.spark, run.args.list_file, list_name, DEFAULT_RECIPIENT
        )
    else:
        config_lines = run.warehouse.read("config_lines")
    maintenance.refresh_recipients(
        run.store, *run.read("stored_reports"), config_lines, run.args.environment
    )


def register_categories(run: CommandContext) -> None:
    """Register the crash report categories with the currently displayed signals."""
    maintenance.register_categories(
        run.store, *run.read("report_categories", "config_lines")
    )


def migrate_reports(run: CommandContext) -> None:
    """Migrate the stored and legacy-schema reports into the report table."""
    maintenance.migrate_legacy_reports(
        run.store, *run.read("stored_reports", "legacy_reports")
    )


def maintain_reports(run: CommandContext) -> None:
    """Migrate stored and legacy reports, process all new requests into the same table, and refresh its recipients."""
    maintenance.maintain_reports(run.desk, run.args.environment).groupBy(
        "action"
    ).count().show()


def assess_reports(run: CommandContext) -> None:
    """Assess every stored report with a language model."""
    load_model = pkgutil.resolve_name(run.args.model)
    assessments.assess_reports(
        run.store, *run.read("stored_reports"), load_model, run.args.concurrency
    )


def load_dictionary(run: CommandContext) -> None:
    """Append new, valid records from CSV exports to the fault dictionary."""
    if run.args.csv:
        records = csv_exports.read_files(
            run.warehouse.spark, run.args.csv, list(FAULT_DICTIONARY)
        )
    else:
        records = csv_exports.parse_records(
            *run.read("dtc_csv_records"), list(FAULT_DICTIONARY)
        )
    fault_tables.load_dictionary(run.store, *run.read("dtc_dictionary"), records)


def refresh_mapping(run: CommandContext) -> None:
    """Merge the logged lookup service responses into the fault mapping."""
    fault_tables.refresh_mapping(run.store, *run.read("dtc_mapping", "dtc_responses"))


def load_telemetry(run: CommandContext) -> None:
    """Load new telemetry records into the signal store, and show row counts by outcome."""
    load_stats = SignalStore(run.store).load(*run.read("telemetry"))
    load_stats.groupBy().sum(
        "received_rows", "repeated_rows", "quarantined_rows", "stored_rows"
    ).show()


def extract_vehicle(run: CommandContext) -> None:
    """Export one vehicle-day from the signal store."""
    SignalStore(run.store).vehicle_day(run.args.vin, run.args.date).write.parquet(
        run.args.output
    )


def extract_telemetry(run: CommandContext) -> None:
    """Export the raw telemetry of all requested vehicle-days, partitioned by date."""
    exports.export_requests(run.warehouse, run.args.output)


def export_timelines(run: CommandContext) -> None:
    """Export the chart series of every incident, partitioned by date."""
    exports.export_timelines(
        Incidents.detect(*run.read("telemetry")),
        *run.read("config_lines"),
        run.args.output,
    )


def analyse_sales(run: CommandContext) -> None:
    """Write priced line items, monthly sales, customer RFM metrics and repurchase intervals."""
    analyses.analyse_sales(
        run.store, *run.read("lineitem", "orders", "part"), run.args.as_of
    )


def cluster_vectors(run: CommandContext) -> None:
    """Fit and save a clustering model, and label the embeddings with it."""
    analyses.cluster_embeddings(
        run.store, *run.read("embeddings"), run.args.k, run.args.seed
    )


def label_vectors(run: CommandContext) -> None:
    """Label the embeddings with the saved clustering model."""
    analyses.label_embeddings(run.store, *run.read("embeddings"))


STREAMS = {
    "requests": lambda run, every: requests.start_processing_requests(
        *run.stream("analysis_requests"), run.desk, every
    ),
    "incidents": lambda run, every: telemetry.start_detecting_incidents(
        *run.stream("telemetry"), run.store, every
    ),
    "frames": lambda run, every: telemetry.start_merging_frames(
        *run.stream("telemetry"), run.store, run.args.lateness, every=every
    ),
    "alarm-windows": lambda run, every: alarms.start_alarm_telemetry_join(
        *run.stream("crash_alarms", "telemetry"),
        run.store,
        run.args.lateness,
        every=every,
    ),
    "open-alerts": lambda run, every: alarms.start_impact_monitor(
        *run.stream("crash_alarms", "telemetry"), run.store, every
    ),
    "mapping": lambda run, every: fault_mapping.start_merging_replies(
        *run.stream("dtc_responses"), *run.read("dtc_mapping"), run.store, every
    ),
}


def run_stream(run: CommandContext) -> None:
    """Run a streaming job; rerun on the same store to resume."""
    await_queries(STREAMS[run.args.job](run, run.args.every))


def work_in_quarantines(run: CommandContext) -> None:
    """Reprocess the rows quarantined by the frame and alarm-window streams into their output tables."""
    catch_up.reprocess_late_frames(run.store, run.warehouse)
    catch_up.reprocess_alarm_windows(run.store, run.warehouse)


def publish(run: CommandContext) -> None:
    """Export a store table as plain Parquet for downstream systems."""
    exports.publish_table(run.store, run.args.table, run.args.output, run.args.view)


def compact(run: CommandContext) -> None:
    """Compact each partition of a store table into one version, and list the superseded directories."""
    table = run.store.table(run.args.table)
    table.compact()
    print(*table.superseded_folders(), sep="\n")


def _source(text: str) -> tuple[str, str]:
    table, location = text.split("=", 1)
    return table, location


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="fleetjolt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[CommandContext], None], *, store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, source=[])
        subparser.add_argument(
            "--data", default=".", help="the folder of the input tables"
        )
        if action is not run_query:
            subparser.add_argument(
                "--source",
                type=_source,
                action="append",
                metavar="TABLE=PLACE",
                help="read one table elsewhere",
            )
        if store:
            subparser.add_argument(
                "--store",
                required=True,
                help="the folder of the tables that jobs maintain",
            )
        return subparser

    query_cmd = add_command("query", run_query, store=False)
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name:26}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_cmd.add_argument("--output", help="a new folder for the result")

    report_cmd = add_command("report", report_one)
    report_cmd.add_argument("vin")
    report_cmd.add_argument("date", type=int, help="yyyyMMdd")
    report_cmd.add_argument("environment", type=int, help=ENVIRONMENT_HELP)
    report_cmd.add_argument(
        "--request-id",
        type=int,
        help="a request is answered once; by default each call is new",
    )

    refresh_cmd = add_command("refresh-reports", refresh_reports)
    refresh_cmd.add_argument(
        "arrivals",
        nargs="+",
        help="the Parquet files or folders that the telemetry has gained",
    )

    backfill_cmd = add_command("backfill", run_backfill)
    backfill_cmd.add_argument("environment", type=int, help=ENVIRONMENT_HELP)
    backfill_cmd.add_argument(
        "--name", default="backfill", help="a new name starts afresh"
    )
    backfill_cmd.add_argument(
        "--crashes-per-step",
        type=int,
        default=CRASHES_PER_STEP,
        help="a busier day is cut by vehicle",
    )
    backfill_cmd.add_argument("--dates-per-step", type=int, default=DATES_PER_STEP)

    stream_cmd = add_command("stream", run_stream)
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "--every",
        help="such as '30 seconds'; by default stop when all input is worked off",
    )
    stream_cmd.add_argument(
        "--lateness",
        help="such as '7 days': how late a row may be and still count; bounds state",
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    add_command("catch-up", work_in_quarantines)

    maintain_cmd = add_command("maintain-reports", maintain_reports)
    maintain_cmd.add_argument(
        "environment",
        type=int,
        choices=RECIPIENT_LISTS,
        help="whose recipients may read the reports",
    )

    for cmd in (report_cmd, refresh_cmd, backfill_cmd, stream_cmd, maintain_cmd):
        cmd.add_argument(
            "--weather", action="store_true", help="add the weather to reports"
        )

    recipients_cmd = add_command("refresh-recipients", refresh_recipients)
    recipients_cmd.add_argument("environment", type=int, choices=RECIPIENT_LISTS)
    recipients_cmd.add_argument(
        "--list-file", help="a text file with one recipient per line"
    )

    add_command("register-categories", register_categories)
    add_command("migrate-reports", migrate_reports)
    assess_cmd = add_command("assess-reports", assess_reports)
    assess_cmd.add_argument(
        "model", help="MODULE:FUNCTION that returns a callable from prompts to answers"
    )
    assess_cmd.add_argument("--concurrency", type=int, default=8)

    add_command("load-dictionary", load_dictionary).add_argument(
        "--csv", help="a folder of CSV files with headers"
    )
    add_command("refresh-mapping", refresh_mapping)
    add_command("load-telemetry", load_telemetry)
    vehicle_cmd = add_command("extract-vehicle", extract_vehicle)
    vehicle_cmd.add_argument("vin")
    vehicle_cmd.add_argument("date", type=int, help="yyyyMMdd")
    vehicle_cmd.add_argument("output", help="a new folder")
    add_command("extract-telemetry", extract_telemetry, store=False).add_argument(
        "output", help="a new folder"
    )
    add_command("export-timelines", export_timelines, store=False).add_argument(
        "output", help="a new folder"
    )

    add_command("analyse-sales", analyse_sales).add_argument(
        "as_of", type=datetime.fromisoformat, help="an ISO time"
    )
    cluster_cmd = add_command("cluster-vectors", cluster_vectors)
    cluster_cmd.add_argument("--k", type=int, default=2)
    cluster_cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)
    add_command("label-vectors", label_vectors)

    publish_cmd = add_command("publish", publish)
    publish_cmd.add_argument("table")
    publish_cmd.add_argument("output", help="a new folder")
    publish_cmd.add_argument("--view", help="a catalog view to point to that folder")
    add_command("compact", compact).add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    args.action(
        CommandContext(args, Warehouse(build_session(), args.data, dict(args.source)))
    )
