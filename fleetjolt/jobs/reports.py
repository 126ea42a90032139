"""Generate, store and publish requested crash reports."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from fleetjolt.jobs.staging import staged
from fleetjolt.layouts import CRASH_KEY, REPORT_KEY, VEHICLE_DAY_KEY
from fleetjolt.operators.frames import filter_keyed_rows, normalize_vin
from fleetjolt.operators.keys import Keys
from fleetjolt.operators.materialize import materialize
from fleetjolt.operators.ordered import first_per_key
from fleetjolt.plans import publishing, report
from fleetjolt.plans.incidents import Incidents, find_uploads
from fleetjolt.plans.publishing import REQUEST_COLUMNS, Delivery
from fleetjolt.plans.report_table import (
    REPORT_ORDER,
    as_table,
    merge_reports,
    init_report_table,
)
from fleetjolt.plans.weather import WEATHER_COLUMNS
from fleetjolt.rules import DEFAULT_RULES, Rules
from fleetjolt.sources.store import Store
from fleetjolt.sources.warehouse import Warehouse

REQUEST_KEY = ("request_id", "crash_date")
"""The ID alone identifies a request. The date is included for partition pruning."""

HEADLINE_FINDINGS = (
    "basic_driving_style",
    "post_impact_doa",
    "prev_vehspd",
    "prev_system_ok_brake",
    "post_vcuhvst",
    "post_system_ok_tire",
    "post_summary",
)


@dataclass(frozen=True)
class ReportService:
    """Processes report requests using warehouse tables and writes the results to a store."""

    warehouse: Warehouse
    store: Store
    rules: Rules = DEFAULT_RULES
    with_weather: bool = False

    def answer(self, requests: DataFrame) -> None:
        """Process each request into a report and an outbox event, an alert, or a quarantine record.

        A request is complete once it is in ``answers``, which is written last. All earlier steps are idempotent,
        so retrying after a failure never loses or duplicates data. A new request for the same crash regenerates
        its report, including any telemetry that has arrived since.
        """
        answers = self.store.table("answers")
        request_keys = Keys.of(requests, REQUEST_KEY)
        validated = materialize(
            answers.unseen(publishing.validate_requests(requests), request_keys)
        )
        rejected = validated.filter("reason IS NOT NULL")
        self.store.table("rejected_requests").add_unseen(rejected, request_keys)
        outcomes = self._serve(
            validated.filter("reason IS NULL").select(*REQUEST_COLUMNS), request_keys
        )
        rejected_outcomes = rejected.selectExpr(
            *REQUEST_COLUMNS, "'rejected' AS outcome"
        )
        answers.add(outcomes.unionByName(rejected_outcomes, allowMissingColumns=True))

    def reconsider(self, late_rows: DataFrame) -> None:
        """Reprocess the requests for the vehicles and days that have late-arriving data in ``late_rows``.

        Their reports are updated. A request that previously had no data now gets its report and event;
        a request that already has an event does not get a duplicate.
        """
        answers = self.store.table("answers")
        affected = answers.lookup(Keys.of(late_rows, CRASH_KEY)).filter(
            "outcome <> 'rejected'"
        )
        requests = materialize(affected.select(*REQUEST_COLUMNS))
        answers.add(self._serve(requests, Keys.of(requests, REQUEST_KEY)))

    def _serve(self, requests: DataFrame, request_keys: Keys) -> DataFrame:
        delivery = self.delivery()
        outcomes, uploads = self.file_reports(requests, delivery)
        enqueue_report_events(
            outcomes.filter("outcome = 'reported'"), delivery, self.store, request_keys
        )
        raise_alerts(
            outcomes.filter("outcome = 'no_data'"), uploads, self.store, request_keys
        )
        return outcomes.select(*REQUEST_COLUMNS, "outcome", "reportid", "ts")

    def file_reports(
        self, requests: DataFrame, delivery: Delivery
    ) -> tuple[DataFrame, DataFrame]:
        """Analyse the crashes referenced by valid requests and upsert their reports.

        Impact detection reads four columns, and only the windows around the impacts are staged for analysis. Returns
        the outcomes and the ``find_uploads`` result. Alerts must use that same snapshot, or newly arriving telemetry
        could leave a request with neither a report nor an alert. Without a weather source, stored weather is unchanged.
        """
        crash_keys = Keys.of(requests, CRASH_KEY)
        telemetry = filter_keyed_rows(self.warehouse.telemetry_around(crash_keys))
        incidents = Incidents.at(
            telemetry, find_uploads(telemetry, requests), self.rules
        )
        weather = (
            self.warehouse.read("weather_responses") if self.with_weather else None
        )
        with staged(incidents, *report.FINDINGS_INPUT) as windows:
            findings = materialize(
                report.build_findings(
                    windows, self.warehouse.read("dtc_mapping"), weather
                )
            )
        outcomes = materialize(publishing.with_outcomes(requests, findings))
        reports = publishing.build_requested_reports(
            outcomes.filter("outcome = 'reported'"), findings, delivery
        )
        upsert_changed_reports(
            reports if self.with_weather else reports.drop(*WEATHER_COLUMNS),
            crash_keys,
            self.store,
        )
        return outcomes, incidents.anchors

    def delivery(self) -> Delivery:
        """Load the currently configured report level and recipients."""
        return Delivery.load(
            self.warehouse.read("report_categories"),
            self.warehouse.read("config_lines"),
        )

    def with_stored_findings(self, outcomes: DataFrame, *findings: str) -> DataFrame:
        """Left join each outcome to its stored report to add the ``findings`` columns."""
        join_key = [*VEHICLE_DAY_KEY, "reportid", "ts"]
        stored = as_table(
            self.store.table("reports").lookup(Keys.of(outcomes, CRASH_KEY))
        )
        reports = normalize_vin(first_per_key(stored, REPORT_KEY, REPORT_ORDER))
        return outcomes.join(
            reports.select(*join_key, *findings), join_key, "left"
        ).select(*outcomes.columns, *findings)


def upsert_changed_reports(incoming: DataFrame, crash_keys: Keys, store: Store) -> None:
    """Upsert the reports for the given crashes into the report table, writing only new or changed rows."""
    table = store.table("reports")
    now = datetime.now(UTC)
    if table.exists():
        table.add(
            as_table(
                merge_reports(table.lookup(crash_keys), incoming, now).filter("changed")
            )
        )
    else:
        table.replace(init_report_table(incoming, now))


def enqueue_report_events(
    outcomes: DataFrame, delivery: Delivery, store: Store, keys: Keys | None = None
) -> DataFrame:
    """Add an outbox event for each reported request that has none yet, and return the new events."""
    return store.table("outbox").add_unseen(
        publishing.build_outbox_events(outcomes, delivery), keys or REQUEST_KEY
    )


def raise_alerts(
    requests: DataFrame, uploads: DataFrame, store: Store, keys: Keys | None = None
) -> DataFrame:
    """Add an alert for each valid request with no detected impact and no existing alert, and return the new alerts."""
    alerts = publishing.build_missing_data_alerts(
        requests.select("request_id", *VEHICLE_DAY_KEY), uploads
    )
    return store.table("alerts").add_unseen(alerts, keys or REQUEST_KEY)
