"""Backfill reports for historical alarms."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetjolt.jobs.reports import HEADLINE_FINDINGS, ReportService
from fleetjolt.jobs.steps import Step, plan_steps
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.operators.materialize import materialize
from fleetjolt.plans.alarms import count_alarms_by_vehicle_day, get_incomplete_alarms
from fleetjolt.plans.publishing import build_missing_data_alerts
from fleetjolt.streaming.retention import Retention

logger = logging.getLogger(__name__)

DATES_PER_STEP = 100
CRASHES_PER_STEP = 5_000_000
"""Limits the telemetry staged per step and the work lost on interruption. Does not affect results."""


def backfill(
    report_service: ReportService,
    alarms: DataFrame,
    environment: int,
    *,
    name: str = "backfill",
    dates_per_step: int = DATES_PER_STEP,
    crashes_per_step: int = CRASHES_PER_STEP,
) -> DataFrame:
    """Generate a report for every crash in ``alarms``, and return the outcome for each crash.

    Crashes are processed in steps of bounded size, and progress is checkpointed after each. Rerunning a backfill with
    the same ``name`` skips crashes that it has already reported and retries the rest.
    """
    store = report_service.store
    store.table("rejected_alarms").add_unseen(
        get_incomplete_alarms(alarms), alarms.columns
    )

    progress = store.table("backfill_progress")
    all_crashes = count_alarms_by_vehicle_day(alarms).withColumns(
        {"backfill": lit(name), "dev_pre_pro": lit(environment)}
    )
    pending = all_crashes
    if progress.exists():
        pending = all_crashes.join(
            progress.read().filter("outcome = 'reported'"),
            list(progress.key),
            "left_anti",
        )
    pending = materialize(pending.filter("crash_date IS NOT NULL"))

    delivery = report_service.delivery()
    retention = Retention(store, "reports", "backfill_alerts", "backfill_progress")
    # Run at least one step so the tables are created even for empty input.
    steps = plan_steps(pending, dates_per_step, crashes_per_step) or [Step()]
    for step_number, step in enumerate(steps, 1):
        logger.info(
            "%s: step %d of %d has %d crashes",
            name,
            step_number,
            len(steps),
            step.crashes,
        )
        crashes = pending.filter(step.condition).selectExpr(
            "*", "bigint(NULL) AS request_id"
        )
        outcomes, uploads = report_service.file_reports(crashes, delivery)
        no_data_keys = outcomes.filter("outcome = 'no_data'").select(VEHICLE_DAY_KEY)
        store.table("backfill_alerts").add_unseen(
            build_missing_data_alerts(no_data_keys, uploads), VEHICLE_DAY_KEY
        )
        progress.add(outcomes.select(*progress.key, "outcome", "reportid", "ts"))
        retention.after_batch()

    all_outcomes = all_crashes.join(
        progress.read(), list(progress.key), "left"
    ).selectExpr(
        *VEHICLE_DAY_KEY,
        "alarms",
        "coalesce(outcome, 'no_data') AS outcome",
        "reportid",
        "ts",
    )
    return report_service.with_stored_findings(
        all_outcomes, "basic_crash_location", *HEADLINE_FINDINGS
    )
