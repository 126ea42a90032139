"""Report publishing: report ids, recipients, notifications and missing-data alerts.

A request specifies its environment in ``dev_pre_pro``. A non-production report gets a suffixed id and is also
stored under the base id that previously sent links point to; that copy must not overwrite the stored recipients.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fleetjolt.functions.json_text import to_json_with_nulls
from fleetjolt.functions.sql import columns, alias_expressions, named_struct
from fleetjolt.functions.text import render_template, vin_suffix
from fleetjolt.layouts import REPORTS, VEHICLE_DAY_KEY
from fleetjolt.operators.frames import normalize_vin
from fleetjolt.operators.materialize import prepare_lookup
from fleetjolt.plans.categories import CRASH_BUSINESS_TYPE, get_crash_level
from fleetjolt.plans.report import IS_REPORTABLE
from fleetjolt.sources.text_lists import TextLists, load_lists, with_list

DEVELOPMENT, STAGING, PRODUCTION = 0, 1, 2

# Warning id suffix and recipient list per environment. Any other environment is treated as a branch.
ID_SUFFIXES = {DEVELOPMENT: "_dev", STAGING: "_pre", PRODUCTION: ""}
BRANCH_SUFFIX = "_branch"
RECIPIENT_LISTS = {
    DEVELOPMENT: "recipients_dev",
    STAGING: "recipients_pre",
    PRODUCTION: "recipients_pro",
}
DEFAULT_RECIPIENT = "report_owner"

UPDATE_MARKER = "[Update] "
TITLE_PREFIX = "Automated crash analysis VIN-"
ALERT_TEMPLATE = "Crash analysis for VIN-{vin_tail} on {crash_date} lacks its source data ({reason})."

REQUEST_COLUMNS = ("request_id", *VEHICLE_DAY_KEY, "dev_pre_pro")
REJECTION_REASON = """CASE WHEN vin IS NULL THEN 'no_vin'
                           WHEN crash_date IS NULL THEN 'no_crash_date'
                           WHEN dev_pre_pro IS NULL THEN 'no_environment' END"""

EVENT_FIELDS = {
    "businessType": "business_type",
    "reportId": "report_id",
    "vin": "vin",
    "level": "level",
    "triggerTime": "trigger_time",
    "happenLocation": "happen_location",
    "cardTitle": "card_title",
    "userList": "user_list",
}
PUBLISHED_COLUMNS = tuple(
    name for name in REPORTS if name not in ("id", "create_time", "update_time")
)


def load_recipients(config_lines_df: DataFrame) -> TextLists:
    """Load a snapshot of the recipient lists for all environments."""
    return load_lists(config_lines_df, RECIPIENT_LISTS.values())


def with_recipients(
    df: DataFrame, recipients: TextLists, environment_expr: str, column: str
) -> DataFrame:
    """Set ``column`` to the comma-separated recipients for the environment given by ``environment_expr``."""
    when_clauses = " ".join(
        f"WHEN {environment} THEN '{name}'"
        for environment, name in RECIPIENT_LISTS.items()
    )
    return with_list(
        df,
        recipients,
        f"CASE {environment_expr} {when_clauses} END",
        column,
        DEFAULT_RECIPIENT,
    )


@dataclass(frozen=True)
class Delivery:
    """Delivery settings for reports and their notifications."""

    level: str
    recipients: TextLists

    @classmethod
    def load(cls, categories_df: DataFrame, config_lines_df: DataFrame) -> "Delivery":
        """Load a snapshot of the current delivery settings."""
        return cls(get_crash_level(categories_df), load_recipients(config_lines_df))

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add the delivery columns. Requires a ``dev_pre_pro`` column."""
        with_recipients_df = with_recipients(
            df, self.recipients, "dev_pre_pro", "user_list"
        )
        return with_recipients_df.withColumns(
            {"business_type": lit(CRASH_BUSINESS_TYPE), "level": lit(self.level)}
        )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and add a rejection ``reason``, which is null for valid requests."""
    deduplicated_df = normalize_vin(requests_df.select(*REQUEST_COLUMNS)).distinct()
    return deduplicated_df.selectExpr("*", f"{REJECTION_REASON} AS reason")


def get_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the deduplicated requests that have a VIN, crash date and environment."""
    return validate_requests(requests_df).filter("reason IS NULL").drop("reason")


def _with_report_identity(df: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {environment} THEN '{suffix}'"
        for environment, suffix in ID_SUFFIXES.items()
    )
    identity_exprs = {
        "reportid": f"warningid || CASE dev_pre_pro {when_clauses} ELSE '{BRANCH_SUFFIX}' END",
        "is_update": f"dev_pre_pro <> {PRODUCTION}",
        "card_title": f"IF(is_update, '{UPDATE_MARKER}', '') || '{TITLE_PREFIX}' || {vin_suffix('vin')}",
    }
    return df.selectExpr("*", *alias_expressions(identity_exprs))


def with_outcomes(requests_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` of 'reported', 'unreportable' or 'no_data' to each valid request.

    Reported requests also get the report's id, title, timestamp and location.
    """
    headers_df = findings_df.selectExpr(
        *VEHICLE_DAY_KEY,
        f"IF({IS_REPORTABLE}, 'reported', 'unreportable') AS outcome",
        f"IF({IS_REPORTABLE}, struct(warningid, ts, basic_crash_location), NULL) AS report",
    )
    outcomes_df = requests_df.join(
        prepare_lookup(headers_df), VEHICLE_DAY_KEY, "left"
    ).selectExpr(
        *requests_df.columns, "coalesce(outcome, 'no_data') AS outcome", "report.*"
    )
    return _with_report_identity(outcomes_df)


def get_served_requests(requests_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Validate and deduplicate raw requests, and return those with a reportable incident."""
    return with_outcomes(get_valid_requests(requests_df), findings_df).filter(
        "outcome = 'reported'"
    )


def expand_report_variants(served_df: DataFrame) -> DataFrame:
    """Explode each served request into one row per report id. ``sets_recipients`` is false on the base-id copy."""
    primary = named_struct(reportid="reportid", sets_recipients="true")
    base_copy = named_struct(reportid="warningid", sets_recipients="false")
    return served_df.selectExpr(
        "* EXCEPT (reportid)",
        f"inline(IF(is_update, array({primary}, {base_copy}), array({primary})))",
    )


def build_reports(
    findings_df: DataFrame, delivery: Delivery, environment: int = PRODUCTION
) -> DataFrame:
    """Build the full report of every reportable incident for the given environment."""
    reportable_df = findings_df.filter(IS_REPORTABLE).withColumn(
        "dev_pre_pro", lit(environment)
    )
    return delivery.added_to(_with_report_identity(reportable_df)).selectExpr(
        *PUBLISHED_COLUMNS
    )


def build_requested_reports(
    served_df: DataFrame, findings_df: DataFrame, delivery: Delivery
) -> DataFrame:
    """Build full reports for the served requests, deduplicated by report id.

    A null ``user_list`` means the stored value must be preserved. The title, ``is_update`` and ``request_id`` come
    from the latest request.
    """
    aggregates = columns(
        audience="max(struct(sets_recipients, dev_pre_pro))",
        latest="max(struct(request_id, is_update, card_title))",
    )
    variants_df = (
        expand_report_variants(served_df)
        .groupBy(*VEHICLE_DAY_KEY, "reportid")
        .agg(*aggregates)
        .selectExpr(*VEHICLE_DAY_KEY, "reportid", "audience.*", "latest.*")
    )
    return (
        delivery.added_to(findings_df.join(variants_df, VEHICLE_DAY_KEY))
        .withColumn("user_list", expr("IF(sets_recipients, user_list, NULL)"))
        .selectExpr(*PUBLISHED_COLUMNS, "request_id", "is_update")
    )


def build_outbox_events(served_df: DataFrame, delivery: Delivery) -> DataFrame:
    """Build one notification event per served request, as columns and as a JSON ``payload`` for a message broker."""
    column_renames = {
        "reportid": "report_id",
        "ts": "trigger_time",
        "basic_crash_location": "happen_location",
    }
    return (
        delivery.added_to(served_df)
        .withColumnsRenamed(column_renames)
        .selectExpr("request_id", "crash_date", *EVENT_FIELDS.values())
        .withColumn("payload", expr(to_json_with_nulls(named_struct(**EVENT_FIELDS))))
    )


def build_missing_data_alerts(
    expected_df: DataFrame, uploads_df: DataFrame
) -> DataFrame:
    """Build a data-owner alert for each row of ``expected_df`` with no impact in its ``find_uploads`` result."""
    alert_exprs = {
        "vin_tail": vin_suffix("vin"),
        "reason": "IF(has_rows, 'no_impact', 'no_rows')",
        "message": render_template(ALERT_TEMPLATE),
    }
    return (
        expected_df.join(
            uploads_df.selectExpr("*", "true AS has_rows"), VEHICLE_DAY_KEY, "left"
        )
        .filter("t0 IS NULL")
        .selectExpr(*expected_df.columns, *alias_expressions(alert_exprs))
    )
