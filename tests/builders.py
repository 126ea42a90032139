"""Builders for small test tables. All vehicles, places and people in the tests are fictional."""

import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetjolt.layouts import TableSchema, to_ddl
from fleetjolt.plans.incidents import Incidents
from fleetjolt.rules import DEFAULT_RULES, Rules
from fleetjolt.sources.warehouse import TABLES, conform_to_schema

DAY = 20240101
T0 = 1_704_067_200_000
"""08:00 on ``DAY``, local time."""

INVALID = -10000
NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

Rows = Iterable[Mapping | Sequence]


def _to_arrow_table(schema: TableSchema, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=False))
        for row in rows
    ]
    assert all(set(record) <= set(schema) for record in records)
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, table: str | TableSchema, rows: Rows) -> DataFrame:
    """Build a DataFrame for a schema or a named table. Rows are dicts or tuples; omitted columns are null."""
    schema = TABLES[table].layout if isinstance(table, str) else table
    return spark.createDataFrame(_to_arrow_table(schema, rows), to_ddl(schema))


def deliver(folder: Path, **tables: Rows) -> str:
    """Append one Parquet file to each named table in the folder."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(TABLES[name].layout, rows),
            table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
        )
    return str(folder)


def at(offset_ms: int, **values) -> dict:
    """Build a telemetry row ``offset_ms`` milliseconds after ``T0``."""
    return {"ts": T0 + offset_ms, **values}


def make_rows_per_second(start_offset_ms: int, **signals: Sequence) -> list[dict]:
    """Build rows one second apart for each signal, starting ``start_offset_ms`` after ``T0``."""
    return [
        at(start_offset_ms + 1000 * step, **{signal: value})
        for signal, values in signals.items()
        for step, value in enumerate(values)
    ]


def make_case_telemetry(
    cases: Mapping[str, Iterable[dict]], *, crash: bool = True
) -> list[dict]:
    """Build telemetry in arrival order, using each case name as a VIN. ``crash`` adds an impact at ``T0``."""
    rows = []
    for vin, case_rows in cases.items():
        impact = (
            [at(0, impctevntsts=1, vid=f"id-{vin}", warning_id=f"w-{vin}")]
            if crash
            else []
        )
        rows += [
            {"vin": vin, "crash_date": DAY, **row} for row in [*impact, *case_rows]
        ]
    return [{"seq": seq, **row} for seq, row in enumerate(rows)]


def make_steady_fleet(spark: SparkSession, vehicles: int, seconds: int) -> DataFrame:
    """Generate one row per vehicle per second, round-robin, with some lowercase VINs and a crash after ten minutes."""
    df = spark.range(0, vehicles * seconds, 1, 8).selectExpr(
        "id AS seq",
        f"IF(id % 7 = 0, 'car', 'CAR') || id % {vehicles} AS vin",
        f"{DAY} AS crash_date",
        f"{T0} + 1000 * (id div {vehicles} - 600) AS ts",
        f"int(ts = {T0}) AS impctevntsts",
        "id % 90 AS vehspd",
    )
    return conform_to_schema(df, *TABLES["telemetry"])


def crashes(
    spark: SparkSession,
    cases: Mapping[str, Iterable[dict]],
    rules: Rules = DEFAULT_RULES,
) -> Incidents:
    """Detect incidents in the telemetry built by ``make_case_telemetry``."""
    return Incidents.detect(
        make_df(spark, "telemetry", make_case_telemetry(cases)), rules
    )


def collect_by_case(result_df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by lowercase VIN, asserting one row per case."""
    rows = result_df.collect()
    values_by_case = {
        row.vin.lower(): (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(values_by_case) == len(rows)
    return values_by_case


def assert_cases(
    spark: SparkSession, analyse, columns: Sequence[str], cases: Mapping[str, tuple]
) -> None:
    """Analyse all (rows, expected) cases as a single fleet and assert that each yields its expected values."""
    result_df = analyse(
        crashes(spark, {case: rows for case, (rows, _) in cases.items()})
    )
    assert collect_by_case(result_df, *columns) == {
        case: expected for case, (_, expected) in cases.items()
    }


def make_mapping_entry(
    entry_id: int | None, code: str, description: str | None
) -> dict:
    """Build a fault code mapping row for vehicle model M."""
    key = {"configuration_level": "M", "dtc_number": code, "dtc_level": "1"}
    return {"id": entry_id, **key, "dtc_description_ch": description}


def make_lookup_response(response_id: int, **descriptions: str) -> dict:
    """Build a successful lookup service response with fault code descriptions for vehicle model M."""
    items = [
        {"dtcNumber": code, "dtcLevel": "1", "dtcDescriptionCn": text}
        for code, text in descriptions.items()
    ]
    body = json.dumps({"respCode": "00000", "respData": items})
    return {"response_id": response_id, "configuration_level": "M", "body": body}


def write_small_fleet(folder: Path) -> str:
    """Write config and three vehicles: one with crashes on two days, one with no ID at impact, one with no crash."""
    next_day = at(
        86_400_000,
        crash_date=DAY + 1,
        impctevntsts=1,
        vid="id-CRASHED",
        warning_id="w-next",
    )
    rows = make_case_telemetry(
        {"CRASHED": [at(-1000, vehspd=50), next_day], "NAMELESS": [at(0, vid="-10000")]}
    )
    return deliver(
        folder,
        telemetry=[
            *rows,
            *make_case_telemetry({"UNHARMED": [at(0, seq=100)]}, crash=False),
        ],
        dtc_mapping=[],
        report_categories=[],
        config_lines=[
            (1, "recipients_dev", "tester"),
            (1, "recipients_pro", "'analyst'"),
        ],
    )
