"""Read input tables and conform them to their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetjolt import layouts
from fleetjolt.functions.sql import alias_expressions
from fleetjolt.layouts import TableSchema, to_ddl
from fleetjolt.operators.keys import Keys
from fleetjolt.sources.files import is_file
from fleetjolt.sources.signal_store import SignalStore
from fleetjolt.sources.store import SIGNAL_TABLE, Store
from fleetjolt.sources.vehicles import Vehicles


class TableSpec(NamedTuple):
    """A table's schema and its optional columns."""

    layout: TableSchema
    optional: Sequence[str] = ()


TABLES = {
    "telemetry": TableSpec(
        layouts.TELEMETRY,
        ("vid", "warning_id", "impctevntsts_ts", *layouts.SIGNALS, "dtc_code"),
    ),
    "analysis_requests": TableSpec(layouts.REQUESTS, ("requested_at",)),
    "crash_alarms": TableSpec(layouts.ALARMS, ("vid", "location")),
    "stored_reports": TableSpec(layouts.REPORTS),
    "legacy_reports": TableSpec(layouts.LEGACY_REPORTS),
    "report_categories": TableSpec(layouts.CATEGORIES),
    "config_lines": TableSpec(layouts.CONFIG_LINES),
    "dtc_mapping": TableSpec(
        {**layouts.FAULT_MAPPING, "response_id": "bigint"}, ("response_id",)
    ),
    "dtc_dictionary": TableSpec(layouts.FAULT_DICTIONARY),
    "dtc_csv_records": TableSpec(layouts.CSV_RECORDS),
    "dtc_responses": TableSpec(layouts.FAULT_RESPONSES, ("fetched_at", "http_status")),
    "weather_responses": TableSpec(layouts.WEATHER_RESPONSES),
    "lineitem": TableSpec(layouts.ORDER_LINES),
    "orders": TableSpec(layouts.ORDERS),
    "part": TableSpec(layouts.PRODUCTS),
    "embeddings": TableSpec(layouts.EMBEDDINGS, ("label",)),
}


def conform_to_schema(
    df: DataFrame, schema: TableSchema, optional: Sequence[str] = ()
) -> DataFrame:
    """Conform ``df`` to ``schema``: match column names case-insensitively, cast types and drop extra columns.

    Missing ``optional`` columns become typed nulls, because older loggers record fewer signals. Any other missing
    column raises a ``ValueError``.
    """
    if df.dtypes == list(schema.items()):
        return df
    source_columns = {name.lower(): f"`{name}`" for name in df.columns}
    missing_columns = [
        name for name in schema if name not in source_columns and name not in optional
    ]
    if missing_columns:
        raise ValueError(
            f"the source lacks the required columns {', '.join(missing_columns)}"
        )
    casts = {
        name: f"CAST({source_columns.get(name, 'NULL')} AS {data_type})"
        for name, data_type in schema.items()
    }
    return df.selectExpr(*alias_expressions(casts))


@dataclass(frozen=True)
class Warehouse:
    """A folder that stores each table as ``<name>.parquet``, which may be a file or a folder.

    ``sources`` overrides individual table locations. A value containing a slash is a path to Parquet data or a
    ``VersionedTable``. Any other value is a table in the session's catalogs, which is also how databases are accessed.
    """

    spark: SparkSession
    folder: str
    sources: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.sources) - set(TABLES)):
            raise ValueError(f"unknown tables: {', '.join(unknown)}")

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents, conformed to its declared schema."""
        source = self._source(table)
        if "/" not in source:
            df = self.spark.read.table(source)
        elif (
            table in self.sources
            and (versioned_table := Store.table_at(self.spark, source)).exists()
        ):
            df = versioned_table.read()
        else:
            df = self.spark.read.parquet(source)
        return conform_to_schema(df, *TABLES[table])

    def telemetry_around(self, crashes: Keys) -> DataFrame:
        """Read telemetry for the given ``VEHICLE_DAY_KEY`` values without a join, so extra rows may be included.

        Date and VIN predicates are pushed down to every source. A ``SignalStore`` is laid out to prune all other data;
        raw uploads are pruned wherever a file, row group or page contains no case variant of the VINs.
        """
        folder, _, name = self._source("telemetry").rstrip("/").rpartition("/")
        if (
            folder
            and name == SIGNAL_TABLE
            and (store := Store(self.spark, folder)).table(name).exists()
        ):
            return SignalStore(store).around(crashes)
        return crashes.bounded(self.read("telemetry")).filter(
            Vehicles.of(crashes).in_any_case
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        source = self._source(table)
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if "/" not in source:
            return conform_to_schema(reader.table(source), *TABLES[table])
        if is_file(self.spark, source):
            # The file stream source requires a folder or a glob, so express a single file as a glob.
            parent, _, name = source.rpartition("/")
            source = f"{parent}/{{{name}}}"
        return conform_to_schema(
            reader.schema(to_ddl(TABLES[table].layout)).parquet(source), *TABLES[table]
        )

    def _source(self, table: str) -> str:
        return self.sources.get(table, f"{self.folder}/{table}.parquet")
