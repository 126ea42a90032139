"""Shared query helpers for loading inputs and creating output stores."""

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.plans.incidents import Incidents
from fleetjolt.session import new_run_folder
from fleetjolt.sources.store import Store
from fleetjolt.sources.warehouse import Warehouse


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from ``folder``."""
    return Warehouse(spark, folder).read(name)


def load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder``, in the given order."""
    return [table(spark, folder, name) for name in names]


def load_incidents(spark: SparkSession, folder: str) -> Incidents:
    """Read the telemetry table from ``folder`` and detect incidents."""
    return Incidents.detect(table(spark, folder, "telemetry"))


def create_run_store(spark: SparkSession, job_name: str) -> Store:
    """Create an empty store for one job run, partitioned by month because no later batch looks up single days."""
    return Store(spark, new_run_folder(spark, job_name), "crash_month")
