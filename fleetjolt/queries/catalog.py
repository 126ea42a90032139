"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.queries import (
    faults,
    fleet,
    publishing,
    reports,
    sales,
    signals,
    streams,
    telemetry,
    vectors,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        telemetry,
        signals,
        faults,
        reports,
        publishing,
        fleet,
        streams,
        sales,
        vectors,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
"""All public functions defined in the query modules, keyed by name."""
