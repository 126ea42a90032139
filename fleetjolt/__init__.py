"""Crash analytics over vehicle telemetry, on Apache Spark."""

from fleetjolt.plans.incidents import Incidents, Measures
from fleetjolt.rules import Rules, Span
from fleetjolt.session import build_session
from fleetjolt.sources.signal_store import SignalStore
from fleetjolt.sources.store import Store
from fleetjolt.sources.warehouse import Warehouse

__all__ = [
    "Incidents",
    "Measures",
    "Rules",
    "SignalStore",
    "Span",
    "Store",
    "Warehouse",
    "build_session",
]
