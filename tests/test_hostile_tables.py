"""Verify queries against their reference SQL on synthetic telemetry far dirtier than the samples, and on empty tables."""

import json
import random
from dataclasses import astuple

import pytest

from fleetjolt.layouts import SIGNALS, TELEMETRY
from fleetjolt.queries.catalog import QUERIES
from fleetjolt.rules import DEFAULT_RULES, Span
from fleetjolt.sources.warehouse import TABLES
from tests.builders import DAY, INVALID, NAN, T0, deliver, make_mapping_entry
from tests.comparing import assert_matches_reference_sql

SPAN_BOUNDARIES = sorted(
    {
        bound
        for span in vars(DEFAULT_RULES).values()
        if isinstance(span, Span)
        for bound in astuple(span)
    }
)
THRESHOLDS = (0.01, 0.1, 0.4, 0.8, 1, 20, 80, 175, 228, 440, 450)
EDGE_CASE_VALUES = {
    "double": [
        *THRESHOLDS,
        *(threshold + 0.005 for threshold in THRESHOLDS),
        -1,
        -20,
        -2.675,
        0,
        300,
        NAN,
        NAN,
        INVALID,
    ],
    "int": [0, 1, 2, 2, 2, 3, 3, 6, 9, 11, 19, INVALID],
    "string": [
        "M",
        "M",
        "M",
        "m",
        "",
        " ",
        "-",
        "甲市-乙区",
        "甲省-乙市",
        "nan",
        "-10000",
        "-10000.0",
    ],
}
CONTROLLERS = ["BCP", "EPS", "REDS2", "eps", "", None]


def make_edge_case_row(rng: random.Random, seq: int) -> dict:
    vehicle = int(rng.expovariate(1 / 12))
    dt = rng.choice(
        [
            rng.choice(SPAN_BOUNDARIES) + rng.choice([-1, 0, 1]),
            500 * rng.randint(-24, 8),
        ]
    )
    faults = {
        rng.choice("ABCDa阀"): rng.choice([*CONTROLLERS, CONTROLLERS, []])
        for _ in range(2)
    }
    row = {
        "seq": seq,
        "vin": rng.choice([f"CAR{vehicle}", f"car{vehicle}"]),
        "vid": f"id{vehicle}",
        "warning_id": f"w{vehicle}",
        "crash_date": DAY,
        "ts": T0 + dt,
        "impctevntsts": rng.choice([0, 1]) if dt >= 0 else rng.choice([0, 2, INVALID]),
        "dtc_code": rng.choice(
            [json.dumps(faults), json.dumps(faults)[:-1], "A/B", *[None] * 5]
        ),
        **{
            signal: rng.choice(EDGE_CASE_VALUES[TELEMETRY[signal]])
            for signal in SIGNALS
            if rng.random() < 0.6
        },
    }
    return {
        name: value
        for name, value in row.items()
        if name == "seq" or rng.random() > 0.02
    }


@pytest.fixture(scope="module")
def hostile(tmp_path_factory) -> str:
    rng = random.Random(5)
    rows = [
        make_edge_case_row(rng, seq) for seq in rng.sample(range(-(10**6), 10**6), 3000)
    ]
    descriptions = zip("AABC阀", ["old", 'new "阀"', "", None, " "], strict=True)
    populated_tables = {
        "telemetry": rows + rng.sample(rows, 300),
        "dtc_mapping": [
            make_mapping_entry(index, *entry)
            for index, entry in enumerate(descriptions)
        ],
        "crash_alarms": [
            ("w", f"car{vehicle}", None, T0 + dt)
            for vehicle in range(20)
            for dt in SPAN_BOUNDARIES
        ],
    }
    return deliver(
        tmp_path_factory.mktemp("hostile"),
        **{**dict.fromkeys(TABLES, ()), **populated_tables},
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return deliver(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.mark.parametrize(
    "name",
    [
        "merge_frames",
        "valid_readings",
        "last_valid",
        "late_data_refresh",
        "crash_report",
        "assistance_outcomes",
        "damage_by_direction",
        "crash_induced_faults",
    ],
)
def test_query_matches_reference_sql_on_dirty_telemetry(spark, hostile, name):
    assert_matches_reference_sql(QUERIES[name](spark, hostile), hostile, name)


@pytest.mark.parametrize(
    "name",
    [
        "scan_telemetry",
        "incident_timeline",
        "backfill_reports",
        "load_dtc_dictionary",
        "stream_incident_window",
        "stream_first_impact",
        "repurchase_cycle",
        "assign_clusters",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty, name):
    assert_matches_reference_sql(QUERIES[name](spark, empty), empty, name)
