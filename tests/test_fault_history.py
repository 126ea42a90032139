"""Tests for fault spells (active intervals) and snapshots, with hand-computed expected results."""

from fleetjolt.plans import fault_history
from tests.builders import (
    DAY,
    INVALID,
    NAN,
    T0,
    at,
    crashes,
    make_df,
    make_case_telemetry,
)
from tests.comparing import assert_same_rows

MINUTE_MS = 60_000


def make_fault_entry(
    entry_id: int, code: str, signal: str | None, del_flag: int = 0, model: str = "M"
) -> dict:
    base_fields = {
        "id": entry_id,
        "configuration_level": model,
        "dtc_number": code,
        "del_flag": del_flag,
    }
    return {
        **base_fields,
        "signal": signal,
        "dtc_root_cause": f"cause {entry_id}",
        "intelligent_analysis": "stop",
    }


def test_fault_spells_span_gaps_and_ignore_malformed_readouts(spark):
    # The truncated and malformed payloads are synthetic.
    payloads_by_offset = {
        -9 * MINUTE_MS: ['{"A":"x"}', '{"A":"x"}', '{"B":[]}'],
        -8 * MINUTE_MS: [None, "A/B", '{"C":', '["{"]', '{"C":1} junk'],
        -5 * MINUTE_MS: ['{"A":null,"A":7,"a":{"deep":1}}'],
        -5 * MINUTE_MS + 1: ["{}"],
        -1000: ["{}", '{"A":"x"}'],
        3 * MINUTE_MS: ['{"A":"x","B":"x"}'],
    }
    rows = make_case_telemetry(
        {
            "car": [
                at(dt, dtc_code=payload)
                for dt, payloads in payloads_by_offset.items()
                for payload in payloads
            ]
        }
    )
    rows += make_case_telemetry(
        {"CAR": [at(0, seq=90, crash_date=DAY + 1, dtc_code='{"A":1}')]}, crash=False
    )
    assert_same_rows(
        fault_history.compute_fault_spells(make_df(spark, "telemetry", rows))
        .drop("vin")
        .collect(),
        [
            (
                DAY,
                "A",
                1,
                T0 - 9 * MINUTE_MS,
                T0 - 5 * MINUTE_MS,
                2,
                T0 - 5 * MINUTE_MS + 1,
                9 * MINUTE_MS,
            ),
            (DAY, "A", 2, T0 - 1000, T0 + 3 * MINUTE_MS, 2, None, 1000),
            (
                DAY,
                "B",
                1,
                T0 - 9 * MINUTE_MS,
                T0 - 9 * MINUTE_MS,
                1,
                T0 - 5 * MINUTE_MS,
                9 * MINUTE_MS,
            ),
            (
                DAY,
                "B",
                2,
                T0 + 3 * MINUTE_MS,
                T0 + 3 * MINUTE_MS,
                1,
                None,
                -3 * MINUTE_MS,
            ),
            (
                DAY,
                "a",
                1,
                T0 - 5 * MINUTE_MS,
                T0 - 5 * MINUTE_MS,
                1,
                T0 - 5 * MINUTE_MS + 1,
                5 * MINUTE_MS,
            ),
            (DAY + 1, "A", 1, T0, T0, 1, None, None),
        ],
    )


def test_snapshot_captures_dictionary_signals_at_fault_onset(spark):
    onset_ms = -2 * MINUTE_MS
    rows = [
        at(-11 * MINUTE_MS, dtc_code='{"A":"BCP"}'),
        at(onset_ms - 10_001, lataccr=9),
        at(onset_ms - 10_000, vehspd=30, vcuhvst=1),
        at(onset_ms - 5, vehspd=40),
        at(onset_ms - 5, vehspd=INVALID),
        at(onset_ms, dtc_code='{"A":[],"GONE":"BCP"}', vehspd=NAN, vcuhvst=3),
        at(onset_ms + 1, vehspd=50),
        at(-6000, dtc_code='{"A":"BCP","B":null,"C":"EPS"}', vehicle_model="M"),
    ]
    signal_names = " VehSpd ,vehspd,,vcuhvst,LatAccr,position,impctevntsts"
    entries = [
        make_fault_entry(1, "A", "ambtraw"),
        make_fault_entry(2, "A", signal_names),
        make_fault_entry(3, "A", "", del_flag=1),
        make_fault_entry(4, "B", " , "),
    ]
    dictionary_df = make_df(
        spark,
        "dtc_dictionary",
        [*entries, make_fault_entry(5, "C", "vehspd", model="m")],
    )
    incidents = crashes(spark, {"CAR": rows})
    expected_fault_fields = (T0 + onset_ms, 2, "cause 2", "stop")
    assert_same_rows(
        fault_history.build_fault_snapshots(incidents, dictionary_df)
        .drop("vin", "crash_date")
        .collect(),
        [
            ("A", "vehspd", *expected_fault_fields, 30.0, T0 + onset_ms - 10_000),
            ("A", "vcuhvst", *expected_fault_fields, 3.0, T0 + onset_ms),
            *(
                ("A", name, *expected_fault_fields, None, None)
                for name in ("lataccr", "position", "impctevntsts")
            ),
            ("B", None, T0 - 6000, 4, "cause 4", "stop", None, None),
            ("C", None, T0 - 6000, None, None, None, None, None),
        ],
    )
    assert (
        fault_history.build_fault_snapshots(incidents, dictionary_df.limit(0))
        .filter("reading IS NULL")
        .count()
        == 3
    )
