"""Tests that sketch-based statistics match the exact values within their stated error bounds."""

import json
import math
from bisect import bisect_left, bisect_right

from fleetjolt.plans import fleet
from fleetjolt.queries.catalog import QUERIES
from tests.builders import INVALID, NAN, make_df
from tests.comparing import assert_same_rows, run_duckdb_query


def test_percentiles_are_observed_values_within_rank_error_bound(spark, samples):
    data_dir = samples / "sf0.01"
    _, telemetry_rows = run_duckdb_query(
        data_dir,
        f"SELECT vehicle_model, {', '.join(fleet.THRESHOLD_SIGNALS)} FROM telemetry",
    )
    readings_by_key = {}
    for model, *values in telemetry_rows:
        for signal, value in zip(fleet.THRESHOLD_SIGNALS, values, strict=True):
            if value is not None and not math.isnan(value) and value != INVALID:
                readings_by_key.setdefault(
                    ("unknown" if model in (None, "-10000") else model, signal), []
                ).append(value)

    rows = QUERIES["signal_percentiles"](spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in rows) == sorted(readings_by_key)
    for row in rows:
        values = sorted(readings_by_key[row[:2]])
        assert row.readings == len(values)
        for name, quantile in fleet.QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.001) * len(values) + 1
            assert upper_rank >= (quantile - 0.001) * len(values) - 1


def test_percentiles_skip_invalid_readings_and_group_unknown_models(spark):
    readings = [
        ("M", 5),
        ("M", 5),
        ("M", 9),
        ("M", NAN),
        ("M", INVALID),
        (None, 1),
        ("-10000", 1),
        ("silent", None),
    ]
    telemetry_df = make_df(
        spark,
        "telemetry",
        [{"vehicle_model": model, "vehspd": speed} for model, speed in readings],
    )
    assert_same_rows(
        fleet.signal_percentiles(telemetry_df).collect(),
        [
            ("M", "vehspd", 3, 5.0, 5.0, 9.0, 9.0),
            ("unknown", "vehspd", 2, 1.0, 1.0, 1.0, 1.0),
        ],
    )


def test_affected_vehicle_estimate_is_close_to_exact_count(spark, samples):
    data_dir = samples / "sf0.01"
    occurrences_by_key = {}
    for vin, day, ts, dtc_json in run_duckdb_query(
        data_dir, "SELECT vin, crash_date, ts, dtc_code FROM telemetry"
    )[1]:
        try:
            faults = json.loads(dtc_json or "")
        except ValueError:
            continue
        if isinstance(faults, dict) and None not in (vin, day, ts):
            for key in (
                (code, period) for code in faults for period in (str(day // 100), "all")
            ):
                occurrences_by_key.setdefault(key, []).append((ts, vin.upper()))

    rows = QUERIES["fault_reach"](spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in rows) == sorted(occurrences_by_key)
    for row in rows:
        timestamps, vins = zip(*occurrences_by_key[row[:2]], strict=True)
        assert (row.first_ts, row.last_ts) == (min(timestamps), max(timestamps))
        assert abs(row.vehicles - len(set(vins))) <= max(2, 0.05 * len(set(vins)))


def test_affected_vehicle_estimate_is_accurate_at_high_cardinality(spark):
    telemetry_df = spark.range(60_000).selectExpr(
        "IF(id = 0, '', string(id % 40000)) AS vin",
        "20240101 + int(id div 30000) * 100 AS crash_date",
        "id AS ts",
        """IF(id = 0, '{"RARE":[]}', '{"COMMON":null}') AS dtc_code""",
    )
    vehicle_counts = {
        row[:2]: row.vehicles for row in fleet.fault_reach(telemetry_df).collect()
    }
    assert vehicle_counts["RARE", "all"] == 1
    assert abs(vehicle_counts["COMMON", "202402"] - 30_000) <= 1_500
    assert abs(vehicle_counts["COMMON", "all"] - 40_000) <= 2_000
