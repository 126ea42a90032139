"""Tests that scans skip unrequested vehicles and match every case variant of the requested VINs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetjolt.layouts import CRASH_KEY
from fleetjolt.operators.keys import Keys
from fleetjolt.sources import vehicles
from fleetjolt.sources.signal_store import SignalStore
from fleetjolt.sources.vehicles import MAX_PREFIXES, Vehicles, expand_case_prefixes
from fleetjolt.sources.warehouse import Warehouse
from tests.builders import DAY, make_df, make_steady_fleet
from tests.measuring import collect_plan_metric


def make_request_keys(spark, *vins: str | None) -> Keys:
    requests = [(request_id, vin, DAY) for request_id, vin in enumerate(vins)]
    return Keys.of(make_df(spark, "analysis_requests", requests), CRASH_KEY)


def test_mixed_case_prefixes_end_at_first_case_change():
    assert expand_case_prefixes(["BC1D2"]) == [
        "BC1D2",
        "BC1d",
        "Bc",
        "bC",
        "bc1D",
        "bc1d2",
    ]
    assert expand_case_prefixes(["B1", "B12"]) == ["B1", "b1"]
    assert expand_case_prefixes(["I"]) == ["I", "i", "ı"]
    assert expand_case_prefixes(["1É2"]) == ["1"]
    assert expand_case_prefixes([""]) == [""]
    assert expand_case_prefixes([]) == []


def test_prefixes_are_truncated_for_large_vin_sets():
    assert expand_case_prefixes(f"B{i}" for i in range(700_000, 702_000)) == [
        f"{letter}{i}" for letter in "Bb" for i in range(7000, 7020)
    ]
    assert expand_case_prefixes(map(chr, range(ord(" "), ord("Z")))) == [""]


@settings(deadline=None)
@given(st.lists(st.text("aAfFiIsS19 'ßıſﬁǰéµ", max_size=60) | st.text(), max_size=30))
def test_prefixes_are_bounded_and_cover_all_case_variants(vins):
    prefixes = tuple(expand_case_prefixes(vin.upper() for vin in vins))
    assert len(prefixes) <= MAX_PREFIXES
    assert all(vin.startswith(prefixes) for vin in vins)


def test_prefixes_cover_all_characters_spark_uppercases_to_ascii(spark):
    code_points_df = spark.range(0x110000).filter("id NOT BETWEEN 55296 AND 57343")
    chars_df = code_points_df.selectExpr(
        "decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32') AS small"
    )
    case_pairs_df = chars_df.selectExpr("small", "upper(small) AS capital").filter(
        "capital <> small AND ascii(capital) < 128"
    )
    case_pairs = case_pairs_df.collect()
    assert len(case_pairs) > 26 and all(
        lower in expand_case_prefixes([upper]) for lower, upper in case_pairs
    )


@pytest.mark.parametrize("most", [1000, 1])
def test_vins_with_special_characters_match_case_insensitively(
    spark, monkeypatch, most
):
    monkeypatch.setattr(vehicles, "MAX_SOUGHT_VEHICLES", most)
    expected_vins = ["kiss1", "Kıß1", "KISs1", "k'\\%_", "Kéb"]
    vins_df = spark.createDataFrame(
        [(vin,) for vin in [*expected_vins, "other", None]], "vin string"
    )
    requested_vehicles = Vehicles.of(
        make_request_keys(spark, "KISS1", "K'\\%_", "kÉB", None)
    )
    assert [
        vin for (vin,) in vins_df.filter(requested_vehicles.in_any_case).collect()
    ] == expected_vins
    assert vins_df.filter(
        Vehicles.of(make_request_keys(spark, None)).in_any_case
    ).isEmpty()


def test_single_vin_filter_is_pushed_down_to_raw_telemetry_scan(spark, tmp_path):
    # Each file holds complete uploads with unsorted upper- and lowercase VINs, so min/max statistics cannot prune it.
    fleet_df = make_steady_fleet(spark, vehicles=400, seconds=250).select(
        "seq", "vin", "crash_date", "ts", "impctevntsts"
    )
    fleet_df.repartition(20, fleet_df.seq % 400).write.parquet(
        str(tmp_path / "telemetry.parquet")
    )
    vehicle_df = (
        Warehouse(spark, str(tmp_path))
        .telemetry_around(make_request_keys(spark, "cAr250"))
        .select("vin")
    )
    assert (
        sum(collect_plan_metric(vehicle_df, "Scan parquet", "numOutputRows"))
        <= 100_000 / 10
    )
    matched_vins = [vin for (vin,) in vehicle_df.collect()]
    assert len(matched_vins) == 250 and set(matched_vins) == {"CAR250", "car250"}


def test_signal_store_falls_back_to_range_filter_above_vin_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr(vehicles, "MAX_SOUGHT_VEHICLES", 5)
    store.table("signals").add(
        make_steady_fleet(spark, vehicles=400, seconds=1000).filter("vin = upper(vin)")
    )
    vin_range_df = (
        SignalStore(store)
        .around(make_request_keys(spark, *(f"car{i}" for i in range(250, 260))))
        .select("vin")
    )
    assert (
        sum(collect_plan_metric(vin_range_df, "Scan parquet", "numOutputRows"))
        <= 400_000 / 8
    )
    assert {vin for (vin,) in vin_range_df.collect()} == {
        f"CAR{i}" for i in range(250, 260)
    }
