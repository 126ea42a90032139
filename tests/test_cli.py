"""Tests that each CLI command runs its job and writes its output."""

import pytest

from fleetjolt.cli import main
from tests.builders import (
    DAY,
    at,
    collect_by_case,
    deliver,
    write_small_fleet,
    make_case_telemetry,
)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("backfill 1 --weather", "reports"),
        ("refresh-recipients 2 --list-file absent.txt", "reports"),
        ("register-categories", "report_categories"),
        ("migrate-reports", "reports"),
        ("maintain-reports 2", "reports"),
        ("load-dictionary", "dtc_dictionary"),
        ("refresh-mapping", "dtc_mapping"),
        ("analyse-sales 2002-01-01", "customer_values"),
        ("cluster-vectors --k 3", "vector_clusters"),
        ("stream incidents --files-per-batch 1", "incidents"),
    ],
)
def test_job_command_writes_table(samples, store, command, table):
    main(
        [*command.split(), "--data", str(samples / "sf0.001"), "--store", store.folder]
    )
    assert store.table(table).read().count() > 0


@pytest.mark.parametrize(
    "command", ["query first_impact --output", "extract-telemetry", "export-timelines"]
)
def test_export_command_writes_parquet(spark, samples, tmp_path, command):
    output_path = str(tmp_path / "output")
    main([*command.split(), output_path, "--data", str(samples / "sf0.001")])
    assert spark.read.parquet(output_path).count() > 0


def test_extract_vehicle_exports_loaded_telemetry(spark, store, tmp_path):
    main(
        [
            "load-telemetry",
            "--data",
            write_small_fleet(tmp_path),
            "--store",
            store.folder,
        ]
    )
    main(
        [
            "extract-vehicle",
            "crashed",
            str(DAY),
            str(tmp_path / "output"),
            "--store",
            store.folder,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "output")).count() == 2


def test_no_data_request_is_reported_after_late_telemetry_arrives(
    store, tmp_path, capsys
):
    path_args = ["--data", write_small_fleet(tmp_path), "--store", store.folder]
    main(["report", "crashed", str(DAY), "2", *path_args])
    assert f"Vehicle CRASHED crashed on {DAY}" in capsys.readouterr().out
    main(["report", "DELAYED", str(DAY), "2", *path_args])
    assert "no_data" in capsys.readouterr().out

    impact = at(0, seq=200, impctevntsts=1, vid="id", warning_id="w-DELAYED")
    deliver(
        tmp_path,
        telemetry=make_case_telemetry(
            {"delayed": [impact], "CRASHED": [at(-1, seq=201, vehspd=70)]}, crash=False
        ),
    )
    main(
        [
            "refresh-reports",
            str(tmp_path / "telemetry.parquet" / "0001.parquet"),
            *path_args,
        ]
    )

    assert [row.outcome for row in store.table("answers").read().collect()] == [
        "reported",
        "reported",
    ]
    assert sorted(row.report_id for row in store.table("outbox").read().collect()) == [
        "w-CRASHED",
        "w-DELAYED",
    ]
    assert collect_by_case(store.table("reports").read(), "prev_vehspd") == {
        "crashed": 70,
        "delayed": None,
    }
