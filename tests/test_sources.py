"""Tests for input tables, text lists, versioned tables and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetjolt.jobs import exports
from fleetjolt.layouts import CONFIG_LINES, TELEMETRY
from fleetjolt.session import CHECKPOINT_SETTING, new_run_folder, get_shared_folder
from fleetjolt.sources import text_lists
from fleetjolt.sources.store import Store
from fleetjolt.sources.versioned import VersionedTable
from fleetjolt.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    at,
    crashes,
    make_df,
    make_mapping_entry,
    make_case_telemetry,
)
from tests.comparing import assert_same_rows

KEY_VALUE_SCHEMA = {"k": "string", "value": "int"}
ANCHOR_SCHEMA = {"vin": "string", "crash_date": "int", "t0": "bigint"}


def test_catalog_table_is_conformed_to_telemetry_schema(spark):
    legacy_logger_sql = "SELECT 1 AS Seq, 'v' AS VIN, 2L AS Crash_Date, 3 AS TS, 1 AS ImpctEvntSts, 4.5 AS VehSpd, 0 AS extra"
    spark.sql(legacy_logger_sql).createOrReplaceTempView("old_logger")
    telemetry_df = Warehouse(spark, ".", {"telemetry": "old_logger"}).read("telemetry")
    assert telemetry_df.dtypes == list(TELEMETRY.items())
    assert telemetry_df.select("vin", "vehspd", "lonaccr").collect() == [
        ("v", 4.5, None)
    ]


def test_missing_key_columns_and_unknown_tables_raise(spark):
    spark.sql("SELECT 'v' AS vin").createOrReplaceTempView("keyless")
    with pytest.raises(ValueError, match="seq, crash_date, ts"):
        Warehouse(spark, ".", {"telemetry": "keyless"}).read("telemetry")
    with pytest.raises(ValueError, match="telemetri"):
        Warehouse(spark, ".", {"telemetri": "keyless"})


def test_warehouse_reads_versioned_table_as_input(spark, store):
    for description in ("old", "new"):
        store.table("dtc_mapping").replace(
            make_df(spark, "dtc_mapping", [make_mapping_entry(1, "A", description)])
        )
    mapping_df = Warehouse(spark, ".", {"dtc_mapping": store.path("dtc_mapping")}).read(
        "dtc_mapping"
    )
    assert [row.dtc_description_ch for row in mapping_df.collect()] == ["new"]


def test_list_file_preserves_line_order(spark, tmp_path):
    path = tmp_path / "recipients.txt"
    path.write_bytes("''b''\r\n a \n\n'值'\nb\n".encode())
    lists_df = text_lists.concat_lists(
        text_lists.read_list_file(spark, str(path), "team", "fallback")
    )
    assert lists_df.collect() == [("team", 5, "b, a ,,值,b", ",a,b,值")]


@pytest.mark.parametrize("name", ["absent.txt", "corrupt.txt.gz"])
def test_unreadable_list_file_falls_back_to_default(spark, tmp_path, name):
    # Simulate a corrupt file by writing plain text with a .gz extension.
    (tmp_path / "corrupt.txt.gz").write_text("plain text")
    lines_df = text_lists.read_list_file(
        spark, str(tmp_path / name), "team", "fallback"
    )
    assert text_lists.get_list_values(lines_df, "team").collect() == [
        ("team", "fallback")
    ]


def test_list_lookup_handles_short_long_and_missing_lists(spark):
    lines_df = (
        spark.range(100_002)
        .selectExpr("id", "IF(id = 0, 'one', 'long')", "'x'")
        .toDF(*CONFIG_LINES)
    )
    lists = text_lists.load_lists(lines_df, ["one", "long"])
    keys_df = make_df(
        spark, KEY_VALUE_SCHEMA, [("one",), ("long",), ("absent",), (None,)]
    )
    assert_same_rows(
        text_lists.with_list(keys_df, lists, "k", "value", "nobody").collect(),
        [
            ("one", "x"),
            ("long", ",".join("x" * 100_001)),
            ("absent", "nobody"),
            (None, "nobody"),
        ],
    )


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost task"):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "IF(id = 7, raise_error('lost task'), id) AS id"
            )
        )
    assert table.read().count() == 3
    table.replace(table.read().filter("id > 0"))
    assert table.read().count() == 2


def test_add_upserts_by_key_and_compaction_preserves_results(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), key=["upper(k)"])
    for rows in (
        [("a", 1), ("b", 1), (None, 1)],
        [("A", 2), ("c", 2)],
        [],
        [("c", 3), (None, 3)],
    ):
        table.add(make_df(spark, KEY_VALUE_SCHEMA, rows))
    expected = [("A", 2), ("b", 1), ("c", 3), (None, 3)]
    pre_compaction_df = table.read()
    table.compact(max_versions=4)
    assert table.superseded_folders() == []
    table.compact()
    assert len(table.superseded_folders()) == 4
    assert_same_rows(pre_compaction_df.collect(), expected)
    assert_same_rows(table.read().collect(), expected)


def test_compaction_rewrites_only_partitions_over_version_limit(spark, store):
    table = store.table("incidents")
    unchanged_rows = [("A", DAY + 1, 1), ("A", None, 1), ("A", 99_999_999, 1)]
    for rows in (
        [],
        [("A", DAY, 1), *unchanged_rows],
        [("A", DAY, 2)],
        [("B", DAY, 3)],
    ):
        table.add(make_df(spark, ANCHOR_SCHEMA, rows))
    Store(spark, store.folder, "crash_month").table("incidents").compact(max_versions=2)
    assert [folder.name for folder in Path(table.path).glob("*-compacted/*=*")] == [
        f"crash_day={DAY}"
    ]
    assert [int(Path(folder).name[:10]) for folder in table.superseded_folders()] == [
        1,
        3,
        4,
    ]
    assert_same_rows(
        table.read().collect(), [("A", DAY, 2), ("B", DAY, 3), *unchanged_rows]
    )


def test_published_table_is_readable_with_plain_spark(spark, store, tmp_path):
    expected_by_vin = {}
    for i, rows in enumerate(([], [("A", DAY, 1), ("B", DAY + 1, 1)], [("A", DAY, 2)])):
        store.table("incidents").add(make_df(spark, ANCHOR_SCHEMA, rows))
        expected_by_vin |= {row[0]: row for row in rows}
        folder = str(tmp_path / f"published-{i}")
        exports.publish_table(store, "incidents", folder, "published_incidents")
        assert_same_rows(
            spark.read.parquet(folder).select(*ANCHOR_SCHEMA).collect(),
            expected_by_vin.values(),
        )
        assert_same_rows(
            spark.table("published_incidents").collect(), expected_by_vin.values()
        )


def test_add_unseen_inserts_only_new_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.add_unseen(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), (None, 1)]), ["k"])
    assert table.add_unseen(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), (None, 2), ("b", 2)]), ["k"]
    ).collect() == [("b", 2)]
    assert table.read().count() == 3


def test_exports_are_partitioned_by_date_and_sorted(spark, tmp_path):
    cases = {"B": [at(5), at(-5)], "A": [at(1)]}
    telemetry_df = make_df(spark, "telemetry", make_case_telemetry(cases))
    requests_df = make_df(spark, "analysis_requests", [(1, "a", DAY)])
    assert (
        exports.export_requested_telemetry(
            telemetry_df, requests_df, str(tmp_path / "raw")
        ).count()
        == 2
    )
    assert (tmp_path / "raw" / f"crash_date={DAY}").is_dir()

    config_df = make_df(spark, "config_lines", [(1, "signals_shown", "vehspd")])
    exports.export_timelines(crashes(spark, cases), config_df, str(tmp_path / "series"))
    files = sorted((tmp_path / "series" / f"crash_date={DAY}").glob("*.parquet"))
    exported_rows = [
        row
        for path in files
        for row in spark.read.parquet(str(path)).select("vin", "ts").collect()
    ]
    assert len(exported_rows) == 5
    assert exported_rows == sorted(exported_rows)


def test_checkpoint_dir_is_used_for_runs_and_required_on_cluster(spark):
    assert Path(new_run_folder(spark, "job")).parent == Path(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
