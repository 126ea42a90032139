"""Verify that the cost of opening a table does not grow with the number of runs that have written to it."""

from pathlib import Path

import pytest

from fleetjolt.cli import main
from fleetjolt.sources import shelves
from fleetjolt.sources.store import Store
from fleetjolt.streaming import retention
from tests.builders import DAY, write_small_fleet, make_df
from tests.comparing import assert_same_rows

ANCHOR_SCHEMA = {"vin": "string", "crash_date": "int", "t0": "bigint"}


@pytest.fixture
def listed(monkeypatch) -> list[str]:
    """Record every entry returned by directory listings."""
    entries = []
    original_matching_names = shelves.matching_names

    def record_listing(*args) -> list[str]:
        entries.extend(names := original_matching_names(*args))
        return names

    monkeypatch.setattr(shelves, "matching_names", record_listing)
    return entries


def make_folders(base_dir: Path, count: int) -> list[str]:
    paths = [None]
    for _ in range(count):
        paths.append(shelves.next_folder_path(paths[-1], "added"))
        (base_dir / paths[-1]).mkdir(parents=True)
    return paths[1:]


def test_paths_sort_in_version_order_and_traversal_finds_all(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shelves, "SHELF_SIZE", 3)
    paths = make_folders(tmp_path, 40)
    assert paths == sorted(paths)
    assert list(shelves.iter_newest_first(spark, str(tmp_path))) == paths[::-1]
    assert list(shelves.iter_newest_first(spark, str(tmp_path / "absent"))) == []


def test_finding_latest_version_lists_bounded_number_of_entries(
    spark, tmp_path, listed
):
    paths = make_folders(tmp_path, 12_345)
    assert next(shelves.iter_newest_first(spark, str(tmp_path))) == paths[-1]
    assert len(listed) < 3 * shelves.SHELF_SIZE


def test_job_restarted_every_batch_does_not_list_old_version_directories(
    spark, store, listed, monkeypatch
):
    monkeypatch.setattr(shelves, "SHELF_SIZE", 3)
    monkeypatch.setattr(retention, "MAX_TABLE_VERSIONS", 2)
    for batch_id in range(11):
        listed.clear()
        reopened_store = Store(spark, store.folder)
        reopened_store.table("incidents").add(
            make_df(spark, ANCHOR_SCHEMA, [("AB"[batch_id % 2], DAY, batch_id)])
        )
        retention.Retention(reopened_store, "incidents").after_batch()
    listed_versions = {int(name[:10]) for name in listed if name[0].isdigit()}
    assert max(listed_versions) == 14 and listed_versions.isdisjoint(range(3, 12))
    assert len(store.table("incidents").versions()) == 14
    assert len(store.table("incidents").superseded_folders()) == 11
    assert_same_rows(
        store.table("incidents").read().collect(), [("A", DAY, 10), ("B", DAY, 9)]
    )


def test_table_with_flat_directory_layout_recovers_from_failed_write(
    spark, store, monkeypatch
):
    table = store.table("incidents")
    for t0 in range(3):
        table.add(make_df(spark, ANCHOR_SCHEMA, [("A", DAY, t0), ("B", DAY, t0)]))
    monkeypatch.setattr(shelves, "SHELF_SIZE", 2)
    Path(table.path, shelves.next_folder_path(table.versions()[-1], "full")).mkdir(
        parents=True
    )
    assert_same_rows(table.read().collect(), [("A", DAY, 2), ("B", DAY, 2)])
    table.add(make_df(spark, ANCHOR_SCHEMA, [("A", DAY, 3)]))
    assert_same_rows(table.read().collect(), [("A", DAY, 3), ("B", DAY, 2)])


def test_single_requests_compact_their_output_tables(
    tmp_path, store, monkeypatch, capsys
):
    monkeypatch.setattr(retention, "MAX_TABLE_VERSIONS", 1)
    write_small_fleet(tmp_path)
    for vin in ("crashed", "UNHARMED"):
        main(
            [
                "report",
                vin,
                str(DAY),
                "2",
                "--data",
                str(tmp_path),
                "--store",
                store.folder,
            ]
        )
    stdout = capsys.readouterr().out
    assert stdout.count("reported") == stdout.count("no_data") == 1
    assert len(store.table("answers").read().inputFiles()) == 1
