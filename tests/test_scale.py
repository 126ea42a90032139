"""Verify that query plans scale to large and skewed data."""

import re
from pathlib import Path

import pytest

from fleetjolt.jobs.reports import ReportService
from fleetjolt.operators.frames import merge_frames
from fleetjolt.operators.keys import Keys
from fleetjolt.operators.kmeans import fit_centroids
from fleetjolt.operators.materialize import (
    BROADCAST_SETTING,
    broadcast_limit,
    prepare_lookup,
    materialize,
)
from fleetjolt.plans import kinematics, late_data, occupants, safety
from fleetjolt.plans.incidents import Incidents, prune_by_dates
from fleetjolt.queries.catalog import QUERIES
from fleetjolt.session import CHECKPOINT_SETTING
from fleetjolt.sources.warehouse import TABLES, Warehouse, conform_to_schema
from tests.builders import (
    DAY,
    at,
    deliver,
    write_small_fleet,
    make_df,
    make_case_telemetry,
)
from tests.comparing import assert_matches_reference_sql, assert_same_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def corrupt_files(paths) -> None:
    """Overwrite files with invalid Parquet so that any job reading them fails."""
    assert [path.write_text("not Parquet") for path in paths]


def test_measures_share_two_pruned_scans_without_python_udfs(spark, samples, plan_of):
    incidents = Incidents.detect(
        Warehouse(spark, str(samples / "sf0.001")).read("telemetry")
    )
    plan = plan_of(
        incidents.measure(
            kinematics.envelope, safety.response, kinematics.style, occupants.doors
        )
    )
    assert plan.count("FileScan") == 2
    assert "dtc_code" not in plan
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(ts\)", plan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_merge_frames_shuffles_signals_once_and_joins_only_duplicate_frames(
    spark, samples, plan_of
):
    plan = plan_of(
        merge_frames(Warehouse(spark, str(samples / "sf0.001")).read("telemetry"))
    )
    signals_plan, duplicates_plan = re.split(r"FileScan.*\n", plan)[:2]
    assert signals_plan.count("Exchange") == 1
    assert (
        re.search(r"Filter \(count#\w+ > 1\)", duplicates_plan)
        and "vehspd" not in duplicates_plan
    )
    assert not re.search("collect_|Broadcast", plan)


def test_requests_prune_unrequested_date_partitions(spark, tmp_path, plan_of):
    source_df = make_df(
        spark, "telemetry", make_case_telemetry({"CAR": [at(1, crash_date=DAY + 1)]})
    )
    source_df.write.partitionBy("crash_date").parquet(
        str(tmp_path / "telemetry.parquet")
    )
    requests_df = make_df(spark, "analysis_requests", [(1, "CAR", DAY)])
    incidents = Incidents.detect(
        Warehouse(spark, str(tmp_path)).read("telemetry"), only=requests_df
    )
    assert re.search(
        rf"PartitionFilters: \[[^]]*{DAY}",
        plan_of(kinematics.pre_impact_envelope(incidents)),
    )


@pytest.mark.parametrize(
    ("limit", "size", "broadcast"), [("2m", 2 << 20, True), ("100kb", 102_400, False)]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, configure, plan_of, limit, size, broadcast
):
    configure({BROADCAST_SETTING: limit})
    assert broadcast_limit(spark) == size
    wide_df = spark.range(1000).selectExpr(
        "id", "repeat(string(id % 10), 1000) AS text"
    )
    assert (
        "BroadcastHashJoin"
        in plan_of(spark.range(10**7).join(prepare_lookup(wide_df), "id"))
    ) == broadcast


def test_prunes_partitions_for_any_number_of_requested_dates(spark, tmp_path):
    source_df = make_df(
        spark,
        "telemetry",
        make_case_telemetry({"CAR": [at(1, crash_date=DAY + 1), at(2, crash_date=77)]}),
    )
    source_df.write.partitionBy("crash_date").parquet(
        str(tmp_path / "telemetry.parquet")
    )
    telemetry_df = Warehouse(spark, str(tmp_path)).read("telemetry")
    corrupt_files(tmp_path.glob(f"*/crash_date={DAY + 1}/*.parquet"))
    past_date_expr = "int(date_format(DATE '2024-01-01' - int(id), 'yyyyMMdd'))"
    dates_df = spark.range(6000).selectExpr(
        f"explode(array({past_date_expr}, int(id))) AS crash_date"
    )
    assert sorted(
        row.crash_date for row in prune_by_dates(telemetry_df, dates_df).collect()
    ) == [77, DAY]


def test_keyed_table_lookup_reads_only_matching_date_partitions(spark, store):
    table = store.table("incidents")
    schema = {"vin": "string", "crash_date": "int", "t0": "bigint"}
    table.add(
        make_df(spark, schema, [("A", DAY, 1), ("A", DAY + 1, 1), ("A", None, 1)])
    )
    table.add(make_df(spark, schema, [("A", DAY, 2), ("B", DAY, 2)]))
    matched_df = table.lookup(
        Keys.of(make_df(spark, schema, [("A", DAY), ("A", None)]), table.key)
    )
    assert {Path(path).parent.name for path in matched_df.inputFiles()} == {
        f"crash_day={DAY}",
        "crash_day=0",
    }
    assert_same_rows(matched_df.collect(), [("A", DAY, 2), ("A", None, 1)])


def test_request_has_fixed_checkpoint_count_and_skips_other_date_partitions(
    spark, store, tmp_path, monkeypatch
):
    service = ReportService(Warehouse(spark, write_small_fleet(tmp_path)), store)
    df_class = type(spark.range(0))
    checkpoint_inputs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoint_inputs.append(df.inputFiles()) or original_checkpoint(df),
    )
    for request_id, date in enumerate((DAY + 1, DAY, DAY)):
        checkpoint_inputs.clear()
        service.answer(
            make_df(
                spark, "analysis_requests", [(request_id, "crashed", date, request_id)]
            )
        )
        assert len(checkpoint_inputs) == 10
        assert (
            sum("telemetry.parquet" in "".join(files) for files in checkpoint_inputs)
            == 1
        )
        corrupt_files(Path(store.folder).glob(f"*/*/crash_day={DAY + 1}/*.parquet"))
    assert len(list(Path(store.folder).glob(f"reports/*/crash_day={DAY + 1}"))) == 1


def test_materialized_df_is_independent_of_source_and_executor_storage(spark, tmp_path):
    telemetry_df = Warehouse(
        spark, deliver(tmp_path, telemetry=make_case_telemetry({"CAR": []}))
    ).read("telemetry")
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(telemetry_df.groupBy("vin").count())
    (tmp_path / "telemetry.parquet" / "0000.parquet").write_bytes(b"")
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.collect() == [("CAR", 1)]


def test_skewed_duplicates_are_split_in_join_and_merged_before_next_shuffle(
    spark, configure, plan_of
):
    configure(
        {
            BROADCAST_SETTING: "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    skewed_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "least(id, 100) AS seq",
        "string(seq) AS vin",
        f"{DAY} AS crash_date",
        "seq AS ts",
        "1 AS impctevntsts",
    )
    result_df = kinematics.signed_peaks(
        Incidents.detect(conform_to_schema(skewed_df, *TABLES["telemetry"]))
    )
    assert len(result_df.collect()) == 101
    assert "skew=true" in plan_of(result_df)


def test_kmeans_scans_source_twice_regardless_of_iteration_count(spark, monkeypatch):
    monkeypatch.setattr("fleetjolt.operators.kmeans.MLLIB_ITERATIONS", 1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    points_df = spark.range(0, 40, 1, 2).selectExpr(
        "id", "array(double(id % 2 * 100 + id div 20)) AS point"
    )
    centroids = fit_centroids(
        points_df.mapInArrow(count_rows, points_df.schema), ["id"], "point", 2, 1
    )
    assert [x for (x,) in centroids] == pytest.approx([0.5, 100.5])
    assert rows_read.value == 2 * 40


def test_filters_to_impact_window_before_joining_late_rows(spark, samples, plan_of):
    telemetry_df = Warehouse(spark, str(samples / "sf0.001")).read("telemetry")
    plan = plan_of(
        late_data.detect_incidents_without_late_rows(
            telemetry_df, spark.range(10).toDF("seq")
        ).telemetry
    )
    last_join_keys, first_join_keys = re.findall(r"Join \[(.*?)\]", plan)
    assert last_join_keys.startswith("seq") and "_bucket" in first_join_keys


@pytest.mark.parametrize(
    "name",
    ["crash_report", "last_valid", "missing_telemetry_alerts", "backfill_reports"],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, samples, configure, name
):
    configure({BROADCAST_SETTING: "-1", "spark.sql.session.timeZone": "Asia/Kolkata"})
    data_dir = samples / "sf0.001"
    assert_matches_reference_sql(QUERIES[name](spark, str(data_dir)), data_dir, name)
