"""Incrementally update the incidents and frames tables from streaming telemetry.

Both tables are keyed, so each batch upserts only the changed rows and replaying a batch is idempotent.
Days that many batches have written to are compacted while the stream runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetjolt.functions.sql import columns
from fleetjolt.functions.times import event_time
from fleetjolt.layouts import FRAME_KEY, VEHICLE_DAY_KEY
from fleetjolt.operators.frames import HAS_FRAME_KEY, filter_keyed_rows, merge_rows
from fleetjolt.operators.keys import Keys
from fleetjolt.operators.materialize import materialize
from fleetjolt.plans.incidents import IS_IMPACT
from fleetjolt.sources.store import Store
from fleetjolt.streaming.bundles import bundle_readings, explode_bundles
from fleetjolt.streaming.lateness import Lateness, with_event_time
from fleetjolt.streaming.quarantine import start_with_quarantine
from fleetjolt.streaming.retention import Retention
from fleetjolt.streaming.running import start

MOTION_SIGNALS = (
    "vehspd",
    "lonaccr",
    "lataccr",
    "brkpedlperct",
    "vcuaccrpedlrat",
    "vcuactgearlvr",
)

TIME_BUCKET_END = "ts | 65535"
"""Last millisecond of a roughly one-minute bucket. In-order frames share one state row per vehicle and bucket."""


def start_detecting_incidents(
    telemetry: DataFrame, store: Store, every: str | None = None
) -> list[StreamingQuery]:
    """Start the query that maintains the ``incidents`` table.

    Late rows must not be dropped, so impacts are tracked in the ``impact_frames`` table instead of in streaming
    state. Each batch is deduplicated by frame key before it is shuffled.
    """
    impact_frames = store.table("impact_frames")
    incidents = store.table("incidents")
    agg_exprs = columns(
        t0="min(ts)", last_impact_ts="max(ts)", impact_frames="count(*)"
    )
    retention = Retention(store, "impact_frames", "incidents")

    def upsert_incidents(batch_df: DataFrame, _batch_id: int) -> None:
        frames_df = materialize(batch_df.distinct())
        impact_frames.add_unseen(frames_df, FRAME_KEY)
        incidents.add(
            impact_frames.lookup(Keys.of(frames_df, VEHICLE_DAY_KEY))
            .groupBy(VEHICLE_DAY_KEY)
            .agg(*agg_exprs)
        )
        retention.after_batch()

    impacts_df = filter_keyed_rows(telemetry).filter(IS_IMPACT).select(FRAME_KEY)
    return [
        start(
            impacts_df.writeStream.foreachBatch(upsert_incidents),
            store,
            "incidents",
            every,
        )
    ]


def start_merging_frames(
    telemetry: DataFrame,
    store: Store,
    lateness: Lateness | str | None = None,
    signals: Sequence[str] = MOTION_SIGNALS,
    every: str | None = None,
    whole_rows: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Maintain the ``frames`` table, and write rows without a key to the ``unkeyed_telemetry`` Parquet folder.

    A frame accepts updates until the latest event time is ``lateness`` past it, and is then evicted from state; later
    updates go to the ``late_frame_rows`` table. If ``lateness`` is unset or the frame has a future timestamp, it
    accepts updates indefinitely.

    If ``telemetry`` is pruned to the columns that frames need, unkeyed rows are read from ``whole_rows``, a stream of
    the same rows in any order.
    """
    lateness = Lateness.of(lateness)
    keyed_df = filter_keyed_rows(telemetry).select("seq", *FRAME_KEY, *signals)
    use_bundles = bool(lateness and lateness.in_order)
    time_expr = f"({TIME_BUCKET_END})" if use_bundles else "ts"

    def merge_readings(readings_df: DataFrame) -> DataFrame:
        return merge_rows(
            readings_df, signals, carry=["read_at"], last_seq="max(seq)"
        ).drop("read_at")

    def build_frames(batch_df: DataFrame) -> DataFrame:
        return (
            merge_readings(
                explode_bundles(batch_df.repartition(*VEHICLE_DAY_KEY, "read_at"))
            )
            if use_bundles
            else batch_df
        )

    if use_bundles:
        bundles_df = with_event_time(
            bundle_readings(keyed_df, time_expr, last_of=signals),
            time_expr,
            "read_at",
            lateness,
        )
        updates_df = bundles_df.groupBy(*VEHICLE_DAY_KEY, "read_at").agg(
            *columns(readings="flatten(collect_list(readings))")
        )
    else:
        updates_df = merge_readings(
            with_event_time(keyed_df, time_expr, "read_at", lateness)
        )
    quarantine_inputs = (
        {"late_frame_rows": (keyed_df, event_time(time_expr))} if lateness else {}
    )
    whole_rows = telemetry if whole_rows is None else whole_rows
    unkeyed_writer = whole_rows.filter(f"NOT ({HAS_FRAME_KEY})").writeStream.format(
        "parquet"
    )
    return [
        start_with_quarantine(
            updates_df,
            quarantine_inputs,
            store,
            "frames",
            "update",
            every,
            build_frames,
        ),
        start(
            unkeyed_writer.option("path", store.path("unkeyed_telemetry")),
            store,
            "unkeyed_telemetry",
            every,
        ),
    ]
