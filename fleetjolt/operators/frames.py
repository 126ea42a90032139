"""Merge raw telemetry rows into frames.

A logger may split the signals for one timestamp across several rows, correct them later or resend them. A *frame*
is the merged record for one vehicle and timestamp. Every operator here partitions by time as well as by vehicle, and
pre-aggregates large groups before the shuffle, so neither high-volume vehicles nor duplicates cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetjolt.functions.readings import is_sentinel, merged_reading
from fleetjolt.functions.sql import array_of, columns, literal, named_struct
from fleetjolt.layouts import FRAME_KEY, SIGNALS, VEHICLE_DAY_KEY
from fleetjolt.operators.ordered import first_per_key
from fleetjolt.operators.slices import TASK_COLUMN, per_frame

FRAME_COLUMNS = ("vid", "warning_id", "impctevntsts", "impctevntsts_ts", *SIGNALS)
HAS_FRAME_KEY = " AND ".join(f"{name} IS NOT NULL" for name in FRAME_KEY)


def normalize_vin(rows: DataFrame) -> DataFrame:
    """Uppercase the VIN to match the format used in all keys."""
    return rows.withColumn("vin", expr("upper(vin)"))


def filter_keyed_rows(telemetry: DataFrame) -> DataFrame:
    """Keep rows with a non-null vehicle, day and timestamp, and normalize their VIN."""
    return normalize_vin(telemetry.filter(HAS_FRAME_KEY))


def merge_rows(
    rows: DataFrame,
    signals: Sequence[str],
    carry: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Merge keyed rows into one frame per vehicle and timestamp, keeping the last value received for each signal.

    ``carry`` lists pass-through columns that are constant within a frame, and ``extra_aggs`` adds aggregates.
    """
    aggregates = columns(
        **extra_aggs, **{signal: merged_reading(signal) for signal in signals}
    )
    if not aggregates:
        return rows.select(*FRAME_KEY, *carry).distinct()
    return rows.groupBy(*FRAME_KEY, *carry).agg(*aggregates)


def merge_frames(telemetry: DataFrame) -> DataFrame:
    """Merge telemetry into frames, each with its number of distinct source rows.

    A distinct count in the same aggregation would shuffle all signals a second time. Instead, all rows are counted,
    and a separate pass over only the keys corrects the few frames that contain duplicates.
    """
    return per_frame(filter_keyed_rows(telemetry), _merge_frames_with_counts)


def _merge_frames_with_counts(rows: DataFrame) -> DataFrame:
    key = [*FRAME_KEY, TASK_COLUMN]
    duplicates = rows.groupBy(*key, "seq").count().filter("count > 1")
    duplicate_counts = duplicates.groupBy(key).agg(*columns(copies="sum(count - 1)"))
    return (
        merge_rows(rows, FRAME_COLUMNS, carry=[TASK_COLUMN], all_rows="count(*)")
        .join(duplicate_counts.hint("merge"), key, "left")
        .selectExpr(
            *FRAME_KEY, "all_rows - coalesce(copies, 0) AS source_rows", *FRAME_COLUMNS
        )
    )


def deduplicate_by_first_arrival(telemetry: DataFrame) -> DataFrame:
    """Keep the first row received for each vehicle and timestamp, without merging or masking values."""
    return per_frame(
        filter_keyed_rows(telemetry),
        lambda rows: first_per_key(rows, [*FRAME_KEY, TASK_COLUMN], "seq").drop(
            TASK_COLUMN
        ),
    )


def merge_code_lists(telemetry: DataFrame) -> DataFrame:
    """Merge the ``A/B/C`` fault code lists from older loggers into one sorted, deduplicated list per frame.

    Few rows contain such a list, so the expensive ``collect_set`` aggregation runs only on those.
    """
    rows = filter_keyed_rows(telemetry)
    code_lists = (
        rows.filter("dtc_code <> '' AND NOT startswith(dtc_code, '{')")
        .selectExpr(*FRAME_KEY, "explode(split(dtc_code, '/')) AS code")
        .groupBy(FRAME_KEY)
        .agg(*columns(found="sort_array(collect_set(nullif(code, '')))"))
    )
    return (
        rows.select(FRAME_KEY)
        .distinct()
        .join(code_lists, FRAME_KEY, "left")
        .selectExpr(
            *FRAME_KEY,
            "concat_ws('/', found) AS codes",
            "coalesce(array_size(found), 0) AS code_count",
        )
    )


def summarize_reading_quality(telemetry: DataFrame) -> DataFrame:
    """Count the valid, missing and invalid readings of every signal per vehicle and day.

    Each row is reduced to one quality flag per signal before deduplication, so no readings are shuffled.
    """
    signal_counts = array_of(
        named_struct(
            signal_name=literal(signal),
            given_rows=f"count(get(verdicts, {idx}))",
            sentinel_rows=f"count_if(get(verdicts, {idx}))",
        )
        for idx, signal in enumerate(SIGNALS)
    )
    return (
        filter_keyed_rows(telemetry)
        .selectExpr(
            *VEHICLE_DAY_KEY,
            "seq",
            f"{array_of(map(is_sentinel, SIGNALS))} AS verdicts",
        )
        .distinct()
        .groupBy(VEHICLE_DAY_KEY)
        .agg(*columns(all_rows="count(*)", signals=signal_counts))
        .selectExpr(*VEHICLE_DAY_KEY, "all_rows", "inline(signals)")
        .selectExpr(
            *VEHICLE_DAY_KEY,
            "signal_name",
            "given_rows - sentinel_rows AS valid_rows",
            "all_rows - given_rows AS missing_rows",
            "sentinel_rows",
        )
    )
