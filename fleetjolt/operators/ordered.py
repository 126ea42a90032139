"""Order-dependent operators that scale to groups of any size.

A regular window function sorts each group in a single task. These operators split each group into consecutive slices,
process the slices independently, and combine the results using one partial aggregate per slice.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import columns
from fleetjolt.operators.materialize import prepare_lookup, materialize

_COMBINE = {
    "max": "greatest({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def aggregate_preceding(
    df: DataFrame,
    key: Sequence[str],
    *,
    order: str,
    slice_by: str,
    function: Literal["max", "sum"],
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum or sum of ``value`` per key, excluding the current row (null for the first row).

    ``slice_by`` must be non-decreasing when sorted by ``order``. Neither it nor the key may be null.
    """
    partition_by = ", ".join(key)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    across_slices = (
        f"{function}(_total) OVER (PARTITION BY {partition_by} ORDER BY _slice {frame})"
    )
    within_slice = f"{function}({value}) OVER (PARTITION BY {partition_by}, _slice ORDER BY {order} {frame})"

    sliced = df.selectExpr("*", f"{slice_by} AS _slice")
    preceding_totals = (
        sliced.groupBy(*key, "_slice")
        .agg(*columns(_total=f"{function}({value})"))
        .selectExpr(*key, "_slice", f"{across_slices} AS _across")
        .filter("_across IS NOT NULL")
    )
    return (
        sliced.selectExpr("*", f"{within_slice} AS _within")
        .join(preceding_totals, [*key, "_slice"], "left")
        .selectExpr(
            *df.columns, f"{_COMBINE[function].format('_within', '_across')} AS {name}"
        )
    )


def _with_range_partition_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition into evenly sized slices, regardless of data distribution, and add their ID as ``_range``.

    Range boundaries come from sampling, so the result is checkpointed to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).selectExpr("*", "spark_partition_id() AS _range")
    )


def with_previous(
    df: DataFrame, key: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a struct of the previous row's ``order`` columns per key, like ``lag`` (null for the first row)."""
    order_by = ", ".join(order)
    return aggregate_preceding(
        _with_range_partition_id(df, [*key, *order]),
        key,
        order=order_by,
        slice_by="_range",
        function="max",
        value=f"struct({order_by})",
        name=name,
    ).drop("_range")


def exact_median(df: DataFrame, key: Sequence[str], value: str, name: str) -> DataFrame:
    """Compute the exact median of the non-null values per key, averaging the middle two for an even count.

    Spark's built-in ``median`` collects a group's distinct values in a single task. This implementation counts and
    ranks them across range partitions.
    """
    value_counts = (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*key, value)
        .agg(*columns(_count="count(*)"))
    )
    sliced = _with_range_partition_id(value_counts, [*key, value])
    ranked = aggregate_preceding(
        sliced,
        key,
        order=value,
        slice_by="_range",
        function="sum",
        value="_count",
        name="_below",
    )
    midpoints = df.groupBy(*key).agg(*columns(_half=f"count({value}) / 2"))
    return (
        ranked.fillna({"_below": 0})
        .join(prepare_lookup(midpoints), list(key))
        .filter("_half BETWEEN _below AND _below + _count")
        .groupBy(*key)
        .agg(*columns(**{name: f"avg({value})"}))
    )
