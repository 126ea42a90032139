"""Configuration lists with one value per line: report recipients and the signals to include."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, try_element_at

from fleetjolt.functions.sql import columns, literal, is_in
from fleetjolt.operators.materialize import materialize_with_metrics
from fleetjolt.operators.salting import salted_join
from fleetjolt.sources.lines import read_lines

logger = logging.getLogger(__name__)

MAX_INLINE_BYTES = 2**20
"""Maximum total size of lists inlined through a scalar subquery. Larger lists are joined."""

_VALUE = r"btrim(line_text, '\'')"


class TextLists(NamedTuple):
    """One row of comma-separated text per list, and the total size in bytes."""

    rows: DataFrame
    size: int


def read_list_file(
    spark: SparkSession, path: str, list_name: str, default: str
) -> DataFrame:
    """Read a text file as numbered lines of the list ``list_name``, falling back to ``default`` if it is unreadable."""
    try:
        lines = read_lines(spark, path)
    except (PySparkException, Py4JJavaError) as error:
        logger.warning(
            "cannot read %s, using the default for %s: %s", path, list_name, error
        )
        lines = spark.range(1).selectExpr(
            "id AS line_no", f"{literal(default)} AS text"
        )
    return lines.selectExpr(
        "line_no AS line_id", f"{literal(list_name)} AS list_name", "text AS line_text"
    )


def concat_lists(lines: DataFrame) -> DataFrame:
    """Aggregate each list into two comma-separated strings: one in line order, one trimmed, deduplicated and sorted."""
    return (
        lines.selectExpr("list_name", "line_id", f"{_VALUE} AS value")
        .groupBy("list_name")
        .agg(
            *columns(
                line_count="count(*)",
                joined="array_join(sort_array(collect_list(struct(line_id, value))).value, ',')",
                distinct_joined="array_join(sort_array(collect_set(trim(value))), ',')",
            )
        )
    )


def get_list_values(lines: DataFrame, list_name: str) -> DataFrame:
    """Return the ``list_name`` and ``value`` of each line in the given list."""
    return lines.filter(is_in("list_name", [list_name])).selectExpr(
        "list_name", f"{_VALUE} AS value"
    )


def load_lists(lines: DataFrame, list_names: Iterable[str]) -> TextLists:
    """Materialize a snapshot of the named lists for use in ``with_list``."""
    lists = concat_lists(lines.filter(is_in("list_name", list_names)))
    lookup_df = lists.selectExpr("list_name AS _list", "joined AS _joined")
    materialized_df, metrics = materialize_with_metrics(
        lookup_df, size="coalesce(sum(octet_length(_joined)), 0)"
    )
    return TextLists(materialized_df, metrics["size"])


def with_list(
    df: DataFrame, lists: TextLists, list_name: str, column: str, default: str
) -> DataFrame:
    """Set ``column`` to the list named by the SQL expression ``list_name``, or to ``default`` if it has no lines.

    Most rows reference the same list, so a plain join would be heavily skewed. Small lists use a scalar subquery
    to avoid a shuffle. Large lists use a salted join.
    """
    if lists.size <= MAX_INLINE_BYTES:
        lists_by_name = (
            lists.rows.coalesce(1)
            .selectExpr("map_from_entries(collect_list(struct(_list, _joined)))")
            .scalar()
        )
        return df.withColumn(
            column,
            coalesce(try_element_at(lists_by_name, expr(list_name)), lit(default)),
        )
    joined_df = salted_join(
        df.selectExpr("*", f"{list_name} AS _list"),
        lists.rows,
        ["_list"],
        ["*"],
        "left",
    )
    return joined_df.withColumn(column, coalesce("_joined", lit(default))).drop(
        "_list", "_joined"
    )
