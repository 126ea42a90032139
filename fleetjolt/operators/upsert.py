"""Join-based upsert for tables with no uniqueness constraint on their logical key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetjolt.functions.sql import columns, alias_expressions
from fleetjolt.operators.keys import with_key_struct


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    *,
    update: Sequence[str] | None = None,
    keep_if_null: Sequence[str] = (),
    keep_if: Mapping[str, str] | None = None,
    row_id: str = "id",
) -> DataFrame:
    """Merge ``source``, which must be unique by key, into ``target``, which must be unique by key and ``row_id``.

    ``key`` lists expressions that are valid on both sides. If several target rows match, only the one with the lowest
    ID is updated. The ``update`` columns (by default, all source columns) are overwritten, even with null. However,
    ``keep_if_null`` columns keep their value when the new one is null, and ``keep_if`` columns keep it when their
    condition on ``old`` and ``new`` is true. New keys are inserted with null for the ID and any other column missing
    from the source; later merges match these rows by key.

    Returns the full merged table with two extra columns: ``action`` ('kept', 'updated' or 'inserted') and
    ``changed`` (whether any value differs from the original target row).
    """
    old = with_key_struct(target, key).selectExpr("*", f"{row_id} AS _id")
    min_ids = old.groupBy("_key").agg(*columns(_id="min(_id)"))
    new = with_key_struct(source, key).join(min_ids, "_key", "left")
    # Including the ID in the join key spreads heavily duplicated logical keys across tasks, avoiding skew.
    joined = old.alias("old").join(
        new.alias("new"), expr("old._key = new._key AND old._id <=> new._id"), "full"
    )

    updates = {
        name: (
            f"coalesce(new.{name}, old.{name})"
            if name in keep_if_null
            else f"new.{name}"
        )
        for name in (source.columns if update is None else update)
    }
    updates |= {
        name: f"IF({condition}, old.{name}, {updates[name]})"
        for name, condition in (keep_if or {}).items()
    }
    has_changes = " OR ".join(
        f"NOT (old.{name} <=> {value})" for name, value in updates.items()
    )

    def choose_by_action(if_kept: str, if_inserted: str, if_updated: str) -> str:
        return f"IF(new._key IS NULL, {if_kept}, IF(old._key IS NULL, {if_inserted}, {if_updated}))"

    def merge_column(name: str) -> str:
        old_value = f"old.{name}"
        in_source = name in source.columns
        return (
            choose_by_action(old_value, f"new.{name}", updates.get(name, old_value))
            if in_source
            else old_value
        )

    status = {
        "action": choose_by_action("'kept'", "'inserted'", "'updated'"),
        "changed": choose_by_action("false", "true", has_changes or "false"),
    }
    return joined.selectExpr(
        *alias_expressions({name: merge_column(name) for name in target.columns}),
        *alias_expressions(status),
    )
