"""Semi-join and anti-join filters. A key is a list of SQL expressions, compared with null-safe equality."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from fleetjolt.functions.times import normalize_date, date_partition_filter
from fleetjolt.operators.bloom import KeyFilter
from fleetjolt.operators.materialize import prepare_lookup_with_metrics


def with_key_struct(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the key expressions as a single struct column, ``_key``."""
    return df.selectExpr("*", f"struct({', '.join(key)}) AS _key")


@dataclass(frozen=True)
class Keys:
    """The distinct keys of a batch and their statistics, computed once and reused across lookups.

    Small key sets are broadcast. Otherwise ``shuffled`` holds the key count, and ``select`` applies a Bloom filter
    before the shuffle.

    ``bounds`` are predicates that can be pushed down to a scan: the range of each integer key column, plus the
    ``dates`` if the key includes ``crash_date``. They let lookups for a recent batch skip a table's older files.
    """

    key: Sequence[str]
    distinct: DataFrame
    bounds: Sequence[str]
    dates: Sequence[int] | None
    shuffled: int

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "Keys":
        """Build the set of distinct keys in ``df``."""
        int_cols = [
            name
            for name, data_type in df.dtypes
            if name in key and data_type in ("int", "bigint")
        ]
        aggs = {
            f"{func}_{name}": f"coalesce({func}(_key.{name}), 0)"
            for name in int_cols
            for func in ("min", "max")
        }
        if "crash_date" in key:
            aggs["dates"] = f"collect_set({normalize_date('_key.crash_date')})"
        distinct, stats = prepare_lookup_with_metrics(
            with_key_struct(df, key).select("_key").distinct(), **aggs
        )
        bounds = [
            f"{name} IS NULL OR {name} BETWEEN {stats[f'min_{name}']} AND {stats[f'max_{name}']}"
            for name in int_cols
        ]
        if "dates" in stats:
            bounds.append(date_partition_filter("crash_date", stats["dates"]))
        return cls(
            key,
            distinct,
            bounds,
            stats.get("dates"),
            0 if stats["broadcast"] else stats["count"],
        )

    def bounded(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` by the ``bounds`` predicates."""
        for predicate in self.bounds:
            df = df.filter(predicate)
        return df

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set (left semi join)."""
        keyed = with_key_struct(self.bounded(df), self.key)
        candidates = self._filter.sift(keyed, ["_key"]) if self.shuffled else keyed
        return candidates.join(self.distinct, "_key", "left_semi").drop("_key")

    def reject(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in this set (left anti join)."""
        return (
            with_key_struct(df, self.key)
            .join(self.distinct, "_key", "left_anti")
            .drop("_key")
        )

    @cached_property
    def _filter(self) -> KeyFilter:
        return KeyFilter.of(self.distinct, ["_key"], self.shuffled)


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    return Keys.of(right, key).select(left)


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    return Keys.of(right, key).reject(left)
