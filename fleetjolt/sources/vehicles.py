"""Pushdown predicates on VIN that let a scan skip unrelated vehicles.

A predicate on ``upper(vin)`` cannot be pushed down to any source. However, every case variant of a VIN matches its
uppercase or lowercase form up to the first change of case, so about 2n prefixes cover all 2^n variants of a VIN with
n letters. Parquet checks these prefixes against its statistics, page indexes and dictionaries.

All predicates here allow false positives. The downstream join does the exact matching.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import takewhile
from os.path import commonprefix

from fleetjolt.functions.sql import literal, is_in
from fleetjolt.layouts import VEHICLE_DAY_KEY
from fleetjolt.operators.keys import Keys

MAX_SOUGHT_VEHICLES = 1000
"""Maximum number of individual VINs to push down. Above this, only their range is used."""

MAX_PREFIXES = 64
"""Prefixes are truncated until at most this many remain, because each unpruned row is checked against all of them."""

_MAX_PREFIX_LENGTH = 32


@dataclass(frozen=True)
class Vehicles:
    """Sorted uppercase VINs to filter on: the full set if ``complete``, otherwise the minimum and maximum."""

    vins: Sequence[str]
    complete: bool = True

    @classmethod
    def of(cls, crashes: Keys) -> "Vehicles":
        """Collect the VINs from ``VEHICLE_DAY_KEY`` values, ignoring nulls."""
        vins_df = (
            crashes.distinct.select("_key.*")
            .toDF(*VEHICLE_DAY_KEY)
            .select("vin")
            .dropna()
        )
        vins = sorted(
            vin for (vin,) in vins_df.distinct().take(MAX_SOUGHT_VEHICLES + 1)
        )
        if len(vins) <= MAX_SOUGHT_VEHICLES:
            return cls(vins)
        return cls(vins_df.selectExpr("min(vin)", "max(vin)").first(), complete=False)

    @property
    def in_capitals(self) -> str:
        """SQL predicate for a source whose ``vin`` is always uppercase."""
        if self.complete:
            return is_in("vin", self.vins)
        return f"vin BETWEEN {literal(self.vins[0])} AND {literal(self.vins[1])}"

    @property
    def in_any_case(self) -> str:
        """SQL predicate for a source whose ``vin`` has not been case-normalized."""
        prefixes = expand_case_prefixes(
            self.vins if self.complete else [commonprefix(self.vins)]
        )
        return (
            " OR ".join(f"startswith(vin, {literal(prefix)})" for prefix in prefixes)
            or "false"
        )


def expand_case_prefixes(uppercase_values: Iterable[str]) -> list[str]:
    """Return at most ``MAX_PREFIXES`` prefixes covering every string whose uppercase form starts with a given value."""
    prefixes = set()
    for value in uppercase_values:
        ascii_prefix = "".join(takewhile(str.isascii, value[:_MAX_PREFIX_LENGTH]))
        single_case = {ascii_prefix, ascii_prefix.lower()}
        proper_prefixes = {
            variant[:length]
            for variant in single_case
            for length in range(len(ascii_prefix))
        }
        prefixes |= (
            single_case
            | {
                prefix + char
                for prefix in proper_prefixes
                for char in _case_variants(ascii_prefix[len(prefix)])
            }
            - proper_prefixes
        )
    for length in range(_MAX_PREFIX_LENGTH, 0, -1):
        if (
            len(
                truncated := _minimal_prefixes({prefix[:length] for prefix in prefixes})
            )
            <= MAX_PREFIXES
        ):
            return truncated
    return [""]


def _minimal_prefixes(prefixes: Iterable[str]) -> list[str]:
    """Return the sorted prefixes, dropping any already covered by a shorter one."""
    minimal: list[str] = []
    for prefix in sorted(prefixes):
        if not minimal or not prefix.startswith(minimal[-1]):
            minimal.append(prefix)
    return minimal


def _case_variants(upper_char: str) -> str:
    return upper_char + _lowercase_variants().get(upper_char, "")


@cache
def _lowercase_variants() -> Mapping[str, str]:
    """Map each of A-Z to the lowercase characters whose uppercase form starts with it.

    Besides a-z, this includes characters such as U+00DF (sharp s) and U+0131 (dotless i).
    """
    variants = defaultdict(str)
    for lower_char in filter(str.islower, map(chr, range(2**16))):
        if (upper_char := lower_char.upper()[0]).isascii():
            variants[upper_char] += lower_char
    return dict(variants)
