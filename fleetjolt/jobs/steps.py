"""Batch a large set of crashes into steps, bounding how much a job stages at once and reprocesses after a failure.

Several low-volume days are combined into one step. A high-volume day is split into contiguous VIN ranges. The signal
store is sorted by VIN, so the steps together scan such a day roughly once.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import columns, literal, is_in
from fleetjolt.functions.times import normalize_date, date_partition_filter
from fleetjolt.operators.materialize import materialize
from fleetjolt.operators.ordered import aggregate_preceding


class Step(NamedTuple):
    """A batch of ``normalize_date`` values with its crash count and, for a partial day, its inclusive VIN range."""

    dates: tuple[int, ...] = ()
    crashes: int = 0
    vins: tuple[str, str] | None = None

    @property
    def condition(self) -> str:
        """SQL predicate that matches the crashes in this step."""
        date_filter = date_partition_filter("crash_date", self.dates)
        return (
            f"{date_filter} AND vin BETWEEN {' AND '.join(map(literal, self.vins))}"
            if self.vins
            else date_filter
        )


def plan_steps(crashes: DataFrame, max_dates: int, max_crashes: int) -> list[Step]:
    """Return steps ordered by date and VIN, with each crash assigned to exactly one step.

    ``crashes`` must have one row per non-null ``vin`` and ``crash_date``. All invalid dates are treated as one day.
    Only on that day can a step exceed ``max_crashes``, because a vehicle's crashes for one day are never split.
    """
    if min(max_dates, max_crashes) < 1:
        raise ValueError("a step must have room for at least one date and one crash")
    crash_days = crashes.selectExpr("vin", f"{normalize_date('crash_date')} AS day")
    counts_by_day = dict(crash_days.groupBy("day").count().collect())
    oversized_days = [
        day for day, count in counts_by_day.items() if count > max_crashes
    ]
    steps_by_day = (
        _split_days_by_vin(crash_days, oversized_days, max_crashes)
        if oversized_days
        else {}
    )

    steps: list[Step] = []
    for day, count in sorted(counts_by_day.items()):
        last = steps[-1] if steps else None
        if day in steps_by_day:
            steps += steps_by_day[day]
        elif (
            last
            and not last.vins
            and len(last.dates) < max_dates
            and last.crashes + count <= max_crashes
        ):
            steps[-1] = Step((*last.dates, day), last.crashes + count)
        else:
            steps.append(Step((day,), count))
    return steps


def _split_days_by_vin(
    crash_days: DataFrame, days: Sequence[int], max_crashes: int
) -> Mapping[int, list[Step]]:
    """Split each day into VIN ranges. Ranking is distributed, and only one row per step is collected to the driver."""
    vin_counts = (
        crash_days.filter(is_in("day", days))
        .groupBy("day", "vin")
        .agg(*columns(crashes="count(*)"))
    )
    partitioned = materialize(
        vin_counts.repartitionByRange("day", "vin").selectExpr(
            "*", "spark_partition_id() AS run"
        )
    )
    running_totals = aggregate_preceding(
        partitioned,
        ["day"],
        order="vin",
        slice_by="run",
        function="sum",
        value="crashes",
        name="earlier",
    )
    vin_ranges = running_totals.groupBy(
        "day", *columns(part=f"coalesce(earlier, 0) div {max_crashes}")
    ).agg(*columns(crashes="sum(crashes)", first_vin="min(vin)", last_vin="max(vin)"))
    steps_by_day: dict[int, list[Step]] = {day: [] for day in days}
    for day, _, count, first_vin, last_vin in sorted(vin_ranges.collect()):
        steps_by_day[day].append(Step((day,), count, (first_vin, last_vin)))
    return steps_by_day
