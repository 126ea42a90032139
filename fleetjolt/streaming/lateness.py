"""Event-time watermarks that bound streaming state and guard against clock skew."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fleetjolt.functions.sql import columns
from fleetjolt.functions.times import event_time

logger = logging.getLogger(__name__)

_FUTURE_ROWS_METRIC = "future_rows"


@dataclass(frozen=True)
class Lateness:
    """The watermark delay, such as '7 days', and the maximum clock skew ahead of a batch's processing time.

    Timestamps further ahead are invalid. They would advance the watermark and make all subsequent rows late.

    An ``in_order`` stream has no late or future-dated rows, so it needs no per-row checks and its rows are bundled
    in state. This setting cannot be changed when resuming from a checkpoint.
    """

    bound: str
    max_clock_lead_ms: int | None = 600_000
    in_order: bool = False

    @classmethod
    def of(cls, lateness: "Lateness | str | None") -> "Lateness | None":
        """Convert an interval string to a ``Lateness``, passing other values through unchanged."""
        return cls(lateness) if isinstance(lateness, str) else lateness

    def trusted_time(self, epoch_ms: str) -> str:
        """Return a SQL expression for the event time that is null for future-dated rows.

        A null event time is never late and does not advance the watermark.
        """
        if self.max_clock_lead_ms is None:
            return event_time(epoch_ms)
        within_skew_limit = (
            f"{epoch_ms} <= unix_millis(current_timestamp()) + {self.max_clock_lead_ms}"
        )
        return f"IF({within_skew_limit}, {event_time(epoch_ms)}, NULL)"


def with_event_time(
    df: DataFrame, epoch_ms: str, column: str, lateness: Lateness | None
) -> DataFrame:
    """Add a watermarked event-time ``column``. Without ``lateness``, no row is late and state is never evicted."""
    if lateness is None:
        return df.selectExpr("*", f"{event_time(epoch_ms)} AS {column}")
    return (
        df.selectExpr("*", f"{lateness.trusted_time(epoch_ms)} AS {column}")
        .observe(
            column, *columns(**{_FUTURE_ROWS_METRIC: f"count_if({column} IS NULL)"})
        )
        .withWatermark(column, lateness.bound)
    )


def log_late_and_future_rows(progress: StreamingQueryProgress) -> None:
    """Log a batch's counts of rows dropped by the watermark and of future-dated rows, if any."""
    late_count = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    future_count = sum(
        metrics.asDict().get(_FUTURE_ROWS_METRIC, 0)
        for metrics in progress.observedMetrics.values()
    )
    if late_count or future_count:
        logger.warning(
            "batch %d: %d rows dropped as late, %d stamped in the future",
            progress.batchId,
            late_count,
            future_count,
        )
