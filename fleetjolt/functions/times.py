"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, datetime

from fleetjolt.functions.sql import is_in

FLEET_UTC_OFFSET_HOURS = 8
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
MAX_TIMESTAMP_MS = 253_402_300_799_999
INVALID_DATE_PARTITION = 0

# Timestamp formats accepted in exports, and the default for any other value.
TIMESTAMP_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d{4}/\d\d/\d\d \d\d:\d\d:\d\d)\z"
)
UNKNOWN_TIME = datetime(1997, 1, 1)


def timestamp_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal. A timezone-aware ``timestamp`` is converted to UTC first."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def saturating_add(epoch_ms: str, offset_ms: int) -> str:
    """Add an offset to an epoch time, clamping to the bigint range instead of overflowing; null stays null."""
    limit, comparison_op = (2**63 - 1, ">") if offset_ms >= 0 else (-(2**63), "<")
    return f"IF({epoch_ms} {comparison_op} {limit - offset_ms}L, {limit}L, {epoch_ms} + {offset_ms})"


def normalize_date(date: str) -> str:
    """Return a yyyyMMdd integer unchanged, or ``INVALID_DATE_PARTITION`` if it is null or any part is out of range.

    Years are limited to 1970-2199, so cardinality stays below 86,000 and the values are safe to collect or partition by.
    """
    part_ranges = {
        f"{date} div 10000": (1970, 2199),
        f"{date} div 100 % 100": (1, 12),
        f"{date} % 100": (1, 31),
    }
    in_range = " AND ".join(
        f"{part} BETWEEN {low} AND {high}" for part, (low, high) in part_ranges.items()
    )
    return f"IF({in_range}, {date}, {INVALID_DATE_PARTITION})"


def date_partition_filter(date: str, dates: Collection[int]) -> str:
    """Check whether ``normalize_date(date)`` is in ``dates``, using a predicate that allows partition pruning."""
    in_dates = is_in(date, sorted(dates))
    return (
        f"({in_dates} OR {normalize_date(date)} = {INVALID_DATE_PARTITION})"
        if INVALID_DATE_PARTITION in dates
        else in_dates
    )


def _local_ms(epoch_ms: str) -> str:
    return saturating_add(epoch_ms, FLEET_UTC_OFFSET_HOURS * HOUR_MS)


def _local_day(epoch_ms: str) -> str:
    return (
        f"date_from_unix_date(try_cast(floor({_local_ms(epoch_ms)} / {DAY_MS}) AS INT))"
    )


def local_date(epoch_ms: str) -> str:
    """Convert epoch milliseconds to the fleet's local date as a yyyyMMdd integer."""
    day = _local_day(epoch_ms)
    return f"try_cast(year({day}) * 10000L + month({day}) * 100 + day({day}) AS INT)"


def local_iso_time(epoch_ms: str) -> str:
    """The fleet's local time like ``2024-01-01T08:00:00.120000+08:00``, without a fraction of zero."""
    ms_of_day = f"pmod({_local_ms(epoch_ms)}, {DAY_MS})"
    fraction = (
        f"IF({ms_of_day} % 1000 = 0, '', format_string('.%03d000', {ms_of_day} % 1000))"
    )
    return (
        f"string({_local_day(epoch_ms)}) || format_string('T%02d:%02d:%02d%s{FLEET_UTC_OFFSET_HOURS:+03d}:00',"
        f" {ms_of_day} div {HOUR_MS}, {ms_of_day} div 60000 % 60, {ms_of_day} div 1000 % 60, {fraction})"
    )


def epoch_ms_to_hours(epoch_ms: str) -> str:
    """Convert epoch milliseconds to whole hours since the Unix epoch."""
    return f"floor({epoch_ms} / {HOUR_MS})"


def timestamp_to_epoch_hours(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ``, interpreted as UTC, to whole hours since the Unix epoch."""
    return f"(unix_date(date({timestamp})) * 24L + hour({timestamp}))"


def event_time(epoch_ms: str) -> str:
    """Convert epoch milliseconds to an event-time timestamp for watermarking.

    A stream drops times at or before the Unix epoch as late from its first batch, and cannot represent times in the
    extreme future. Clamping preserves rows from loggers with faulty clocks.
    """
    return f"timestamp_millis(least(greatest({epoch_ms}, 1), {MAX_TIMESTAMP_MS}))"


def year_month(timestamp: str) -> str:
    """Format a timestamp as a yyyyMM string."""
    return f"lpad(string(year({timestamp}) * 100 + month({timestamp})), 6, '0')"


def whole_days_between(start: str, end: str) -> str:
    """Return the days elapsed between two ``TIMESTAMP_NTZ`` values, rounded down."""
    calendar_days = f"datediff({end}, {start})"
    return (
        f"({calendar_days} - int({end} - {start} < make_dt_interval({calendar_days})))"
    )


def parse_timestamp_or_default(text: str) -> str:
    """Parse a timestamp string, defaulting to ``UNKNOWN_TIME`` if it is null, invalid or in an unsupported format."""
    normalized = (
        f"IF({text} RLIKE r'{TIMESTAMP_PATTERN}', replace({text}, '/', '-'), NULL)"
    )
    return f"coalesce(try_cast({normalized} AS TIMESTAMP_NTZ), {timestamp_literal(UNKNOWN_TIME)})"
