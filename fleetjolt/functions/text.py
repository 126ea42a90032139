"""String expressions for report text and lookup keys."""

from string import Formatter

from fleetjolt.functions.readings import is_finite
from fleetjolt.functions.sql import literal

UNKNOWN = "unknown"
MUNICIPALITY_SUFFIX = "市"
VIN_SUFFIX_LENGTH = 6


def coalesce_unknown(text: str) -> str:
    """Replace a null string with ``UNKNOWN``."""
    return f"coalesce({text}, '{UNKNOWN}')"


def vin_suffix(vin: str) -> str:
    """Extract the serial number of a VIN, the only part exposed in messages."""
    return f"right({vin}, {VIN_SUFFIX_LENGTH})"


def extract_city(location: str) -> str:
    """Extract the city from a province-city-district-street path. Municipalities have no province prefix."""
    first_segment = f"substring_index({location}, '-', 1)"
    starts_with_city = f"NOT contains({location}, '-') OR endswith({first_segment}, '{MUNICIPALITY_SUFFIX}')"
    return f"IF({starts_with_city}, {first_segment}, split_part({location}, '-', 2))"


def format_decimal(value: str, decimals: int) -> str:
    """Format a number, rounding half away from zero; null if it is not finite.

    The number is first rounded to the four decimals that reports store, so the string matches the stored
    value: 2.675 is formatted as 2.68.
    """
    rounded = f"string(round(try_cast({value} AS DECIMAL(36,4)), {decimals}))"
    overflow_fallback = f"format_string('%.{decimals}f', {value})"
    return f"IF({is_finite(value)}, coalesce({rounded}, {overflow_fallback}), NULL)"


def render_template(template: str) -> str:
    """Render a template such as ``"Vehicle {vin}"``, replacing each placeholder with the named column's value."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(literal(literal_text))
        if column:
            parts.append(coalesce_unknown(f"string({column})"))
    return f"concat({', '.join(parts)})"
