"""Weather enrichment for incidents, based on logged weather service responses."""

from pyspark.sql import DataFrame

from fleetjolt.functions.json_text import parse_object
from fleetjolt.functions.sql import pushdown_barrier, alias_expressions
from fleetjolt.functions.times import epoch_ms_to_hours, timestamp_to_epoch_hours
from fleetjolt.operators.keys import semi_join
from fleetjolt.operators.materialize import prepare_lookup
from fleetjolt.operators.ordered import first_per_key

SUCCESS_CODE = 200
RESPONSE_SCHEMA = (
    "struct<cod: double, weather: array<struct<description: string>>, main: struct<humidity: double>,"
    " wind: struct<speed: double>, visibility: double>"
)
WEATHER_COLUMNS = {
    "env_weather": "get(reply.weather, 0).description",
    "env_wet": "reply.main.humidity",
    "env_wind_speed": "reply.wind.speed",
    "env_visibility": "reply.visibility",
}
CITY_HOUR_KEY = ["city", "epoch_hour"]


def with_weather(incidents: DataFrame, responses: DataFrame | None) -> DataFrame:
    """Add weather columns by joining on ``city`` and the hour of ``t0``. Unmatched incidents get nulls.

    Uses the latest successful response per city and hour, without filling missing fields from other responses.
    Only responses that match an incident are parsed, so ``incidents`` is read twice and should be materialised.
    """
    if responses is None:
        null_columns = {
            **dict.fromkeys(WEATHER_COLUMNS, "double(NULL)"),
            "env_weather": "string(NULL)",
        }
        return incidents.selectExpr("*", *alias_expressions(null_columns))
    keyed_incidents = incidents.selectExpr(
        "*", f"{epoch_ms_to_hours('t0')} AS epoch_hour"
    )
    keyed_responses = responses.selectExpr(
        "*", f"{timestamp_to_epoch_hours('fetched_at')} AS epoch_hour"
    )
    successful_responses = (
        semi_join(keyed_responses, keyed_incidents, CITY_HOUR_KEY)
        .selectExpr(
            "*", f"{pushdown_barrier(parse_object('body', RESPONSE_SCHEMA))} AS reply"
        )
        .filter(f"reply.cod = {SUCCESS_CODE}")
        .selectExpr(*CITY_HOUR_KEY, "fetch_id", *alias_expressions(WEATHER_COLUMNS))
    )
    hourly_weather = prepare_lookup(
        first_per_key(successful_responses, CITY_HOUR_KEY, "fetch_id DESC")
    )
    return keyed_incidents.join(hourly_weather, CITY_HOUR_KEY, "left").drop(
        "epoch_hour", "fetch_id"
    )
