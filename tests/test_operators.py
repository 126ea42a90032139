"""The generic operators against brute force, on rows in which one key holds about half."""

import random
import statistics

import pytest

from fleetjolt.operators import intervals, ordered
from fleetjolt.operators.upsert import upsert
from fleetjolt.rules import Span
from tests.builders import make_df
from tests.comparing import assert_same_rows

READING_SCHEMA = {"k": "string", "ts": "bigint", "value": "double"}
EVENT_SCHEMA = {"k": "string", "event_ts": "bigint"}


@pytest.fixture(scope="module")
def readings():
    chance = random.Random(1)
    keys = ["hot"] * 4 + list("abcd")
    rows = [
        (chance.choice(keys), ts, chance.choice([None, *(n / 4 for n in range(-9, 9))]))
        for ts in range(-200, 200)
    ]
    return chance.sample([*rows, ("lone", 0, 1.0), ("silent", 0, None)], len(rows) + 2)


@pytest.fixture(scope="module")
def events():
    return [(key, ts) for key in ("hot", "a", "absent") for ts in range(-210, 215, 7)]


@pytest.mark.parametrize("span", [Span(0, 0), Span(-10, 3), Span(-30, -5)])
def test_join_within_finds_each_pair_once(spark, readings, events, span):
    joined = intervals.join_within(
        make_df(spark, READING_SCHEMA, readings),
        make_df(spark, EVENT_SCHEMA, events),
        ["k"],
        "event_ts",
        span,
    )
    pairs = [
        (key, ts, ts - moment)
        for key, ts, _ in readings
        for other, moment in events
        if key == other
    ]
    assert_same_rows(
        joined.select("k", "ts", "dt").collect(),
        [p for p in pairs if span.start <= p[2] <= span.end],
    )


def test_as_of_finds_the_newest_fresh_reading(spark, readings, events):
    def newest(key, moment):
        fresh = [
            (ts, v)
            for k, ts, v in readings
            if k == key and v is not None and 0 <= moment - ts <= 10
        ]
        return max(fresh, default=(None, None))

    found = intervals.as_of(
        make_df(spark, EVENT_SCHEMA, events),
        make_df(spark, READING_SCHEMA, readings),
        ["k"],
        "event_ts",
        ["value"],
        10,
    )
    assert_same_rows(
        found.select("k", "event_ts", "value.*").collect(),
        [(*e, *newest(*e)) for e in events],
    )


@pytest.mark.parametrize("function", [max, sum])
def test_aggregate_before_carries_across_slices(spark, readings, function):
    def before(key, moment):
        values = [
            v for k, ts, v in readings if k == key and ts < moment and v is not None
        ]
        return function(values) if values else None

    rows = make_df(spark, READING_SCHEMA, readings)
    result = ordered.aggregate_preceding(
        rows,
        ["k"],
        order="ts",
        slice_by="ts div 9",
        function=function.__name__,
        value="value",
        name="before",
    )
    assert_same_rows(result.collect(), [(*row, before(*row[:2])) for row in readings])


def test_with_previous_links_rows_across_range_partitions(spark, configure, readings):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    linked = ordered.with_previous(
        make_df(spark, READING_SCHEMA, readings), ["k"], ["ts"], "previous"
    )
    expected = [
        (
            key,
            moment,
            max(
                (ts for k, ts, _ in readings if k == key and ts < moment), default=None
            ),
        )
        for key, moment, _ in readings
    ]
    assert_same_rows(linked.select("k", "ts", "previous.ts").collect(), expected)


def test_exact_median(spark, readings):
    rows = [*readings, ("even", 1, 0.25), ("even", 2, 7.0)]
    groups = {}
    for key, _, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    medians = ordered.exact_median(
        make_df(spark, READING_SCHEMA, rows), ["k"], "value", "median"
    )
    assert_same_rows(
        medians.collect(),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )


def test_upsert_touches_only_supplied_columns_of_the_first_match(spark):
    layout = {"id": "bigint", "k": "string", "supplied": "int", "other": "int"}
    stored = make_df(
        spark,
        layout,
        [(2, "a", 1, 2), (1, "a", 1, 2), (3, "b", 1, 2), (4, "same", 1, 2)],
    )
    incoming = make_df(
        spark,
        {"k": "string", "supplied": "int"},
        [("a", None), ("same", 1), ("new", 5), (None, 6)],
    )
    once = upsert(stored, incoming, ["k"])
    assert_same_rows(
        once.collect(),
        [
            (1, "a", None, 2, "updated", True),
            (2, "a", 1, 2, "kept", False),
            (3, "b", 1, 2, "kept", False),
            (4, "same", 1, 2, "updated", False),
            (None, "new", 5, None, "inserted", True),
            (None, None, 6, None, "inserted", True),
        ],
    )
    twice = upsert(once.select(*layout), incoming, ["k"])
    assert_same_rows(
        twice.drop("action").collect(), [(*row[:4], False) for row in once.collect()]
    )
