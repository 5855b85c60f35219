"""Verify that the time-sliced operators match a sequential scan of each key's history."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import count, timestamp_seconds, unix_seconds

from lodgelake.operators.frames import create_local_dataframe
from lodgelake.operators.timeline import (
    aggregate_activity_slots,
    forward_fill,
    extend_sessions,
    min_per_timestamp,
    sessionize,
    build_value_periods,
)
from tests.builders import collect_sorted_rows, utc

START = utc(1969, 12, 31, 23, 59)
SLICE_LENGTHS = [1, 7, 30, 10**6]


def history_strategy(values):
    """Generate time-ordered (timestamp, value) pairs per key, over a range spanning the Unix epoch."""
    rng = random.Random(3)
    offsets_by_key = {
        key: sorted(rng.sample(range(200), size))
        for key, size in enumerate([1, 2, 30, 150])
    }
    return {
        key: [(START + timedelta(seconds=s), rng.choice(values)) for s in offsets]
        for key, offsets in offsets_by_key.items()
    }


def create_history_df(spark, events_by_key):
    rows = [(key, *event) for key, events in events_by_key.items() for event in events]
    return create_local_dataframe(spark, rows, "key int, at timestamp, value int")


@pytest.mark.parametrize("slice_seconds", SLICE_LENGTHS)
def test_forward_fills_values_across_slices(spark, slice_seconds):
    events_by_key = history_strategy([None] * 12 + [1, 2, 3])
    expected = []
    for key, events in events_by_key.items():
        last_value = None
        for ts, value in events:
            last_value = last_value if value is None else value
            expected.append(
                (key, ts, last_value, int(value is None and last_value is not None))
            )
    assert (
        collect_sorted_rows(
            forward_fill(
                create_history_df(spark, events_by_key),
                ["key"],
                "at",
                ["value"],
                slice_seconds,
            )
        )
        == expected
    )


@pytest.mark.parametrize("slice_seconds", SLICE_LENGTHS)
def test_periods_continue_across_slices(spark, slice_seconds):
    events_by_key = history_strategy([1, 1, 1, 2])
    expected = []
    for key, events in events_by_key.items():
        runs = [
            (value, [ts for ts, _ in run])
            for value, run in groupby(events, key=lambda event: event[1])
        ]
        end_times = [timestamps[0] for _, timestamps in runs[1:]] + [None]
        expected += [
            (key, timestamps[0], end, value, len(timestamps))
            for (value, timestamps), end in zip(runs, end_times)
        ]
    assert (
        collect_sorted_rows(
            build_value_periods(
                create_history_df(spark, events_by_key),
                ["key"],
                "at",
                "value",
                slice_seconds,
            )
        )
        == expected
    )


@pytest.mark.parametrize("slice_seconds", SLICE_LENGTHS)
def test_min_per_timestamp_keeps_microsecond_precision_at_slice_boundaries(
    spark, slice_seconds
):
    slice_starts = [
        utc(1970, 1, 1) + timedelta(seconds=i * slice_seconds) for i in (-1, 0, 1)
    ]
    timestamps = [
        start + timedelta(microseconds=micros)
        for start in slice_starts
        for micros in range(-2, 3)
    ]
    events = [
        (ts, min_value + offset)
        for min_value, ts in enumerate(timestamps)
        for offset in (5, 0, 0)
    ]
    result_df = min_per_timestamp(
        create_history_df(spark, {1: events}), ["key"], "at", "value", slice_seconds
    )
    assert collect_sorted_rows(result_df, "value", "at") == list(enumerate(timestamps))


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    timestamps = [
        START + timedelta(seconds=seconds)
        for seconds in (0, 0, 60, 119, 179.000001, 500)
    ]
    events_df = create_local_dataframe(
        spark,
        [("a", ts) for ts in timestamps] + [("b", timestamps[3])],
        "key string, at timestamp",
    )
    slots_df = aggregate_activity_slots(
        events_df, ["key"], "at", 60, count("*").alias("events")
    )
    assert collect_sorted_rows(sessionize(slots_df, ["key"], 60)) == [
        ("a", timestamps[0], timestamps[3], 4),
        ("a", timestamps[4], timestamps[4], 1),
        ("a", timestamps[5], timestamps[5], 1),
        ("b", timestamps[3], timestamps[3], 1),
    ]


def test_late_events_extend_merge_or_fall_within_existing_sessions(spark):
    def build_slots(**seconds_by_key):
        rows = [
            (key, second)
            for key, seconds in seconds_by_key.items()
            for second in seconds
        ]
        events_df = create_local_dataframe(
            spark, rows, "key string, second long"
        ).withColumn("at", timestamp_seconds("second"))
        return aggregate_activity_slots(
            events_df, ["key"], "at", 60, count("*").alias("events")
        )

    existing_df = sessionize(
        build_slots(a=[*range(0, 301, 60), 1000, 1120, 5000, 86_390], b=[1060]),
        ["key"],
        60,
    )
    extended_df = extend_sessions(
        existing_df, build_slots(a=[0, 10, 200, 1060, 5061, 86_450]), ["key"], 60
    )
    assert collect_sorted_rows(
        extended_df.select(
            "key", unix_seconds("first_seen"), unix_seconds("last_seen"), "events"
        )
    ) == [
        ("a", 0, 300, 9),
        ("a", 1000, 1120, 3),
        ("a", 5000, 5000, 1),
        ("a", 5061, 5061, 1),
        ("a", 86_390, 86_450, 2),
        ("b", 1060, 1060, 1),
    ]
