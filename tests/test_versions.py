"""Tests for windows and as-of joins over SCD2 history, against Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows
from tests.support.exports import create_dataframe, timestamp_at_day
from tillstar.operators.timeline import SLICE, Timeline, to_epoch_micros
from tillstar.operators.versions import as_of_join, find_history_violations

HISTORY_SCHEMA = "key string, start_at timestamp, end_at timestamp, price int"
SALES_SCHEMA = "number int, key string, sold_at timestamp"


def random_key(rng):
    return rng.choice(["hot", "hot", "hot", "a", "b", "c", None])


def test_lag_and_lead_span_time_slices_of_skewed_key(shuffling):
    rng = random.Random(1)
    rows = [
        (number, random_key(rng), timestamp_at_day(number)) for number in range(600)
    ]
    sales_df = create_dataframe(shuffling, SALES_SCHEMA, rows)
    event_time = to_epoch_micros("sold_at")
    timeline = Timeline.plan(sales_df, ["key"], event_time)
    assert len(timeline.cuts) > 8

    result_df = timeline.with_previous(sales_df, "before", col("number"), event_time)
    result_df = timeline.with_next(result_df, "after", col("number"), event_time)
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[1])), key=lambda row: row[1]
    ):
        numbers = [None, *(row[0] for row in group), None]
        expected += zip(numbers[1:], numbers, numbers[2:])
    assert_same_rows(result_df.select("number", "before", "after"), expected)


def test_rows_with_same_key_and_timestamp_are_distributed_across_slices(shuffling):
    sales_df = create_dataframe(
        shuffling,
        SALES_SCHEMA,
        [(number, "hot", timestamp_at_day(1)) for number in range(800)],
    )
    event_time = to_epoch_micros("sold_at")
    sliced_df = Timeline.plan(sales_df, ["key"], event_time).place_points(
        sales_df, event_time, ["number"]
    )
    assert max(size for _, size in sliced_df.groupBy(SLICE).count().collect()) < 100


@pytest.mark.parametrize(
    "session, seed", [("spark", 1), ("shuffling", 2), ("shuffling", 3)]
)
def test_as_of_join_matches_version_valid_at_sale_time(request, session, seed):
    rng = random.Random(seed)
    versions = []
    for price in range(200):
        start = rng.randrange(-20, 300)
        duration_days = rng.choice(
            [0, -1, 1, 1, 2, 2, 3, 5, 9, 60, None if price % 9 == 0 else 1]
        )
        end = None if duration_days is None else timestamp_at_day(start + duration_days)
        versions.append((random_key(rng), timestamp_at_day(start), end, price % 7))
    timestamps = [
        None,
        *(timestamp_at_day(half_days / 2) for half_days in range(-60, 700)),
    ]
    sales = [(number, random_key(rng), rng.choice(timestamps)) for number in range(900)]

    def get_price_as_of(key, sold_at):
        valid_versions = [
            (start, price)
            for version_key, start, end, price in versions
            if key
            and sold_at
            and version_key == key
            and start <= sold_at
            and (not end or sold_at < end)
        ]
        return max(valid_versions)[1] if valid_versions else None

    spark = request.getfixturevalue(session)
    sales_df = create_dataframe(spark, SALES_SCHEMA, sales + sales[:50])
    history_df = create_dataframe(spark, HISTORY_SCHEMA, versions)
    expected = [(*sale, get_price_as_of(*sale[1:])) for sale in sales + sales[:50]]
    assert_same_rows(
        as_of_join(sales_df, history_df, "key", "sold_at", ["price"]), expected
    )


def test_detects_history_gaps_overlaps_and_invalid_open_version_counts(spark):
    intervals_by_key = {
        "sound": [(0, 1), (1, None)],
        "gap": [(0, 1), (2, None)],
        "overlap": [(0, 3), (2, None)],
        "two open": [(0, None), (2, None)],
        "none open": [(0, 1)],
    }
    rows = [
        (key, timestamp_at_day(start), end and timestamp_at_day(end), 1)
        for key, intervals in intervals_by_key.items()
        for start, end in intervals
    ]
    expected = [
        ("gap", 2, 1, 1, 0),
        ("overlap", 2, 1, 0, 1),
        ("two open", 2, 2, 0, 1),
        ("none open", 1, 0, 0, 0),
    ]
    assert_same_rows(
        find_history_violations(create_dataframe(spark, HISTORY_SCHEMA, rows), "key"),
        expected,
    )
