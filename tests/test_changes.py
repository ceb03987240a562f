"""Tests that CDC feeds merge correctly regardless of arrival order and batching."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.compare import assert_same_rows
from tests.support.exports import create_dataframe, timestamp_at_day
from tillstar.operators.changes import (
    ChangeFeed,
    merge_history,
    init_ledger,
    upsert,
    visible_rows,
)
from tillstar.storage.scratch import materialize

STATE_SCHEMA = "key string, value string, changed_at timestamp"
HISTORY_SCHEMA = f"{STATE_SCHEMA}, __START_AT timestamp, __END_AT timestamp"
CHANGE_SCHEMA = f"change_id bigint, {STATE_SCHEMA}, is_delete boolean"
FEED = ChangeFeed(("key",), "changed_at", delete_flag="is_delete")

DELETE_MARKER = "gone"


def make_change(change_id, key, value, day):
    return (change_id, key, value, timestamp_at_day(day), value == DELETE_MARKER)


def merge_batches(spark, how, schema, existing_rows, batches):
    ledger = init_ledger(create_dataframe(spark, schema, existing_rows))
    for batch in batches:
        ledger = materialize(
            how(ledger, create_dataframe(spark, CHANGE_SCHEMA, batch), FEED).ledger,
            "ledger",
        )
    return visible_rows(ledger)


def make_version(key, value, start, end=None):
    return (
        key,
        value,
        timestamp_at_day(start),
        timestamp_at_day(start),
        None if end is None else timestamp_at_day(end),
    )


@st.composite
def deliveries(draw):
    """Generate three batches of changes over a few keys and days, with possible duplicates across batches."""
    keys = st.sampled_from(["a", "b", "c", "d", None])
    values = st.sampled_from(["x", "y", None, DELETE_MARKER])
    samples = draw(
        st.lists(st.tuples(keys, values, st.integers(0, 6)), min_size=25, max_size=40)
    )
    changes = [
        make_change(change_id, *fields) for change_id, fields in enumerate(samples)
    ]
    shuffled = draw(st.permutations(changes + changes[::3]))
    return [shuffled[start::3] for start in range(3)]


def deduplicate_by_key_and_time(batches):
    sorted_changes = sorted(
        (c for batch in batches for c in batch if c[1]), key=lambda c: (c[3], c[0])
    )
    timelines = {}
    for _, key, value, changed_at, _ in sorted_changes:
        timelines.setdefault(key, {})[changed_at] = value
    return timelines


@given(batches=deliveries())
def test_upsert_keeps_latest_change_per_key(spark, batches):
    latest_rows = [
        (key, *max(timeline.items())[::-1])
        for key, timeline in deduplicate_by_key_and_time(batches).items()
    ]
    assert_same_rows(
        merge_batches(spark, upsert, STATE_SCHEMA, [], batches),
        [r for r in latest_rows if r[1] != DELETE_MARKER],
    )


@given(batches=deliveries())
def test_merge_history_creates_one_version_per_value_change(spark, batches):
    expected = []
    for key, timeline in deduplicate_by_key_and_time(batches).items():
        events = list(timeline.items())
        transitions = [
            curr
            for prev, curr in zip([(None, DELETE_MARKER), *events], events)
            if curr[1] != prev[1]
        ]
        end_times = [changed_at for changed_at, _ in transitions[1:]] + [None]
        expected += [
            (key, v, t, t, end)
            for (t, v), end in zip(transitions, end_times)
            if v != DELETE_MARKER
        ]
    assert_same_rows(
        merge_batches(spark, merge_history, HISTORY_SCHEMA, [], batches), expected
    )


def test_upsert_preserves_newer_and_unmatched_existing_rows(spark):
    unchanged_rows = [
        ("later", "old", timestamp_at_day(9)),
        ("later", "older", timestamp_at_day(1)),
        (None, "no key", timestamp_at_day(1)),
    ]
    unchanged_rows += [("unchanged", "twice", timestamp_at_day(1))] * 2
    existing_rows = [
        *unchanged_rows,
        ("tied", "old", timestamp_at_day(5)),
        *[("undated", "old", None)] * 2,
    ]
    changes = [
        make_change(n, key, "new", 5)
        for n, key in enumerate(["later", "tied", "undated", None])
    ]
    expected = [
        *unchanged_rows,
        ("tied", "new", timestamp_at_day(5)),
        ("undated", "new", timestamp_at_day(5)),
    ]
    assert_same_rows(
        merge_batches(spark, upsert, STATE_SCHEMA, existing_rows, [changes]), expected
    )


@pytest.mark.parametrize(
    "how, columns",
    [(upsert, STATE_SCHEMA), (merge_history, HISTORY_SCHEMA)],
    ids=["upsert", "history"],
)
def test_small_batch_does_not_shuffle_untouched_rows(spark, capsys, how, columns):
    session = spark.newSession()
    # Set the threshold so that the batch can be broadcast but the existing rows cannot.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    existing_df = create_dataframe(
        session,
        columns,
        [make_version(str(key), "old", key / 10_000) for key in range(5000)],
    )
    batch_df = materialize(
        create_dataframe(session, CHANGE_SCHEMA, [make_change(1, "7", "new", 5)]),
        "batch",
    )
    untouched_df = how(
        materialize(init_ledger(existing_df), "ledger"), batch_df, FEED
    ).untouched
    untouched_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out.partition("LeftAnti")[0]
    assert untouched_df.count() == 4999


def test_older_change_does_not_restore_deleted_key(spark):
    batches = [[make_change(2, "a", DELETE_MARKER, 5)], [make_change(1, "a", "x", 4)]]
    assert_same_rows(
        merge_batches(
            spark, upsert, STATE_SCHEMA, [("a", "old", timestamp_at_day(0))], batches
        ),
        [],
    )


def test_late_change_splits_closed_version_and_preserves_gap(spark):
    existing_rows = [make_version("a", "x", 0, 4), make_version("a", "y", 6)]
    expected = [
        make_version("a", "x", 0, 2),
        make_version("a", "z", 2, 4),
        make_version("a", "y", 6),
    ]
    actual = merge_batches(
        spark,
        merge_history,
        HISTORY_SCHEMA,
        existing_rows,
        [[make_change(1, "a", "z", 2)]],
    )
    assert_same_rows(actual, expected)


def test_noop_change_creates_version_when_earlier_change_arrives_late(spark):
    batches = [[make_change(1, "a", "x", 5)], [make_change(2, "a", "y", 3)]]
    expected = [
        make_version("a", "x", 0, 3),
        make_version("a", "y", 3, 5),
        make_version("a", "x", 5),
    ]
    assert_same_rows(
        merge_batches(
            spark, merge_history, HISTORY_SCHEMA, [make_version("a", "x", 0)], batches
        ),
        expected,
    )
