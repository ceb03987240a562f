"""Tests for daily closing stock snapshots and how reruns overwrite stored dates."""

from datetime import date

from tests.support.compare import assert_same_rows
from tests.support.exports import create_dataframe, timestamp_at_day
from tillstar.jobs.snapshots import (
    STOCK_SNAPSHOTS,
    refresh_stock_snapshots,
    find_stockout_periods,
)
from tillstar.periods import Period
from tillstar.sources.schemas import SOURCE_SCHEMAS


def position(key, quantity, day, **overrides):
    id_fields = {"inventory_id": key, "product_id": "P", "store_id": "S"}
    return {
        **id_fields,
        "stock_quantity": quantity,
        "last_stock_update": timestamp_at_day(day - 1),
        **overrides,
    }


def make_change(change_id, *args, is_delete=False, **overrides):
    return position(*args, change_id=change_id, is_delete=is_delete, **overrides)


def refresh_and_read_snapshots(lakehouse, opening_stock, changes, first_day, last_day):
    spark = lakehouse.spark
    period = Period(date(2026, 1, first_day), date(2026, 1, last_day))
    source_dfs = create_dataframe(
        spark, SOURCE_SCHEMAS["inventory"], opening_stock
    ), create_dataframe(spark, SOURCE_SCHEMAS["inventory_changes"], changes)
    refresh_stock_snapshots(lakehouse, *source_dfs, period)
    return lakehouse.gold(STOCK_SNAPSHOTS).selectExpr(
        "day(snapshot_date)", "inventory_id", "stock_quantity"
    )


def test_stock_positions_are_forward_filled_until_next_change(lakehouse):
    opening_stock = [*[position("twice", 1, 0)] * 2, position("newer", 2, 3.5)]
    changes = [
        make_change(1, "twice", 7, 2.9),
        make_change(2, "twice", 5, 2.1),
        make_change(3, "twice", 0, 3, is_delete=True),
    ]
    changes += [
        make_change(4, "twice", 8, 4),
        make_change(5, "newer", 9, 2),
        make_change(6, "newer", 9, 4, store_id=None),
    ]
    expected = [
        *[(1, "twice", 1)] * 2,
        (2, "twice", 7),
        (4, "twice", 8),
        *((day, "newer", 2) for day in (1, 2, 3)),
    ]
    assert_same_rows(
        refresh_and_read_snapshots(lakehouse, opening_stock, changes, 1, 4), expected
    )


def test_rerun_overwrites_dates_in_period_even_when_empty(lakehouse):
    opening_stock = [position("a", 1, 0)]
    expected = [(day, "a", 1) for day in (1, 2, 3)]
    refresh_and_read_snapshots(lakehouse, opening_stock, [], 1, 3)
    assert_same_rows(
        refresh_and_read_snapshots(lakehouse, opening_stock, [], 1, 3), expected
    )
    assert_same_rows(
        refresh_and_read_snapshots(
            lakehouse, opening_stock, [make_change(1, "a", 0, 3, is_delete=True)], 2, 3
        ),
        expected[:2],
    )


def test_stockout_period_ends_only_when_closing_position_changes(spark):
    opening_stock = [
        *[position("a", 0, 0)] * 2,
        position("b", 0, 0),
        position("stocked", 3, 0),
    ]
    changes = [
        make_change(1, "a", 9, 2.1),
        make_change(2, "a", 0, 2.9),
        make_change(3, "a", 4, 4),
        make_change(4, "a", 0, 5),
    ]
    changes += [
        make_change(5, "b", 0, 2, store_id="T"),
        make_change(6, "b", 0, 4, is_delete=True),
    ]
    source_dfs = create_dataframe(
        spark, SOURCE_SCHEMAS["inventory"], opening_stock
    ), create_dataframe(spark, SOURCE_SCHEMAS["inventory_changes"], changes)
    stockouts_df = find_stockout_periods(
        *source_dfs, Period(date(2026, 1, 1), date(2026, 1, 6))
    )
    result_df = stockouts_df.selectExpr(
        "inventory_id", "store_id", "day(first_day) AS first", "day(last_day) AS last"
    )
    assert_same_rows(
        result_df,
        [("a", "S", 1, 3), ("a", "S", 5, 6), ("b", "S", 1, 1), ("b", "T", 2, 3)],
    )
