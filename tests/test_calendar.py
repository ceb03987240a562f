from datetime import date

from tests.support.compare import assert_matches_sql, assert_same_rows, collect_dicts
from tests.support.exports import create_dataframe
from tillstar.operators.calendar import build_calendar, fill_missing_days
from tillstar.periods import REPORTING_YEAR, Period
from tillstar.plans.gold_sql import DIM_CALENDAR_SQL


def test_calendar_matches_sql(elsewhere, empty_export):
    assert_matches_sql(
        build_calendar(elsewhere, REPORTING_YEAR), empty_export, DIM_CALENDAR_SQL
    )


def test_leap_year_calendar_is_complete_and_sorted(spark):
    days = collect_dicts(build_calendar(spark, Period.year(2028)))
    date_keys = [day["date_key"] for day in days]
    assert len(date_keys) == 366 and date_keys == sorted(date_keys)
    assert (days[0]["day_name"], days[0]["week_number"], days[0]["year"]) == (
        "Saturday",
        52,
        2028,
    )


def test_missing_days_are_filled_for_every_key(spark):
    days = [date(2026, 1, day) for day in range(1, 5)]
    series = [("a", days[1], 5), ("a", days[3], None), (None, days[0], 7)]
    df = create_dataframe(spark, "key string, day date, n int", series)
    filled_df = fill_missing_days(df, ["key"], "day", ["n"], Period(days[0], days[-1]))
    expected = {"a": [0, 5, 0, 0], None: [7, 0, 0, 0]}
    assert_same_rows(
        filled_df,
        [(key, *pair) for key in expected for pair in zip(days, expected[key])],
    )
