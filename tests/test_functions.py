"""Unit tests for the money, date, text, classification and formatting functions."""

import math
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import collect_tuples
from tests.support.exports import create_dataframe
from tillstar.functions import classes, dates, formats, money, text
from tillstar.periods import Period


def assert_function_results(spark, data_type, func, expected):
    """Assert that `func` maps each key of `expected`, of Spark type `data_type`, to its value."""
    input_df = create_dataframe(
        spark, f"value {data_type}", [(value,) for value in expected]
    )
    results = [
        result for (result,) in collect_tuples(input_df.select(func(col("value"))))
    ]
    assert dict(zip(expected, results)) == expected


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_prices_round_half_up_from_decimal_representation(spark):
    rng = random.Random(1)
    midpoints = [rng.randrange(10 ** rng.randint(1, 10)) * 10 + 5 for _ in range(5000)]
    values = [
        thousandths / 1000 for thousandths in midpoints if thousandths < 99_999_999_990
    ]
    values += [
        math.nextafter(value, direction)
        for value in values
        for direction in (0, math.inf)
    ]
    values += [rng.randrange(10**9) / 100 for _ in range(5000)]
    values += [-value for value in values]
    expected = {
        v: Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in values
    }
    assert_function_results(spark, "double", money.to_price, expected)


def test_out_of_range_prices_are_null(spark):
    null_cases = dict.fromkeys(
        [99_999_999.995, -99_999_999.995, 1e300, math.inf, math.nan, None]
    )
    assert_function_results(
        spark,
        "double",
        money.to_price,
        {**null_cases, 99_999_999.994: Decimal("99999999.99")},
    )


@pytest.mark.parametrize(
    "quantity, price, discount, gross, net",
    [
        (3, 19.995, 5.0, "60.00", "55.00"),
        (2, 10.0, None, "20.00", None),
        (-1, 10.0, 1.0, "-10.00", "-11.00"),
        (1000, 10_000_000.0, 0.01, None, "9999999999.99"),
        (2**31 - 1, 99_999_999.99, 0.0, None, None),
    ],
)
@pytest.mark.parametrize("session", ["spark", "elsewhere"])
def test_sale_amounts_use_rounded_prices(
    request, session, quantity, price, discount, gross, net
):
    spark = request.getfixturevalue(session)
    sale_df = create_dataframe(
        spark, "quantity int, price double, off double", [(quantity, price, discount)]
    )
    paise_columns = (money.price_in_paise(col(name)) for name in ("price", "off"))
    amounts = money.sale_amounts(col("quantity"), *paise_columns)
    actual_df = sale_df.select(amounts["gross_amount"], amounts["net_sales_amount"])
    assert collect_tuples(actual_df) == [
        tuple(value and Decimal(value) for value in (gross, net))
    ]


def test_average_rounds_half_away_from_zero(spark):
    def average_of_two(total):
        return money.average(total.cast("decimal(12,2)"), lit(2))

    assert_function_results(
        spark,
        "string",
        average_of_two,
        {"0.05": Decimal("0.03"), "-0.05": Decimal("-0.03"), None: None},
    )


@pytest.mark.parametrize("session", ["spark", "elsewhere"])
def test_sale_timestamps_are_parsed_strictly_as_utc(request, session):
    valid_cases = {
        "07-FEB-2026 12.05.09 am": utc_datetime(2026, 2, 7, 0, 5, 9),
        "07-feb-2026 12.05.09 PM": utc_datetime(2026, 2, 7, 12, 5, 9),
        "29-Feb-2024 11.59.59 pM": utc_datetime(2024, 2, 29, 23, 59, 59),
        "08-Mar-2026 02.30.00 AM": utc_datetime(2026, 3, 8, 2, 30),
        "31-Dec-1969 11.00.00 PM": utc_datetime(1969, 12, 31, 23),
        "01-Jan-0001 01.00.00 AM": utc_datetime(1, 1, 1, 1),
    }
    # Synthetic malformed timestamps.
    invalid_inputs = [
        "29-Feb-2026 01.05.09 PM",
        "00-Feb-2026 01.05.09 PM",
        "7-Feb-2026 01.05.09 PM",
        "07-Feb-2026 00.05.09 AM",
        "07-Feb-2026 01.60.09 PM",
        "07-Feb-0000 01.05.09 PM",
        "07-Anf-2026 01.05.09 PM",
        "07-Feb-2026 01:05:09 PM",
        "07-Feb-2026 01.05.09 PM\n",
        "०७-Feb-2026 01.05.09 PM",
        "",
        None,
    ]

    def parse_timestamp(value):
        return dates.parse_sale_timestamp(value, dates.sale_date(value))

    spark = request.getfixturevalue(session)
    assert_function_results(
        spark,
        "string",
        parse_timestamp,
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_calendar_keys_and_labels(spark):
    day = date(2026, 4, 7)
    assert_function_results(spark, "date", dates.date_key, {day: 20260407, None: None})
    assert_function_results(
        spark, "date", dates.month_key, {day: 202604, None: dates.UNDATED_MONTH}
    )
    assert_function_results(
        spark, "date", dates.month_label, {day: "2026-04", None: None}
    )
    assert_function_results(
        spark, "date", dates.quarter_label, {day: "2026-Q2", None: None}
    )


def test_only_spaces_are_trimmed(spark):
    assert_function_results(
        spark, "string", text.blank_to_null, {" a b ": "a b", "\ta": "\ta", "  ": None}
    )
    assert_function_results(
        spark,
        "string",
        text.match_key,
        {" déal ß ": "DÉAL SS", "a\t": "A\t", " ": "", None: None},
    )


def test_title_case_splits_words_on_spaces_only(spark):
    expected = {
        " iPhone 15 ": "Iphone 15",
        "aB-cD  4K": "Ab-cd  4k",
        "éA\tb": "Éa\tb",
        " ": None,
    }
    assert_function_results(spark, "string", text.title_case, expected)


def test_file_name_is_percent_decoded(spark):
    assert_function_results(
        spark, "string", text.file_name, {"file:///in/a%20b+c.csv": "a b+c.csv"}
    )


def test_pascal_case_becomes_snake_case():
    assert text.to_snake_case("BillingStateCode") == "billing_state_code"
    assert text.to_snake_case("AccountId") == "account_id"


def test_tier_upper_bounds_are_inclusive(spark):
    segments = {
        10_000.0: "BUDGET",
        10_000.01: "MID_RANGE",
        50_000.0: "MID_RANGE",
        None: "BUDGET",
    }
    assert_function_results(
        spark, "double", classes.product_segment, {**segments, 50_000.004: "PREMIUM"}
    )
    sizes = {
        -1.0: "SMALL",
        25_000.0: "SMALL",
        100_000.0: "MID_MARKET",
        math.nan: "ENTERPRISE",
    }
    assert_function_results(spark, "double", classes.deal_size, {**sizes, None: None})


def test_inventory_status_defaults_to_healthy(spark):
    expected = {
        0: "OUT_OF_STOCK",
        4: "LOW_STOCK",
        -1: "LOW_STOCK",
        5: "HEALTHY",
        None: "HEALTHY",
    }
    assert_function_results(
        spark, "int", lambda stock: classes.inventory_status(stock, lit(5)), expected
    )


def test_display_formats(spark):
    def format_rupees(amount):
        return formats.rupees(amount.cast("decimal(22,3)"))

    amounts = {
        "1234567.5": "₹1,234,567.50",
        "-0.125": "-₹0.13",
        "-0.001": "₹0.00",
        None: None,
    }
    assert_function_results(spark, "string", format_rupees, amounts)
    assert_function_results(
        spark,
        "bigint",
        formats.whole_number,
        {-12345: "-12,345", 2**53 + 1: f"{2**53 + 1:,}"},
    )


def test_periods():
    assert Period.month_before(date(2026, 1, 15)) == Period(
        date(2025, 12, 1), date(2025, 12, 31)
    )
    assert Period.days_before(date(2026, 12, 1), 30) == Period.month_before(
        date(2026, 12, 1)
    )
    assert Period.year_until(date(2027, 1, 1)) == Period.year(2026)
    with pytest.raises(ValueError):
        Period(date(2026, 1, 2), date(2026, 1, 1))
