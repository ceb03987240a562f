"""Exact monetary arithmetic. NaN and overflow produce null instead of failing the job.

Row-level amounts are computed in integer paise, which is as exact as decimal arithmetic and
several times faster. They are stored and summed as decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    signum,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

PRICE_PRECISION = 10
AMOUNT_PRECISION = 12

TOTAL_DECIMAL_TYPE = "decimal(22,2)"

# The smallest value that overflows PRICE_PRECISION after rounding.
_PRICE_LIMIT = 99_999_999.995


def price_in_paise(value: Column) -> Column:
    """Convert a double to integer paise, rounding its decimal representation half away from zero.

    The double 1.005 is stored as slightly less than 1.005, so rounding `value * 100` would give
    100. Comparing it with the double nearest to the midpoint gives 101 instead.
    """
    abs_value = F.abs(value)
    floor_paise = floor(abs_value * 100)
    rounded_paise = floor_paise + (abs_value >= (floor_paise + 0.5) / 100).cast(
        "bigint"
    )
    return when(abs_value < _PRICE_LIMIT, rounded_paise * signum(value).cast("bigint"))


def paise_to_rupees(paise: Column, precision: int = AMOUNT_PRECISION) -> Column:
    """Convert integer paise to rupees as `decimal(precision, 2)`."""
    return (paise.try_cast(f"decimal({precision},0)") * expr("0.01BD")).cast(
        f"decimal({precision},2)"
    )


def to_price(value: Column) -> Column:
    """Convert a double to a decimal price with scale 2."""
    return paise_to_rupees(price_in_paise(value), PRICE_PRECISION)


def sale_amounts(
    quantity: Column, price_paise: Column, discount_paise: Column
) -> dict[str, Column]:
    """Compute a sale's monetary columns from its quantity, unit price and row-level discount."""
    gross_paise = try_multiply(quantity, price_paise)
    return {
        "selling_price": paise_to_rupees(price_paise, PRICE_PRECISION),
        "discount_amount": paise_to_rupees(discount_paise, PRICE_PRECISION),
        "gross_amount": paise_to_rupees(gross_paise),
        "net_sales_amount": paise_to_rupees(try_subtract(gross_paise, discount_paise)),
    }


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_DECIMAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return zero_if_null(total(amount))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return coalesce(value, lit(0))


def average(total_amount: Column, count: Column) -> Column:
    """Divide a total by a count, rounding half away from zero to two decimal places."""
    return F.round(try_divide(total_amount.cast(TOTAL_DECIMAL_TYPE), count), 2).cast(
        TOTAL_DECIMAL_TYPE
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
