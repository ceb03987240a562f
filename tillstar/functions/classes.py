"""Classification rules for product segments, deal sizes and inventory status."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Exclusive lower bound of each tier, in INR.
PRICE_TIERS = {"PREMIUM": 50_000, "MID_RANGE": 10_000}
DEAL_TIERS = {"ENTERPRISE": 100_000, "MID_MARKET": 25_000}

OUT_OF_STOCK = "OUT_OF_STOCK"
LOW_STOCK = "LOW_STOCK"
HEALTHY = "HEALTHY"


def assign_tier(value: Column, tiers: Mapping[str, float], default: str) -> Column:
    """Return the highest tier whose threshold `value` exceeds, or `default`. NaN gets the top tier."""
    label = lit(default)
    for name in sorted(tiers, key=tiers.get):
        label = when(value > tiers[name], name).otherwise(label)
    return label


def product_segment(list_price: Column) -> Column:
    """Return a product's price segment. A null price maps to BUDGET."""
    return assign_tier(list_price, PRICE_TIERS, "BUDGET")


def deal_size(amount: Column) -> Column:
    """Return a deal's size tier, or null if `amount` is null."""
    return when(amount.isNotNull(), assign_tier(amount, DEAL_TIERS, "SMALL"))


def inventory_status(stock: Column, reorder_level: Column) -> Column:
    """Classify stock as OUT_OF_STOCK, LOW_STOCK or HEALTHY. Null comparisons fall through to HEALTHY."""
    return (
        when(stock == 0, OUT_OF_STOCK)
        .when(stock < reorder_level, LOW_STOCK)
        .otherwise(HEALTHY)
    )
