"""Inventory reports: stock status, stock value and days of cover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from tillstar.functions.classes import HEALTHY, LOW_STOCK, OUT_OF_STOCK
from tillstar.functions.money import zero_if_null, safe_divide, sum_or_zero
from tillstar.operators.calendar import during
from tillstar.operators.joins import balanced_join
from tillstar.periods import RUN_DATE, Period
from tillstar.plans.layers import open_layers


def inventory_status_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Count positions by status and value the stock on hand at list price, per store and category."""
    layers = open_layers(spark, folder)
    products = layers.gold("dim_product").select("product_id", "category", "unit_price")
    positions = layers.gold("fact_inventory")
    stock = balanced_join(
        positions, products, "product_id", "left", ["store_id", "stock_quantity"]
    )
    on_hand = greatest("stock_quantity", lit(0))
    status_counts = (
        count_if(col("inventory_status") == status).alias(status.lower())
        for status in (OUT_OF_STOCK, LOW_STOCK, HEALTHY)
    )
    return stock.groupBy("store_id", "category").agg(
        count("*").alias("positions"),
        *status_counts,
        F.sum(on_hand).alias("units_on_hand"),
        sum_or_zero(on_hand * col("unit_price")).alias("stock_value"),
    )


def stock_cover(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Compute each position's days of cover from its sales rate over the `days` before `run_date`.

    Returns are excluded from the rate. Cover is null if the stock is unknown or nothing was sold.
    """
    layers = open_layers(spark, folder)
    join_keys = ["product_id", "store_id"]
    units_column = f"units_sold_{days}d"
    units_sold = sum_units_per_store(
        layers.silver("transactions"), Period.days_before(run_date, days), units_column
    )
    stock = col("stock_quantity").cast("bigint")
    on_hand = when(stock < 0, 0).otherwise(stock)
    positions = layers.gold("fact_inventory")
    return balanced_join(
        positions, units_sold, join_keys, "left", ["inventory_id"], unique="right"
    ).select(
        "inventory_id",
        *join_keys,
        "stock_quantity",
        "inventory_status",
        zero_if_null(units_column).alias(units_column),
        safe_divide(on_hand * days, col(units_column)).alias("days_of_cover"),
    )


def sum_units_per_store(
    sales: DataFrame, period: Period, output_column: str
) -> DataFrame:
    """Sum the units sold during `period` per product and store as `output_column`, excluding returns."""
    period_sales = during(sales.where("quantity > 0"), "transaction_date", period)
    return period_sales.groupBy("product_id", "store_id").agg(
        F.sum("quantity").alias(output_column)
    )
