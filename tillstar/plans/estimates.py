"""Approximate metrics whose exact computation would require shuffling all sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from tillstar.functions.dates import month_label, quarter_label
from tillstar.functions.money import paise_to_rupees
from tillstar.operators.joins import balanced_join
from tillstar.operators.sketches import approx_quantiles, frequent_items
from tillstar.plans.layers import open_layers, sales_fact

# 2^14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_DISTINCT_ID_COLUMNS = {"customers": "customer_id", "products": "product_id"}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_sale_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of net sale value per category, with exact min and max."""
    layers = open_layers(spark, folder)
    paise = (col("net_sales_amount") * 100).cast("bigint").alias("paise")
    fact = sales_fact(layers)
    sale_values = fact.table().select("product_id", paise)
    categories = layers.gold("dim_product").select("product_id", "category")
    sales = balanced_join(
        sale_values, categories, "product_id", "left", ["paise"], sampler=fact.sample
    )
    amount_columns = {
        "min_value": "min",
        "max_value": "max",
        **{name: name for name in _QUANTILES},
    }
    return approx_quantiles(sales, "category", "paise", _QUANTILES).select(
        "category",
        col("count").alias("sale_count"),
        *(
            paise_to_rupees(col(source)).alias(name)
            for name, source in amount_columns.items()
        ),
    )


def approx_frequent_products(
    spark: SparkSession,
    folder: str,
    always_from: float = 0.002,
    never_below: float = 0.001,
) -> DataFrame:
    """Find the frequently sold products (heavy hitters) in each channel, with approximate counts."""
    sales = open_layers(spark, folder).silver("transactions")
    frequent_products = frequent_items(
        sales, "sales_channel", "product_id", always_from, never_below
    )
    return frequent_products.withColumnRenamed("group_rows", "channel_rows")


def build_daily_sketches(fact: DataFrame) -> DataFrame:
    """Compute transaction counts and HLL sketches of customers and products per day and channel."""
    # Ids are hashed first because the sketch would skip an empty string.
    sketches = (
        hll_sketch_agg(when(isnotnull(key), xxhash64(key)), _HLL_LG_CONFIG_K).alias(
            name
        )
        for name, key in _DISTINCT_ID_COLUMNS.items()
    )
    grouped = fact.groupBy("transaction_date", "sales_channel")
    return grouped.agg(count("*").alias("transaction_count"), *sketches)


def unique_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Merge `build_daily_sketches` output into estimates per channel for each month, quarter and year."""
    date_column = "transaction_date"
    periods = array(
        month_label(date_column),
        quarter_label(date_column),
        date_format(date_column, "yyyy"),
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in _DISTINCT_ID_COLUMNS
    )
    grouped = sketches.withColumn("period", explode(periods)).groupBy(
        "period", "sales_channel"
    )
    return grouped.agg(
        F.sum("transaction_count").alias("transaction_count"), *estimates
    )
