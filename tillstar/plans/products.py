"""Product reports: best sellers, returns, prices and display names."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    asc,
    coalesce,
    col,
    collect_set,
    count_if,
    desc_nulls_last,
    explode,
    first,
    lower,
    map_from_entries,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tillstar.functions.money import zero_if_null, safe_divide, sum_or_zero
from tillstar.operators.joins import balanced_join
from tillstar.operators.ranking import top_k_per_group
from tillstar.operators.timeline import Timeline, to_epoch_micros
from tillstar.plans.layers import open_layers
from tillstar.plans.sales_model import REVENUE_AND_COUNT, sales_view


def top_products_per_category(
    spark: SparkSession, folder: str, k: int = 10
) -> DataFrame:
    """Return the top `k` products by revenue in each category, with their share of category revenue."""
    rollup = sales_view(spark, folder).rollup(
        REVENUE_AND_COUNT, ["category", "Product Id"]
    )
    category_rows = rollup.where("depth > 0").withColumnRenamed(
        "product_category", "category"
    )
    # Rank each category's subtotal ahead of its products so that it is available without a join.
    sort_order = [asc("depth"), desc_nulls_last("total_revenue"), asc("product_id")]
    top_rows = top_k_per_group(
        category_rows, ["category"], sort_order, k + 1, "position"
    )
    subtotal = first("total_revenue").over(
        Window.partitionBy("category").orderBy("position")
    )
    shares = top_rows.withColumn(
        "revenue_share", safe_divide(col("total_revenue"), subtotal)
    )
    return shares.where("position > 1").selectExpr(
        "category",
        "position - 1 AS revenue_rank",
        "product_id",
        "total_revenue",
        "transaction_count",
        "revenue_share",
    )


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales with returns (rows with a negative quantity) for each product."""
    quantity = col("quantity").cast("bigint")
    amount = col("net_sales_amount")
    is_sale, is_return = quantity > 0, quantity < 0
    transactions = (
        open_layers(spark, folder).silver("transactions").where("quantity != 0")
    )
    product_totals = transactions.groupBy("product_id").agg(
        count_if(is_sale).alias("sale_count"),
        count_if(is_return).alias("return_count"),
        zero_if_null(F.sum(when(is_sale, quantity))).alias("units_sold"),
        zero_if_null(F.sum(when(is_return, -quantity))).alias("units_returned"),
        sum_or_zero(when(is_sale, amount)).alias("sales_revenue"),
        sum_or_zero(when(is_return, amount)).alias("returns_revenue"),
    )
    return product_totals.withColumn(
        "return_rate", safe_divide(col("units_returned"), col("units_sold"))
    )


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product version whose list price differs from the previous version's.

    If several versions have the same start time, the highest price is used.
    """
    catalog = open_layers(spark, folder).silver("product_catalog")
    prices = catalog.groupBy("product_id", "start_at").agg(
        F.max("unit_price").alias("new_price")
    )
    start_micros = to_epoch_micros("start_at")
    old_price = col("old_price")
    new_price = col("new_price")
    price_history = Timeline.plan(catalog, ["product_id"], start_micros).with_previous(
        prices, "old_price", new_price, start_micros
    )
    return price_history.where(old_price != new_price).select(
        "product_id",
        col("start_at").alias("changed_at"),
        old_price,
        new_price,
        safe_divide(new_price - old_price, old_price).alias("change_ratio"),
    )


def product_name_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the spelling of words in product names that title casing gets wrong, such as USB."""
    layers = open_layers(spark, folder)
    names = layers.gold("dim_product").select("product_id", "product_name")
    return apply_spelling_overrides(names, layers.bronze("name_spellings"))


def apply_spelling_overrides(products: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add `display_name` (`product_name` with overrides applied) and a count of the words changed.

    `spellings` maps a unique lowercase `word` to its `spelling`. Only whole space-separated words
    match. The lookup table is joined rather than collected, so it can be any size.
    """
    distinct_words = array_remove(array_distinct(split(lower("product_name"), " ")), "")
    name_words = products.select("product_name", explode(distinct_words).alias("word"))
    # The map size is bounded by the name's word count, however many products share that name.
    spelling_map = map_from_entries(collect_set(struct("word", "spelling")))
    overrides_by_name = (
        balanced_join(
            name_words, spellings, "word", "inner", ["product_name"], unique="right"
        )
        .groupBy("product_name")
        .agg(spelling_map.alias("spellings"))
    )

    def apply_override(word: Column) -> Column:
        return coalesce(try_element_at("spellings", lower(word)), word)

    words = split("product_name", " ")
    joined = balanced_join(
        products,
        overrides_by_name,
        "product_name",
        "left",
        products.columns,
        unique="right",
    )
    return joined.select(
        *products.columns,
        array_join(transform(words, apply_override), " ").alias("display_name"),
        size(F.filter(words, lambda word: apply_override(word) != word)).alias(
            "words_changed"
        ),
    )
