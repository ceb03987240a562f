"""Row-level sales enriched with dimension attributes, and daily sales time series."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    isnotnull,
    min_by,
    struct,
    trunc,
    unix_micros,
    when,
    year,
)

from tillstar.functions.money import TOTAL_DECIMAL_TYPE
from tillstar.operators.calendar import build_covering_calendar, fill_missing_days
from tillstar.operators.facts import Fact
from tillstar.operators.joins import (
    join_dimensions,
    materialize_if_large,
    prefilter_by_keys,
)
from tillstar.operators.metrics import MetricView
from tillstar.operators.versions import as_of_join
from tillstar.periods import REPORTING_YEAR, Period
from tillstar.plans.gold import DEAL_KEY, get_first_deal_links, with_deal_key
from tillstar.plans.layers import open_layers, sales_fact
from tillstar.plans.sales_model import sales_view

_CUSTOMER_DETAIL = ("customer_name", "city", "state")
_PRODUCT_DETAIL = ("product_name", "category", "product_segment")
_CALENDAR_DETAIL = ("full_date", "month_name", "quarter", "year", "is_weekend")
_SALE_DETAIL = (
    "quantity",
    "selling_price",
    "discount_amount",
    "gross_amount",
    "net_sales_amount",
    "payment_mode",
    "sales_channel",
)


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize the star schema: join each sale to its current customer, product and date."""
    layers = open_layers(spark, folder)
    return _denormalize_fact(sales_fact(layers), lambda table, key: layers.gold(table))


def sales_detail_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Return up to `rows` arbitrary denormalized sales with the fact row count, to spot-check a load.

    The limit is applied first and only the matching keys are looked up, avoiding a full-table shuffle.
    """
    view = sales_view(spark, folder)
    sample_df = view.fact.head(rows)
    detail_df = _denormalize_fact(
        Fact(sample_df),
        lambda table, key: prefilter_by_keys(view.read_table(table), sample_df, [key]),
    )
    return detail_df.limit(rows).withColumn(
        "fact_rows", view.query(["Transaction Count"]).scalar()
    )


def sales_as_of_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the list price, segment, customer type and state that held when it was made."""
    layers = open_layers(spark, folder)
    fact = sales_fact(layers)
    timestamp_column = "transaction_timestamp"
    sales_df = fact.table().select(
        "transaction_id",
        timestamp_column,
        "product_id",
        "customer_id",
        "net_sales_amount",
    )
    products_df = layers.silver("product_catalog").withColumnRenamed(
        "unit_price", "list_price"
    )
    accounts_df = layers.silver("account").withColumnsRenamed(
        {"id": "customer_id", "billing_state": "state"}
    )
    pricing_columns = ["list_price", "product_segment"]
    priced_df = as_of_join(
        sales_df,
        products_df,
        "product_id",
        timestamp_column,
        pricing_columns,
        fact.sample,
    )
    return as_of_join(
        priced_df,
        accounts_df,
        "customer_id",
        timestamp_column,
        ["customer_type", "state"],
        fact.sample,
    )


def direct_customer_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each sale to one customer by its latest direct link, falling back to its deal name.

    Ties on link timestamp are broken by the lowest customer ID. Among deals with the same name,
    the lowest deal ID that has an account is used. `resolved_by` records which method matched.
    """
    layers = open_layers(spark, folder)
    sort_key = struct(-unix_micros("linked_at"), "customer_id")
    direct_links_df = (
        layers.bronze("transaction_customers")
        .where("customer_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(min_by("customer_id", sort_key).alias("linked_customer"))
    )
    deal_links_df = get_first_deal_links(
        layers.silver("opportunity").where("account_id IS NOT NULL")
    )
    passthrough_columns = ("transaction_id", "transaction_date", "net_sales_amount")
    sales_df = with_deal_key(layers.silver("transactions")).select(
        *passthrough_columns, DEAL_KEY
    )
    lookups = [(deal_links_df, DEAL_KEY), (direct_links_df, "transaction_id")]
    joined_df = join_dimensions(sales_df, lookups, passthrough_columns, unique="right")
    resolved_by = (
        when(isnotnull("linked_customer"), "direct")
        .when(isnotnull("customer_id"), "deal")
        .otherwise("none")
    )
    customer_id = coalesce("linked_customer", "customer_id")
    return joined_df.select(
        *passthrough_columns,
        customer_id.alias("customer_id"),
        resolved_by.alias("resolved_by")
    )


def sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a calendar covering every year with sales, so each dated sale has a matching row."""
    return build_covering_calendar(
        open_layers(spark, folder).silver("transactions"), "transaction_date"
    )


def revenue_trend(
    spark: SparkSession, folder: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return daily revenue per category over `period`, with rolling 7-day, MTD and YTD totals."""
    daily_df = daily_category_revenue(sales_view(spark, folder), period)
    rolling_7d_window = (
        Window.partitionBy("category")
        .orderBy("full_date")
        .rowsBetween(-6, Window.currentRow)
    )
    mtd_window = Window.partitionBy("category", trunc("full_date", "month")).orderBy(
        "full_date"
    )
    ytd_window = Window.partitionBy("category", year("full_date")).orderBy("full_date")
    windows = {
        "revenue_7d": rolling_7d_window,
        "revenue_mtd": mtd_window,
        "revenue_ytd": ytd_window,
    }
    running_totals = {
        name: F.sum("revenue").over(window).cast(TOTAL_DECIMAL_TYPE)
        for name, window in windows.items()
    }
    return daily_df.drop("sales").withColumns(running_totals)


def daily_category_revenue(view: MetricView, period: Period) -> DataFrame:
    """Return `revenue` and `sales` per `category` and `full_date`, zero-filling days without sales."""
    metrics_df = view.during(period).query(
        ["revenue", "transactions"], ["category", "sale day"]
    )
    daily_df = metrics_df.toDF("category", "full_date", "revenue", "sales")
    return fill_missing_days(
        daily_df, ["category"], "full_date", ["revenue", "sales"], period
    )


def _denormalize_fact(
    fact: Fact, read_dimension: Callable[[str, str], DataFrame]
) -> DataFrame:
    """Join `fact` to its dimensions, loading each with `read_dimension(table, key)`."""
    unbounded_dimensions = (
        ("dim_customer", "customer_id", _CUSTOMER_DETAIL),
        ("dim_product", "product_id", _PRODUCT_DETAIL),
    )
    lookups = {
        key: materialize_if_large(
            read_dimension(table, key).select(key, *columns), table
        )
        for table, key, columns in unbounded_dimensions
    }
    joined_df = fact.joined(lookups, ["transaction_id"])
    # The calendar has one row per day. Broadcast-join it last so its columns are never shuffled.
    calendar_df = read_dimension("dim_calendar", "date_key").select(
        "date_key", *_CALENDAR_DETAIL
    )
    return joined_df.join(broadcast(calendar_df), "date_key", "left").select(
        "transaction_id",
        *_CUSTOMER_DETAIL,
        *_PRODUCT_DETAIL,
        *_CALENDAR_DETAIL,
        *_SALE_DETAIL
    )
