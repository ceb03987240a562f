"""The fourteen sales dashboard tiles, each defined as a query against the sales metric view.

Sales with no matching dimension row, such as those dated outside the calendar, are grouped under null.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tillstar.operators.metrics import MetricView
from tillstar.operators.ranking import top_k
from tillstar.plans.sales_model import REVENUE_AND_COUNT, sales_view

TOP_N = 10

_KPIS = (
    *REVENUE_AND_COUNT,
    "Total Quantity Sold",
    "Total Discount",
    "Average Transaction Value",
    "Unique Customers",
)


@dataclass(frozen=True)
class Tile:
    """A dashboard tile that aggregates `measures` by a set of dimensions.

    `by` maps output column names to dimensions, and `label` is a SQL expression for the row label.
    If `top` is set, rows with a null first column are dropped and the top N by revenue are returned.
    """

    name: str
    by: Mapping[str, str]
    label: str
    measures: tuple[str, ...] = REVENUE_AND_COUNT
    top: int | None = None

    def compute(self, view: MetricView) -> DataFrame:
        metrics_df = view.query(self.measures, list(self.by.values()))
        tile_df = metrics_df.toDF(*self.by, *metrics_df.columns[len(self.by) :])
        if self.top is None:
            return tile_df
        order_by = [desc_nulls_last("total_revenue"), *map(asc_nulls_last, self.by)]
        return top_k(
            tile_df.dropna(subset=tile_df.columns[0]),
            order_by,
            self.top,
            "revenue_rank",
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Project the tile's result onto the schema shared by all tiles."""
        label_expr = f"CAST({self.label} AS string) AS label"
        return df.selectExpr(
            f"'{self.name}' AS tile", label_expr, "total_revenue", "transaction_count"
        )


def _build_breakdown_tile(name: str, column: str, dimension: str) -> Tile:
    return Tile(name, {column: dimension}, label=column)


KPI_SUMMARY = Tile("kpi_summary", {}, "'all'", _KPIS)
BY_MONTH = Tile(
    "revenue_by_month",
    {"year": "Year", "month": "Month Number", "month_name": "Month Name"},
    "concat(year, '-', lpad(month, 2, '0'))",
)
BY_QUARTER = Tile(
    "revenue_by_quarter",
    {"year": "Year", "quarter": "Quarter"},
    "concat(year, '-Q', quarter)",
)
BY_DAY = _build_breakdown_tile("revenue_over_time", "full_date", "Transaction Date")
BY_CATEGORY = _build_breakdown_tile(
    "revenue_by_category", "category", "Product Category"
)
BY_SEGMENT = _build_breakdown_tile(
    "revenue_by_segment", "product_segment", "Product Segment"
)
TOP_PRODUCTS = Tile(
    "top_products",
    {"product_id": "Product Id", "product_name": "Product Name"},
    "concat(revenue_rank, ':', product_id)",
    top=TOP_N,
)
BY_CUSTOMER_TYPE = _build_breakdown_tile(
    "revenue_by_customer_type", "customer_type", "Customer Type"
)
TOP_CUSTOMERS = Tile(
    "top_customers",
    {"customer_id": "Customer Id", "customer_name": "Customer Name"},
    "concat(revenue_rank, ':', customer_id)",
    top=TOP_N,
)
BY_CITY = _build_breakdown_tile("revenue_by_city", "city", "City")
BY_STATE = _build_breakdown_tile("revenue_by_state", "state", "State")
BY_PAYMENT_MODE = _build_breakdown_tile(
    "revenue_by_payment_mode", "payment_mode", "Payment Mode"
)
BY_CHANNEL = _build_breakdown_tile(
    "revenue_by_sales_channel", "sales_channel", "Sales Channel"
)
BY_WEEKEND = _build_breakdown_tile("weekend_vs_weekday", "is_weekend", "Is Weekend")

# All tiles in a group can be computed from one small pre-aggregation of the fact table.
TILE_GROUPS = (
    (BY_MONTH, BY_QUARTER, BY_DAY, BY_WEEKEND, BY_PAYMENT_MODE, BY_CHANNEL),
    (BY_CATEGORY, BY_SEGMENT, TOP_PRODUCTS),
    (KPI_SUMMARY, BY_CUSTOMER_TYPE, TOP_CUSTOMERS, BY_CITY, BY_STATE),
)
TILES = tuple(tile for group in TILE_GROUPS for tile in group)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of KPIs: revenue, transactions, units, discount, average value and customers."""
    return KPI_SUMMARY.compute(sales_view(spark, folder))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count by calendar month of the sale date, not the load date."""
    return BY_MONTH.compute(sales_view(spark, folder))


def revenue_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count by calendar quarter."""
    return BY_QUARTER.compute(sales_view(spark, folder))


def revenue_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue and transaction count, omitting days with no sales."""
    return BY_DAY.compute(sales_view(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count by current product category."""
    return BY_CATEGORY.compute(sales_view(spark, folder))


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count by price segment, based on the current list price."""
    return BY_SEGMENT.compute(sales_view(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue. Products not in the catalog rank with a null name."""
    return TOP_PRODUCTS.compute(sales_view(spark, folder))


def revenue_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and sales per current customer type."""
    return BY_CUSTOMER_TYPE.compute(sales_view(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by revenue, excluding sales with no customer."""
    return TOP_CUSTOMERS.compute(sales_view(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count by current billing city."""
    return BY_CITY.compute(sales_view(spark, folder))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count by current billing state."""
    return BY_STATE.compute(sales_view(spark, folder))


def revenue_by_payment_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count by payment mode, using the raw POS value."""
    return BY_PAYMENT_MODE.compute(sales_view(spark, folder))


def revenue_by_sales_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count by sales channel, using the raw POS value."""
    return BY_CHANNEL.compute(sales_view(spark, folder))


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count for weekends (Saturday and Sunday) versus weekdays."""
    return BY_WEEKEND.compute(sales_view(spark, folder))
