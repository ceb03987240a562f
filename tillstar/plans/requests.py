"""Analyst queries against the sales model: grouping, filtering, rollups and formatting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.conditions import Above, Between, Not
from tillstar.operators.metrics import Filters
from tillstar.periods import RUN_DATE, Period
from tillstar.plans.sales_model import (
    ALL_MEASURES,
    PRICING_MODEL,
    RETURNS_MODEL,
    REVENUE_AND_COUNT,
    sales_view,
)

_PREMIUM_WEEKEND_FILTERS = {"Product Segment": ["PREMIUM"], "Is Weekend": [True]}
_REGULAR_SALES_FILTERS = {
    "Selling Price": Between(100, 50_000),
    "Sale Quantity": Above(0),
    "Customer Type": Not(["Prospect"]),
}


def revenue_by_month_and_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transaction count by calendar month and current product category."""
    dimensions = ["Year", "Month Number", "Month Name", "Product Category"]
    result_df = sales_view(spark, folder).query(REVENUE_AND_COUNT, dimensions)
    return result_df.withColumnsRenamed(
        {"month_number": "month", "product_category": "category"}
    )


def metrics_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the model by computing all measures for every value of each dimension."""
    return sales_view(spark, folder).by_each_dimension(ALL_MEASURES)


def metric_query_last_month(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    by: Sequence[str] = ("Industry", "Sales Channel"),
) -> DataFrame:
    """Compute all measures for sales dated in the calendar month before `run_date`."""
    return (
        sales_view(spark, folder)
        .during(Period.month_before(run_date))
        .query(ALL_MEASURES, by)
    )


def metric_month_over_month(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    measures: Sequence[str] = (*REVENUE_AND_COUNT, "Average Transaction Value"),
    by: Sequence[str] = ("Product Category",),
) -> DataFrame:
    """Compare measures for the month before `run_date` with the month preceding it."""
    last_month = Period.month_before(run_date)
    baseline = Period.month_before(last_month.first)
    return sales_view(spark, folder).compare(measures, by, last_month, baseline)


def metric_query_by_synonym(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = (
        "net sales",
        "AOV",
        "units sold",
        "Order Count",
        "distinct customers",
    ),
    by: Sequence[str] = ("Month", "CHANNEL", "customer segment"),
) -> DataFrame:
    """Query the model using field synonyms. Output columns always use the canonical field names."""
    return sales_view(spark, folder).query(measures, by)


def metric_query_filtered(
    spark: SparkSession,
    folder: str,
    where: Filters = _PREMIUM_WEEKEND_FILTERS,
    by: Sequence[str] = ("State",),
) -> DataFrame:
    """Compute all measures for sales that match the dimension filters in `where`."""
    return sales_view(spark, folder).query(ALL_MEASURES, by, where)


def metric_returns(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("Product Category", "Sales Channel"),
) -> DataFrame:
    """Compute revenue and units net of returns, along with the refunds and returned units."""
    measures = ["revenue", "refunds", "units sold", "returns"]
    return sales_view(spark, folder, RETURNS_MODEL).query(measures, by)


def metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up all measures by category, subcategory and brand, with subtotals and a grand total."""
    levels = ("category", "subcategory", "brand")
    rollup_df = sales_view(spark, folder).rollup(ALL_MEASURES, levels)
    return rollup_df.withColumnsRenamed({f"product_{level}": level for level in levels})


def metric_custom_measures(
    spark: SparkSession, folder: str, where: Filters = _REGULAR_SALES_FILTERS
) -> DataFrame:
    """The discount rate and the smallest and largest sale by category and channel, with subtotals."""
    measures = ["Transaction Count", "Discount Rate", "Smallest Sale", "Largest Sale"]
    rollup_df = (
        sales_view(spark, folder, PRICING_MODEL)
        .where(where)
        .rollup(measures, ["category", "channel"])
    )
    return rollup_df.withColumnRenamed("product_category", "category")


def format_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return all measures per day as strings, using the model's display formats."""
    view = sales_view(spark, folder)
    return view.formatted(view.query(ALL_MEASURES, ["Transaction Date"]))
