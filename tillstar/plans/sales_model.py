"""Sales semantic model: the single source of truth for sales measures and dimensions.

Analysts can reference a field by its name, its display name or any of its synonyms.
"""

from dataclasses import replace

from pyspark.sql import SparkSession

from tillstar.operators.metric_model import (
    AVERAGE_PER_ROW,
    COUNT,
    COUNT_DISTINCT,
    SUM,
    DerivedColumn,
    Dimension,
    Join,
    Measure,
    MetricModel,
)
from tillstar.operators.metrics import MetricView
from tillstar.plans.layers import open_layers, sales_fact


def _dimension(
    name: str, source: str, *synonyms: str, **display_options: str
) -> Dimension:
    join_name, _, column = source.rpartition(".")
    return Dimension(
        name=name,
        join=join_name or None,
        column=column,
        synonyms=synonyms,
        **display_options
    )


def _count_measure(
    name: str,
    aggregate: str,
    column: str | None,
    *synonyms: str,
    **display_options: str
) -> Measure:
    options = {"format": "whole_number", **display_options}
    return Measure(
        name=name, aggregate=aggregate, column=column, synonyms=synonyms, **options
    )


def _currency_measure(
    name: str, aggregate: str, column: str, *synonyms: str, **display_options: str
) -> Measure:
    options = {"format": "rupees", **display_options}
    return Measure(
        name=name, aggregate=aggregate, column=column, synonyms=synonyms, **options
    )


SALES_MODEL = MetricModel(
    fact="fact_sales",
    date_column="transaction_date",
    joins=(
        Join("product", "dim_product", "product_id"),
        Join("calendar", "dim_calendar", "date_key", fixed_size=True),
        Join("customer", "dim_customer", "customer_id"),
    ),
    dimensions=(
        _dimension(
            "Transaction Date",
            "calendar.full_date",
            "date",
            "sale date",
            "transaction day",
            format="year_month_day",
        ),
        _dimension("Year", "calendar.year"),
        _dimension("Quarter", "calendar.quarter"),
        _dimension("Month Name", "calendar.month_name", "month", display_name="Month"),
        _dimension("Is Weekend", "calendar.is_weekend"),
        _dimension("Product Category", "product.category", "category"),
        _dimension("Product Subcategory", "product.subcategory", "subcategory"),
        _dimension("Product Segment", "product.product_segment", "segment"),
        _dimension("Product Brand", "product.brand", "brand", display_name="Brand"),
        _dimension("Payment Mode", "payment_mode", "payment method", "payment type"),
        _dimension("Sales Channel", "sales_channel", "channel"),
        _dimension("Customer Type", "customer.customer_type", "customer segment"),
        _dimension("Customer Name", "customer.customer_name", "customer"),
        _dimension("City", "customer.city", "customer city"),
        _dimension("State", "customer.state", "customer state"),
        _dimension("Country", "customer.country", "customer country"),
        _dimension("Industry", "customer.industry", "customer industry"),
    ),
    measures=(
        _count_measure(
            "Transaction Count", COUNT, None, "transactions", "count", "order count"
        ),
        _currency_measure(
            "Total Revenue",
            SUM,
            "net_sales_amount",
            "revenue",
            "sales",
            "total sales",
            "net sales",
        ),
        _currency_measure(
            "Total Gross Amount", SUM, "gross_amount", "gross revenue", "gross sales"
        ),
        _count_measure(
            "Total Quantity Sold",
            SUM,
            "quantity",
            "quantity",
            "units sold",
            display_name="Total Quantity",
        ),
        _currency_measure("Total Discount", SUM, "discount_amount", "discounts"),
        _currency_measure(
            "Average Transaction Value",
            AVERAGE_PER_ROW,
            "net_sales_amount",
            "avg revenue",
            "average order value",
            "aov",
            display_name="Avg Transaction Value",
        ),
        _count_measure(
            "Unique Customers",
            COUNT_DISTINCT,
            "customer_id",
            "customer count",
            "distinct customers",
        ),
        _count_measure(
            "Unique Products", COUNT_DISTINCT, "product_id", "product count"
        ),
    ),
    details=(
        _dimension("Month Number", "calendar.month"),
        _dimension("Product Id", "product_id"),
        _dimension("Product Name", "product.product_name"),
        _dimension("Customer Id", "customer_id"),
        _dimension("Store Id", "store_id", "store"),
        _dimension("Sale Day", "transaction_date", format="year_month_day"),
        _dimension("Sale Quantity", "quantity", format="whole_number"),
        _dimension("Selling Price", "selling_price", "price", format="rupees"),
    ),
)

# Extends the sales model with returns, defined as sales with a negative quantity.
RETURNS_MODEL = replace(
    SALES_MODEL,
    derived=(
        DerivedColumn("is_return", "quantity < 0"),
        DerivedColumn("returned_units", "if(quantity < 0, -bigint(quantity), 0)"),
        DerivedColumn("refunded_amount", "if(quantity < 0, -net_sales_amount, 0)"),
    ),
    dimensions=(*SALES_MODEL.dimensions, _dimension("Is Return", "is_return")),
    measures=(
        *SALES_MODEL.measures,
        _count_measure("Total Units Returned", SUM, "returned_units", "returns"),
        _currency_measure("Total Refunds", SUM, "refunded_amount", "refunds"),
    ),
)

# Extends the sales model with non-additive measures.
PRICING_MODEL = replace(
    SALES_MODEL,
    measures=(
        *SALES_MODEL.measures,
        Measure(
            name="Discount Rate",
            expression="try_divide(double(sum(discount_amount)), double(sum(gross_amount)))",
        ),
        Measure(
            name="Smallest Sale", expression="min(net_sales_amount)", format="rupees"
        ),
        Measure(
            name="Largest Sale", expression="max(net_sales_amount)", format="rupees"
        ),
    ),
)

ALL_MEASURES = tuple(measure.name for measure in SALES_MODEL.measures)
REVENUE_AND_COUNT = ("Total Revenue", "Transaction Count")


def sales_view(
    spark: SparkSession, folder: str, model: MetricModel = SALES_MODEL
) -> MetricView:
    """Build a metric view of the sales model, or an extension of it, over the gold tables.

    `folder` can be a lakehouse or an export folder.
    """
    layers = open_layers(spark, folder)
    return MetricView(model, sales_fact(layers).extended(model.derived), layers.gold)
