"""Reference SQL for the measures and the analyst queries."""

from tillstar.plans.gold_sql import with_layer_ctes
from tillstar.plans.sqltext import sum_amount

# DuckDB divides decimals as doubles, so compute the average in integer paise.
_REVENUE_PAISE = "CAST(sum(net_sales_amount) * 100 AS HUGEINT)"
_AVERAGE_PAISE = f"sign({_REVENUE_PAISE}) * ((2 * abs({_REVENUE_PAISE}) + count(*)) // nullif(2 * count(*), 0))"

_MEASURES = {
    "transaction_count": "count(*)",
    "total_revenue": sum_amount("net_sales_amount"),
    "total_gross_amount": sum_amount("gross_amount"),
    "total_quantity_sold": "CAST(sum(quantity) AS BIGINT)",
    "total_discount": sum_amount("discount_amount"),
    "average_transaction_value": f"CAST({_AVERAGE_PAISE} * 0.01 AS DECIMAL(22, 2))",
    "unique_customers": "count(DISTINCT customer_id)",
    "unique_products": "count(DISTINCT product_id)",
}

CALENDAR_JOIN = "LEFT JOIN dim_calendar USING (date_key)"
PRODUCT_JOIN = "LEFT JOIN dim_product USING (product_id)"
CUSTOMER_JOIN = "LEFT JOIN dim_customer USING (customer_id)"

_DIMENSIONS = {
    CALENDAR_JOIN: {
        "Transaction Date": "full_date",
        "Year": "year",
        "Quarter": "quarter",
        "Month Name": "month_name",
        "Is Weekend": "is_weekend",
    },
    PRODUCT_JOIN: {
        "Product Category": "category",
        "Product Subcategory": "subcategory",
        "Product Segment": "product_segment",
        "Product Brand": "brand",
    },
    "": {"Payment Mode": "payment_mode", "Sales Channel": "sales_channel"},
    CUSTOMER_JOIN: {
        "Customer Type": "customer_type",
        "Customer Name": "customer_name",
        "City": "city",
        "State": "state",
        "Country": "country",
        "Industry": "industry",
    },
}


def measures(*names: str) -> str:
    """Build the SELECT list for the given measures, defaulting to all of them."""
    return ", ".join(f"{_MEASURES[name]} AS {name}" for name in names or _MEASURES)


REVENUE_AND_COUNT = measures("total_revenue", "transaction_count")

REVENUE_BY_MONTH_AND_CATEGORY_SQL = with_layer_ctes(f"""
SELECT year, month, month_name, category, {REVENUE_AND_COUNT}
FROM fact_sales {CALENDAR_JOIN} {PRODUCT_JOIN} GROUP BY ALL
""")

METRICS_BY_DIMENSION_SQL = with_layer_ctes(
    " UNION ALL ".join(
        f"""
        SELECT '{name}' AS dimension, CAST({column} AS VARCHAR) AS dimension_value, {measures()}
        FROM fact_sales {join} GROUP BY {column}
        """
        for join, dimensions in _DIMENSIONS.items()
        for name, column in dimensions.items()
    )
)

METRIC_QUERY_LAST_MONTH_SQL = with_layer_ctes(f"""
SELECT industry, sales_channel, {measures()}
FROM fact_sales {CUSTOMER_JOIN}
WHERE strftime(transaction_date, '%Y-%m') = '2026-11' GROUP BY ALL
""")

_COMPARISON_MEASURES = (
    "total_revenue",
    "transaction_count",
    "average_transaction_value",
)


def _category_metrics_sql(month: str) -> str:
    return f"""
        SELECT category, {measures(*_COMPARISON_MEASURES)} FROM fact_sales {PRODUCT_JOIN}
        WHERE strftime(transaction_date, '%Y-%m') = '{month}' GROUP BY ALL
    """


def _period_comparison_sql(name: str) -> str:
    relative_change = f"(n.{name} - b.{name}) / nullif(abs(b.{name}), 0)"
    return f"n.{name}, b.{name} AS {name}_before, {relative_change} AS {name}_change"


METRIC_MONTH_OVER_MONTH_SQL = with_layer_ctes(f"""
SELECT coalesce(n.category, b.category) AS product_category,
       {", ".join(map(_period_comparison_sql, _COMPARISON_MEASURES))}
FROM ({_category_metrics_sql("2026-11")}) n
FULL JOIN ({_category_metrics_sql("2026-10")}) b ON n.category IS NOT DISTINCT FROM b.category
""")

METRIC_QUERY_BY_SYNONYM_SQL = with_layer_ctes(f"""
SELECT month_name, sales_channel, customer_type,
       {measures("total_revenue", "average_transaction_value", "total_quantity_sold")},
       {measures("transaction_count", "unique_customers")}
FROM fact_sales {CALENDAR_JOIN} {CUSTOMER_JOIN} GROUP BY ALL
""")

METRIC_QUERY_FILTERED_SQL = with_layer_ctes(f"""
SELECT state, {measures()}
FROM fact_sales {CALENDAR_JOIN} {PRODUCT_JOIN} {CUSTOMER_JOIN}
WHERE product_segment = 'PREMIUM' AND is_weekend GROUP BY ALL
""")

METRIC_RETURNS_SQL = with_layer_ctes(f"""
SELECT category AS product_category, sales_channel, {measures("total_revenue")},
       -{sum_amount("CASE WHEN quantity < 0 THEN net_sales_amount ELSE 0 END")} AS total_refunds,
       {measures("total_quantity_sold")},
       CAST(-sum(least(quantity, 0)) AS BIGINT) AS total_units_returned
FROM fact_sales {PRODUCT_JOIN} GROUP BY ALL
""")

METRIC_ROLLUP_SQL = with_layer_ctes(f"""
SELECT CAST(3 - grouping(category) - grouping(subcategory) - grouping(brand) AS INTEGER) AS depth,
       category, subcategory, brand, {measures()}
FROM fact_sales {PRODUCT_JOIN} GROUP BY ROLLUP (category, subcategory, brand) HAVING count(*) > 0
""")

METRIC_CUSTOM_MEASURES_SQL = with_layer_ctes(f"""
SELECT CAST(2 - grouping(category) - grouping(sales_channel) AS INTEGER) AS depth, category, sales_channel,
       count(*) AS transaction_count, sum(discount_amount) / nullif(sum(gross_amount), 0) AS discount_rate,
       min(net_sales_amount) AS smallest_sale, max(net_sales_amount) AS largest_sale
FROM fact_sales {PRODUCT_JOIN} {CUSTOMER_JOIN}
WHERE selling_price BETWEEN 100 AND 50000 AND quantity > 0 AND customer_type <> 'Prospect'
GROUP BY ROLLUP (category, sales_channel) HAVING count(*) > 0
""")

_DAILY_MEASURES = (
    f"SELECT full_date, {measures()} FROM fact_sales {CALENDAR_JOIN} GROUP BY ALL"
)


def _format_number_sql(name: str) -> str:
    return f"format('{{:,}}', {name}) AS {name}"


def _format_rupees_sql(name: str) -> str:
    integer_part = f"format('{{:,}}', CAST(trunc(abs({name})) AS BIGINT))"
    return f"if({name} < 0, '-₹', '₹') || {integer_part} || right(CAST({name} AS VARCHAR), 3) AS {name}"


FORMAT_METRICS_SQL = with_layer_ctes(f"""
SELECT CAST(full_date AS VARCHAR) AS transaction_date, {_format_number_sql("transaction_count")},
       {_format_rupees_sql("total_revenue")}, {_format_rupees_sql("total_gross_amount")},
       {_format_number_sql("total_quantity_sold")}, {_format_rupees_sql("total_discount")},
       {_format_rupees_sql("average_transaction_value")},
       {_format_number_sql("unique_customers")}, {_format_number_sql("unique_products")}
FROM ({_DAILY_MEASURES})
""")
