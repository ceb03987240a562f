"""Plain SQL equivalents of the dashboard tiles."""

from tillstar.plans.gold_sql import with_layer_ctes
from tillstar.plans.requests_sql import (
    CALENDAR_JOIN,
    CUSTOMER_JOIN,
    PRODUCT_JOIN,
    REVENUE_AND_COUNT,
    measures,
)


def _build_breakdown_sql(group_columns: str, join_clause: str = "") -> str:
    return with_layer_ctes(
        f"SELECT {group_columns}, {REVENUE_AND_COUNT} FROM fact_sales {join_clause} GROUP BY ALL"
    )


def _build_top_ten_sql(key: str, name_column: str, join_clause: str) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, {key}, {name_column}) AS INTEGER)
               AS revenue_rank, *
    FROM ({_build_breakdown_sql(f"{key}, {name_column}", join_clause)}) WHERE {key} IS NOT NULL QUALIFY revenue_rank <= 10
    """


KPI_SUMMARY_SQL = with_layer_ctes(f"""
SELECT {REVENUE_AND_COUNT}, {measures("total_quantity_sold", "total_discount")},
       {measures("average_transaction_value", "unique_customers")}
FROM fact_sales
""")
REVENUE_BY_MONTH_SQL = _build_breakdown_sql("year, month, month_name", CALENDAR_JOIN)
REVENUE_BY_QUARTER_SQL = _build_breakdown_sql("year, quarter", CALENDAR_JOIN)
REVENUE_OVER_TIME_SQL = _build_breakdown_sql("full_date", CALENDAR_JOIN)
REVENUE_BY_CATEGORY_SQL = _build_breakdown_sql("category", PRODUCT_JOIN)
REVENUE_BY_SEGMENT_SQL = _build_breakdown_sql("product_segment", PRODUCT_JOIN)
TOP_PRODUCTS_SQL = _build_top_ten_sql("product_id", "product_name", PRODUCT_JOIN)
REVENUE_BY_CUSTOMER_TYPE_SQL = _build_breakdown_sql("customer_type", CUSTOMER_JOIN)
TOP_CUSTOMERS_SQL = _build_top_ten_sql("customer_id", "customer_name", CUSTOMER_JOIN)
REVENUE_BY_CITY_SQL = _build_breakdown_sql("city", CUSTOMER_JOIN)
REVENUE_BY_STATE_SQL = _build_breakdown_sql("state", CUSTOMER_JOIN)
REVENUE_BY_PAYMENT_MODE_SQL = _build_breakdown_sql("payment_mode")
REVENUE_BY_SALES_CHANNEL_SQL = _build_breakdown_sql("sales_channel")
WEEKEND_VS_WEEKDAY_SQL = _build_breakdown_sql("is_weekend", CALENDAR_JOIN)
