"""Queries against the published model and views in plain SQL."""

from tillstar.plans.gold_sql import with_layer_ctes
from tillstar.plans.requests_sql import (
    CALENDAR_JOIN,
    CUSTOMER_JOIN,
    PRODUCT_JOIN,
    measures,
)

PUBLISH_METRIC_VIEW_SQL = with_layer_ctes(f"""
SELECT quarter, product_segment, customer_type, {measures()}
FROM fact_sales {CALENDAR_JOIN} {PRODUCT_JOIN} {CUSTOMER_JOIN} GROUP BY ALL
""")

PUBLISH_SQL_VIEWS_SQL = with_layer_ctes(
    " UNION ALL ".join(
        f"""
        SELECT '{view}' AS view_name, quarter, {column} AS group_value, {measures()}
        FROM fact_sales {CALENDAR_JOIN} {join} GROUP BY quarter, {column}
        """
        for view, column, join in (
            ("sales", "sales_channel", ""),
            ("product_sales", "category", PRODUCT_JOIN),
            ("customer_sales", "state", CUSTOMER_JOIN),
        )
    )
)
