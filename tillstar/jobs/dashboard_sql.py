"""Reference SQL that unions the labelled rows of all dashboard tiles."""

from tillstar.plans import tiles_sql

_TILES = (
    ("kpi_summary", "'all'", tiles_sql.KPI_SUMMARY_SQL),
    (
        "revenue_by_month",
        "printf('%d-%02d', year, month)",
        tiles_sql.REVENUE_BY_MONTH_SQL,
    ),
    ("revenue_by_quarter", "year || '-Q' || quarter", tiles_sql.REVENUE_BY_QUARTER_SQL),
    ("revenue_over_time", "full_date", tiles_sql.REVENUE_OVER_TIME_SQL),
    ("revenue_by_category", "category", tiles_sql.REVENUE_BY_CATEGORY_SQL),
    ("revenue_by_segment", "product_segment", tiles_sql.REVENUE_BY_SEGMENT_SQL),
    ("top_products", "revenue_rank || ':' || product_id", tiles_sql.TOP_PRODUCTS_SQL),
    (
        "revenue_by_customer_type",
        "customer_type",
        tiles_sql.REVENUE_BY_CUSTOMER_TYPE_SQL,
    ),
    (
        "top_customers",
        "revenue_rank || ':' || customer_id",
        tiles_sql.TOP_CUSTOMERS_SQL,
    ),
    ("revenue_by_city", "city", tiles_sql.REVENUE_BY_CITY_SQL),
    ("revenue_by_state", "state", tiles_sql.REVENUE_BY_STATE_SQL),
    ("revenue_by_payment_mode", "payment_mode", tiles_sql.REVENUE_BY_PAYMENT_MODE_SQL),
    (
        "revenue_by_sales_channel",
        "sales_channel",
        tiles_sql.REVENUE_BY_SALES_CHANNEL_SQL,
    ),
    ("weekend_vs_weekday", "is_weekend", tiles_sql.WEEKEND_VS_WEEKDAY_SQL),
)

DASHBOARD_REFRESH_SQL = " UNION ALL ".join(f"""
    SELECT '{tile_name}' AS tile, CAST({label_expr} AS VARCHAR) AS label, total_revenue, transaction_count
    FROM ({tile_query})
    """ for tile_name, label_expr, tile_query in _TILES)
