"""The gold job's summary in plain SQL."""

from tillstar.plans.gold_sql import with_layer_ctes

GOLD_REFRESH_SQL = with_layer_ctes("""
SELECT 'dim_customer' AS table_name, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_keys FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id) FROM dim_product
UNION ALL SELECT 'dim_calendar', count(*), count(DISTINCT date_key) FROM dim_calendar
UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT transaction_id) FROM fact_sales
UNION ALL SELECT 'fact_inventory', count(*), count(DISTINCT inventory_id) FROM fact_inventory
""")
