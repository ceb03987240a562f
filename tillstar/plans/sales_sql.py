"""Reference SQL for the row-level sales queries and the revenue trend."""

from tillstar.plans.gold_sql import (
    CALENDAR_COLUMNS,
    DEAL_NAME_JOIN_CONDITION,
    with_layer_ctes,
)
from tillstar.plans.requests_sql import CALENDAR_JOIN, CUSTOMER_JOIN, PRODUCT_JOIN

SALES_DETAIL_SQL = with_layer_ctes(f"""
SELECT transaction_id, customer_name, city, state, product_name, category, product_segment,
       full_date, month_name, quarter, year, is_weekend, quantity, selling_price, discount_amount,
       gross_amount, net_sales_amount, payment_mode, sales_channel
FROM fact_sales {CUSTOMER_JOIN} {PRODUCT_JOIN} {CALENDAR_JOIN}
""")

_AS_OF_JOIN_CONDITION = """
    v.start_at <= f.transaction_timestamp AND (v.end_at IS NULL OR v.end_at > f.transaction_timestamp)
"""

SALES_AS_OF_HISTORY_SQL = with_layer_ctes(f"""
SELECT transaction_id, transaction_timestamp, product_id, customer_id, net_sales_amount, p.*, a.*
FROM fact_sales f
LEFT JOIN LATERAL (
    SELECT unit_price AS list_price, product_segment FROM silver_product_catalog v
    WHERE v.product_id = f.product_id AND {_AS_OF_JOIN_CONDITION}
    ORDER BY start_at DESC, unit_price DESC, product_segment DESC LIMIT 1
) p ON true
LEFT JOIN LATERAL (
    SELECT customer_type, billing_state AS state FROM silver_account v
    WHERE v.id = f.customer_id AND {_AS_OF_JOIN_CONDITION}
    ORDER BY start_at DESC LIMIT 1
) a ON true
""")

DIRECT_CUSTOMER_MAPPING_SQL = with_layer_ctes(f"""
SELECT transaction_id, transaction_date, net_sales_amount, coalesce(direct, by_deal) AS customer_id,
       CASE WHEN direct IS NOT NULL THEN 'direct' WHEN by_deal IS NOT NULL THEN 'deal' ELSE 'none' END
           AS resolved_by
FROM (
    SELECT *,
           (SELECT l.customer_id FROM transaction_customers l
            WHERE l.transaction_id = s.transaction_id AND l.customer_id IS NOT NULL
            ORDER BY l.linked_at DESC, l.customer_id LIMIT 1) AS direct,
           (SELECT d.account_id FROM silver_opportunity d
            WHERE {DEAL_NAME_JOIN_CONDITION} AND d.account_id IS NOT NULL
            ORDER BY d.id, d.account_id LIMIT 1) AS by_deal
    FROM silver_transactions s
)
""")

SALES_CALENDAR_SQL = with_layer_ctes(f"""
SELECT {CALENDAR_COLUMNS}
FROM (SELECT DISTINCT year(transaction_date) AS y FROM silver_transactions),
     generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY) days(d)
""")

DAILY_CATEGORY_REVENUE_SQL = with_layer_ctes(f"""
WITH sold AS (
    SELECT category, transaction_date, sum(net_sales_amount) AS revenue
    FROM fact_sales {PRODUCT_JOIN} WHERE year(transaction_date) = 2026 GROUP BY ALL
), days AS (
    SELECT category, DATE '2026-01-01' + CAST(unnest(range(365)) AS INTEGER) AS full_date
    FROM (SELECT DISTINCT category FROM sold)
)
SELECT days.*, CAST(coalesce(revenue, 0) AS DECIMAL(22, 2)) AS revenue
FROM days LEFT JOIN sold
    ON sold.category IS NOT DISTINCT FROM days.category AND transaction_date = full_date
""")

REVENUE_TREND_SQL = f"""
SELECT *,
       CAST(sum(revenue) OVER (PARTITION BY category ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING)
            AS DECIMAL(22, 2)) AS revenue_7d,
       CAST(sum(revenue) OVER (PARTITION BY category, month(full_date) ORDER BY full_date)
            AS DECIMAL(22, 2)) AS revenue_mtd,
       CAST(sum(revenue) OVER (PARTITION BY category ORDER BY full_date)
            AS DECIMAL(22, 2)) AS revenue_ytd
FROM ({DAILY_CATEGORY_REVENUE_SQL})
"""
