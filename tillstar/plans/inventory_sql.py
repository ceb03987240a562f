"""The inventory reports in plain SQL."""

from tillstar.plans.gold_sql import with_layer_ctes
from tillstar.plans.requests_sql import PRODUCT_JOIN
from tillstar.plans.sqltext import sum_amount_or_zero

_STOCK_VALUE = "stock_quantity * CAST(unit_price AS DECIMAL(30, 2))"

INVENTORY_STATUS_BY_STORE_SQL = with_layer_ctes(f"""
SELECT store_id, category, count(*) AS positions,
       count(*) FILTER (inventory_status = 'OUT_OF_STOCK') AS out_of_stock,
       count(*) FILTER (inventory_status = 'LOW_STOCK') AS low_stock,
       count(*) FILTER (inventory_status = 'HEALTHY') AS healthy,
       CAST(coalesce(sum(stock_quantity) FILTER (stock_quantity > 0), 0) AS BIGINT) AS units_on_hand,
       {sum_amount_or_zero(_STOCK_VALUE, "stock_quantity > 0")} AS stock_value
FROM fact_inventory {PRODUCT_JOIN} GROUP BY ALL
""")

STOCK_COVER_SQL = with_layer_ctes("""
SELECT *, if(stock_quantity < 0, 0, CAST(stock_quantity AS BIGINT)) * 30 / nullif(units_sold_30d, 0)
              AS days_of_cover
FROM (
    SELECT inventory_id, product_id, store_id, stock_quantity, inventory_status,
           (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM silver_transactions s
            WHERE s.product_id = i.product_id AND s.store_id = i.store_id AND quantity > 0
              AND transaction_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30') AS units_sold_30d
    FROM fact_inventory i
)
""")
