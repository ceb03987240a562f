"""SQL equivalents of the sales streams' output after all input is processed."""

from tillstar.plans.gold_sql import with_layer_ctes
from tillstar.plans.requests_sql import REVENUE_AND_COUNT, measures

DAILY_REVENUE_SQL = with_layer_ctes(f"""
SELECT transaction_date, sales_channel, {REVENUE_AND_COUNT}, {measures("total_quantity_sold")}
FROM silver_transactions GROUP BY ALL
""")

UNIQUE_SALES_SQL = with_layer_ctes("SELECT DISTINCT * FROM silver_transactions")
