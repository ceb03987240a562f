"""The deal reports in plain SQL."""

from tillstar.plans.gold_sql import DEAL_NAME_JOIN_CONDITION, with_layer_ctes
from tillstar.plans.sqltext import sum_amount_or_zero

OPPORTUNITY_FUNNEL_SQL = with_layer_ctes("""
SELECT stage_name, deal_size, count(*) AS deals, count(DISTINCT account_id) AS accounts,
       sum(amount) AS total_amount,
       sum(amount * probability / 100) FILTER (probability BETWEEN 0 AND 100) AS weighted_amount
FROM silver_opportunity WHERE NOT is_deleted GROUP BY ALL
""")

DEAL_REALISATION_SQL = with_layer_ctes(f"""
SELECT id AS opportunity_id, account_id, amount, count(transaction_id) AS sale_count,
       {sum_amount_or_zero("net_sales_amount")} AS realised_revenue,
       min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date,
       CASE WHEN amount > 0 THEN realised_revenue / amount END AS realised_ratio
FROM (SELECT *, row_number() OVER () AS deal_row FROM silver_opportunity) d
LEFT JOIN silver_transactions s ON {DEAL_NAME_JOIN_CONDITION}
WHERE is_won AND NOT is_deleted GROUP BY deal_row, id, account_id, amount
""")
