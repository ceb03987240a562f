"""Plain SQL implementations of the audits."""

from tillstar.plans.gold_sql import DEAL_NAME_JOIN_CONDITION, with_layer_ctes
from tillstar.plans.requests_sql import REVENUE_AND_COUNT
from tillstar.plans.sqltext import sum_amount, sum_amount_or_zero

SOURCE_FILE_AUDIT_SQL = with_layer_ctes("""
SELECT received._source_file AS _source_file, min(received._ingestion_timestamp) AS loaded_at,
       count(*) AS row_count, count(received._rescued_data) AS rescued_rows,
       count(*) FILTER (transaction_id IS NULL OR product_id IS NULL) AS dropped_rows,
       count(*) - count(transaction_date) AS undated_rows,
       count(*) FILTER (
           transaction_date + 1 < CAST(received._ingestion_timestamp AT TIME ZONE 'UTC' AS DATE)
       ) AS late_rows,
       min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date
FROM cleaned_transactions GROUP BY 1
""")


def _layer_totals_sql(layer: str) -> str:
    layer_filter = f"layer = '{layer}'"
    revenue_sql = sum_amount_or_zero("net_sales_amount", layer_filter)
    return f"count(*) FILTER ({layer_filter}) AS {layer}_rows, {revenue_sql} AS {layer}_revenue"


LAYER_RECONCILIATION_SQL = with_layer_ctes(f"""
SELECT * EXCLUDE (gold_rows, gold_revenue), gold_rows - silver_rows AS added_rows,
       CAST(gold_revenue - silver_revenue AS DECIMAL(22, 2)) AS added_revenue, gold_rows, gold_revenue
FROM (
    SELECT strftime(transaction_date, '%Y-%m') AS sale_month,
           {_layer_totals_sql("bronze")}, {_layer_totals_sql("dropped")}, {_layer_totals_sql("silver")}, {_layer_totals_sql("gold")}
    FROM (
        SELECT 'bronze' AS layer, transaction_date, net_sales_amount FROM cleaned_transactions
        UNION ALL
        SELECT 'dropped', transaction_date, net_sales_amount FROM cleaned_transactions
        WHERE transaction_id IS NULL OR product_id IS NULL
        UNION ALL
        SELECT 'silver', transaction_date, net_sales_amount FROM silver_transactions
        UNION ALL
        SELECT 'gold', transaction_date, net_sales_amount FROM fact_sales
    ) GROUP BY 1
)
""")

FACT_GRAIN_AUDIT_SQL = with_layer_ctes(f"""
SELECT transaction_id, silver_rows, count(*) AS fact_rows, count(DISTINCT customer_id) AS customers,
       {sum_amount("net_sales_amount")} AS fact_revenue,
       CASE WHEN fact_rows = silver_rows THEN 'repeated_sale'
            WHEN silver_rows = 1 THEN 'several_deals' ELSE 'both' END AS cause
FROM fact_sales
JOIN (SELECT transaction_id, count(*) AS silver_rows FROM silver_transactions GROUP BY 1)
    USING (transaction_id)
GROUP BY 1, 2 HAVING count(*) > 1
""")

CUSTOMER_RESOLUTION_COVERAGE_SQL = with_layer_ctes(f"""
SELECT sales_channel,
       CASE WHEN opportunity_name IS NULL THEN 'no_name'
            WHEN deals = 0 THEN 'no_deal'
            WHEN accounts = 0 THEN 'no_account'
            WHEN accounts > 1 THEN 'ambiguous'
            WHEN account NOT IN (SELECT customer_id FROM dim_customer) THEN 'not_current'
            ELSE 'resolved' END AS outcome,
       {REVENUE_AND_COUNT}
FROM silver_transactions s LEFT JOIN LATERAL (
    SELECT count(*) AS deals, count(DISTINCT account_id) AS accounts, min(account_id) AS account
    FROM silver_opportunity d WHERE {DEAL_NAME_JOIN_CONDITION}
) ON true
GROUP BY 1, 2
""")

STAR_ORPHAN_KEYS_SQL = with_layer_ctes(
    " UNION ALL ".join(
        f"""
        SELECT '{table}' AS dimension, CAST({key} AS VARCHAR) AS key_value, {REVENUE_AND_COUNT}
        FROM fact_sales ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
        """
        for table, key in (
            ("dim_product", "product_id"),
            ("dim_customer", "customer_id"),
            ("dim_calendar", "date_key"),
        )
    )
)

HISTORY_INTEGRITY_AUDIT_SQL = with_layer_ctes("""
SELECT table_name, entity_id, count(*) AS versions, count(*) - count(end_at) AS open_versions,
       count(*) FILTER (end_at < next_start) AS gap_count,
       count(next_start) FILTER (end_at IS NULL OR end_at > next_start) AS overlap_count
FROM (
    SELECT *, lead(start_at) OVER (PARTITION BY table_name, entity_id ORDER BY start_at, end_at)
                  AS next_start
    FROM (
        SELECT 'product_catalog' AS table_name, product_id AS entity_id, start_at, end_at
        FROM silver_product_catalog
        UNION ALL
        SELECT 'account', id, start_at, end_at FROM silver_account
    )
) GROUP BY 1, 2 HAVING gap_count + overlap_count > 0 OR open_versions <> 1
""")
