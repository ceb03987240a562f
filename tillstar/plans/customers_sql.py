"""The customer reports in plain SQL."""

from tillstar.plans.gold_sql import with_layer_ctes
from tillstar.plans.requests_sql import REVENUE_AND_COUNT
from tillstar.plans.sqltext import sum_amount_or_zero, trim_spaces

_ACCOUNTS_CTE = """
    accounts AS (
        SELECT * FROM silver_account WHERE is_active AND NOT is_deleted
        QUALIFY start_at = max(start_at) OVER (PARTITION BY id)
    )
"""

CUSTOMER_COHORTS_SQL = with_layer_ctes(f"""
WITH sales AS (
    SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM fact_sales WHERE customer_id IS NOT NULL AND year(transaction_date) = 2026
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(month(transaction_date) - month(cohort) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, {REVENUE_AND_COUNT}
FROM sales JOIN sizes USING (cohort) GROUP BY 1, 2, 3
""")

ACCOUNT_HIERARCHY_SQL = with_layer_ctes(f"""
WITH RECURSIVE {_ACCOUNTS_CTE}, rooted AS (
    SELECT id, id AS root_id, 0 AS depth FROM accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM accounts)
    UNION ALL
    SELECT a.id, root_id, depth + 1 FROM accounts a JOIN rooted r ON a.parent_id = r.id
)
SELECT id AS customer_id, parent_id, root_id, depth, root_id IS NULL AS in_loop
FROM accounts LEFT JOIN rooted USING (id)
""")

REVENUE_BY_ACCOUNT_TREE_SQL = with_layer_ctes(f"""
WITH RECURSIVE {_ACCOUNTS_CTE}, trees AS (
    SELECT id AS head, id AS member FROM accounts
    UNION
    SELECT head, a.id FROM trees JOIN accounts a ON a.parent_id = member
)
SELECT head AS customer_id, count(DISTINCT member) AS tree_accounts,
       {sum_amount_or_zero("net_sales_amount", "member = head")} AS own_revenue,
       {sum_amount_or_zero("net_sales_amount")} AS tree_revenue,
       count(transaction_id) AS tree_transactions
FROM trees LEFT JOIN fact_sales f ON f.customer_id = member GROUP BY head
""")

_CLUSTERS_SQL = f"""
WITH RECURSIVE {_ACCOUNTS_CTE}, contacts AS (
    SELECT id, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM accounts WHERE length(contact) >= 7
    UNION ALL
    SELECT id, 'website', lower({trim_spaces("website")}) AS contact FROM accounts WHERE contact <> ''
), reachable AS (
    SELECT id AS origin, id FROM accounts
    UNION
    SELECT origin, theirs.id
    FROM reachable JOIN contacts ours USING (id) JOIN contacts theirs USING (kind, contact)
)
SELECT origin AS customer_id, min(id) AS cluster_id, count(*) AS cluster_size
FROM reachable GROUP BY origin
"""

DUPLICATE_ACCOUNT_CLUSTERS_SQL = with_layer_ctes(_CLUSTERS_SQL)

REVENUE_BY_ACCOUNT_CLUSTER_SQL = with_layer_ctes(f"""
SELECT cluster_id, cluster_size AS accounts, count(DISTINCT f.customer_id) AS buying_accounts,
       {sum_amount_or_zero("net_sales_amount")} AS total_revenue,
       count(transaction_id) AS transaction_count
FROM ({_CLUSTERS_SQL}) c LEFT JOIN fact_sales f ON f.customer_id = c.customer_id GROUP BY 1, 2
""")
