"""The gold tables in plain SQL."""

import re

from tillstar.plans.silver_sql import (
    CLEANED_TRANSACTIONS_SQL,
    SILVER_ACCOUNT_SQL,
    SILVER_INVENTORY_SQL,
    SILVER_OPPORTUNITY_SQL,
    SILVER_PRODUCT_CATALOG_SQL,
    SILVER_TRANSACTIONS_SQL,
)
from tillstar.plans.sqltext import normalize_name, with_ctes

DEAL_NAME_JOIN_CONDITION = (
    f"{normalize_name('s.opportunity_name')} = {normalize_name('d.name')}"
)

_FACT_COLUMNS = """
    s.transaction_id, s.product_id, s.store_id, d.account_id AS customer_id,
    CAST(strftime(s.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
    s.* EXCLUDE (transaction_id, product_id, store_id)
"""

DIM_CUSTOMER_SQL = f"""
SELECT id AS customer_id, customer_name, customer_type, billing_city AS city,
       billing_state AS state, billing_country AS country, billing_state_code, billing_country_code,
       industry, annual_revenue, number_of_employees, description, phone, website, created_date
FROM ({SILVER_ACCOUNT_SQL}) WHERE end_at IS NULL AND NOT is_deleted
"""

DIM_PRODUCT_SQL = f"""
SELECT product_id, product_name, category, subcategory, brand, product_segment, unit_price,
       supplier_name, launch_date, updated_at
FROM ({SILVER_PRODUCT_CATALOG_SQL}) WHERE end_at IS NULL
"""

CALENDAR_COLUMNS = """
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
    CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name, CAST(week(d) AS INTEGER) AS week_number,
    CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
    CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
    isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday,
    strftime(d, '%Y-Q') || quarter(d) AS year_quarter, strftime(d, '%Y-%m') AS year_month
"""

DIM_CALENDAR_SQL = f"""
SELECT {CALENDAR_COLUMNS}
FROM generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY) days(d)
"""

FACT_SALES_SQL = f"""
SELECT {_FACT_COLUMNS}
FROM ({SILVER_TRANSACTIONS_SQL}) s LEFT JOIN ({SILVER_OPPORTUNITY_SQL}) d ON {DEAL_NAME_JOIN_CONDITION}
"""

FACT_INVENTORY_SQL = SILVER_INVENTORY_SQL

FACT_SALES_ONE_PER_TRANSACTION_SQL = f"""
SELECT {_FACT_COLUMNS}
FROM (
    SELECT * EXCLUDE (received) FROM ({CLEANED_TRANSACTIONS_SQL})
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received._ingestion_timestamp DESC, opportunity_name DESC, product_id DESC,
                 store_id DESC, quantity DESC, selling_price DESC, discount_amount DESC,
                 transaction_timestamp DESC, payment_mode DESC, sales_channel DESC)
) s LEFT JOIN ({SILVER_OPPORTUNITY_SQL}) d ON {DEAL_NAME_JOIN_CONDITION}
QUALIFY 1 = row_number() OVER (PARTITION BY s.transaction_id ORDER BY d.id, d.account_id)
"""

_TABLES = {
    "cleaned_transactions": CLEANED_TRANSACTIONS_SQL,
    "silver_transactions": SILVER_TRANSACTIONS_SQL,
    "silver_product_catalog": SILVER_PRODUCT_CATALOG_SQL,
    "silver_account": SILVER_ACCOUNT_SQL,
    "silver_opportunity": SILVER_OPPORTUNITY_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_calendar": DIM_CALENDAR_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_inventory": FACT_INVENTORY_SQL,
}


def with_layer_ctes(query: str) -> str:
    """Prepend CTEs for the silver and gold tables that `query` references."""
    tokens = set(re.findall(r"\w+", query))
    return with_ctes(
        query, **{name: sql for name, sql in _TABLES.items() if name in tokens}
    )
