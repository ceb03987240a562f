"""Reference SQL for the data quality reports. Each rule is expressed as a failure predicate."""

from tillstar.plans.silver import DEAL_STAGES, PAYMENT_MODES
from tillstar.plans.silver_sql import (
    CLEANED_ACCOUNTS_SQL,
    CLEANED_DEALS_SQL,
    CLEANED_INVENTORY_SQL,
    CLEANED_PRODUCTS_SQL,
    CLEANED_TRANSACTIONS_SQL,
)

CLEANED_SQL_BY_TABLE = {
    "transactions": CLEANED_TRANSACTIONS_SQL,
    "product_catalog": CLEANED_PRODUCTS_SQL,
    "account": CLEANED_ACCOUNTS_SQL,
    "opportunity": CLEANED_DEALS_SQL,
    "inventory": CLEANED_INVENTORY_SQL,
}

FAILURE_PREDICATES = {
    ("transactions", "drop"): {
        "non_null_transaction_id": "transaction_id IS NULL",
        "non_null_product_id": "product_id IS NULL",
    },
    ("transactions", "warn"): {
        "valid_quantity": "coalesce(quantity, 0) <= 0",
        "valid_selling_price": "coalesce(selling_price, -1) < 0",
        "valid_discount_amount": "coalesce(discount_amount, -1) < 0",
        "valid_payment_mode": f"coalesce(payment_mode, '') NOT IN {PAYMENT_MODES}",
    },
    ("product_catalog", "drop"): {
        "valid_product_id": "coalesce(product_id, '') = ''",
        "valid_product_name": "product_name IS NULL",
        "valid_unit_price": "coalesce(unit_price, 0) <= 0",
        "valid_launch_date": "launch_date IS NULL",
    },
    ("product_catalog", "warn"): {
        "valid_category": "category IS NULL",
        "valid_supplier": "supplier_name IS NULL",
    },
    ("account", "drop"): {"non_null_id": "id IS NULL"},
    ("account", "warn"): {
        "non_null_customer_name": "customer_name IS NULL",
        "non_deleted_account": "coalesce(is_deleted, true)",
    },
    ("opportunity", "drop"): {"non_null_id": "id IS NULL"},
    ("opportunity", "warn"): {
        "non_null_name": "name IS NULL",
        "non_deleted_opportunity": "coalesce(is_deleted, true)",
        "valid_amount": "coalesce(amount, 0) < 0",
        "valid_probability": "coalesce(probability, 0) NOT BETWEEN 0 AND 100",
        "valid_stage": f"coalesce(stage_name, '') NOT IN {DEAL_STAGES}",
    },
    ("inventory", "drop"): {
        "non_null_inventory_id": "inventory_id IS NULL",
        "non_null_product_id": "product_id IS NULL",
        "non_null_store_id": "store_id IS NULL",
    },
    ("inventory", "warn"): {
        "valid_stock_quantity": "coalesce(stock_quantity, -1) < 0",
        "valid_reorder_level": "coalesce(reorder_level, 0) <= 0",
    },
}


def _quality_report_sql(*tables: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{rule_name}' AS rule_name, '{action}' AS action,
               count(*) FILTER (NOT ({failure_predicate})) AS passed, count(*) FILTER ({failure_predicate}) AS failed
        FROM ({CLEANED_SQL_BY_TABLE[table]})
        """
        for (table, action), rules in FAILURE_PREDICATES.items()
        if table in tables
        for rule_name, failure_predicate in rules.items()
    )


QUALITY_REPORT_TRANSACTIONS_SQL = _quality_report_sql("transactions")
QUALITY_REPORT_DATABASE_SQL = _quality_report_sql("product_catalog", "inventory")
QUALITY_REPORT_CRM_SQL = _quality_report_sql("account", "opportunity")
ALL_RULE_COUNTS_SQL = _quality_report_sql(*CLEANED_SQL_BY_TABLE)
