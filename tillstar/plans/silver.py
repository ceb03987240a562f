"""Silver layer: cleaning transformations and data quality rules for each bronze table.

All transformations are row-level and need no shuffle. Rules are evaluated on the cleaned values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tillstar.functions.classes import deal_size, inventory_status, product_segment
from tillstar.functions.dates import sale_date, parse_sale_timestamp
from tillstar.functions.money import price_in_paise, sale_amounts, to_price
from tillstar.functions.text import blank_to_null, match_key, to_snake_case, title_case
from tillstar.operators.quality import (
    DROP,
    WARN,
    Rule,
    drop_failing,
    one_of,
    require_convertible,
)
from tillstar.operators.versions import with_validity

# Accepted values for point-of-sale payment modes and CRM deal stages.
PAYMENT_MODES = ("UPI", "Card", "Cash", "Net Banking")
DEAL_STAGES = (
    "Prospecting",
    "Qualification",
    "Needs Analysis",
    "Proposal/Price Quote",
    "Negotiation/Review",
    "Closed Won",
    "Closed Lost",
)

SALE_COLUMNS = (
    "transaction_id",
    "opportunity_name",
    "product_id",
    "store_id",
    "quantity",
    "selling_price",
    "discount_amount",
    "gross_amount",
    "net_sales_amount",
    "transaction_timestamp",
    "transaction_date",
    "payment_mode",
    "sales_channel",
)


@dataclass(frozen=True)
class SilverTable:
    """A silver table built from the bronze table of the same `name` and stored in `cluster_by` order.

    `conversions` maps columns to the type conversions in `clean` that return null on invalid input.
    """

    name: str
    comment: str
    clean: Callable[[DataFrame], DataFrame]
    rules: tuple[Rule, ...]
    cluster_by: tuple[str, ...] = ()
    conversions: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    def cleaned(self, bronze: DataFrame, strict: bool = False) -> DataFrame:
        """Apply `clean` to all rows. With `strict`, a value that cannot be converted fails the job."""
        return self.clean(
            require_convertible(bronze, self.conversions) if strict else bronze
        )

    def rows(self, bronze: DataFrame) -> DataFrame:
        """Return the cleaned rows that pass the drop rules, without a processing timestamp."""
        return drop_failing(self.clean(bronze), self.rules)


def with_processing_timestamp(
    df: DataFrame, at: datetime | None = None, column: str = "processed_at"
) -> DataFrame:
    """Add a processing timestamp column set to `at`, defaulting to the query execution time."""
    return df.withColumn(column, lit(at) if at else current_timestamp())


def clean_transactions(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert prices to exact values, derive gross and net amounts, and parse sale timestamps.

    Amounts are computed from the rounded prices. `keep` lists extra `bronze` columns to pass through.
    """
    raw_timestamp = col("transaction_timestamp")
    parsed_df = bronze.withColumns(
        {
            "selling_price": price_in_paise(col("selling_price")),
            "discount_amount": price_in_paise(col("discount_amount")),
            "transaction_date": sale_date(raw_timestamp),
        }
    )
    derived_columns = {
        **sale_amounts(col("quantity"), col("selling_price"), col("discount_amount")),
        "transaction_timestamp": parse_sale_timestamp(
            raw_timestamp, col("transaction_date")
        ),
    }
    columns = (
        derived_columns[name].alias(name) if name in derived_columns else name
        for name in SALE_COLUMNS
    )
    return parsed_df.select(*columns, *keep)


def clean_products(bronze: DataFrame) -> DataFrame:
    """Clean product versions: normalize IDs, title-case text, cast prices and add a price segment.

    The segment is derived from the unrounded price. The source's `is_active` flag is unreliable,
    so it is recomputed.
    """
    text_columns = ("product_name", "category", "subcategory", "brand", "supplier_name")
    list_price = col("unit_price")
    cleaned_df = bronze.drop("is_active").withColumns(
        {
            "product_id": match_key("product_id"),
            **{name: title_case(name) for name in text_columns},
            "unit_price": to_price(list_price),
            "product_segment": product_segment(list_price),
        }
    )
    return with_validity(cleaned_df)


def clean_accounts(bronze: DataFrame) -> DataFrame:
    """Rename account columns to snake_case and title-case the name. Soft-deleted rows are kept."""
    renamed_df = _rename_to_snake_case(
        with_validity(bronze), {"Name": "customer_name", "Type": "customer_type"}
    )
    return renamed_df.withColumn("customer_name", title_case("customer_name"))


def clean_deals(bronze: DataFrame) -> DataFrame:
    """Drop the CRM system columns, rename the rest to snake_case and add a deal size category."""
    renamed_df = _rename_to_snake_case(
        bronze.drop("OwnerId", "SystemModstamp"), {"Type": "opportunity_type"}
    )
    return _insert_column_after(
        renamed_df, "probability", deal_size(col("amount")).alias("deal_size")
    )


def clean_inventory(bronze: DataFrame) -> DataFrame:
    """Add an inventory status and trim the warehouse location, converting blanks to null."""
    status = inventory_status(col("stock_quantity"), col("reorder_level"))
    cleaned_df = bronze.withColumn(
        "warehouse_location", blank_to_null("warehouse_location")
    )
    return _insert_column_after(
        cleaned_df, "reorder_level", status.alias("inventory_status")
    )


def _rename_to_snake_case(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    return df.toDF(*(overrides.get(name, to_snake_case(name)) for name in df.columns))


def _insert_column_after(df: DataFrame, after_column: str, column: Column) -> DataFrame:
    index = df.columns.index(after_column) + 1
    return df.select(*df.columns[:index], column, *df.columns[index:])


TRANSACTIONS = SilverTable(
    "transactions",
    "Till sales with exact amounts and parsed times; repeats are kept",
    clean_transactions,
    (
        Rule("non_null_transaction_id", "transaction_id IS NOT NULL", DROP),
        Rule("non_null_product_id", "product_id IS NOT NULL", DROP),
        Rule("valid_quantity", "quantity > 0", WARN),
        Rule("valid_selling_price", "selling_price >= 0", WARN),
        Rule("valid_discount_amount", "discount_amount >= 0", WARN),
        Rule("valid_payment_mode", one_of("payment_mode", PAYMENT_MODES), WARN),
    ),
    conversions={
        "selling_price": to_price,
        "discount_amount": to_price,
        "transaction_timestamp": sale_date,
    },
)

PRODUCT_CATALOG = SilverTable(
    "product_catalog",
    "Every valid version of each product, with its price segment",
    clean_products,
    (
        Rule("valid_product_id", "product_id != ''", DROP),
        Rule("valid_product_name", "product_name IS NOT NULL", DROP),
        Rule("valid_unit_price", "unit_price > 0", DROP),
        Rule("valid_launch_date", "launch_date IS NOT NULL", DROP),
        Rule("valid_category", "category IS NOT NULL", WARN),
        Rule("valid_supplier", "supplier_name IS NOT NULL", WARN),
    ),
    cluster_by=("category", "product_segment", "product_id", "start_at"),
    conversions={"unit_price": to_price},
)

ACCOUNT = SilverTable(
    "account",
    "Every version of each CRM account, deleted ones included",
    clean_accounts,
    (
        Rule("non_null_id", "id IS NOT NULL", DROP),
        Rule("non_null_customer_name", "customer_name IS NOT NULL", WARN),
        Rule("non_deleted_account", "NOT is_deleted", WARN),
    ),
)

OPPORTUNITY = SilverTable(
    "opportunity",
    "The current state of each CRM deal, with its size class",
    clean_deals,
    (
        Rule("non_null_id", "id IS NOT NULL", DROP),
        Rule("non_null_name", "name IS NOT NULL", WARN),
        Rule("non_deleted_opportunity", "NOT is_deleted", WARN),
        Rule("valid_amount", "amount IS NULL OR amount >= 0", WARN),
        Rule(
            "valid_probability",
            "probability IS NULL OR probability BETWEEN 0 AND 100",
            WARN,
        ),
        Rule("valid_stage", one_of("stage_name", DEAL_STAGES), WARN),
    ),
)

INVENTORY = SilverTable(
    "inventory",
    "The current stock of each product in each store, with its status",
    clean_inventory,
    (
        Rule("non_null_inventory_id", "inventory_id IS NOT NULL", DROP),
        Rule("non_null_product_id", "product_id IS NOT NULL", DROP),
        Rule("non_null_store_id", "store_id IS NOT NULL", DROP),
        Rule("valid_stock_quantity", "stock_quantity >= 0", WARN),
        Rule("valid_reorder_level", "reorder_level > 0", WARN),
    ),
)

SILVER_TABLES = {
    table.name: table
    for table in (TRANSACTIONS, PRODUCT_CATALOG, ACCOUNT, OPPORTUNITY, INVENTORY)
}
