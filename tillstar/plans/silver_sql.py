"""Reference SQL for the silver tables and their data quality rules."""

from tillstar.plans.sqltext import normalize_name, cast_price, title_case, trim_spaces

CLEANED_TRANSACTIONS_SQL = rf"""
SELECT transaction_id, opportunity_name, product_id, store_id, quantity,
       unit AS selling_price, off AS discount_amount,
       TRY_CAST(quantity * CAST(unit AS DECIMAL(30, 2)) AS DECIMAL(12, 2)) AS gross_amount,
       TRY_CAST(quantity * CAST(unit AS DECIMAL(30, 2)) - off AS DECIMAL(12, 2)) AS net_sales_amount,
       sold_at AT TIME ZONE 'UTC' AS transaction_timestamp,
       CAST(sold_at AS DATE) AS transaction_date,
       payment_mode, sales_channel, received
FROM (
    SELECT *, b AS received, {cast_price("selling_price")} AS unit, {cast_price("discount_amount")} AS off,
           CASE WHEN transaction_timestamp[8:11] <> '0000' AND regexp_full_match(
                         transaction_timestamp, '\d\d-\w{{3}}-\d{{4}} \d\d\.\d\d\.\d\d \w\w')
                THEN try_strptime(transaction_timestamp, '%d-%b-%Y %I.%M.%S %p')
           END AS sold_at
    FROM bronze_transactions b
)
"""

CLEANED_PRODUCTS_SQL = f"""
SELECT {normalize_name("product_id")} AS product_id,
       {title_case("product_name")} AS product_name,
       {title_case("category")} AS category,
       {title_case("subcategory")} AS subcategory,
       {title_case("brand")} AS brand,
       {cast_price("unit_price")} AS unit_price,
       {title_case("supplier_name")} AS supplier_name,
       launch_date, updated_at,
       CASE WHEN b.unit_price IS NULL OR b.unit_price <= 10000 THEN 'BUDGET'
            WHEN b.unit_price <= 50000 THEN 'MID_RANGE'
            ELSE 'PREMIUM' END AS product_segment,
       __START_AT AS start_at, __END_AT AS end_at, __END_AT IS NULL AS is_active
FROM bronze_product_catalog b
"""

_ADDRESS_PARTS = {
    "Street": "street",
    "City": "city",
    "State": "state",
    "StateCode": "state_code",
    "PostalCode": "postal_code",
    "Country": "country",
    "CountryCode": "country_code",
}
_ADDRESSES = ", ".join(
    f"{address_type}{source_suffix} AS {address_type.lower()}_{target_suffix}"
    for address_type in ("Billing", "Shipping")
    for source_suffix, target_suffix in _ADDRESS_PARTS.items()
)

CLEANED_ACCOUNTS_SQL = f"""
SELECT Id AS id, IsDeleted AS is_deleted, {title_case("Name")} AS customer_name, Type AS customer_type,
       ParentId AS parent_id, Industry AS industry, AnnualRevenue AS annual_revenue,
       NumberOfEmployees AS number_of_employees, Description AS description, {_ADDRESSES},
       Phone AS phone, Website AS website, CreatedDate AS created_date,
       LastModifiedDate AS last_modified_date,
       __START_AT AS start_at, __END_AT AS end_at, __END_AT IS NULL AS is_active
FROM bronze_accounts
"""

CLEANED_DEALS_SQL = """
SELECT Id AS id, AccountId AS account_id, IsDeleted AS is_deleted, IsClosed AS is_closed,
       IsWon AS is_won, Name AS name, StageName AS stage_name,
       ForecastCategory AS forecast_category, Type AS opportunity_type, LeadSource AS lead_source,
       Amount AS amount, Probability AS probability,
       CASE WHEN Amount <= 25000 THEN 'SMALL'
            WHEN Amount <= 100000 THEN 'MID_MARKET'
            WHEN Amount IS NOT NULL THEN 'ENTERPRISE' END AS deal_size,
       CloseDate AS close_date, CreatedDate AS created_date, LastModifiedDate AS last_modified_date
FROM bronze_opportunities
"""

CLEANED_INVENTORY_SQL = f"""
SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level,
       CASE WHEN stock_quantity = 0 THEN 'OUT_OF_STOCK'
            WHEN stock_quantity < reorder_level THEN 'LOW_STOCK'
            ELSE 'HEALTHY' END AS inventory_status,
       nullif({trim_spaces("warehouse_location")}, '') AS warehouse_location, last_stock_update
FROM bronze_inventory
"""

SILVER_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (received) FROM ({CLEANED_TRANSACTIONS_SQL})
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
"""

SILVER_PRODUCT_CATALOG_SQL = f"""
SELECT * FROM ({CLEANED_PRODUCTS_SQL})
WHERE product_id <> '' AND product_name <> '' AND unit_price > 0 AND launch_date IS NOT NULL
"""

SILVER_ACCOUNT_SQL = f"SELECT * FROM ({CLEANED_ACCOUNTS_SQL}) WHERE id IS NOT NULL"

SILVER_OPPORTUNITY_SQL = f"SELECT * FROM ({CLEANED_DEALS_SQL}) WHERE id IS NOT NULL"

SILVER_INVENTORY_SQL = f"""
SELECT * FROM ({CLEANED_INVENTORY_SQL})
WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
"""
