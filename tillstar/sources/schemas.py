"""Explicit DDL schemas for every source and bronze table. Schema inference is never used."""

POS_FILE_SCHEMA = """
    transaction_id string, opportunity_name string, product_id string, store_id string,
    quantity int, selling_price double, discount_amount double, transaction_timestamp string,
    payment_mode string, sales_channel string
"""

_PRODUCT_SCHEMA = """
    product_id string, product_name string, category string, subcategory string, brand string,
    unit_price double, supplier_name string, launch_date date, is_active boolean,
    updated_at timestamp
"""

_INVENTORY_SCHEMA = """
    inventory_id string, product_id string, store_id string, stock_quantity int,
    reorder_level int, warehouse_location string, last_stock_update timestamp
"""

_ACCOUNT_SCHEMA = """
    Id string, IsDeleted boolean, Name string, Type string, ParentId string, Industry string,
    AnnualRevenue double, NumberOfEmployees int, Description string,
    BillingStreet string, BillingCity string, BillingState string, BillingStateCode string,
    BillingPostalCode string, BillingCountry string, BillingCountryCode string,
    ShippingStreet string, ShippingCity string, ShippingState string, ShippingStateCode string,
    ShippingPostalCode string, ShippingCountry string, ShippingCountryCode string,
    Phone string, Website string, CreatedDate timestamp, LastModifiedDate timestamp
"""

_OPPORTUNITY_SCHEMA = """
    Id string, AccountId string, IsDeleted boolean, IsClosed boolean, IsWon boolean, Name string,
    StageName string, ForecastCategory string, Type string, LeadSource string, Amount double,
    Probability double, CloseDate date, CreatedDate timestamp, LastModifiedDate timestamp,
    OwnerId string, SystemModstamp timestamp
"""

_LINEAGE_COLUMNS = (
    "_rescued_data string, _ingestion_timestamp timestamp, _source_file string"
)
_VALIDITY_COLUMNS = "__START_AT timestamp, __END_AT timestamp"
_CDC_METADATA_COLUMNS = "change_id bigint, received_at timestamp"

BRONZE_TABLES = {
    "transactions": f"{POS_FILE_SCHEMA}, {_LINEAGE_COLUMNS}",
    "product_catalog": f"{_PRODUCT_SCHEMA}, {_VALIDITY_COLUMNS}",
    "account": f"{_ACCOUNT_SCHEMA}, {_VALIDITY_COLUMNS}",
    "opportunity": _OPPORTUNITY_SCHEMA,
    "inventory": _INVENTORY_SCHEMA,
}

CHANGE_FEEDS = {
    "product_changes": f"{_CDC_METADATA_COLUMNS}, is_delete boolean, {_PRODUCT_SCHEMA}",
    "inventory_changes": f"{_CDC_METADATA_COLUMNS}, is_delete boolean, {_INVENTORY_SCHEMA}",
    "account_changes": f"{_CDC_METADATA_COLUMNS}, {_ACCOUNT_SCHEMA}",
    "opportunity_changes": f"{_CDC_METADATA_COLUMNS}, {_OPPORTUNITY_SCHEMA}",
}

LOOKUP_TABLES = {
    "transaction_customers": "transaction_id string, customer_id string, linked_at timestamp",
    "name_spellings": "word string, spelling string",
}

SOURCE_SCHEMAS = {**BRONZE_TABLES, **CHANGE_FEEDS, **LOOKUP_TABLES}
