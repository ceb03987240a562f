"""The audit of rescued lines in plain SQL."""

RESCUED_LINE_AUDIT_SQL = """
WITH rescued AS (
    SELECT *, list_transform(
               regexp_extract_all(',' || _rescued_data, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(trim(field, '"'), '')) AS fields
    FROM bronze_transactions WHERE _rescued_data IS NOT NULL
)
SELECT _source_file, transaction_id, CAST(len(fields) AS INTEGER) AS field_count,
       if(quantity IS NULL, fields[5], NULL) AS unreadable_quantity,
       if(selling_price IS NULL, fields[6], NULL) AS unreadable_selling_price,
       if(discount_amount IS NULL, fields[7], NULL) AS unreadable_discount_amount
FROM rescued
"""
