"""SQL equivalent of the inventory alerts stream's output after all changes are processed."""

INVENTORY_ALERTS_SQL = """
SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level,
       if(stock_quantity = 0, 'OUT_OF_STOCK', 'LOW_STOCK') AS inventory_status, last_stock_update
FROM inventory_changes WHERE inventory_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
            PARTITION BY inventory_id ORDER BY last_stock_update DESC, change_id DESC)
    AND NOT is_delete AND product_id IS NOT NULL AND store_id IS NOT NULL
    AND (stock_quantity = 0 OR stock_quantity < reorder_level)
"""
