"""End-of-day inventory snapshots in plain SQL: for each day, upsert all changes up to and including that day."""

from tillstar.jobs.ingest_sql import INVENTORY_UPSERT_SQL
from tillstar.plans.gold_sql import FACT_INVENTORY_SQL, with_layer_ctes
from tillstar.plans.sqltext import override_tables, with_ctes


def _build_closing_stock_sql(date_sql: str) -> str:
    changes_sql = (
        f"FROM inventory_changes WHERE CAST(last_stock_update AS DATE) <= {date_sql}"
    )
    upsert_sql = override_tables(INVENTORY_UPSERT_SQL, inventory_changes=changes_sql)
    return f"SELECT {date_sql} AS snapshot_date, * FROM ({override_tables(FACT_INVENTORY_SQL, bronze_inventory=upsert_sql)})"


INVENTORY_DAILY_SNAPSHOT_SQL = " UNION ALL ".join(
    _build_closing_stock_sql(f"DATE '2026-12-{day:02}'") for day in range(1, 32)
)

STOCK_OUT_SPELLS_SQL = with_ctes(
    """
    SELECT inventory_id, product_id, store_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
           CAST(count(*) AS INTEGER) AS days_out, last_day = DATE '2026-12-31' AS is_open,
           CAST(coalesce(max(units), 0) AS BIGINT) AS units_sold_30d,
           units_sold_30d * days_out / 30 AS estimated_lost_units
    FROM numbered LEFT JOIN sold USING (product_id, store_id) GROUP BY inventory_id, product_id, store_id, spell
    """,
    sold_out=f"""
    SELECT DISTINCT inventory_id, product_id, store_id, snapshot_date
    FROM ({INVENTORY_DAILY_SNAPSHOT_SQL}) WHERE stock_quantity = 0
    """,
    numbered="""
    SELECT *, day(snapshot_date)
              - row_number() OVER (PARTITION BY inventory_id, product_id, store_id ORDER BY snapshot_date) AS spell
    FROM sold_out
    """,
    sold=with_layer_ctes("""
    SELECT product_id, store_id, sum(quantity) AS units FROM silver_transactions
    WHERE quantity > 0 AND transaction_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30' GROUP BY ALL
    """),
)
