"""The bronze tables with pending CDC changes applied, in plain SQL."""


def _build_upsert_sql(
    table: str, feed: str, key: str, timestamp_column: str, has_deletes: bool = False
) -> str:
    metadata_columns = "change_id, received_at" + (", is_delete" if has_deletes else "")
    return f"""
    WITH latest AS (
        SELECT * FROM {feed} WHERE {key} IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY {key} ORDER BY {timestamp_column} DESC, change_id DESC)
    ), winners AS (
        SELECT * FROM latest c
        WHERE NOT EXISTS (FROM {table} t WHERE t.{key} = c.{key} AND t.{timestamp_column} > c.{timestamp_column})
    )
    SELECT * FROM {table} ANTI JOIN winners USING ({key})
    UNION ALL
    SELECT * EXCLUDE ({metadata_columns}) FROM winners {"WHERE NOT is_delete" if has_deletes else ""}
    """


def _build_scd2_sql(
    table: str, feed: str, key: str, timestamp_column: str, has_deletes: bool = False
) -> str:
    metadata_columns = "received_at" + (", is_delete" if has_deletes else "")
    return f"""
    WITH stored AS (
        SELECT * FROM {table} SEMI JOIN {feed} USING ({key})
    ), events AS (
        SELECT * EXCLUDE (__END_AT), false AS ends FROM stored
        UNION ALL BY NAME
        SELECT {key}, s.__END_AT AS __START_AT, true AS ends FROM stored s
        QUALIFY s.__END_AT
            < lead(s.__START_AT, 1, 'infinity') OVER (PARTITION BY {key} ORDER BY s.__START_AT)
        UNION ALL BY NAME
        SELECT * EXCLUDE ({metadata_columns}), {timestamp_column} AS __START_AT,
               {"is_delete" if has_deletes else "false"} AS ends
        FROM {feed} WHERE {key} IS NOT NULL
    ), counted AS (
        SELECT *, if(ends, 'gone', CAST(json_array(
                      *COLUMNS(* EXCLUDE ({key}, {timestamp_column}, __START_AT, ends, change_id))) AS VARCHAR)
                  ) AS state
        FROM events
        QUALIFY 1 = row_number() OVER (PARTITION BY {key}, __START_AT ORDER BY change_id DESC, ends DESC)
    ), remaining AS (
        SELECT * FROM counted
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {key} ORDER BY __START_AT)
    )
    SELECT * FROM {table} ANTI JOIN {feed} USING ({key})
    UNION ALL BY NAME
    SELECT * EXCLUDE (ends, change_id, state),
           lead(__START_AT) OVER (PARTITION BY {key} ORDER BY __START_AT) AS __END_AT
    FROM remaining QUALIFY NOT ends
    """


PRODUCT_HISTORY_SQL = _build_scd2_sql(
    "bronze_product_catalog",
    "product_changes",
    "product_id",
    "updated_at",
    has_deletes=True,
)
INVENTORY_UPSERT_SQL = _build_upsert_sql(
    "bronze_inventory",
    "inventory_changes",
    "inventory_id",
    "last_stock_update",
    has_deletes=True,
)
ACCOUNT_HISTORY_SQL = _build_scd2_sql(
    "bronze_accounts", "account_changes", "Id", "LastModifiedDate"
)
OPPORTUNITY_UPSERT_SQL = _build_upsert_sql(
    "bronze_opportunities", "opportunity_changes", "Id", "LastModifiedDate"
)
