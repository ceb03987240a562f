"""Ingest the three sources into bronze: point-of-sale files, the product database and the CRM.

Each load processes the data added since the previous load and then stops. Progress is committed
with the rows, so loads are idempotent and safe to restart after a failure.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillstar.concurrency import run_concurrently
from tillstar.operators.changes import ChangeFeed, merge_history, upsert
from tillstar.operators.literals import empty_dataframe
from tillstar.sources.database import DatabaseTable
from tillstar.sources.extracts import Extract, get_extract
from tillstar.sources.schemas import BRONZE_TABLES
from tillstar.sources.till_files import stream_pos_files
from tillstar.storage.lakehouse import BRONZE, Lakehouse
from tillstar.storage.ledgers import LedgerTable, MergeFunction
from tillstar.storage.tables import LOAD_NUMBER_COLUMN
from tillstar.streaming.batches import append_stream, merge_stream

log = logging.getLogger(__name__)

CURSOR = "cursor"

_SALES_COMMENT = (
    "Till sales as they were received, with the file and time of their load"
)


@dataclass(frozen=True)
class FedTable:
    """A bronze table maintained by applying the CDC feed `feed_name` with the `merge` function."""

    name: str
    comment: str
    feed_name: str
    feed: ChangeFeed
    merge: MergeFunction

    def open(
        self,
        lakehouse: Lakehouse,
        initial_df: DataFrame | None = None,
        layer: str = BRONZE,
    ) -> LedgerTable:
        """Return the stored table, creating it from `initial_df` (empty by default) if it is missing."""
        if initial_df is None:
            initial_df = empty_dataframe(lakehouse.spark, BRONZE_TABLES[self.name])
        table = lakehouse.ledger_table(layer, self.name)
        table.create(initial_df, self.feed.keys, self.comment)
        return table


PRODUCTS = FedTable(
    "product_catalog",
    "Every version of each product in the product database",
    "product_changes",
    ChangeFeed(("product_id",), "updated_at", delete_flag="is_delete"),
    merge_history,
)
STOCK = FedTable(
    "inventory",
    "The latest state of each stock position in the product database",
    "inventory_changes",
    ChangeFeed(("inventory_id",), "last_stock_update", delete_flag="is_delete"),
    upsert,
)
# The CRM only soft-deletes records, so its feeds treat the delete flag as a regular column.
ACCOUNTS = FedTable(
    "account",
    "Every version of each account in the CRM",
    "account_changes",
    ChangeFeed(("Id",), "LastModifiedDate"),
    merge_history,
)
DEALS = FedTable(
    "opportunity",
    "The latest state of each deal in the CRM",
    "opportunity_changes",
    ChangeFeed(("Id",), "LastModifiedDate"),
    upsert,
)

CDC_TABLES = {table.name: table for table in (PRODUCTS, STOCK, ACCOUNTS, DEALS)}


def import_bronze(
    lakehouse: Lakehouse, folder: str, names: Iterable[str] = BRONZE_TABLES
) -> None:
    """Bootstrap bronze tables from an export folder, skipping tables that already exist."""

    def import_table(name: str) -> None:
        df = get_extract(folder, name).read(lakehouse.spark)
        if name in CDC_TABLES:
            CDC_TABLES[name].open(lakehouse, df)
        else:
            lakehouse.table(BRONZE, name).append(df, f"The exported table {name}")

    missing_tables = [name for name in names if not lakehouse.has(BRONZE, name)]
    run_concurrently(
        lakehouse.spark, [partial(import_table, name) for name in missing_tables]
    )


def load_till_files(lakehouse: Lakehouse, folder: str) -> DataFrame:
    """Append unprocessed CSV files in `folder` to the bronze transactions table.

    Returns a one-row summary of what this run added and the table's resulting row count.
    """
    table = lakehouse.table(BRONZE, "transactions")
    previous_state = table.state()
    append_stream(
        stream_pos_files(lakehouse.spark, folder), table, _SALES_COMMENT
    ).awaitTermination()
    transactions_df = table.scan()
    row_count = transactions_df.count()
    log.info("Bronze transactions: %d rows after loading %s", row_count, folder)
    summary_df = transactions_df.where(
        col(LOAD_NUMBER_COLUMN) > (previous_state.load if previous_state else 0)
    ).agg(
        count_distinct("_source_file").alias("files_added"),
        count("*").alias("rows_added"),
        count("_rescued_data").alias("rescued_added"),
    )
    return summary_df.withColumn("table_rows", lit(row_count).cast("bigint"))


def load_changes(lakehouse: Lakehouse, target: FedTable, feed: Extract) -> None:
    """Merge unprocessed files from `feed` into the bronze table `target`."""
    changes_df = feed.stream(lakehouse.spark)
    merge_stream(
        changes_df, target.open(lakehouse), target.feed, target.merge
    ).awaitTermination()


def extract_database(
    lakehouse: Lakehouse,
    source: DatabaseTable,
    table_name: str,
    initial_cursor: datetime,
) -> Extract:
    """Incrementally extract `source` into a bronze table, from the saved cursor or else `initial_cursor`.

    The cursor is inclusive because more rows with the same timestamp may have arrived since the last
    run. Rows already stored are excluded. Returns the table as a feed for `load_changes`.
    """
    spark = lakehouse.spark
    table = lakehouse.table(BRONZE, table_name)
    comment = f"The rows extracted from the database table {source.table}"
    if not table.exists():
        table.create(source.schema(spark), comment)
    saved_cursor = table.position(CURSOR)
    since = datetime.fromisoformat(saved_cursor) if saved_cursor else initial_cursor
    batch = source.read_since(spark, since)
    if batch:
        df = batch.rows
        if saved_cursor:
            existing_df = table.scan().where(col(source.cursor) == since)
            df = df.join(existing_df, source.row_id, "left_anti").select(*df.columns)
        table.append(df, comment, position={CURSOR: batch.next_cursor.isoformat()})
    return Extract(str(table.location), table.state().columns)


def ingest_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Apply pending changes and return the bronze product history (SCD Type 2)."""
    return _load_and_read_bronze(spark, folder, PRODUCTS)


def ingest_inventory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply pending inserts, updates and deletes and return the bronze inventory."""
    return _load_and_read_bronze(spark, folder, STOCK)


def ingest_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Apply pending CRM extracts and return the bronze account history (SCD Type 2)."""
    return _load_and_read_bronze(spark, folder, ACCOUNTS)


def ingest_opportunity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pending CRM extracts into bronze and return the latest state of each deal."""
    return _load_and_read_bronze(spark, folder, DEALS)


def _load_and_read_bronze(
    spark: SparkSession, folder: str, target: FedTable
) -> DataFrame:
    lakehouse = Lakehouse.scratch(spark)
    import_bronze(lakehouse, folder, [target.name])
    load_changes(lakehouse, target, get_extract(folder, target.feed_name))
    return lakehouse.bronze(target.name)
