"""Streaming jobs over the product database's CDC feeds. Late-arriving changes are never dropped."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.classes import HEALTHY, inventory_status
from tillstar.jobs.ingest import PRODUCTS, STOCK
from tillstar.operators.changes import upsert
from tillstar.operators.literals import empty_dataframe
from tillstar.operators.quality import fails_drop_rule
from tillstar.plans.silver import INVENTORY
from tillstar.sources.extracts import get_extract
from tillstar.storage.lakehouse import GOLD, Lakehouse
from tillstar.storage.ledgers import LedgerTable
from tillstar.streaming.batches import merge_stream

_ALERT_COLUMNS = (
    "inventory_id",
    "product_id",
    "store_id",
    "stock_quantity",
    "reorder_level",
    "inventory_status",
    "last_stock_update",
)


def start_product_history(
    changes_df: DataFrame, history_table: LedgerTable, every: str | None = None
) -> StreamingQuery:
    """Merge product changes into `history_table`, correcting existing versions for late-arriving changes."""
    return merge_stream(changes_df, history_table, PRODUCTS.feed, PRODUCTS.merge, every)


def start_inventory_alerts(
    changes_df: DataFrame, alerts_table: LedgerTable, every: str | None = None
) -> StreamingQuery:
    """Maintain `alerts_table` with the inventory records whose latest status is low or out of stock.

    A change that needs no alert is merged as a delete. The table keeps tombstones, so an
    older change that arrives out of order cannot raise the alert again.
    """
    status = inventory_status(col("stock_quantity"), col("reorder_level"))
    clears_alert = (
        col("is_delete") | fails_drop_rule(INVENTORY.rules) | (status == HEALTHY)
    )
    flagged_df = changes_df.withColumns(
        {"inventory_status": status, "clears_alert": clears_alert}
    )
    feed = replace(STOCK.feed, delete_flag="clears_alert")
    empty_df = empty_dataframe(
        changes_df.sparkSession, flagged_df.select(*_ALERT_COLUMNS).schema
    )
    alerts_table.create(empty_df, feed.keys, "Stock positions that are low or sold out")
    return merge_stream(flagged_df, alerts_table, feed, upsert, every)


def stream_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all pending changes into a copy of the exported product history and return the result."""
    history_table = PRODUCTS.open(
        Lakehouse.scratch(spark), get_extract(folder, PRODUCTS.name).read(spark)
    )
    changes_df = get_extract(folder, PRODUCTS.feed_name).stream(spark)
    start_product_history(changes_df, history_table).awaitTermination()
    return history_table.read()


def stream_inventory_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all exported inventory changes and return the active alerts."""
    alerts_table = Lakehouse.scratch(spark).ledger_table(GOLD, "inventory_alerts")
    changes_df = get_extract(folder, STOCK.feed_name).stream(spark)
    start_inventory_alerts(changes_df, alerts_table).awaitTermination()
    return alerts_table.read()
