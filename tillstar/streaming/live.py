"""Deployment entry points that connect each stream to its sources and a table in the `live` layer.

They read the same landing directories as the daily job but write to separate tables, so both can
run concurrently.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.jobs.daily import Sources
from tillstar.jobs.ingest import PRODUCTS, STOCK, FedTable
from tillstar.sources.extracts import Extract, get_extract
from tillstar.sources.till_files import stream_pos_files
from tillstar.storage.lakehouse import LIVE, SILVER, Lakehouse
from tillstar.streaming import changes, sales


def clean_sales(
    lakehouse: Lakehouse, sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Stream cleaned sales to `transactions` and per-batch data quality counts to `rule_counts`."""
    tables = (lakehouse.table(LIVE, name) for name in ("transactions", "rule_counts"))
    return sales.start_silver_sales(
        _read_sales_stream(lakehouse, sources), *tables, every
    )


def fact_sales(
    lakehouse: Lakehouse, sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Stream sales to `fact_sales`, looking up customers in the silver opportunities at processing time."""
    return sales.start_fact_sales(
        _read_sales_stream(lakehouse, sources),
        lambda: lakehouse.snapshot(SILVER, "opportunity"),
        lakehouse.table(LIVE, "fact_sales"),
        every,
    )


def daily_revenue(
    lakehouse: Lakehouse, sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals per day and channel in `daily_revenue`."""
    revenue_table = lakehouse.table(LIVE, "daily_revenue")
    return sales.start_daily_revenue(
        _read_sales_stream(lakehouse, sources), revenue_table, every
    )


def unique_sales(
    lakehouse: Lakehouse, sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Stream cleaned, deduplicated sales to `unique_transactions`."""
    deduped_table = lakehouse.table(LIVE, "unique_transactions")
    return sales.start_unique_sales(
        _read_sales_stream(lakehouse, sources), deduped_table, every
    )


def product_history(
    lakehouse: Lakehouse, sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Maintain the full version history of each product in `product_catalog`."""
    changes_df = _read_change_stream(lakehouse, sources, PRODUCTS)
    export_path = sources.opening_tables
    initial_df = (
        get_extract(export_path, PRODUCTS.name).read(lakehouse.spark)
        if export_path
        else None
    )
    return changes.start_product_history(
        changes_df, PRODUCTS.open(lakehouse, initial_df, LIVE), every
    )


def stock_alerts(
    lakehouse: Lakehouse, sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Maintain low-stock and out-of-stock alerts in `inventory_alerts`."""
    alerts_table = lakehouse.ledger_table(LIVE, "inventory_alerts")
    return changes.start_inventory_alerts(
        _read_change_stream(lakehouse, sources, STOCK), alerts_table, every
    )


STREAMS = {
    start_fn.__name__.replace("_", "-"): start_fn
    for start_fn in (
        clean_sales,
        fact_sales,
        daily_revenue,
        unique_sales,
        product_history,
        stock_alerts,
    )
}


def _read_sales_stream(lakehouse: Lakehouse, sources: Sources) -> DataFrame:
    pos_df = stream_pos_files(lakehouse.spark, sources.till_files)
    if not sources.opening_tables:
        return pos_df
    return (
        get_extract(sources.opening_tables, "transactions")
        .stream(lakehouse.spark)
        .unionByName(pos_df)
    )


def _read_change_stream(
    lakehouse: Lakehouse, sources: Sources, target: FedTable
) -> DataFrame:
    feed = sources.feeds[target.feed_name]
    if not isinstance(feed, Extract):
        raise ValueError(
            f"Only files can be streamed, and {target.feed_name} is a database table"
        )
    return feed.stream(lakehouse.spark)
