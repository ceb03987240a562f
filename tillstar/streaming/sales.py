"""Streaming jobs over bronze sales. None uses a watermark, so late-arriving sales are never dropped.

Each `start_` function takes a bronze stream and a target table, and resumes from that table's
checkpoint. Each `stream_` function runs one of these queries to completion over an exported
table, writes to a scratch lakehouse and returns the result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.money import total
from tillstar.operators.calendar import MONTH_KEY
from tillstar.operators.joins import prefilter_by_keys, null_safe_join_condition
from tillstar.operators.quality import build_rule_report
from tillstar.plans.gold import FACT_SALES, repartition_for_write, with_month_key
from tillstar.plans.layers import open_layers
from tillstar.plans.silver import SALE_COLUMNS, TRANSACTIONS, with_processing_timestamp
from tillstar.sources.extracts import get_extract
from tillstar.storage.lakehouse import GOLD, SILVER, Lakehouse
from tillstar.storage.tables import Table
from tillstar.streaming import batches


def start_silver_sales(
    bronze_df: DataFrame,
    sales_table: Table,
    rule_counts_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's valid sales to `sales_table` and data quality counts to `rule_counts_table`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_df = build_rule_report(
            TRANSACTIONS.clean(batch_df), TRANSACTIONS.rules, TRANSACTIONS.name
        )
        counts_df = report_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        batches.append_once(
            rule_counts_table, counts_df, batch_id, "Passed and failed sales per batch"
        )
        batches.append_once(
            sales_table,
            with_processing_timestamp(TRANSACTIONS.rows(batch_df)),
            batch_id,
            TRANSACTIONS.comment,
        )

    sales_table.create(
        with_processing_timestamp(TRANSACTIONS.rows(bronze_df)).schema,
        TRANSACTIONS.comment,
    )
    return batches.start(bronze_df, sales_table, write_batch, every)


def start_fact_sales(
    bronze_df: DataFrame,
    read_opportunities: Callable[[], DataFrame],
    fact_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid sales to `fact_table`, enriched with customers from the silver opportunities.

    Opportunities are reloaded and the join is replanned for each micro-batch, so that a long-running
    query picks up updates and can split the batch's skewed join keys (opportunity names).
    """

    def build_fact_rows(batch_df: DataFrame) -> DataFrame:
        return repartition_for_write(
            FACT_SALES.build(TRANSACTIONS.rows(batch_df), read_opportunities())
        )

    return batches.append_stream(
        bronze_df, fact_table, FACT_SALES.comment, build_fact_rows, [MONTH_KEY], every
    )


def start_daily_revenue(
    bronze_df: DataFrame, revenue_table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals per day and channel. Late sales update the totals for their transaction date.

    The state store holds one row per day and channel, regardless of sales volume.
    """
    comment = "Running revenue, sales and units per day and channel"
    totals_df = (
        TRANSACTIONS.rows(bronze_df)
        .groupBy("transaction_date", "sales_channel")
        .agg(
            total("net_sales_amount").alias("total_revenue"),
            count("*").alias("transaction_count"),
            F.sum("quantity").alias("total_quantity_sold"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        revenue_table.replace(batch_df, comment, position={batches.STREAM: batch_id})

    revenue_table.create(totals_df.schema, comment)
    return batches.start(
        totals_df, revenue_table, write_batch, every, output_mode="complete"
    )


def start_unique_sales(
    bronze_df: DataFrame, deduped_table: Table, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each distinct cleaned sale to `deduped_table`.

    Duplicates can arrive arbitrarily late, so the full history is needed. An anti join against the target
    table avoids a second copy in the state store; each micro-batch scans only its own date range.
    """

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        incoming_df = with_month_key(TRANSACTIONS.rows(batch_df))
        deduped_df = incoming_df.distinct()
        if deduped_table.position(batches.STREAM) is not None:
            existing_df = prefilter_by_keys(
                _filter_to_batch_date_range(deduped_table.scan(), incoming_df),
                incoming_df,
                ["transaction_id"],
            )
            deduped_df = deduped_df.join(
                existing_df,
                null_safe_join_condition(deduped_df, existing_df, SALE_COLUMNS),
                "left_anti",
            )
        return repartition_for_write(deduped_df)

    comment = "Each different cleaned sale once"
    return batches.append_stream(
        bronze_df, deduped_table, comment, deduplicate_batch, [MONTH_KEY], every
    )


def stream_silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and validate the bronze stream and return the silver sales."""
    lakehouse = Lakehouse.scratch(spark)
    sales_table = lakehouse.table(SILVER, "transactions")
    rule_counts_table = lakehouse.table(SILVER, "batch_rules")
    start_silver_sales(
        _read_bronze_stream(spark, folder), sales_table, rule_counts_table
    ).awaitTermination()
    return sales_table.read()


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Join the bronze stream to the opportunities and return the sales fact rows."""
    fact_table = Lakehouse.scratch(spark).table(GOLD, FACT_SALES.name)
    opportunities_df = open_layers(spark, folder).silver("opportunity")
    start_fact_sales(
        _read_bronze_stream(spark, folder), lambda: opportunities_df, fact_table
    ).awaitTermination()
    return fact_table.read().drop(MONTH_KEY)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all bronze sales and return the totals per day and channel."""
    revenue_table = Lakehouse.scratch(spark).table(GOLD, "daily_revenue")
    start_daily_revenue(
        _read_bronze_stream(spark, folder), revenue_table
    ).awaitTermination()
    return revenue_table.read()


def stream_dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all bronze sales and return the distinct cleaned rows, no matter how late duplicates arrive."""
    deduped_table = Lakehouse.scratch(spark).table(SILVER, "unique_transactions")
    start_unique_sales(
        _read_bronze_stream(spark, folder), deduped_table
    ).awaitTermination()
    return deduped_table.read().drop(MONTH_KEY)


def _read_bronze_stream(spark: SparkSession, folder: str) -> DataFrame:
    return get_extract(folder, "transactions").stream(spark)


def _filter_to_batch_date_range(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Filter `existing_df` to the months and date range of `batch_df`, using predicates that can be pushed down."""
    date_col = col("transaction_date")
    months, min_date, max_date = batch_df.agg(
        collect_set(MONTH_KEY), F.min(date_col), F.max(date_col)
    ).first()
    return existing_df.where(
        col(MONTH_KEY).isin(months)
        & (date_col.between(min_date, max_date) | date_col.isNull())
    )
