"""Tests that streaming output is unaffected by micro-batch boundaries and restarts."""

import random

import pytest

from tests.support.compare import assert_matches_sql, run_sql, collect_tuples
from tests.support.exports import append_export_file, read_exported_rows
from tests.support.failures import failing_write, remove_last_checkpoint_commit
from tillstar.jobs.ingest import PRODUCTS
from tillstar.jobs.ingest_sql import PRODUCT_HISTORY_SQL
from tillstar.operators.calendar import MONTH_KEY
from tillstar.plans.gold_sql import FACT_SALES_SQL
from tillstar.plans.layers import open_layers
from tillstar.plans.quality_sql import QUALITY_REPORT_TRANSACTIONS_SQL
from tillstar.plans.silver_sql import SILVER_TRANSACTIONS_SQL
from tillstar.sources.extracts import Extract, get_extract
from tillstar.sources.schemas import SOURCE_SCHEMAS
from tillstar.storage.lakehouse import GOLD, SILVER
from tillstar.streaming import changes, sales
from tillstar.streaming.changes_sql import INVENTORY_ALERTS_SQL
from tillstar.streaming.sales_sql import DAILY_REVENUE_SQL, UNIQUE_SALES_SQL


@pytest.fixture
def stream_roughly(spark, awkward_export, tmp_path):
    """Stream an exported table as three shuffled files, simulating crashes before and after a write."""

    def run(source_name, start_stream, table):
        rows = read_exported_rows(awkward_export, source_name)
        random.Random(1).shuffle(rows)

        def process_available_files():
            source = Extract(str(tmp_path), SOURCE_SCHEMAS[source_name])
            start_stream(source.stream(spark, files_per_batch=1)).awaitTermination()

        append_export_file(tmp_path, source_name, rows[0::3])
        process_available_files()
        remove_last_checkpoint_commit(table)
        process_available_files()
        append_export_file(tmp_path, source_name, rows[1::3])
        append_export_file(tmp_path, source_name, rows[2::3])
        with failing_write(table.location.name):
            process_available_files()
        process_available_files()

    return run


def test_silver_sales_and_quality_rule_counts(
    lakehouse, awkward_export, stream_roughly
):
    table = lakehouse.table(SILVER, "sales")
    counts_table = lakehouse.table(SILVER, "counts")
    stream_roughly(
        "transactions",
        lambda df: sales.start_silver_sales(df, table, counts_table),
        table,
    )
    assert_matches_sql(table.read(), awkward_export, SILVER_TRANSACTIONS_SQL)

    rule_columns = ["table_name", "rule_name", "action"]
    totals_df = (
        counts_table.read()
        .groupBy(*rule_columns)
        .sum("passed", "failed")
        .toDF(*rule_columns, "passed", "failed")
    )
    assert_matches_sql(totals_df, awkward_export, QUALITY_REPORT_TRANSACTIONS_SQL)
    assert sorted(
        collect_tuples(counts_table.read().select("batch_id").distinct())
    ) == [(0,), (1,), (2,)]


def test_fact_sales(spark, lakehouse, awkward_export, stream_roughly):
    table = lakehouse.table(GOLD, "fact")
    opportunities_df = open_layers(spark, awkward_export).silver("opportunity")
    stream_roughly(
        "transactions",
        lambda df: sales.start_fact_sales(df, lambda: opportunities_df, table),
        table,
    )
    assert_matches_sql(table.read().drop(MONTH_KEY), awkward_export, FACT_SALES_SQL)


def test_daily_revenue(lakehouse, awkward_export, stream_roughly):
    table = lakehouse.table(GOLD, "totals")
    stream_roughly(
        "transactions", lambda df: sales.start_daily_revenue(df, table), table
    )
    assert_matches_sql(table.read(), awkward_export, DAILY_REVENUE_SQL)


def test_unique_sales(lakehouse, awkward_export, stream_roughly):
    table = lakehouse.table(SILVER, "unique")
    stream_roughly(
        "transactions", lambda df: sales.start_unique_sales(df, table), table
    )
    assert_matches_sql(table.read().drop(MONTH_KEY), awkward_export, UNIQUE_SALES_SQL)


def test_product_history(spark, lakehouse, awkward_export, stream_roughly):
    table = PRODUCTS.open(
        lakehouse, get_extract(awkward_export, PRODUCTS.name).read(spark)
    )
    stream_roughly(
        "product_changes",
        lambda df: changes.start_product_history(df, table),
        table.ledger,
    )
    assert_matches_sql(table.read(), awkward_export, PRODUCT_HISTORY_SQL)


def test_inventory_alerts(lakehouse, awkward_export, stream_roughly):
    assert run_sql(awkward_export, INVENTORY_ALERTS_SQL).num_rows > 3
    table = lakehouse.ledger_table(GOLD, "alerts")
    stream_roughly(
        "inventory_changes",
        lambda df: changes.start_inventory_alerts(df, table),
        table.ledger,
    )
    assert_matches_sql(table.read(), awkward_export, INVENTORY_ALERTS_SQL)


def test_stream_with_trigger_interval_keeps_running(
    spark, lakehouse, awkward_export, tmp_path
):
    rows = read_exported_rows(awkward_export, "transactions")
    table = lakehouse.table(GOLD, "totals")
    source_df = Extract(str(tmp_path), SOURCE_SCHEMAS["transactions"]).stream(spark)
    query = sales.start_daily_revenue(source_df, table, every="100 milliseconds")
    try:
        for batch_rows in (rows[:100], rows[100:]):
            append_export_file(tmp_path, "transactions", batch_rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(table.read(), awkward_export, DAILY_REVENUE_SQL)
