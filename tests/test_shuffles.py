"""Tests that jobs avoid unnecessary shuffles of sales data, even when no table can be broadcast."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.exports import timestamp_at_day, write_export
from tillstar.jobs.gold import (
    fact_sales,
    fact_sales_one_per_transaction,
    build_star_schema_lakehouse,
)
from tillstar.operators import joins, skew
from tillstar.plans import audits, audits_sql, gold, gold_sql, sales, sales_sql
from tillstar.plans.layers import open_layers
from tillstar.storage.lakehouse import GOLD, Lakehouse

SALES_COUNT = 2000


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    # Synthetic data with two redelivered sales, a duplicate deal name, a duplicate customer and orphan keys.
    transactions = [
        {
            "transaction_id": f"T{n % SALES_COUNT}",
            "opportunity_name": f"deal {n % 50}",
            "product_id": f"P{n % 20}",
            "quantity": n % 7,
            "selling_price": 2.5,
            "discount_amount": 0.0,
            "transaction_timestamp": f"01-Jan-{2026 + n % 2} 01.05.09 PM",
            "_ingestion_timestamp": timestamp_at_day(n // SALES_COUNT),
        }
        for n in range(SALES_COUNT + 2)
    ]
    deals = [
        {"Id": f"D{n}", "Name": f"Deal {n % 45}", "AccountId": f"A{n % 12}"}
        for n in range(46)
    ]
    accounts = [
        {
            "Id": f"A{n % 10}",
            "Name": f"n{n}",
            "IsDeleted": False,
            "__START_AT": timestamp_at_day(n),
        }
        for n in range(11)
    ]
    base_product = {
        "product_name": "tent",
        "unit_price": 3.0,
        "launch_date": date(2025, 1, 1),
        "__START_AT": timestamp_at_day(0),
    }
    products = [{"product_id": f"P{n}", **base_product} for n in range(18)]
    folder = tmp_path_factory.mktemp("shuffles")
    return write_export(
        folder,
        transactions=transactions,
        opportunity=deals,
        account=accounts,
        product_catalog=products,
    )


def count_large_shuffles(df):
    """Execute `df` and count the shuffles that wrote more than `SALES_COUNT / 4` records."""

    def count_shuffles(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffles(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return (records_written > SALES_COUNT / 4) + sum(
            count_shuffles(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_shuffles(df._jdf.queryExecution().executedPlan())


def test_customer_details_add_no_sales_shuffle(shuffling, export):
    detail_df = sales.sales_detail(shuffling, export)
    assert count_large_shuffles(detail_df) == 2
    assert_matches_sql(detail_df, export, sales_sql.SALES_DETAIL_SQL)


@pytest.fixture(scope="module")
def corrected(shuffling):
    table = Lakehouse.scratch(shuffling).ledger_table(GOLD, "numbers")
    table.replace(
        shuffling.range(SALES_COUNT).selectExpr("nullif(id, 1) AS key", "0 AS step"),
        ["key"],
        "Numbers",
    )
    for step in (100, 300):
        table.revise(
            shuffling.range(0, SALES_COUNT, step).selectExpr(
                "id AS key", f"{step} AS step"
            )
        )
    return table


def test_reading_revised_table_avoids_large_shuffles(shuffling, corrected):
    for df in (corrected.read(), corrected.snapshot()):
        assert count_large_shuffles(df) == 0
        assert_same_rows(df, shuffling.table(corrected.name))


def test_saturated_bloom_filter_does_not_change_results(shuffling, corrected):
    with patch.object(joins, "_FILTER_WORD", "pmod(_hash, 1)"):
        assert_same_rows(corrected.snapshot(), shuffling.table(corrected.name))


def test_only_sales_for_changed_deals_are_shuffled(shuffling, export):
    sales_df = open_layers(shuffling, export).silver("transactions")
    matched_df = gold.filter_sales_by_deal_keys(
        sales_df,
        shuffling.range(2).selectExpr(f"concat('DEAL ', id) AS {gold.DEAL_KEY}"),
    )
    assert count_large_shuffles(matched_df) == 0
    assert_same_rows(
        matched_df, sales_df.where("opportunity_name IN ('deal 0', 'deal 1')")
    )


@pytest.mark.parametrize("chosen, used", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    table = Lakehouse.scratch(session).table(GOLD, "numbers")
    table.replace(session.range(9, numPartitions=1), "Numbers")
    (file_uri,) = table.snapshot().inputFiles()
    assert (
        pq.read_metadata(file_uri.removeprefix("file://"))
        .row_group(0)
        .column(0)
        .compression
        == used
    )


@pytest.fixture
def full_tasks(spark):
    """Return a session where even a small sales table gives every core a partition of the advisory size."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256")
    return session


def run_and_capture_last_write(query, session, folder):
    """Run `query` and return its result and the last DataFrame it wrote to Parquet."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        return query(session, folder), write_spy.call_args.args[0]._df


def test_rebuild_with_full_size_partitions_shuffles_sales_once(full_tasks, export):
    fact_df, written_df = run_and_capture_last_write(fact_sales, full_tasks, export)
    assert count_large_shuffles(written_df) == 1
    assert_matches_sql(fact_df, export, gold_sql.FACT_SALES_SQL)


def test_sales_are_repartitioned_by_day_when_partition_count_is_high(
    full_tasks, export
):
    full_tasks.conf.set("spark.sql.shuffle.partitions", "2000")
    sales_df = open_layers(full_tasks, export).silver("transactions")
    assert count_large_shuffles(gold.repartition_for_write(sales_df, sales_df)) == 1


def test_grain_audit_shuffles_only_duplicate_sales(shuffling, export):
    audit_df = audits.fact_grain_audit(shuffling, export)
    assert count_large_shuffles(audit_df) == 0
    assert_matches_sql(audit_df, export, audits_sql.FACT_GRAIN_AUDIT_SQL)


def test_duplicate_keys_are_listed_once_including_hot_keys(shuffling):
    key_expr = "CASE WHEN id % 2 = 0 THEN -1 WHEN id = 3 THEN 1 ELSE id END AS key"
    df = shuffling.range(900, numPartitions=4).selectExpr(
        key_expr, "if(id = 5, 2, 1) AS copies"
    )
    assert_same_rows(skew.find_duplicate_keys(df, "key", "copies"), [(-1,), (1,), (5,)])


def test_deduplication_shuffles_only_redelivered_sales(full_tasks, export):
    fact_df, written_df = run_and_capture_last_write(
        fact_sales_one_per_transaction, full_tasks, export
    )
    assert count_large_shuffles(written_df) == 1
    assert_matches_sql(fact_df, export, gold_sql.FACT_SALES_ONE_PER_TRANSACTION_SQL)


def test_orphan_audit_aggregates_sales_by_key_before_joining(
    spark, shuffling, export, capsys
):
    lakehouse_root = str(build_star_schema_lakehouse(spark, export).root)
    audits.star_orphan_keys(spark, lakehouse_root).explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("sum(net_sales_amount")

    orphans_df = audits.star_orphan_keys(shuffling, lakehouse_root)
    assert count_large_shuffles(orphans_df) == 0
    assert_matches_sql(orphans_df, export, audits_sql.STAR_ORPHAN_KEYS_SQL)
    assert_same_rows(audits.star_orphan_keys(shuffling, export), orphans_df)
