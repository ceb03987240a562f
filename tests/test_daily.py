"""Tests for the daily pipeline over several days, including failure recovery."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)
from tests.support.exports import (
    append_export_file,
    read_exported_rows,
    timestamp_at_day,
    write_export,
)
from tests.support.failures import failing_write
from tests.support.tills import write_till_file, make_sale_line
from tillstar.jobs import ingest_sql
from tillstar.jobs.daily import Sources, run_daily, update_fact_sales
from tillstar.jobs.dashboard import refresh_dashboard, read_stored_tiles
from tillstar.jobs.dashboard_sql import DASHBOARD_REFRESH_SQL
from tillstar.jobs.gold import refresh_gold, build_gold_lakehouse
from tillstar.jobs.ingest import DEALS, import_bronze, load_changes, load_till_files
from tillstar.jobs.silver import RULE_COUNTS, UnfinishedRefreshError, refresh_silver
from tillstar.jobs.trial import create_scratch_lakehouse
from tillstar.operators.calendar import MONTH_KEY
from tillstar.plans import audits, products, requests, sales
from tillstar.plans.gold_sql import FACT_SALES_SQL
from tillstar.plans.quality_sql import ALL_RULE_COUNTS_SQL
from tillstar.plans.sales_model import SALES_MODEL
from tillstar.sources.extracts import Extract, get_extract
from tillstar.sources.schemas import BRONZE_TABLES, CHANGE_FEEDS, LOOKUP_TABLES
from tillstar.storage.lakehouse import DASHBOARD, GOLD, SILVER, Lakehouse


@pytest.fixture(scope="module")
def retailer(spark, awkward_export, tmp_path_factory):
    """Build a lakehouse from three daily runs, splitting each feed across the first two days.

    Day 2 is incremental and is retried after failing in silver and then in gold. Day 3 has no new input.
    """
    landing_dir = tmp_path_factory.mktemp("inbox")
    sources = Sources(
        till_files=str(landing_dir / "tills"),
        feeds={
            name: Extract(str(landing_dir / name), columns)
            for name, columns in CHANGE_FEEDS.items()
        },
        opening_tables=awkward_export,
        lookups={name: get_extract(awkward_export, name) for name in LOOKUP_TABLES},
    )
    root = str(Lakehouse.scratch(spark).root)

    def write_daily_inputs(day):
        lines = (
            make_sale_line(f"new{day}"),
            make_sale_line("late", "deal b", "01-Jan-2026"),
            make_sale_line(""),
        )
        write_till_file(landing_dir / "tills", f"{day}.csv", *lines)
        for name in CHANGE_FEEDS:
            append_export_file(
                landing_dir / name,
                name,
                read_exported_rows(awkward_export, name)[day::2],
            )

    def get_load_ids():
        return {
            table.name: table.state().load
            for table in Lakehouse(spark, root).stored_tables()
        }

    write_daily_inputs(0)
    run_daily(Lakehouse(spark, root), sources)
    write_daily_inputs(1)
    before_failure = get_load_ids()
    with failing_write("silver/account"):
        run_daily(Lakehouse(spark, root), sources, incremental=True)
    after_failure = get_load_ids()
    with failing_write("gold/fact_sales_ledger"):
        run_daily(Lakehouse(spark, root), sources, incremental=True)
    run_daily(Lakehouse(spark, root), sources, incremental=True)
    day2_rule_counts = Lakehouse(spark, root).snapshot(SILVER, RULE_COUNTS)
    day2_tiles = collect_tuples(read_stored_tiles(Lakehouse(spark, root)))
    day2_fact_rows = collect_tuples(Lakehouse(spark, root).gold("fact_sales"))
    run_daily(Lakehouse(spark, root), sources)

    lakehouse = Lakehouse(spark, root)
    bronze_export = write_export(tmp_path_factory.mktemp("loaded"))
    for name in (*BRONZE_TABLES, *LOOKUP_TABLES):
        pq.write_table(
            lakehouse.bronze(name).toArrow(), get_extract(bronze_export, name).path
        )
    return SimpleNamespace(
        lakehouse=lakehouse,
        bronze_export=bronze_export,
        written_despite_failure={
            n for n in after_failure if after_failure[n] != before_failure[n]
        },
        tiles_of_second_day=day2_tiles,
        counts_of_second_day=day2_rule_counts,
        fact_of_second_day=day2_fact_rows,
    )


@pytest.mark.parametrize(
    "name, sql",
    [
        ("product_catalog", ingest_sql.PRODUCT_HISTORY_SQL),
        ("inventory", ingest_sql.INVENTORY_UPSERT_SQL),
        ("account", ingest_sql.ACCOUNT_HISTORY_SQL),
        ("opportunity", ingest_sql.OPPORTUNITY_UPSERT_SQL),
    ],
    ids=lambda value: value if value in BRONZE_TABLES else "",
)
def test_bronze_applies_all_changes(retailer, awkward_export, name, sql):
    assert_matches_sql(retailer.lakehouse.bronze(name), awkward_export, sql)


def test_bronze_ingests_each_sale_exactly_once(retailer, awkward_export):
    initial_count = len(read_exported_rows(awkward_export, "transactions"))
    assert retailer.lakehouse.bronze("transactions").count() == initial_count + 6


def test_gold_and_dashboard_match_reference_sql(retailer):
    fact_df = retailer.lakehouse.gold("fact_sales").drop(MONTH_KEY)
    assert_matches_sql(fact_df, retailer.bronze_export, FACT_SALES_SQL)
    assert_matches_sql(
        read_stored_tiles(retailer.lakehouse),
        retailer.bronze_export,
        DASHBOARD_REFRESH_SQL,
    )


def test_incremental_run_matches_full_refresh(retailer):
    assert_same_rows(retailer.lakehouse.gold("fact_sales"), retailer.fact_of_second_day)
    assert_same_rows(
        read_stored_tiles(retailer.lakehouse), retailer.tiles_of_second_day
    )
    assert_matches_sql(
        retailer.counts_of_second_day, retailer.bronze_export, ALL_RULE_COUNTS_SQL
    )


def test_silver_failure_leaves_downstream_layers_unchanged(retailer):
    layers = {
        name.partition(".")[0].rpartition("_")[2]
        for name in retailer.written_despite_failure
    }
    assert layers == {"bronze", "silver"}


def test_incomplete_silver_refresh_blocks_gold_until_retried(spark, awkward_export):
    table_names = ["inventory", "opportunity"]
    lakehouse = create_scratch_lakehouse(spark, awkward_export, table_names)
    with failing_write("silver/opportunity"):
        refresh_silver(lakehouse, table_names)
    with pytest.raises(UnfinishedRefreshError, match="inventory"):
        refresh_gold(lakehouse, ["fact_inventory"])
    assert not lakehouse.table(GOLD, "fact_inventory").exists()

    refresh_silver(lakehouse, table_names)
    refresh_gold(lakehouse, ["fact_inventory"])
    assert lakehouse.table(GOLD, "fact_inventory").exists()


def test_incomplete_gold_refresh_blocks_dashboard_until_retried(spark, awkward_export):
    lakehouse = build_gold_lakehouse(spark, awkward_export, SALES_MODEL.tables)
    with failing_write("gold/dim_product"):
        refresh_gold(lakehouse, SALES_MODEL.tables)
    with pytest.raises(UnfinishedRefreshError, match="dim_product"):
        refresh_dashboard(lakehouse)
    assert not lakehouse.has(DASHBOARD, "kpi_summary")

    refresh_gold(lakehouse, ["dim_product"])
    refresh_dashboard(lakehouse)
    assert lakehouse.has(DASHBOARD, "kpi_summary")


def test_strict_mode_fails_on_unparseable_value(lakehouse, tmp_path):
    def append_silver_sales(lakehouse, strict=False):
        refresh_silver(lakehouse, ["transactions"], strict=strict, incremental=True)

    write_till_file(tmp_path, "1.csv", make_sale_line("1"), "2,Deal A,P2,S1,,,,,,")
    load_till_files(lakehouse, str(tmp_path))
    append_silver_sales(lakehouse, strict=True)
    write_till_file(tmp_path, "2.csv", make_sale_line("3", day="31-Feb-2026"))
    load_till_files(lakehouse, str(tmp_path))
    with pytest.raises(
        SparkRuntimeException, match="transaction_timestamp: 31-Feb-2026"
    ):
        append_silver_sales(lakehouse, strict=True)
    assert lakehouse.silver("transactions").count() == 2

    append_silver_sales(lakehouse)
    assert (
        lakehouse.silver("transactions").where("transaction_date IS NULL").count() == 2
    )


def test_all_tables_are_registered_with_comments(spark, retailer):
    for layer, expected_count in ((SILVER, 6), (GOLD, 6), (DASHBOARD, 14)):
        tables = spark.catalog.listTables(f"{retailer.lakehouse.name}_{layer}")
        assert (
            len(
                [
                    table
                    for table in tables
                    if table.description and not table.isTemporary
                ]
            )
            == expected_count
        )


def test_product_files_are_sorted_by_category_and_segment(retailer):
    for file in retailer.lakehouse.silver("product_catalog").inputFiles():
        rows = pq.read_table(file.removeprefix("file://")).to_pylist()
        sort_keys = [(row["category"] or "", row["product_segment"]) for row in rows]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "report",
    [
        requests.metric_query_last_month,
        audits.layer_reconciliation,
        audits.history_integrity_audit,
        sales.direct_customer_mapping,
        products.product_name_overrides,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_agree_between_stored_and_computed_tables(spark, retailer, report):
    stored_df = report(spark, str(retailer.lakehouse.root))
    assert_same_rows(stored_df, report(spark, retailer.bronze_export))


def test_merge_rewrites_only_sales_with_changed_deals(lakehouse, tmp_path):
    till_dir = tmp_path / "tills"
    fact_table = lakehouse.ledger_table(GOLD, "fact_sales")
    feed = Extract(str(tmp_path / "deals"), CHANGE_FEEDS[DEALS.feed_name])

    def load_and_merge(day, *deals):
        cdc_fields = {"change_id": day, "LastModifiedDate": timestamp_at_day(day)}
        rows = [
            {"Id": key, "Name": name, "AccountId": account, **cdc_fields}
            for key, name, account in deals
        ]
        append_export_file(tmp_path / "deals", DEALS.feed_name, rows)
        load_till_files(lakehouse, str(till_dir))
        load_changes(lakehouse, DEALS, feed)
        update_fact_sales(lakehouse)
        return fact_table.read().select("transaction_id", "customer_id")

    december_sales = (
        make_sale_line(name, name) for name in ("moved", "renamed", "shared")
    )
    write_till_file(
        till_dir,
        "1.csv",
        make_sale_line("steady", "steady", "01-Jan-2026"),
        *december_sales,
    )
    load_and_merge(
        1, *((name, name, "A") for name in ("steady", "moved", "renamed", "shared"))
    )

    write_till_file(till_dir, "2.csv", make_sale_line("new", "other"))
    actual_df = load_and_merge(
        2,
        ("moved", "moved", "B"),
        ("renamed", "other", "A"),
        ("second", " SHARED", "A"),
    )
    expected = [
        ("steady", "A"),
        ("moved", "B"),
        ("renamed", None),
        ("new", "A"),
        *[("shared", "A")] * 2,
    ]
    assert_same_rows(actual_df, expected)
    assert read_latest_load(fact_table).where("transaction_id = 'steady'").isEmpty()

    update_fact_sales(lakehouse)
    assert len(collect_dicts(fact_table.read())) == len(expected)

    write_till_file(till_dir, "3.csv", make_sale_line("late", "moved"))
    actual_df = load_and_merge(3, ("renamed", "renamed", "C"), ("second", None, "A"))
    expected = [
        ("steady", "A"),
        ("moved", "B"),
        ("late", "B"),
        ("renamed", "C"),
        ("new", None),
        ("shared", "A"),
    ]
    assert_same_rows(actual_df, expected)
    fact_table.compact()
    assert_same_rows(
        fact_table.read().select("transaction_id", "customer_id"), expected
    )


def test_month_of_deal_changes_rewrites_few_fact_rows(lakehouse, sample_export):
    fact_table = lakehouse.ledger_table(GOLD, "fact_sales")
    import_bronze(lakehouse, sample_export, ["transactions", DEALS.name])
    update_fact_sales(lakehouse)
    before_df = fact_table.snapshot()
    load_changes(lakehouse, DEALS, get_extract(sample_export, DEALS.feed_name))
    update_fact_sales(lakehouse)
    assert (
        0
        < read_latest_load(fact_table).count()
        <= 2 * fact_table.snapshot().exceptAll(before_df).count()
        < before_df.count() / 4
    )


def read_latest_load(table):
    return table.ledger.scan(loads=[table.ledger.state().load])


def test_sources_require_all_change_feeds():
    with pytest.raises(ValueError, match="account_changes"):
        Sources("tills", {})
