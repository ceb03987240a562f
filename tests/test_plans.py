"""Tests that physical plans use scalable scan, join and shuffle strategies."""

import re
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tillstar.jobs.gold import build_gold_lakehouse, build_star_schema_lakehouse
from tillstar.plans import products, requests, sales, tiles
from tillstar.plans.sales_model import SALES_MODEL, sales_view
from tillstar.queries import REPORTS

# These queries run separate Spark jobs, so the returned plan is little more than a scan of the result.
ITERATIVE_QUERIES = {
    "account_hierarchy",
    "revenue_by_account_tree",
    "duplicate_account_clusters",
    "revenue_by_account_cluster",
    "deal_win_model",
    "customer_segments",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def stored(spark, awkward_export):
    return str(build_gold_lakehouse(spark, awkward_export, SALES_MODEL.tables).root)


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - ITERATIVE_QUERIES))
def test_reports_avoid_cross_joins_and_python_udfs(
    spark, awkward_export, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, awkward_export))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )
    if "Window" in plan:
        assert "Exchange SinglePartition" not in plan


def test_query_prunes_unused_tables_and_columns(spark, stored, plan_of):
    plan = plan_of(tiles.revenue_by_payment_mode(spark, stored), "formatted")
    assert get_scanned_columns(plan) == [["net_sales_amount", "payment_mode"]]


def test_period_filter_prunes_month_partitions(spark, stored, plan_of):
    plan = plan_of(requests.metric_query_last_month(spark, stored), "formatted")
    assert re.search(r"PartitionFilters: .*month_key#\d+ >= 202611", plan)


def test_drop_rules_are_pushed_down_to_bronze_scan(spark, awkward_export, plan_of):
    plan = plan_of(products.returns_by_product(spark, awkward_export), "formatted")
    assert re.search(r"PushedFilters: .*IsNotNull\(transaction_id\)", plan)
    assert "transaction_timestamp" not in get_scanned_columns(plan)[0]


def test_sales_are_aggregated_before_joining_unbounded_dimension(
    shuffling, stored, plan_of
):
    plan = plan_of(tiles.revenue_by_city(shuffling, stored))
    assert "BroadcastExchange" not in plan
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate(keys=[customer_id")


def test_report_without_customers_does_not_shuffle_sales_by_deal(
    spark, sample_export, plan_of
):
    session = spark.newSession()
    # Too low to broadcast the deals table, but high enough for the few duplicate deal names.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    plan = plan_of(tiles.revenue_by_sales_channel(session, sample_export))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "_by_sales_channel"
    ]


def test_preview_scans_full_fact_table_only_for_row_count(spark, stored, plan_of):
    plan = plan_of(sales.sales_detail_preview(spark, stored), "formatted")
    (scan,) = (node for node in plan.split("\n\n") if "gold/fact_sales" in node)
    assert get_scanned_columns(scan) == [[]]


@pytest.mark.parametrize(
    "report", [requests.metric_rollup, requests.metrics_by_dimension]
)
@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_distinct_counts_shuffle_each_sale_once_for_all_groupings(
    request, session, stored, plan_of, report
):
    plan = plan_of(report(request.getfixturevalue(session), stored))
    assert "Expand" not in plan
    assert re.search(
        r"Generate stack(.*\n){1,4}.*Exchange hashpartitioning\(customer_id.*REPARTITION_BY_COL",
        plan,
    )
    assert not re.search(
        r"Exchange hashpartitioning\((customer|product)_id#\d+, .*_in_", plan
    )


@pytest.mark.parametrize(
    "report",
    [
        sales.sales_detail,
        sales.sales_as_of_history,
        requests.metric_rollup,
        requests.metrics_by_dimension,
    ],
)
def test_sales_are_scanned_once_for_sampling_and_once_for_result(
    shuffling, sample_export, plan_of, report
):
    plans = []

    def capture_plan(action, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(plan_of(get_df(self), "formatted"))
            return action(self, *args, **kwargs)

        return wrapper

    dataframe_cls = type(shuffling.range(0))
    with (
        patch.object(
            dataframe_cls, "collect", capture_plan(dataframe_cls.collect, lambda df: df)
        ),
        patch.object(
            DataFrameWriter,
            "parquet",
            capture_plan(DataFrameWriter.parquet, lambda writer: writer._df),
        ),
    ):
        report(shuffling, sample_export).collect()
    assert "".join(plans).count("bronze_transactions.parquet") == 2


def test_filters_are_applied_before_join_shuffles(shuffling, stored, plan_of):
    filtered_df = requests.metric_query_filtered(shuffling, stored)
    assert re.search(
        r"PushedFilters: .*EqualTo\(product_segment,PREMIUM\)",
        plan_of(filtered_df, "formatted"),
    )
    plan = plan_of(filtered_df)
    assert re.search(r"Join \[product_id.*Inner", plan)
    assert "Exchange" not in plan[plan.index("LeftSemi") :].partition("FileScan")[0]


def test_large_fixed_size_table_is_not_broadcast(spark, stored, plan_of):
    view = sales_view(spark, stored)
    dates_df = spark.range(10_000_000).selectExpr("int(id) AS date_key", "id AS year")
    assert "BroadcastExchange" not in plan_of(
        replace(view, read_table=lambda name: dates_df).query(["count"], ["year"])
    )


@pytest.mark.parametrize("tasks", ["8", "300"])
def test_each_day_is_stored_in_one_file(spark, awkward_export, tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    fact_df = build_star_schema_lakehouse(session, awkward_export).gold("fact_sales")
    date_file_pairs = (
        fact_df.selectExpr("transaction_date", "input_file_name() AS file")
        .distinct()
        .collect()
    )
    assert len(date_file_pairs) == len(
        {row.transaction_date for row in date_file_pairs}
    )


def test_top_n_limit_is_applied_before_shuffle(spark, stored, plan_of):
    assert "TakeOrderedAndProject" in plan_of(tiles.top_customers(spark, stored))
    per_category_plan = plan_of(products.top_products_per_category(spark, stored))
    assert re.search("WindowGroupLimit.*Partial", per_category_plan)
