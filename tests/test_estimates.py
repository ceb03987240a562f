"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support.compare import collect_dicts, run_sql
from tillstar.jobs.gold import approx_unique_counts
from tillstar.operators.sketches import approx_quantiles, frequent_items
from tillstar.plans.estimates import (
    approx_frequent_products,
    approx_sale_value_percentiles,
)
from tillstar.plans.gold_sql import with_layer_ctes


@pytest.fixture(params=["large_export", "awkward_export", "empty_export"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_results(export_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(export_dir, with_layer_ctes(sql)).to_pylist()
    ]


def test_unique_counts(spark, folder):
    sql = """
        SELECT period, sales_channel, count(*), count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM fact_sales JOIN dim_calendar USING (date_key),
             unnest([year_month, year_quarter, '2026']) periods(period)
        GROUP BY ALL
    """
    expected = {row[:2]: row[2:] for row in query_exact_results(folder, sql)}
    actual = [
        tuple(row.values())
        for row in collect_dicts(approx_unique_counts(spark, folder))
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected.keys())
    for period, channel, sale_count, *estimates in actual:
        exact_sale_count, *exact_counts = expected[period, channel]
        assert sale_count == exact_sale_count
        for estimate, count in zip(estimates, exact_counts):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_sale_value_percentiles(spark, folder):
    sql = """
        SELECT category, list(net_sales_amount ORDER BY net_sales_amount)
        FROM fact_sales LEFT JOIN dim_product USING (product_id)
        WHERE net_sales_amount IS NOT NULL GROUP BY ALL
    """
    expected = dict(query_exact_results(folder, sql))
    actual = collect_dicts(approx_sale_value_percentiles(spark, folder))
    assert Counter(row["category"] for row in actual) == Counter(expected.keys())
    for row in actual:
        values = expected[row["category"]]
        assert row["sale_count"] == len(values)
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.002 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_frequent_products(spark, folder):
    expected = defaultdict(Counter)
    sql = "SELECT sales_channel, product_id, count(*) FROM silver_transactions GROUP BY ALL"
    for channel, product, count in query_exact_results(folder, sql):
        expected[channel][product] = count
    actual = collect_dicts(approx_frequent_products(spark, folder))
    actual_by_key = {(row["sales_channel"], row["product_id"]): row for row in actual}
    assert len(actual_by_key) == len(actual)
    for channel, counts in expected.items():
        total = counts.total()
        for product, count in counts.items():
            row = actual_by_key.pop((channel, product), None)
            if row is None:
                assert count < 0.002 * total
            else:
                assert count >= 0.001 * total and row["channel_rows"] == total
                assert abs(row["approx_rows"] - count) <= 0.001 * total
    assert not actual_by_key


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    num_rows = 2_000_000
    item_expr = (
        "CAST(CASE WHEN id % 500 < 3 THEN -1 - id % 500 ELSE id END AS string) AS item"
    )
    df = spark.range(num_rows, numPartitions=16).selectExpr(
        "'all' AS kind", "id", item_expr
    )
    (median,) = collect_dicts(approx_quantiles(df, "kind", "id", {"p50": 0.5}))
    assert abs(median["p50"] - num_rows / 2) <= 0.002 * num_rows

    frequent_rows = collect_dicts(frequent_items(df, "kind", "item", 0.002, 0.001))
    assert sorted(row["item"] for row in frequent_rows) == ["-1", "-2", "-3"]
    assert all(
        abs(row["approx_rows"] - num_rows / 500) <= 0.001 * num_rows
        for row in frequent_rows
    )
