"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tillstar.jobs import (
    dashboard,
    dashboard_sql,
    gold,
    gold_sql,
    ingest,
    ingest_sql,
    semantic,
    semantic_sql,
    silver,
    silver_sql,
    snapshots,
    snapshots_sql,
)
from tillstar.plans import (
    audits,
    audits_sql,
    customers,
    customers_sql,
    deals,
    deals_sql,
    deliveries,
    deliveries_sql,
    inventory,
    inventory_sql,
    products,
    products_sql,
    quality,
    quality_sql,
    requests,
    requests_sql,
    sales,
    sales_sql,
    tiles,
    tiles_sql,
)
from tillstar.plans import gold_sql as star_sql
from tillstar.plans import silver_sql as cleaning_sql
from tillstar.streaming import changes as change_streams
from tillstar.streaming import changes_sql as change_streams_sql
from tillstar.streaming import sales as sale_streams
from tillstar.streaming import sales_sql as sale_streams_sql

REFERENCE_SQL = {
    ingest.ingest_product_history: ingest_sql.PRODUCT_HISTORY_SQL,
    ingest.ingest_inventory_upsert: ingest_sql.INVENTORY_UPSERT_SQL,
    ingest.ingest_account_history: ingest_sql.ACCOUNT_HISTORY_SQL,
    ingest.ingest_opportunity_upsert: ingest_sql.OPPORTUNITY_UPSERT_SQL,
    silver.silver_refresh: silver_sql.SILVER_REFRESH_SQL,
    silver.silver_rule_counts: quality_sql.ALL_RULE_COUNTS_SQL,
    silver.silver_transactions: cleaning_sql.SILVER_TRANSACTIONS_SQL,
    silver.silver_product_catalog: cleaning_sql.SILVER_PRODUCT_CATALOG_SQL,
    silver.silver_account: cleaning_sql.SILVER_ACCOUNT_SQL,
    silver.silver_opportunity: cleaning_sql.SILVER_OPPORTUNITY_SQL,
    silver.silver_inventory: cleaning_sql.SILVER_INVENTORY_SQL,
    silver.transaction_quarantine: silver_sql.TRANSACTION_QUARANTINE_SQL,
    gold.gold_refresh: gold_sql.GOLD_REFRESH_SQL,
    gold.dim_customer: star_sql.DIM_CUSTOMER_SQL,
    gold.dim_product: star_sql.DIM_PRODUCT_SQL,
    gold.fact_sales: star_sql.FACT_SALES_SQL,
    gold.fact_inventory: star_sql.FACT_INVENTORY_SQL,
    gold.fact_sales_one_per_transaction: star_sql.FACT_SALES_ONE_PER_TRANSACTION_SQL,
    semantic.publish_metric_view: semantic_sql.PUBLISH_METRIC_VIEW_SQL,
    semantic.publish_sql_views: semantic_sql.PUBLISH_SQL_VIEWS_SQL,
    snapshots.inventory_daily_snapshot: snapshots_sql.INVENTORY_DAILY_SNAPSHOT_SQL,
    snapshots.stock_out_spells: snapshots_sql.STOCK_OUT_SPELLS_SQL,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_REFRESH_SQL,
    tiles.kpi_summary: tiles_sql.KPI_SUMMARY_SQL,
    tiles.revenue_by_month: tiles_sql.REVENUE_BY_MONTH_SQL,
    tiles.revenue_by_quarter: tiles_sql.REVENUE_BY_QUARTER_SQL,
    tiles.revenue_over_time: tiles_sql.REVENUE_OVER_TIME_SQL,
    tiles.revenue_by_category: tiles_sql.REVENUE_BY_CATEGORY_SQL,
    tiles.revenue_by_segment: tiles_sql.REVENUE_BY_SEGMENT_SQL,
    tiles.top_products: tiles_sql.TOP_PRODUCTS_SQL,
    tiles.revenue_by_customer_type: tiles_sql.REVENUE_BY_CUSTOMER_TYPE_SQL,
    tiles.top_customers: tiles_sql.TOP_CUSTOMERS_SQL,
    tiles.revenue_by_city: tiles_sql.REVENUE_BY_CITY_SQL,
    tiles.revenue_by_state: tiles_sql.REVENUE_BY_STATE_SQL,
    tiles.revenue_by_payment_mode: tiles_sql.REVENUE_BY_PAYMENT_MODE_SQL,
    tiles.revenue_by_sales_channel: tiles_sql.REVENUE_BY_SALES_CHANNEL_SQL,
    tiles.weekend_vs_weekday: tiles_sql.WEEKEND_VS_WEEKDAY_SQL,
    requests.revenue_by_month_and_category: requests_sql.REVENUE_BY_MONTH_AND_CATEGORY_SQL,
    requests.metrics_by_dimension: requests_sql.METRICS_BY_DIMENSION_SQL,
    requests.metric_query_last_month: requests_sql.METRIC_QUERY_LAST_MONTH_SQL,
    requests.metric_month_over_month: requests_sql.METRIC_MONTH_OVER_MONTH_SQL,
    requests.metric_query_by_synonym: requests_sql.METRIC_QUERY_BY_SYNONYM_SQL,
    requests.metric_query_filtered: requests_sql.METRIC_QUERY_FILTERED_SQL,
    requests.metric_returns: requests_sql.METRIC_RETURNS_SQL,
    requests.metric_rollup: requests_sql.METRIC_ROLLUP_SQL,
    requests.metric_custom_measures: requests_sql.METRIC_CUSTOM_MEASURES_SQL,
    requests.format_metrics: requests_sql.FORMAT_METRICS_SQL,
    sales.sales_detail: sales_sql.SALES_DETAIL_SQL,
    sales.sales_as_of_history: sales_sql.SALES_AS_OF_HISTORY_SQL,
    sales.direct_customer_mapping: sales_sql.DIRECT_CUSTOMER_MAPPING_SQL,
    sales.sales_calendar: sales_sql.SALES_CALENDAR_SQL,
    sales.revenue_trend: sales_sql.REVENUE_TREND_SQL,
    products.top_products_per_category: products_sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    products.returns_by_product: products_sql.RETURNS_BY_PRODUCT_SQL,
    products.product_price_changes: products_sql.PRODUCT_PRICE_CHANGES_SQL,
    products.product_name_overrides: products_sql.PRODUCT_NAME_OVERRIDES_SQL,
    inventory.inventory_status_by_store: inventory_sql.INVENTORY_STATUS_BY_STORE_SQL,
    inventory.stock_cover: inventory_sql.STOCK_COVER_SQL,
    deals.opportunity_funnel: deals_sql.OPPORTUNITY_FUNNEL_SQL,
    deals.deal_realisation: deals_sql.DEAL_REALISATION_SQL,
    customers.customer_cohorts: customers_sql.CUSTOMER_COHORTS_SQL,
    customers.account_hierarchy: customers_sql.ACCOUNT_HIERARCHY_SQL,
    customers.revenue_by_account_tree: customers_sql.REVENUE_BY_ACCOUNT_TREE_SQL,
    customers.duplicate_account_clusters: customers_sql.DUPLICATE_ACCOUNT_CLUSTERS_SQL,
    customers.revenue_by_account_cluster: customers_sql.REVENUE_BY_ACCOUNT_CLUSTER_SQL,
    quality.quality_report_transactions: quality_sql.QUALITY_REPORT_TRANSACTIONS_SQL,
    quality.quality_report_database: quality_sql.QUALITY_REPORT_DATABASE_SQL,
    quality.quality_report_crm: quality_sql.QUALITY_REPORT_CRM_SQL,
    deliveries.rescued_line_audit: deliveries_sql.RESCUED_LINE_AUDIT_SQL,
    audits.source_file_audit: audits_sql.SOURCE_FILE_AUDIT_SQL,
    audits.layer_reconciliation: audits_sql.LAYER_RECONCILIATION_SQL,
    audits.fact_grain_audit: audits_sql.FACT_GRAIN_AUDIT_SQL,
    audits.customer_resolution_coverage: audits_sql.CUSTOMER_RESOLUTION_COVERAGE_SQL,
    audits.star_orphan_keys: audits_sql.STAR_ORPHAN_KEYS_SQL,
    audits.history_integrity_audit: audits_sql.HISTORY_INTEGRITY_AUDIT_SQL,
    sale_streams.stream_silver_transactions: cleaning_sql.SILVER_TRANSACTIONS_SQL,
    sale_streams.stream_fact_sales: star_sql.FACT_SALES_SQL,
    sale_streams.stream_daily_revenue: sale_streams_sql.DAILY_REVENUE_SQL,
    sale_streams.stream_dedupe_transactions: sale_streams_sql.UNIQUE_SALES_SQL,
    change_streams.stream_product_history: ingest_sql.PRODUCT_HISTORY_SQL,
    change_streams.stream_inventory_alerts: change_streams_sql.INVENTORY_ALERTS_SQL,
}

# Queries that convert timestamps to dates or format dates as strings.
DATE_SENSITIVE_QUERIES = [
    ingest.ingest_product_history,
    gold.fact_sales,
    snapshots.inventory_daily_snapshot,
    requests.format_metrics,
    requests.metric_query_last_month,
    sales.sales_calendar,
    sales.revenue_trend,
    customers.customer_cohorts,
    audits.source_file_audit,
    audits.layer_reconciliation,
]

# Maps each scenario to (session fixture, export folder fixture, queries).
SCENARIOS = {
    "sample_data": ("spark", "sample_export", REFERENCE_SQL),
    "awkward_rows_without_broadcasts": ("shuffling", "awkward_export", REFERENCE_SQL),
    "empty_tables": ("spark", "empty_export", REFERENCE_SQL),
    "another_time_zone": ("elsewhere", "awkward_export", DATE_SENSITIVE_QUERIES),
}

CASES = [
    pytest.param(scenario, query, id=f"{scenario}-{query.__name__}")
    for scenario, (_, _, queries) in SCENARIOS.items()
    for query in queries
]

# Run queries concurrently, since a single small query leaves most cores idle.
_MAX_CONCURRENT_QUERIES = 6


def compare(query, session, folder):
    assert_matches_sql(query(session, folder), folder, REFERENCE_SQL[query])


@pytest.fixture(scope="module")
def comparisons(request):
    """Submit all selected comparisons to a thread pool and yield their futures, keyed by (scenario, query)."""
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            scenario, query = (
                item.callspec.params[name] for name in ("situation", "query")
            )
            session, folder = map(request.getfixturevalue, SCENARIOS[scenario][:2])
            futures[scenario, query] = pool.submit(compare, query, session, folder)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("situation, query", CASES)
def test_query_matches_reference_sql(comparisons, situation, query):
    comparisons[situation, query].result()
