"""Registry of all `(spark, folder)` query functions by name, for the CLI and notebooks.

A report reads a lakehouse or an export directory. A scenario runs one job end to end on an
export directory, using scratch storage, and returns the job's stored output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs import dashboard, gold, ingest, semantic, silver, snapshots
from tillstar.models import deal_win, forecast, industry, segments
from tillstar.plans import (
    audits,
    customers,
    deals,
    deliveries,
    estimates,
    inventory,
    products,
    quality,
    requests,
    sales,
    tiles,
)
from tillstar.streaming import changes as change_streams
from tillstar.streaming import sales as sale_streams

Query = Callable[[SparkSession, str], DataFrame]


def _index_by_name(*queries: Query) -> dict[str, Query]:
    return {query.__name__: query for query in queries}


REPORTS = _index_by_name(
    tiles.kpi_summary,
    tiles.revenue_by_month,
    tiles.revenue_by_quarter,
    tiles.revenue_over_time,
    tiles.revenue_by_category,
    tiles.revenue_by_segment,
    tiles.top_products,
    tiles.revenue_by_customer_type,
    tiles.top_customers,
    tiles.revenue_by_city,
    tiles.revenue_by_state,
    tiles.revenue_by_payment_mode,
    tiles.revenue_by_sales_channel,
    tiles.weekend_vs_weekday,
    requests.revenue_by_month_and_category,
    requests.metrics_by_dimension,
    requests.metric_query_last_month,
    requests.metric_month_over_month,
    requests.metric_query_by_synonym,
    requests.metric_query_filtered,
    requests.metric_returns,
    requests.metric_rollup,
    requests.metric_custom_measures,
    requests.format_metrics,
    sales.sales_detail,
    sales.sales_detail_preview,
    sales.sales_as_of_history,
    sales.direct_customer_mapping,
    sales.sales_calendar,
    sales.revenue_trend,
    products.top_products_per_category,
    products.returns_by_product,
    products.product_price_changes,
    products.product_name_overrides,
    inventory.inventory_status_by_store,
    inventory.stock_cover,
    deals.opportunity_funnel,
    deals.deal_realisation,
    customers.customer_cohorts,
    customers.account_hierarchy,
    customers.revenue_by_account_tree,
    customers.duplicate_account_clusters,
    customers.revenue_by_account_cluster,
    quality.quality_report_transactions,
    quality.quality_report_database,
    quality.quality_report_crm,
    deliveries.rescued_line_audit,
    audits.source_file_audit,
    audits.layer_reconciliation,
    audits.fact_grain_audit,
    audits.customer_resolution_coverage,
    audits.star_orphan_keys,
    audits.history_integrity_audit,
    estimates.approx_sale_value_percentiles,
    estimates.approx_frequent_products,
    deal_win.deal_win_model,
    forecast.revenue_forecast,
    segments.customer_segments,
    industry.industry_from_description,
)

SCENARIOS = _index_by_name(
    ingest.ingest_product_history,
    ingest.ingest_inventory_upsert,
    ingest.ingest_account_history,
    ingest.ingest_opportunity_upsert,
    silver.silver_refresh,
    silver.silver_rule_counts,
    silver.silver_transactions,
    silver.silver_product_catalog,
    silver.silver_account,
    silver.silver_opportunity,
    silver.silver_inventory,
    silver.transaction_quarantine,
    gold.gold_refresh,
    gold.dim_customer,
    gold.dim_product,
    gold.fact_sales,
    gold.fact_inventory,
    gold.fact_sales_one_per_transaction,
    gold.approx_unique_counts,
    snapshots.inventory_daily_snapshot,
    snapshots.stock_out_spells,
    semantic.publish_metric_view,
    semantic.publish_sql_views,
    dashboard.dashboard_refresh,
    sale_streams.stream_silver_transactions,
    sale_streams.stream_fact_sales,
    sale_streams.stream_daily_revenue,
    sale_streams.stream_dedupe_transactions,
    change_streams.stream_product_history,
    change_streams.stream_inventory_alerts,
)

QUERIES = {**REPORTS, **SCENARIOS}
