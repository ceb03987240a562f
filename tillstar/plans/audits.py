"""Audits that show where rows and revenue are dropped, duplicated or missing a dimension match."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    when,
)

from tillstar.functions.dates import month_label, utc_date
from tillstar.functions.money import total, sum_or_zero
from tillstar.operators.facts import WEIGHT, Fact
from tillstar.operators.joins import among, balanced_join
from tillstar.operators.quality import fails_drop_rule
from tillstar.operators.skew import find_duplicate_keys
from tillstar.operators.versions import find_history_violations
from tillstar.plans.gold import DEAL_KEY, get_deal_links, with_deal_key
from tillstar.plans.layers import open_layers, sales_fact
from tillstar.plans.sales_model import SALES_MODEL
from tillstar.plans.silver import TRANSACTIONS, clean_transactions
from tillstar.storage.scratch import materialize

# Each daily file is loaded the following morning.
_LOAD_LAG_DAYS = 1


def source_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, rescued, dropped, undated and late-arriving rows in each source file."""
    bronze_df = open_layers(spark, folder).bronze("transactions")
    sales_df = clean_transactions(
        bronze_df, keep=["_source_file", "_ingestion_timestamp", "_rescued_data"]
    )
    lag_days = datediff(utc_date("_ingestion_timestamp"), "transaction_date")
    return sales_df.groupBy("_source_file").agg(
        F.min("_ingestion_timestamp").alias("loaded_at"),
        count("*").alias("row_count"),
        count("_rescued_data").alias("rescued_rows"),
        count_if(fails_drop_rule(TRANSACTIONS.rules)).alias("dropped_rows"),
        count_if(isnull("transaction_date")).alias("undated_rows"),
        count_if(lag_days > _LOAD_LAG_DAYS).alias("late_rows"),
        F.min("transaction_date").alias("first_sale_date"),
        F.max("transaction_date").alias("last_sale_date"),
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and revenue from bronze to gold for each sale month.

    Silver drops rows with missing IDs; gold duplicates sales that match multiple deals. Each layer
    is aggregated independently, so the totals will not reconcile if a stored table is stale.
    """
    layers = open_layers(spark, folder)
    bronze_df = clean_transactions(layers.bronze("transactions"))
    bronze_label = when(fails_drop_rule(TRANSACTIONS.rules), "dropped").otherwise(
        "kept"
    )
    daily_totals_df = (
        _aggregate_daily_sales(Fact(bronze_df), bronze_label)
        .union(
            _aggregate_daily_sales(Fact(layers.silver("transactions")), lit("silver"))
        )
        .union(_aggregate_daily_sales(sales_fact(layers), lit("gold")))
    )
    sign_exprs = {
        "bronze": "CASE WHEN part IN ('kept', 'dropped') THEN 1 END",
        "dropped": "CASE part WHEN 'dropped' THEN 1 END",
        "silver": "CASE part WHEN 'silver' THEN 1 END",
        "added": "CASE part WHEN 'gold' THEN 1 WHEN 'silver' THEN -1 END",
        "gold": "CASE part WHEN 'gold' THEN 1 END",
    }
    agg_exprs = []
    for name, sign in sign_exprs.items():
        agg_exprs.append(
            expr(f"coalesce(sum({sign} * sales), 0)").alias(f"{name}_rows")
        )
        agg_exprs.append(
            sum_or_zero(expr(f"{sign} * revenue")).alias(f"{name}_revenue")
        )
    return daily_totals_df.groupBy(
        month_label("transaction_date").alias("sale_month")
    ).agg(*agg_exprs)


def fact_grain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions duplicated in the fact table by resends, multiple deal matches or both.

    Duplicate IDs are found first, so customers and revenue are aggregated only for those sales.
    """
    layers = open_layers(spark, folder)
    key = "transaction_id"
    fact = sales_fact(layers)
    duplicate_ids_df = materialize(
        find_duplicate_keys(fact.weighted([key], []), key, WEIGHT, fact.sample),
        "repeated-sales",
    )
    filter_to_duplicates = partial(among, wanted=duplicate_ids_df, keys=[key])
    fact_df = (
        fact.filtered(key, filter_to_duplicates)
        .table()
        .selectExpr(key, "customer_id", "net_sales_amount", "true AS in_fact")
    )
    silver_df = filter_to_duplicates(layers.silver("transactions")).selectExpr(
        key, "false AS in_fact"
    )
    counts_df = (
        fact_df.unionByName(silver_df, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            count_if(~col("in_fact")).alias("silver_rows"),
            count_if("in_fact").alias("fact_rows"),
            count_distinct("customer_id").alias("customers"),
            total("net_sales_amount").alias("fact_revenue"),
        )
    )
    cause = (
        when(col("fact_rows") == col("silver_rows"), "repeated_sale")
        .when(col("silver_rows") == 1, "several_deals")
        .otherwise("both")
    )
    return counts_df.where("fact_rows > 1").withColumn("cause", cause)


def customer_resolution_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per channel, sales that resolve to one current customer by deal name and why others fail."""
    layers = open_layers(spark, folder)
    outcomes_df = _outcome_per_deal_name(
        layers.silver("opportunity"), layers.gold("dim_customer")
    )
    sales_df = (
        with_deal_key(layers.silver("transactions"))
        .groupBy(DEAL_KEY, "sales_channel")
        .agg(F.sum("net_sales_amount").alias("revenue"), count("*").alias("sales"))
    )
    unmatched_reason = when(isnull(DEAL_KEY), "no_name").otherwise("no_deal")
    return (
        sales_df.join(outcomes_df, DEAL_KEY, "left")
        .groupBy(
            "sales_channel", coalesce("outcome", unmatched_reason).alias("outcome")
        )
        .agg(
            total("revenue").alias("total_revenue"),
            F.sum("sales").alias("transaction_count"),
        )
    )


def star_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fact table's product, customer and date keys with no dimension row, with sales totals."""
    layers = open_layers(spark, folder)
    fact = sales_fact(layers)
    orphan_dfs = (
        _find_orphan_keys(fact, layers.gold(join.table), join.key).select(
            lit(join.table).alias("dimension"), "*"
        )
        for join in SALES_MODEL.joins
    )
    return reduce(DataFrame.union, orphan_dfs)


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find products and accounts with history gaps or overlaps, or without exactly one open version."""
    layers = open_layers(spark, folder)
    violation_dfs = (
        find_history_violations(
            layers.silver(table).withColumnRenamed(key, "entity_id"), "entity_id"
        ).select(lit(table).alias("table_name"), "*")
        for table, key in (("product_catalog", "product_id"), ("account", "id"))
    )
    return reduce(DataFrame.union, violation_dfs)


def _aggregate_daily_sales(fact: Fact, label: Column) -> DataFrame:
    weighted_df = fact.weighted(["transaction_date"], ["net_sales_amount"])
    return weighted_df.groupBy("transaction_date", label.alias("part")).agg(
        F.sum(WEIGHT).alias("sales"), total("net_sales_amount").alias("revenue")
    )


def _find_orphan_keys(fact: Fact, dimension_df: DataFrame, key: str) -> DataFrame:
    weighted_df = fact.weighted([key], ["net_sales_amount"])
    key_totals_df = weighted_df.groupBy(key).agg(
        total("net_sales_amount").alias("total_revenue"),
        F.sum(WEIGHT).alias("transaction_count"),
    )
    dimension_keys_df = dimension_df.select(key, lit(True).alias("is_known")).distinct()
    # Avoid an anti join: Spark would push it below the aggregation, shuffling and sorting every sale.
    orphan_key = when(isnull("is_known"), col(key).cast("string")).alias("key_value")
    joined_df = key_totals_df.join(dimension_keys_df, key, "left").select(
        orphan_key, "total_revenue", "transaction_count"
    )
    return joined_df.where("key_value IS NOT NULL")


def _outcome_per_deal_name(deals_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    deal_names_df = (
        get_deal_links(deals_df)
        .groupBy(DEAL_KEY)
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.max("customer_id").alias("highest"),
        )
    )
    current_customers_df = customers_df.select(
        "customer_id", lit(True).alias("is_current")
    ).distinct()
    outcome = (
        when(isnull("customer_id"), "no_account")
        .when(col("customer_id") != col("highest"), "ambiguous")
        .when(isnull("is_current"), "not_current")
        .otherwise("resolved")
    )
    joined_df = balanced_join(
        deal_names_df,
        current_customers_df,
        "customer_id",
        "left",
        [DEAL_KEY],
        unique="right",
    )
    return joined_df.select(DEAL_KEY, outcome.alias("outcome"))
