"""Customer reports: retention, account hierarchies and duplicate accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    lower,
    months_between,
    posexplode,
    trunc,
    when,
)

from tillstar.functions.dates import month_label
from tillstar.functions.money import zero_if_null, safe_divide, total, sum_or_zero
from tillstar.functions.text import blank_to_null, extract_digits
from tillstar.operators.calendar import during
from tillstar.operators.graphs import (
    connected_components,
    find_roots,
    compute_subtree_totals,
)
from tillstar.operators.joins import balanced_join
from tillstar.periods import REPORTING_YEAR, Period
from tillstar.plans.gold import get_latest_accounts
from tillstar.plans.layers import Layers, open_layers
from tillstar.plans.sales_model import REVENUE_AND_COUNT, sales_view

_MIN_PHONE_DIGITS = 7


def customer_cohorts(
    spark: SparkSession, folder: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute monthly retention, with cohorts based on each customer's first active month in `period`."""
    sales = during(
        open_layers(spark, folder).gold("fact_sales"), "transaction_date", period
    )
    active_months = (
        sales.where("customer_id IS NOT NULL")
        .groupBy("customer_id", trunc("transaction_date", "month").alias("month"))
        .agg(F.sum("net_sales_amount").alias("revenue"), count("*").alias("sales"))
    )
    # Both windows run over monthly aggregates, so partitions stay small even for high-volume customers.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (
        active_months.withColumn("first_month", first_month)
        .groupBy(
            month_label("first_month").alias("cohort_month"),
            months_between("month", "first_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            total("revenue").alias("total_revenue"),
            F.sum("sales").alias("transaction_count"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "total_revenue",
        "transaction_count",
    )


def account_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current account's root and depth, flagging parent chains that contain a cycle."""
    return find_roots(_account_tree(open_layers(spark, folder))).selectExpr(
        "id AS customer_id",
        "parent AS parent_id",
        "root AS root_id",
        "depth",
        "root IS NULL AS in_loop",
    )


def revenue_by_account_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current account's own revenue and its total including all descendants."""
    customer_revenue = sales_view(spark, folder).query(
        REVENUE_AND_COUNT, ["Customer Id"]
    )
    own_revenue = customer_revenue.toDF("id", "revenue", "transactions")
    measures = {
        "accounts": lit(1).cast("bigint"),
        "revenue": zero_if_null("revenue"),
        "transactions": zero_if_null("transactions"),
    }
    accounts = (
        _account_tree(open_layers(spark, folder))
        .join(own_revenue, "id", "left")
        .withColumns(measures)
    )
    return compute_subtree_totals(accounts, list(measures)).selectExpr(
        "id AS customer_id",
        "tree_accounts",
        "revenue AS own_revenue",
        "tree_revenue",
        "tree_transactions",
    )


def duplicate_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster current accounts that are transitively connected by shared phone numbers or websites."""
    accounts = get_latest_accounts(
        open_layers(spark, folder).silver("account"), "phone", "website"
    )
    components = connected_components(_build_shared_contact_edges(accounts))
    sizes = components.groupBy("component").agg((count("*") + 1).alias("cluster_size"))
    members = balanced_join(
        components, sizes, "component", "inner", ["id"], unique="right"
    )
    representatives = sizes.withColumn("id", col("component"))
    return accounts.join(members.unionByName(representatives), "id", "left").selectExpr(
        "id AS customer_id",
        "coalesce(component, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def revenue_by_account_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by account cluster, treating duplicate accounts as one company."""
    customer_revenue = sales_view(spark, folder).query(
        REVENUE_AND_COUNT, ["Customer Id"]
    )
    accounts = duplicate_account_clusters(spark, folder).join(
        customer_revenue, "customer_id", "left"
    )
    return accounts.groupBy("cluster_id").agg(
        count("*").alias("accounts"),
        count("transaction_count").alias("buying_accounts"),
        sum_or_zero("total_revenue").alias("total_revenue"),
        zero_if_null(F.sum("transaction_count")).alias("transaction_count"),
    )


def _account_tree(layers: Layers) -> DataFrame:
    return get_latest_accounts(layers.silver("account"), "parent_id").toDF(
        "id", "parent"
    )


def _build_shared_contact_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the lowest account id sharing its phone, and likewise for its website.

    This gives the same connected components as linking all pairs, with at most two edges per account.
    """
    phone_digits = extract_digits("phone")
    phone = when(length(phone_digits) >= _MIN_PHONE_DIGITS, phone_digits)
    website = lower(blank_to_null("website"))
    exploded = accounts.select(
        "id", posexplode(array(phone, website)).alias("kind", "contact")
    )
    contacts = exploded.where("contact IS NOT NULL")
    contact_stats = contacts.groupBy("kind", "contact").agg(
        F.min("id").alias("lowest"), count("*").alias("holders")
    )
    shared_contacts = contact_stats.where("holders > 1")
    edges = balanced_join(
        contacts, shared_contacts, ["kind", "contact"], "inner", ["id"], unique="right"
    )
    return edges.selectExpr("id AS a", "lowest AS b")
