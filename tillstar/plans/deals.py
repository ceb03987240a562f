"""CRM deal reports: the opportunity funnel and the revenue realised from won deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tillstar.functions.money import zero_if_null, safe_divide, total
from tillstar.operators.joins import balanced_join
from tillstar.plans.gold import DEAL_KEY, with_deal_key
from tillstar.plans.layers import open_layers


def opportunity_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate non-deleted deals by stage and size.

    The weighted amount only includes deals with a probability between 0 and 100.
    """
    deals = open_layers(spark, folder).silver("opportunity").where("NOT is_deleted")
    probability = col("probability")
    weighted_amount = when(
        probability.between(0, 100), col("amount") * probability / 100
    )
    return deals.groupBy("stage_name", "deal_size").agg(
        count("*").alias("deals"),
        count_distinct("account_id").alias("accounts"),
        F.sum("amount").alias("total_amount"),
        F.sum(weighted_amount).alias("weighted_amount"),
    )


def deal_realisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each won, non-deleted deal's amount with the sales booked under its name.

    If several deals share a name, those sales are attributed in full to each of them.
    """
    layers = open_layers(spark, folder)
    sales_by_deal = (
        with_deal_key(layers.silver("transactions"))
        .groupBy(DEAL_KEY)
        .agg(
            count("*").alias("sale_count"),
            total("net_sales_amount").alias("realised_revenue"),
            F.min("transaction_date").alias("first_sale_date"),
            F.max("transaction_date").alias("last_sale_date"),
        )
    )
    won_deals = with_deal_key(
        layers.silver("opportunity").where("is_won AND NOT is_deleted"), "name"
    )
    amount = col("amount")
    realised_revenue = zero_if_null("realised_revenue")
    return balanced_join(
        won_deals, sales_by_deal, DEAL_KEY, "left", ["id"], unique="right"
    ).select(
        col("id").alias("opportunity_id"),
        "account_id",
        amount,
        zero_if_null("sale_count").alias("sale_count"),
        realised_revenue.alias("realised_revenue"),
        "first_sale_date",
        "last_sale_date",
        when(amount > 0, safe_divide(realised_revenue, amount)).alias("realised_ratio"),
    )
