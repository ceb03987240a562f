"""Revenue restatement: attribute a load's effect on reported revenue to deal changes and new sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillstar.functions.dates import month_label
from tillstar.functions.money import TOTAL_DECIMAL_TYPE, zero_if_null, sum_or_zero
from tillstar.jobs.ingest import DEALS, load_changes, load_till_files
from tillstar.operators.joins import balanced_join
from tillstar.plans.gold import DEAL_KEY, get_deal_links, with_deal_key
from tillstar.plans.silver import OPPORTUNITY, TRANSACTIONS
from tillstar.sources.extracts import Extract
from tillstar.storage.lakehouse import BRONZE, Lakehouse
from tillstar.storage.tables import LOAD_NUMBER_COLUMN


def load_and_restate(
    lakehouse: Lakehouse, pos_folder: str, deal_changes: Extract
) -> DataFrame:
    """Load pending point-of-sale files and deal changes into bronze, and return the revenue restatement."""
    sales_table = lakehouse.table(BRONZE, TRANSACTIONS.name)
    deals_table = DEALS.open(lakehouse)
    previous_state = sales_table.state()
    deals_before_df = deals_table.snapshot()
    load_till_files(lakehouse, pos_folder)
    load_changes(lakehouse, DEALS, deal_changes)
    sales_df = sales_table.scan()
    is_new = col(LOAD_NUMBER_COLUMN) > (previous_state.load if previous_state else 0)
    return compute_restatement(
        *(
            TRANSACTIONS.rows(sales_df.where(condition))
            for condition in (~is_new, is_new)
        ),
        *(
            OPPORTUNITY.rows(snapshot_df)
            for snapshot_df in (deals_before_df, deals_table.snapshot())
        ),
    )


def compute_restatement(
    old_sales_df: DataFrame,
    new_sales_df: DataFrame,
    deals_before_df: DataFrame,
    deals_after_df: DataFrame,
) -> DataFrame:
    """Return fact row counts and revenue per month and customer: `before`, `deal_change`, `new_sales` and `after`.

    Sales with the same deal name map to the same customers, so they are pre-aggregated by name and
    month. This avoids building the fact table and prevents skewed join keys.
    """
    is_old = col("is_old")
    amount = col("net_sales_amount")
    sales_df = old_sales_df.withColumn("is_old", lit(True)).union(
        new_sales_df.withColumn("is_old", lit(False))
    )
    monthly_df = (
        with_deal_key(sales_df)
        .groupBy(DEAL_KEY, month_label("transaction_date").alias("sale_month"), is_old)
        .agg(count("*").alias("rows"), F.sum(amount).alias("revenue"))
    )
    before_df, after_df = (
        balanced_join(
            monthly_df, get_deal_links(deals_df), DEAL_KEY, unique="left"
        ).withColumn("is_after", lit(is_after))
        for deals_df, is_after in ((deals_before_df, False), (deals_after_df, True))
    )
    is_after = col("is_after")
    signs = {
        "before": when(~is_after, 1),
        "deal_change": when(~is_after, -1).when(is_old, 1),
        "new_sales": when(~is_old, 1),
        "after": when(is_after, 1),
    }
    aggregations = []
    for name, sign in signs.items():
        aggregations.append(
            zero_if_null(F.sum(sign * col("rows"))).alias(f"{name}_rows")
        )
        aggregations.append(
            sum_or_zero(sign * col("revenue"))
            .cast(TOTAL_DECIMAL_TYPE)
            .alias(f"{name}_revenue")
        )
    return (
        before_df.where(is_old)
        .unionByName(after_df)
        .groupBy("sale_month", "customer_id")
        .agg(*aggregations)
    )
