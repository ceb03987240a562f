"""End-of-day inventory snapshots, rebuilt from the change feed because the inventory table keeps no history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lag, lit, sequence

from tillstar.functions.classes import OUT_OF_STOCK
from tillstar.functions.dates import month_key
from tillstar.functions.money import zero_if_null
from tillstar.jobs.ingest import STOCK
from tillstar.operators.calendar import MONTH_KEY, build_calendar
from tillstar.operators.changes import IS_VISIBLE, get_end_of_day_states
from tillstar.operators.joins import balanced_join
from tillstar.periods import Period
from tillstar.plans.inventory import sum_units_per_store
from tillstar.plans.layers import open_layers
from tillstar.plans.silver import INVENTORY
from tillstar.sources.extracts import get_extract
from tillstar.storage.lakehouse import GOLD, Lakehouse

STOCK_SNAPSHOTS = "inventory_daily_snapshot"
SNAPSHOT_PERIOD = Period(date(2026, 12, 1), date(2026, 12, 31))

_SNAPSHOT_DATE_COLUMN = "snapshot_date"


def refresh_stock_snapshots(
    lakehouse: Lakehouse, initial_df: DataFrame, changes_df: DataFrame, period: Period
) -> None:
    """Write the end-of-day stock positions for each day in `period`, overwriting only those days.

    `initial_df` is the bronze inventory before `changes_df` is applied.
    """
    intervals_df = INVENTORY.rows(
        get_end_of_day_states(initial_df, changes_df, STOCK.feed, period)
    )
    snapshot_date = explode(sequence("first_day", "last_day")).alias(
        _SNAPSHOT_DATE_COLUMN
    )
    positions_df = intervals_df.select(
        snapshot_date, "*", lit(True).alias(IS_VISIBLE)
    ).drop("first_day", "last_day")
    # A tombstone row per day ensures the day is overwritten even if it has no stock positions left.
    tombstones_df = build_calendar(lakehouse.spark, period).selectExpr(
        f"full_date AS {_SNAPSHOT_DATE_COLUMN}", f"false AS {IS_VISIBLE}"
    )
    snapshots_df = positions_df.unionByName(
        tombstones_df, allowMissingColumns=True
    ).withColumn(MONTH_KEY, month_key(_SNAPSHOT_DATE_COLUMN))
    table = lakehouse.ledger_table(GOLD, STOCK_SNAPSHOTS)
    if table.ledger.exists():
        table.revise(snapshots_df)
    else:
        table.replace(
            snapshots_df.hint("rebalance", _SNAPSHOT_DATE_COLUMN),
            [_SNAPSHOT_DATE_COLUMN],
            "The closing stock of each day",
            [MONTH_KEY],
        )


def inventory_daily_snapshot(
    spark: SparkSession, folder: str, period: Period = SNAPSHOT_PERIOD
) -> DataFrame:
    """Write and return the closing stock of every position for each day in `period`."""
    lakehouse = Lakehouse.scratch(spark)
    refresh_stock_snapshots(lakehouse, *_read_stock_and_changes(spark, folder), period)
    return lakehouse.gold(STOCK_SNAPSHOTS).drop(MONTH_KEY)


def find_stockout_periods(
    initial_df: DataFrame, changes_df: DataFrame, period: Period
) -> DataFrame:
    """Return the `first_day` and `last_day` of each position's consecutive end-of-day stockouts in `period`.

    Applies gaps-and-islands to the intervals between changes instead of exploding to daily rows. A
    position has at most one interval per day in the period. Duplicate position rows yield one stockout.
    """
    key_columns = ["inventory_id", "product_id", "store_id"]
    states_df = INVENTORY.rows(
        get_end_of_day_states(initial_df, changes_df, STOCK.feed, period)
    )
    intervals_df = states_df.where(col("inventory_status") == OUT_OF_STOCK).select(
        *key_columns, "first_day", "last_day"
    )
    window = Window.partitionBy(*key_columns).orderBy("first_day")
    follows_gap = datediff("first_day", lag("last_day").over(window)) > 1
    return (
        intervals_df.distinct()
        .withColumn("spell", count_if(follows_gap).over(window))
        .groupBy(*key_columns, "spell")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("spell")
    )


def stock_out_spells(
    spark: SparkSession, folder: str, period: Period = SNAPSHOT_PERIOD, days: int = 30
) -> DataFrame:
    """Return each stockout, with lost units estimated from the store's sales rate in the `days` before `period`.

    `is_open` is true if the stockout lasts until the end of the period.
    """
    stockouts_df = find_stockout_periods(
        *_read_stock_and_changes(spark, folder), period
    )
    sales_df = open_layers(spark, folder).silver("transactions")
    units_sold_column = f"units_sold_{days}d"
    units_sold_df = sum_units_per_store(
        sales_df, Period.days_before(period.first, days), units_sold_column
    )
    days_out = datediff("last_day", "first_day") + 1
    return balanced_join(
        stockouts_df,
        units_sold_df,
        ["product_id", "store_id"],
        "left",
        ["inventory_id"],
        unique="right",
    ).select(
        *stockouts_df.columns,
        days_out.alias("days_out"),
        (col("last_day") == period.last).alias("is_open"),
        zero_if_null(units_sold_column).alias(units_sold_column),
        (zero_if_null(units_sold_column) * days_out / days).alias(
            "estimated_lost_units"
        ),
    )


def _read_stock_and_changes(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        get_extract(folder, name).read(spark) for name in (STOCK.name, STOCK.feed_name)
    ]
