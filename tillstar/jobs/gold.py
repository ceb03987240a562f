"""The silver-to-gold job: rebuild the star schema from the stored silver tables."""

from collections.abc import Collection
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.concurrency import run_concurrently
from tillstar.functions.text import match_key_sql
from tillstar.jobs.silver import (
    UnfinishedRefreshError,
    require_complete_silver_refresh,
    build_silver_lakehouse,
)
from tillstar.operators.calendar import MONTH_KEY, build_calendar, during
from tillstar.periods import REPORTING_YEAR, Period
from tillstar.plans.estimates import build_daily_sketches, unique_counts_by_period
from tillstar.plans.gold import (
    DIM_CALENDAR,
    FACT_SALES,
    GOLD_TABLES,
    GoldTable,
    find_changed_deal_keys,
    repartition_for_write,
    build_deduplicated_fact,
    filter_sales_by_deal_keys,
    with_month_key,
)
from tillstar.plans.layers import Layers, StoredLayers, open_layers
from tillstar.plans.sales_model import SALES_MODEL
from tillstar.plans.silver import with_processing_timestamp
from tillstar.storage.lakehouse import GOLD, SILVER, Lakehouse
from tillstar.storage.scratch import Workspace

GOLD_KEYS = {
    **{name: table.key for name, table in GOLD_TABLES.items()},
    DIM_CALENDAR: "date_key",
}

LATEST_SALES = "fact_sales_one_per_transaction"
DAILY_SKETCHES = "daily_sales_sketches"

# Each table records the number of the refresh that wrote it and that refresh's target tables.
_REFRESH_METADATA_KEY = "refresh"


def refresh_gold(
    lakehouse: Lakehouse,
    names: Collection[str] = GOLD_KEYS,
    calendar: Period = REPORTING_YEAR,
    at: datetime | None = None,
    source: Layers | None = None,
    incremental: bool = False,
) -> None:
    """Rebuild the gold tables in `names` from the silver tables of the lakehouse or `source`.

    Fails before writing if a silver refresh is incomplete. Sales are partitioned by month to allow
    partition pruning. With `incremental`, sales are merged, giving the same rows as a full rebuild.
    """
    require_complete_silver_refresh(lakehouse)
    at = at or datetime.now(timezone.utc)
    refresh_number = 1 + max(
        (refresh["number"] for refresh in _read_refresh_metadata(lakehouse).values()),
        default=0,
    )
    refresh_metadata = {
        _REFRESH_METADATA_KEY: {"number": refresh_number, "tables": list(names)}
    }

    def write_table(name: str) -> None:
        if name == DIM_CALENDAR:
            comment = f"The days from {calendar.first} to {calendar.last}"
            lakehouse.table(GOLD, name).replace(
                build_calendar(lakehouse.spark, calendar),
                comment,
                position=refresh_metadata,
            )
        elif not (
            incremental
            and name == FACT_SALES.name
            and _merge_sales(lakehouse, refresh_metadata)
        ):
            _rebuild_table(
                lakehouse, source or lakehouse, GOLD_TABLES[name], at, refresh_metadata
            )

    run_concurrently(lakehouse.spark, [partial(write_table, name) for name in names])


def require_complete_gold_refresh(lakehouse: Lakehouse) -> None:
    """Raise if any target table of a recorded refresh was not written by that refresh or a later one."""
    refreshes = _read_refresh_metadata(lakehouse)
    stale_tables = {
        name
        for refresh in refreshes.values()
        for name in refresh["tables"]
        if name not in refreshes or refreshes[name]["number"] < refresh["number"]
    }
    if stale_tables:
        raise UnfinishedRefreshError(
            f"The refresh of {sorted(stale_tables)} has not finished; run gold again"
        )


def refresh_latest_sales(lakehouse: Lakehouse, source: Layers | None = None) -> None:
    """Rebuild the sales fact deduplicated by transaction, reading from the lakehouse or `source`."""
    source = source or StoredLayers(lakehouse)
    bronze_df = source.bronze("transactions")
    fact_df = build_deduplicated_fact(bronze_df, source.silver("opportunity"))
    comment = "The latest copy of each sale, with a single customer"
    lakehouse.table(GOLD, LATEST_SALES).replace(
        repartition_for_write(fact_df, bronze_df), comment, [MONTH_KEY]
    )


def refresh_daily_sketches(lakehouse: Lakehouse, source: Layers | None = None) -> None:
    """Rebuild the daily sketches used to estimate distinct counts over any date range."""
    sketches_df = build_daily_sketches((source or lakehouse).gold("fact_sales"))
    comment = "Sketches of the customers and products of each day and channel"
    lakehouse.table(GOLD, DAILY_SKETCHES).replace(sketches_df, comment)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver and the star schema, and return row and distinct key counts per gold table."""
    lakehouse = build_gold_lakehouse(spark, folder, GOLD_KEYS)
    summaries = (
        lakehouse.gold(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS distinct_keys",
        )
        for name, key in GOLD_KEYS.items()
    )
    return reduce(DataFrame.union, summaries)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the customer dimension from the current, non-deleted account versions."""
    return build_gold_lakehouse(spark, folder, ["dim_customer"]).gold("dim_customer")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the product dimension from the current product versions."""
    return build_gold_lakehouse(spark, folder, ["dim_product"]).gold("dim_product")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the sales fact, looking up each sale's customer by deal name."""
    return (
        build_gold_lakehouse(spark, folder, ["fact_sales"])
        .gold("fact_sales")
        .drop(MONTH_KEY)
    )


def fact_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the inventory fact, which holds current stock levels."""
    return build_gold_lakehouse(spark, folder, ["fact_inventory"]).gold(
        "fact_inventory"
    )


def fact_sales_one_per_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the sales fact without duplicates from resent sales or shared deal names."""
    lakehouse = Lakehouse.scratch(spark)
    refresh_latest_sales(lakehouse, open_layers(spark, folder))
    return lakehouse.gold(LATEST_SALES).drop(MONTH_KEY)


def approx_unique_counts(
    spark: SparkSession, folder: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct customers and products per period."""
    lakehouse = Lakehouse.scratch(spark)
    refresh_daily_sketches(lakehouse, open_layers(spark, folder))
    sketches_df = during(lakehouse.gold(DAILY_SKETCHES), "transaction_date", period)
    return unique_counts_by_period(sketches_df)


def build_gold_lakehouse(
    spark: SparkSession, folder: str, names: Collection[str]
) -> Lakehouse:
    """Build a scratch lakehouse from an export folder, with the given gold tables and their silver inputs."""
    gold_tables = [table for name, table in GOLD_TABLES.items() if name in names]
    lakehouse = build_silver_lakehouse(
        spark, folder, {name for table in gold_tables for name in table.inputs}
    )
    refresh_gold(lakehouse, names)
    return lakehouse


def build_star_schema_lakehouse(spark: SparkSession, folder: str) -> Lakehouse:
    """Build a scratch lakehouse with only the sales model's gold tables, for jobs that do not read silver."""
    lakehouse = Lakehouse.scratch(spark)
    refresh_gold(lakehouse, SALES_MODEL.tables, source=open_layers(spark, folder))
    return lakehouse


def _read_refresh_metadata(lakehouse: Lakehouse) -> dict[str, dict]:
    tables = {name: lakehouse.table(GOLD, name) for name in GOLD_KEYS}
    tables[FACT_SALES.name] = lakehouse.ledger_table(GOLD, FACT_SALES.name).ledger
    return {
        name: refresh
        for name, table in tables.items()
        if (refresh := table.position(_REFRESH_METADATA_KEY))
    }


def _rebuild_table(
    lakehouse: Lakehouse,
    source: Layers,
    table: GoldTable,
    at: datetime,
    refresh_metadata: dict,
) -> None:
    checkpoint = lakehouse.loads(SILVER, table.inputs) | refresh_metadata
    inputs = {name: source.silver(name) for name in table.inputs}
    df = table.build(*inputs.values())
    if table is FACT_SALES:
        df = repartition_for_write(df, inputs["transactions"])
        keys = [match_key_sql("opportunity_name")]
        lakehouse.ledger_table(GOLD, table.name).replace(
            df, keys, table.comment, [MONTH_KEY], checkpoint
        )
    else:
        df = (
            with_processing_timestamp(df, at, "gold_processed_at")
            if table.is_stamped
            else df
        )
        lakehouse.table(GOLD, table.name).replace(
            df, table.comment, position=checkpoint
        )


def _merge_sales(lakehouse: Lakehouse, refresh_metadata: dict) -> bool:
    """Append new silver sales to the fact and replace existing sales whose deals have changed.

    The processed silver load numbers are committed atomically with the rows, so reruns are
    idempotent. Returns False without writing if the changes cannot be determined.
    """
    fact_table = lakehouse.ledger_table(GOLD, FACT_SALES.name)
    sales_table, deals_table = (
        lakehouse.table(SILVER, name) for name in FACT_SALES.inputs
    )
    merged_sales_load, merged_deals_load = map(
        fact_table.ledger.position, FACT_SALES.inputs
    )
    sales_state = sales_table.register()
    deals_state = deals_table.register()
    new_loads = sales_state.added_after(merged_sales_load)
    if new_loads is None or not deals_table.has_load(merged_deals_load):
        return False

    current_deals_df = deals_table.scan(deals_state)
    checkpoint = (
        dict(zip(FACT_SALES.inputs, (sales_state.load, deals_state.load)))
        | refresh_metadata
    )
    with Workspace(lakehouse.spark, "deal-names") as workspace:
        changed_keys_df, changed_count = workspace.store_counted(
            find_changed_deal_keys(
                deals_table.scan(deals_state, [merged_deals_load]), current_deals_df
            )
        )
        loads_to_rescan = [
            load
            for load in sales_state.loads
            if changed_count and load <= merged_sales_load
        ]
        affected_sales_df = workspace.store(
            filter_sales_by_deal_keys(
                sales_table.scan(sales_state, loads_to_rescan), changed_keys_df
            )
        )
        fact_dfs = (
            with_month_key(FACT_SALES.build(df, current_deals_df))
            for df in (affected_sales_df, sales_table.scan(sales_state, new_loads))
        )
        fact_table.revise(*fact_dfs, checkpoint)
    return True
