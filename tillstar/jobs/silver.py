"""The bronze-to-silver job: rebuild the cleaned tables and record their data quality results."""

import logging
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.concurrency import run_concurrently
from tillstar.jobs.trial import create_scratch_lakehouse
from tillstar.operators.literals import literal_rows
from tillstar.operators.quality import REPORT_COLUMNS, QualityCounts, QualityGate
from tillstar.plans.quality import find_sales_violations
from tillstar.plans.silver import SILVER_TABLES, SilverTable, with_processing_timestamp
from tillstar.storage.lakehouse import BRONZE, SILVER, Lakehouse

log = logging.getLogger(__name__)

RULE_COUNTS = "rule_counts"
QUARANTINE = "transaction_quarantine"

# Each table records its refresh ID. The rule counts table, written last, repeats it to mark completion.
_REFRESH_METADATA_KEY = "refresh"
_COUNTS_METADATA_KEY = "counts"


class UnfinishedRefreshError(RuntimeError):
    """Raised when a layer's refresh stopped after writing only some tables, or is still running."""


def refresh_silver(
    lakehouse: Lakehouse,
    names: Iterable[str] = SILVER_TABLES,
    at: datetime | None = None,
    strict: bool = False,
    incremental: bool = False,
) -> dict[str, QualityCounts]:
    """Refresh the silver tables in `names` and their entries in the rule counts table.

    Each bronze table is read once; quality counts are collected during the write. An unparseable price
    or sale time becomes null, or fails the refresh if `strict` is set. With `incremental`, only new rows
    are processed when the bronze changes are append-only; the counts still cover all rows.
    """
    at = at or datetime.now(timezone.utc)
    refresh_id = uuid.uuid4().hex
    write_table = partial(
        _write,
        lakehouse,
        at=at,
        refresh=refresh_id,
        strict=strict,
        incremental=incremental,
    )
    tasks = {name: partial(write_table, SILVER_TABLES[name]) for name in names}
    counts_by_table = dict(
        zip(tasks, run_concurrently(lakehouse.spark, tasks.values()))
    )
    _record_rule_counts(lakehouse, counts_by_table)
    return counts_by_table


def require_complete_silver_refresh(lakehouse: Lakehouse) -> None:
    """Raise if any silver table was written by a refresh that has not completed."""
    counts_state = lakehouse.table(SILVER, RULE_COUNTS).state()
    completed_refreshes = counts_state.position if counts_state else {}
    incomplete_tables = [
        name
        for name in SILVER_TABLES
        if lakehouse.table(SILVER, name).position(_REFRESH_METADATA_KEY)
        != completed_refreshes.get(name)
    ]
    if incomplete_tables:
        raise UnfinishedRefreshError(
            f"The refresh that wrote {incomplete_tables} has not finished; run silver again"
        )


def refresh_quarantine(lakehouse: Lakehouse) -> None:
    """Rebuild the quarantine table of sales that fail a quality rule, so they can be traced and resent."""
    violations_df = find_sales_violations(lakehouse.bronze("transactions"))
    lakehouse.table(SILVER, QUARANTINE).replace(
        violations_df, "Sales that break a rule, as received"
    )


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all five silver tables and return each one's read, dropped, written and warning row counts."""
    lakehouse = create_scratch_lakehouse(spark, folder, SILVER_TABLES)
    summaries = (
        lakehouse.silver(name).selectExpr(
            f"'{name}' AS table_name",
            f"{counts.rows_read}L AS rows_read",
            f"{counts.rows_dropped}L AS rows_dropped",
            "count(*) AS rows_written",
            f"{counts.rows_warned}L AS rows_warned",
        )
        for name, counts in refresh_silver(lakehouse).items()
    )
    return reduce(DataFrame.union, summaries)


def silver_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all five silver tables and return the stored pass and fail counts for each rule."""
    return build_silver_lakehouse(spark, folder, SILVER_TABLES).silver(RULE_COUNTS)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver sales with decimal prices, gross and net amounts, and parsed timestamps."""
    return build_silver_lakehouse(spark, folder, ["transactions"]).silver(
        "transactions"
    )


def silver_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver product history, clustered by category and price segment."""
    return build_silver_lakehouse(spark, folder, ["product_catalog"]).silver(
        "product_catalog"
    )


def silver_account(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver account history."""
    return build_silver_lakehouse(spark, folder, ["account"]).silver("account")


def silver_opportunity(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver deals, classifying each by size."""
    return build_silver_lakehouse(spark, folder, ["opportunity"]).silver("opportunity")


def silver_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver inventory, deriving a status for each stock position."""
    return build_silver_lakehouse(spark, folder, ["inventory"]).silver("inventory")


def transaction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the table of quarantined sales, with their raw values and source files."""
    lakehouse = create_scratch_lakehouse(spark, folder, ["transactions"])
    refresh_quarantine(lakehouse)
    return lakehouse.silver(QUARANTINE)


def build_silver_lakehouse(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> Lakehouse:
    """Build a scratch lakehouse from an export folder, with the given silver tables."""
    lakehouse = create_scratch_lakehouse(spark, folder, names)
    refresh_silver(lakehouse, names)
    return lakehouse


def _write(
    lakehouse: Lakehouse,
    table: SilverTable,
    at: datetime,
    refresh: str,
    strict: bool,
    incremental: bool,
) -> QualityCounts:
    """Write a silver table, committing cumulative counts with the rows so a restart cannot double-count."""
    bronze_table = lakehouse.table(BRONZE, table.name)
    silver_table = lakehouse.table(SILVER, table.name)
    bronze_state = bronze_table.state()
    new_loads = (
        bronze_state.added_after(silver_table.position(table.name))
        if bronze_state and incremental
        else None
    )
    previous_counts = (
        None
        if new_loads is None
        else QualityCounts.restored(
            silver_table.position(_COUNTS_METADATA_KEY), table.rules
        )
    )
    if previous_counts and not new_loads:
        return previous_counts

    source_df = (
        bronze_table.scan(bronze_state, new_loads)
        if previous_counts
        else lakehouse.bronze(table.name)
    )
    df = with_processing_timestamp(table.cleaned(source_df, strict), at)
    if table.cluster_by:
        # Unlike hash partitioning, range partitioning keeps few values per file and still splits the largest category.
        df = df.repartitionByRange(*table.cluster_by).sortWithinPartitions(
            *table.cluster_by
        )
    quality_gate = QualityGate(table.rules, previous_counts)

    def build_checkpoint() -> dict:
        return {
            table.name: bronze_state and bronze_state.load,
            _REFRESH_METADATA_KEY: refresh,
            _COUNTS_METADATA_KEY: quality_gate.counts().saved(),
        }

    (silver_table.append if previous_counts else silver_table.replace)(
        quality_gate.admit(df), table.comment, position=build_checkpoint
    )
    return quality_gate.counts()


def _record_rule_counts(
    lakehouse: Lakehouse, counts_by_table: Mapping[str, QualityCounts]
) -> None:
    """Write the given tables' rule counts, marking their refresh complete. Other tables' counts are kept."""
    for name, counts in counts_by_table.items():
        summary = (counts.rows_read, counts.rows_dropped, counts.rows_warned)
        log.info(
            "Silver %s: %d rows read, %d dropped, %d kept with a warning",
            name,
            *summary,
        )
    report_rows = [
        row
        for name, counts in counts_by_table.items()
        for row in counts.report_rows(name)
    ]
    report_df = literal_rows(lakehouse.spark, report_rows, REPORT_COLUMNS)
    table = lakehouse.table(SILVER, RULE_COUNTS)
    completed_refreshes = {
        name: lakehouse.table(SILVER, name).position(_REFRESH_METADATA_KEY)
        for name in counts_by_table
    }
    if previous_state := table.state():
        previous_df = table.snapshot()
        completed_refreshes = previous_state.position | completed_refreshes
        report_df = report_df.union(
            previous_df.where(~previous_df["table_name"].isin(*counts_by_table))
        )
    table.replace(
        report_df,
        "Passed and failed rows per rule of each silver table",
        position=completed_refreshes,
    )
