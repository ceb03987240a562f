"""Daily pipeline: load bronze, then rebuild silver, gold and the dashboard."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from tillstar.concurrency import run_concurrently
from tillstar.jobs.dashboard import refresh_dashboard
from tillstar.jobs.gold import refresh_gold
from tillstar.jobs.ingest import (
    CDC_TABLES,
    FedTable,
    extract_database,
    import_bronze,
    load_changes,
    load_till_files,
)
from tillstar.jobs.semantic import publish_model
from tillstar.jobs.silver import refresh_silver
from tillstar.periods import REPORTING_YEAR, Period
from tillstar.plans.gold import FACT_SALES
from tillstar.sources.database import DatabaseTable
from tillstar.sources.extracts import Extract
from tillstar.sources.schemas import LOOKUP_TABLES
from tillstar.storage.lakehouse import BRONZE, Lakehouse

log = logging.getLogger(__name__)

_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Sources:
    """Data source configuration for the pipeline.

    `till_files` is the landing directory for CSV files. `feeds` maps each of the four CDC feed names
    to a file extract or database table. `opening_tables` is an export directory that seeds the
    bronze tables on the first run; without it they start empty. `lookups` lists the optional
    lookup tables to load for reports; each run overwrites them.
    """

    till_files: str
    feeds: Mapping[str, Extract | DatabaseTable]
    opening_tables: str | None = None
    lookups: Mapping[str, Extract] = field(default_factory=dict)

    def __post_init__(self):
        expected_feeds = {table.feed_name for table in CDC_TABLES.values()}
        if set(self.feeds) != expected_feeds:
            raise ValueError(
                f"The feeds must be {sorted(expected_feeds)}, not {sorted(self.feeds)}"
            )
        if not set(self.lookups) <= set(LOOKUP_TABLES):
            raise ValueError(f"The lookups must be among {sorted(LOOKUP_TABLES)}")


def run_daily(
    lakehouse: Lakehouse,
    sources: Sources,
    calendar: Period = REPORTING_YEAR,
    incremental: bool = False,
    strict: bool = False,
) -> None:
    """Ingest pending source data and refresh every layer.

    Each layer starts only after the previous one fully succeeds, so a failure leaves downstream
    tables unchanged and the run is safe to retry. With `incremental`, the two sales tables are
    updated instead of rebuilt, with identical results. With `strict`, an unparseable price or
    sale timestamp fails the run in the silver layer.
    """
    log.info("Loading bronze into %s", lakehouse.root)
    load_bronze(lakehouse, sources)
    log.info("%s silver and gold", "Updating" if incremental else "Rebuilding")
    refresh_silver(lakehouse, strict=strict, incremental=incremental)
    refresh_gold(lakehouse, calendar=calendar, incremental=incremental)
    log.info("Publishing the model and refreshing the dashboard")
    publish_model(lakehouse)
    refresh_dashboard(lakehouse)


def update_fact_sales(lakehouse: Lakehouse) -> None:
    """Incrementally apply new bronze sales and opportunity changes to silver and the fact table."""
    refresh_silver(lakehouse, FACT_SALES.inputs, incremental=True)
    refresh_gold(lakehouse, [FACT_SALES.name], incremental=True)


def load_bronze(lakehouse: Lakehouse, sources: Sources) -> None:
    """Load all bronze tables concurrently."""
    if sources.opening_tables:
        import_bronze(lakehouse, sources.opening_tables)
    feed_tasks = (
        partial(_load_feed, lakehouse, table, sources.feeds[table.feed_name])
        for table in CDC_TABLES.values()
    )
    lookup_tasks = (
        partial(_load_lookup, lakehouse, *lookup) for lookup in sources.lookups.items()
    )
    till_files_task = partial(load_till_files, lakehouse, sources.till_files)
    run_concurrently(lakehouse.spark, [till_files_task, *feed_tasks, *lookup_tasks])


def _load_feed(
    lakehouse: Lakehouse, target: FedTable, feed: Extract | DatabaseTable
) -> None:
    if isinstance(feed, DatabaseTable):
        feed = extract_database(lakehouse, feed, target.feed_name, _UNIX_EPOCH)
    load_changes(lakehouse, target, feed)


def _load_lookup(lakehouse: Lakehouse, name: str, extract: Extract) -> None:
    lakehouse.table(BRONZE, name).replace(
        extract.read(lakehouse.spark), f"The lookup table {name}"
    )
