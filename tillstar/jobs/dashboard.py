"""Dashboard job: recompute and store the backing table for each tile."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.concurrency import run_concurrently
from tillstar.jobs.gold import (
    require_complete_gold_refresh,
    build_star_schema_lakehouse,
)
from tillstar.operators.metrics import MetricView
from tillstar.plans.sales_model import SALES_MODEL
from tillstar.plans.tiles import TILE_GROUPS, TILES, Tile
from tillstar.storage.lakehouse import DASHBOARD, GOLD, Lakehouse


def refresh_dashboard(lakehouse: Lakehouse) -> None:
    """Rebuild every tile's table from snapshots of the gold tables taken at job start.

    The fact table is scanned once per tile group, reading only the columns that group needs.
    Nothing is written while a gold refresh is incomplete.
    """
    require_complete_gold_refresh(lakehouse)
    gold_snapshots = {
        name: lakehouse.snapshot(GOLD, name) for name in SALES_MODEL.tables
    }
    view = MetricView.over(SALES_MODEL, gold_snapshots.__getitem__)
    aggregated_views = run_concurrently(
        lakehouse.spark,
        [partial(_preaggregate_for_tiles, view, tiles) for tiles in TILE_GROUPS],
    )
    write_tasks = [
        partial(_write_tile, lakehouse, tile, aggregated_view)
        for tiles, aggregated_view in zip(TILE_GROUPS, aggregated_views)
        for tile in tiles
    ]
    run_concurrently(lakehouse.spark, write_tasks)


def read_stored_tiles(lakehouse: Lakehouse) -> DataFrame:
    """Return the currently stored revenue and transaction count for each labelled row of every tile."""
    tile_dfs = (
        tile.labelled(lakehouse.snapshot(DASHBOARD, tile.name)) for tile in TILES
    )
    return reduce(DataFrame.union, tile_dfs)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema, write all fourteen tile tables, and return their rows."""
    lakehouse = build_star_schema_lakehouse(spark, folder)
    refresh_dashboard(lakehouse)
    return read_stored_tiles(lakehouse)


def _preaggregate_for_tiles(view: MetricView, tiles: Sequence[Tile]) -> MetricView:
    measures = [measure for tile in tiles for measure in tile.measures]
    return view.summarised(
        measures, [dimension for tile in tiles for dimension in tile.by.values()]
    )


def _write_tile(lakehouse: Lakehouse, tile: Tile, view: MetricView) -> None:
    comment = f"The rows of the dashboard tile {tile.name}"
    lakehouse.table(DASHBOARD, tile.name).replace(tile.compute(view), comment)
