"""Access to the bronze, silver and gold tables, whether stored or computed on demand.

Every report takes a folder. For a lakehouse it reads the stored tables, which is how reports run
in production. For an export folder of bronze Parquet files it computes the same tables as part of
its own query plan, so no prior load is needed.
"""

from dataclasses import dataclass
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.calendar import build_calendar
from tillstar.operators.facts import Fact
from tillstar.periods import REPORTING_YEAR, Period
from tillstar.plans.computed_sales import ComputedSales
from tillstar.plans.gold import DIM_CALENDAR, FACT_SALES, GOLD_TABLES
from tillstar.plans.silver import SILVER_TABLES
from tillstar.sources.extracts import get_extract
from tillstar.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse

_SALES_KEYS = ("product_id", "customer_id", "transaction_timestamp")


class Layers(Protocol):
    def bronze(self, name: str) -> DataFrame: ...

    def silver(self, name: str) -> DataFrame: ...

    def gold(self, name: str) -> DataFrame: ...


class StoredLayers:
    """Lakehouse tables, each pinned to a snapshot on first access and unaffected by later writes."""

    def __init__(self, lakehouse: Lakehouse):
        self._snapshot = cache(lakehouse.snapshot)

    def bronze(self, name: str) -> DataFrame:
        return self._snapshot(BRONZE, name)

    def silver(self, name: str) -> DataFrame:
        return self._snapshot(SILVER, name)

    def gold(self, name: str) -> DataFrame:
        return self._snapshot(GOLD, name)


@dataclass(frozen=True)
class ComputedLayers:
    """Silver and gold tables computed lazily from the bronze tables in an export folder."""

    spark: SparkSession
    folder: str
    calendar: Period = REPORTING_YEAR

    def bronze(self, name: str) -> DataFrame:
        return get_extract(self.folder, name).read(self.spark)

    def silver(self, name: str) -> DataFrame:
        return SILVER_TABLES[name].rows(self.bronze(name))

    def gold(self, name: str) -> DataFrame:
        if name == DIM_CALENDAR:
            return build_calendar(self.spark, self.calendar)
        table = GOLD_TABLES[name]
        return table.build(*map(self.silver, table.inputs))


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Return the layers of the lakehouse or export folder at `folder`."""
    if Lakehouse.exists(spark, folder):
        return StoredLayers(Lakehouse(spark, folder))
    return ComputedLayers(spark, folder)


def sales_fact(layers: Layers) -> Fact:
    """Return the sales fact for `layers`, using the implementation that avoids unnecessary work."""
    if isinstance(layers, ComputedLayers):
        return ComputedSales(*map(layers.silver, FACT_SALES.inputs), keys=_SALES_KEYS)
    return Fact(layers.gold(FACT_SALES.name), keys=_SALES_KEYS)
