"""Access to all tables in a lakehouse by layer and name."""

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillstar.storage import catalog
from tillstar.storage.filesystem import Location
from tillstar.storage.ledgers import LedgerTable
from tillstar.storage.scratch import new_scratch_path
from tillstar.storage.tables import Table

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
SEMANTIC = "semantic"
DASHBOARD = "dashboard"
LIVE = "live"

_SETTINGS_FILE = "_lakehouse.json"
_LEDGER_SUFFIX = "_ledger"


class Lakehouse:
    """Tables stored in `root/<layer>/<table>` and registered in Spark as `<name>_<layer>.<table>`."""

    def __init__(self, spark: SparkSession, root: str):
        """Open the lakehouse at `root`, which must have been initialized by `create`."""
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.name = json.loads((self.root / _SETTINGS_FILE).read_text())["name"]
        self._tables: dict[str, Table] = {}
        self._ledger_tables: dict[str, LedgerTable] = {}

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, name: str = "retail"
    ) -> "Lakehouse":
        """Open the lakehouse at `root`, initializing it with `name` if it does not exist."""
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} cannot begin a schema name")
        if not cls.exists(spark, root):
            (Location(spark, root) / _SETTINGS_FILE).write_text(
                json.dumps({"name": name})
            )
        return cls(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in scratch storage for an isolated run."""
        return cls.create(
            spark, new_scratch_path(spark, "lakehouse"), f"run_{uuid.uuid4().hex[:12]}"
        )

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return (Location(spark, root) / _SETTINGS_FILE).exists()

    def qualified(self, layer: str, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.name}_{layer}.{name}"

    def create_schema(self, layer: str) -> None:
        """Create the layer's catalog schema if it does not exist."""
        catalog.create_schema(self.spark, f"{self.name}_{layer}", self.root / layer)

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table that supports overwrites and appends."""
        table = Table(
            self.spark,
            self.qualified(layer, name),
            self.root / layer / name,
            name.endswith(_LEDGER_SUFFIX),
        )
        return self._tables.setdefault(table.name, table)

    def ledger_table(self, layer: str, name: str) -> LedgerTable:
        """Return a handle to a table that supports upserts by key."""
        table = LedgerTable(
            self.qualified(layer, name), self.table(layer, name + _LEDGER_SUFFIX)
        )
        return self._ledger_tables.setdefault(table.name, table)

    def mount(self, layer: str, name: str, path: str, schema_ddl: str) -> None:
        """Register external Parquet data as a table without copying it."""
        location = str(Location(self.spark, path).required().absolute())
        comment = "Parquet data that is kept outside the lakehouse"
        self.create_schema(layer)
        catalog.register_table(
            self.spark, self.qualified(layer, name), schema_ddl, location, comment
        )

    def has(self, layer: str, name: str) -> bool:
        """Return whether a regular or ledger table has been written under this name."""
        return self._stored(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current rows of a table of any type through the catalog."""
        table = self._stored(layer, name)
        return table.read() if table else self.spark.table(self.qualified(layer, name))

    def snapshot(self, layer: str, name: str) -> DataFrame:
        """Read the current rows of a table of any type without modifying the catalog."""
        table = self._stored(layer, name)
        return (
            table.snapshot() if table else self.spark.table(self.qualified(layer, name))
        )

    def bronze(self, name: str) -> DataFrame:
        return self.read(BRONZE, name)

    def silver(self, name: str) -> DataFrame:
        return self.read(SILVER, name)

    def gold(self, name: str) -> DataFrame:
        return self.read(GOLD, name)

    def loads(self, layer: str, names: Iterable[str]) -> dict[str, int]:
        """Return the current load number of each written table in `names`, for lineage tracking."""
        states = {name: self.table(layer, name).state() for name in names}
        return {name: state.load for name, state in states.items() if state}

    def stored_tables(self) -> list[Table]:
        """Return all physical tables that have been written, including ledgers."""
        tables = (self.table(layer, name) for layer, name in self._folders())
        return [table for table in tables if table.exists()]

    def named_tables(self) -> dict[str, Table | LedgerTable]:
        """Return all written tables, keyed by the qualified name used to query them."""
        tables = (
            self._stored(layer, name.removesuffix(_LEDGER_SUFFIX))
            for layer, name in self._folders()
        )
        return {table.name: table for table in tables if table}

    def register(self) -> None:
        """Register all stored tables in the catalog, so SQL works in a session without a metastore."""
        for table in self.named_tables().values():
            table.read()

    def _stored(self, layer: str, name: str) -> Table | LedgerTable | None:
        table = self.table(layer, name)
        ledger_table = self.ledger_table(layer, name)
        if table.exists():
            return table
        return ledger_table if ledger_table.ledger.exists() else None

    def _folders(self) -> list[tuple[str, str]]:
        return [
            (layer, name)
            for layer in (BRONZE, SILVER, GOLD, DASHBOARD, LIVE)
            for name in (self.root / layer).children()
            if not name.startswith("_")
        ]
