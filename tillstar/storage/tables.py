"""Catalog-registered Parquet tables with atomic writes.

Spark cannot overwrite a Parquet table that it is reading, and an interrupted overwrite loses both
the old and the new rows. Every write therefore goes to a new `load_number=N` directory, and the
catalog entry is updated afterwards. A small state file, written last, acts as the commit marker
and records the source offsets, so data and offsets are committed together.

Directories are never renamed, as renames are not atomic on object stores. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.storage import catalog
from tillstar.storage.filesystem import Location

log = logging.getLogger(__name__)

LOAD_NUMBER_COLUMN = "load_number"

_STATE_FILE = "_state.json"

# Each layer stores its own copy of the sales, so default to high compression unless the session sets a codec.
_COMPRESSION = "zstd"

# The offset of each source, in a format defined by the job that reads it. A callable is evaluated
# after the rows are written, so that it can return metrics observed during the write.
Position = Mapping[str, Any] | Callable[[], Mapping[str, Any]] | None


@dataclass(frozen=True)
class TableState:
    """Table metadata as of `load`. The table consists of the committed loads from `first_load` onward."""

    first_load: int
    load: int
    abandoned: list[int]
    columns: str
    comment: str
    partition_by: list[str]
    position: dict[str, Any]

    @property
    def loads(self) -> list[int]:
        return [self.first_load, *self.added_after(self.first_load)]

    def added_after(self, load: int | None) -> list[int] | None:
        """Return the loads appended after `load`, or None if the table has since been overwritten."""
        if load is None or load < self.first_load:
            return None
        return [
            number
            for number in range(load + 1, self.load + 1)
            if number not in self.abandoned
        ]


class Table:
    """A table registered in the Spark catalog as `name` (`schema.table`) and stored under `location`.

    Partition columns must be non-null integers. The catalog entry is also partitioned by load number,
    unless the table is stored in a single directory and `always_numbered` is not set.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: Location,
        always_numbered: bool = False,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self._always_numbered = always_numbered
        self._last_begun: int | None = None
        self._registered: TableState | None = None
        self._measured: TableState | None = None
        self._lock = RLock()

    def state(self) -> TableState | None:
        """Return the state as of the last committed load, or None if there is none."""
        for load in range(self._last_load_begun(), 0, -1):
            state_file = self._folder(load) / _STATE_FILE
            if state_file.exists():
                return TableState(**json.loads(state_file.read_text()))
        return None

    def exists(self) -> bool:
        return self.state() is not None

    def has_load(self, load: int) -> bool:
        """Return whether `load` was committed and its directory still exists, even if superseded."""
        return (self._folder(load) / _STATE_FILE).exists()

    def position(self, source: str) -> Any:
        """Return the committed offset for `source`, or None if it has never been read into this table."""
        state = self.state()
        return state.position.get(source) if state else None

    def read(self) -> DataFrame:
        """Read the current rows by table name through the catalog."""
        with self._lock:
            state = self.register()
            if not self._is_one_folder(state) and state != self._measured:
                # Without statistics, the optimizer assumes a partitioned table is arbitrarily large.
                self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS NOSCAN")
                self._measured = state
            return self.spark.table(self.name).drop(LOAD_NUMBER_COLUMN)

    def snapshot(self) -> DataFrame:
        """Read the current rows directly from their files, isolated from later writes."""
        return self.scan().drop(LOAD_NUMBER_COLUMN)

    def scan(
        self, state: TableState | None = None, loads: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the rows of `state`, or only the given `loads`, including the load number column."""
        state = state or self.current_state()
        paths = [
            str(self._folder(load))
            for load in (state.loads if loads is None else loads)
        ]
        reader = self.spark.read.schema(f"{state.columns}, {LOAD_NUMBER_COLUMN} INT")
        return reader.option("basePath", str(self.location)).parquet(*paths)

    def create(
        self, schema: StructType, comment: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            load = self._last_load_begun() + 1
            self._complete(
                TableState(
                    load,
                    load,
                    [],
                    _schema_to_ddl(schema),
                    comment,
                    list(partition_by),
                    {},
                )
            )

    def replace(
        self,
        rows: DataFrame,
        comment: str,
        partition_by: Sequence[str] = (),
        position: Position = None,
    ) -> None:
        """Overwrite the table with `rows`, and all of its source offsets with `position`."""
        load, offsets = self._write(rows, partition_by, position)
        self._complete(
            TableState(
                load,
                load,
                [],
                _schema_to_ddl(rows.schema),
                comment,
                list(partition_by),
                offsets,
            )
        )

    def append(
        self,
        rows: DataFrame,
        comment: str,
        partition_by: Sequence[str] = (),
        position: Position = None,
    ) -> None:
        """Append `rows`, creating the table if it does not exist."""
        previous = self.state()
        if previous is None:
            return self.replace(rows, comment, partition_by, position)
        if (_schema_to_ddl(rows.schema), list(partition_by)) != (
            previous.columns,
            previous.partition_by,
        ):
            raise ValueError(
                f"The rows do not have the columns and partitioning of {self.name}"
            )
        load, offsets = self._write(rows, partition_by, position)
        abandoned = [*previous.abandoned, *range(previous.load + 1, load)]
        offsets = previous.position | offsets
        self._complete(
            replace(
                previous,
                load=load,
                abandoned=abandoned,
                comment=comment,
                position=offsets,
            )
        )

    def compact(self) -> None:
        """Compact the current loads into one, preserving the source offsets.

        A file stream reading this table's directory would treat the rewritten rows as new data.
        """
        state = self.current_state()
        rebalanced_df = (
            self.scan(state)
            .drop(LOAD_NUMBER_COLUMN)
            .hint("rebalance", *state.partition_by)
        )
        self.replace(rebalanced_df, state.comment, state.partition_by, state.position)

    def register(self) -> TableState:
        """Sync the catalog entry with the committed state. Required in each new session."""
        state = self.current_state()
        self._register(state)
        return state

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, inside the table directory so that both are deleted together."""
        return str(self.location / "_checkpoints" / stream_name)

    def superseded_folders(self) -> list[str]:
        """List the directories of overwritten loads and failed writes. Retention may delete them between jobs."""
        state = self.current_state()
        stale_loads = (
            load
            for load in self._listed_loads()
            if load < state.first_load or load in state.abandoned
        )
        return [str(self._folder(load)) for load in stale_loads]

    def current_state(self) -> TableState:
        """Return the last committed state, raising FileNotFoundError if the table does not exist."""
        state = self.state()
        if state is None:
            raise FileNotFoundError(
                f"{self.name} has not been written to {self.location} yet"
            )
        return state

    def _last_load_begun(self) -> int:
        """Return the last started load number. Numbers are sequential, so list once and then probe for the next."""
        with self._lock:
            if not self._last_begun or not self._folder(self._last_begun).exists():
                self._last_begun = max(self._listed_loads(), default=0)
            while self._folder(self._last_begun + 1).exists():
                self._last_begun += 1
            return self._last_begun

    def _listed_loads(self) -> list[int]:
        return sorted(
            int(partition.removeprefix(f"{LOAD_NUMBER_COLUMN}="))
            for partition in _list_partitions(self.location, [LOAD_NUMBER_COLUMN])
        )

    def _folder(self, load: int) -> Location:
        return self.location / f"{LOAD_NUMBER_COLUMN}={load}"

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str], position: Position
    ) -> tuple[int, dict]:
        load = self._last_load_begun() + 1
        compression = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", _COMPRESSION
        )
        rows.write.partitionBy(*partition_by).parquet(
            str(self._folder(load)), compression=compression
        )
        return load, dict(position() if callable(position) else position or {})

    def _complete(self, state: TableState) -> None:
        (self._folder(state.load) / _STATE_FILE).write_text(json.dumps(asdict(state)))
        log.info("Completed load %d of %s", state.load, self.name)
        self._register(state)

    def _register(self, state: TableState) -> None:
        with self._lock:
            registered_state = self._registered
            if registered_state == state:
                return
            if not registered_state:
                catalog.create_schema(
                    self.spark, self.name.rpartition(".")[0], self.location.parent
                )
            definition_unchanged = registered_state and self._definition(
                registered_state
            ) == self._definition(state)
            if not definition_unchanged:
                catalog.register_table(self.spark, self.name, *self._definition(state))
            if definition_unchanged and (
                new_loads := state.added_after(registered_state.load)
            ):
                catalog.add_partitions(
                    self.spark, self.name, self._partitions_of(new_loads, state)
                )
            elif not self._is_one_folder(state):
                catalog.set_partitions(
                    self.spark, self.name, self._partitions_of(state.loads, state)
                )
            self._registered = state

    def _partitions_of(self, loads: Sequence[int], state: TableState) -> list[str]:
        return [
            f"{LOAD_NUMBER_COLUMN}={load}/{subpath}".rstrip("/")
            for load in loads
            for subpath in _list_partitions(self._folder(load), state.partition_by)
        ]

    def _is_one_folder(self, state: TableState) -> bool:
        return (
            state.first_load == state.load
            and not state.partition_by
            and not self._always_numbered
        )

    def _definition(self, state: TableState) -> tuple[str, str, str, list[str]]:
        if self._is_one_folder(state):
            return state.columns, str(self._folder(state.load)), state.comment, []
        columns = f"{state.columns}, {LOAD_NUMBER_COLUMN} INT"
        return (
            columns,
            str(self.location),
            state.comment,
            [LOAD_NUMBER_COLUMN, *state.partition_by],
        )


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _list_partitions(folder: Location, columns: Sequence[str]) -> list[str]:
    """List the partition paths, such as `a=1/b=2`, relative to `folder`."""
    if not columns:
        return [""]
    children = (
        child for child in folder.children() if child.startswith(f"{columns[0]}=")
    )
    return [
        f"{child}/{subpath}".rstrip("/")
        for child in children
        for subpath in _list_partitions(folder / child, columns[1:])
    ]
