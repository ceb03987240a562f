"""Merge-on-read tables. Upserts are appended, so write cost is proportional to the size of the change."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit

from tillstar.operators.changes import (
    IS_VISIBLE,
    LEDGER_COLUMNS,
    ChangeFeed,
    MergeResult,
    init_ledger,
    visible_rows,
)
from tillstar.operators.joins import materialize_if_large, split_by_bloom_filter
from tillstar.operators.sizes import fits_broadcast, input_bytes
from tillstar.storage import catalog
from tillstar.storage.tables import LOAD_NUMBER_COLUMN, Table, TableState

_SUPERSEDES = "_supersedes"
_KEYS = "ledger_keys"

# Compact when the delta loads outgrow the base load, which limits long-run write amplification
# to 2x, or when there are so many loads that file listing slows down every read.
_MOST_LOADS = 500
_MIN_COMPACTION_BYTES = 1 << 20

MergeFunction = Callable[[DataFrame, DataFrame, ChangeFeed], MergeResult]


class LedgerTable:
    """A view `name` over an append-only `ledger`, where a key's revised rows supersede its earlier ones."""

    def __init__(self, name: str, ledger: Table):
        self.name = name
        self.ledger = ledger
        self._published: tuple | None = None

    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        comment: str,
        partition_by: Sequence[str] = (),
        position: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table with `rows`. `keys` are SQL expressions; null keys are never superseded."""
        position_with_keys = {**(position or {}), _KEYS: list(keys)}
        self.ledger.replace(
            _add_supersedes_flag(rows, False), comment, partition_by, position_with_keys
        )
        self.register()

    def create(self, rows: DataFrame, keys: Sequence[str], comment: str) -> None:
        """Initialize a CDC target table from `rows` if it does not exist."""
        if not self.ledger.exists():
            self.replace(init_ledger(rows), [f"`{key}`" for key in keys], comment)

    def revise(
        self,
        updates_df: DataFrame,
        added: DataFrame | None = None,
        position: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert `updates_df`, superseding all existing rows for its keys, and append `added` as is."""
        state = self.register(may_be_revised=True)
        delta_df = _add_supersedes_flag(updates_df, True)
        if added is not None:
            delta_df = delta_df.unionByName(_add_supersedes_flag(added, False))
        self.ledger.append(
            delta_df.hint("rebalance", *state.partition_by),
            state.comment,
            state.partition_by,
            position,
        )
        if self._is_due_for_folding():
            self.compact()

    def merge(
        self,
        changes_df: DataFrame,
        feed: ChangeFeed,
        how: MergeFunction,
        position: Mapping[str, Any] | None = None,
    ) -> None:
        """Apply `changes_df` with the merge function `how`, saving `position` in the same commit."""
        entries_df = self._entries(self.ledger.current_state())
        self.revise(how(entries_df, changes_df, feed).rewritten, position=position)

    def compact(self) -> None:
        """Rewrite the ledger, dropping superseded rows."""
        state = self.ledger.current_state()
        entries_df = self._entries(state).hint("rebalance", *state.partition_by)
        self.replace(
            entries_df,
            state.position[_KEYS],
            state.comment,
            state.partition_by,
            state.position,
        )

    def read(self) -> DataFrame:
        """Return the current rows without the ledger's metadata columns."""
        self.ledger.read()
        state = self.register()
        return (
            self.ledger.spark.table(self.name)
            if state.load == state.first_load
            else self.snapshot()
        )

    def snapshot(self) -> DataFrame:
        """Read the current rows directly from the data files, isolated from later writes."""
        entries_df = self._entries(self.ledger.current_state())
        return (
            visible_rows(entries_df) if IS_VISIBLE in entries_df.columns else entries_df
        )

    def register(self, may_be_revised: bool = False) -> TableState:
        """Register the ledger and its view. The view omits the anti join until a revision is expected."""
        state = self.ledger.register()
        definition = (
            _build_visible_rows_sql(self.ledger.name, state, may_be_revised),
            state.comment,
            state.columns,
        )
        if definition != self._published:
            catalog.publish_view(self.ledger.spark, self.name, *definition[:2])
            self._published = definition
        return state

    def _entries(self, state: TableState) -> DataFrame:
        """Return rows not superseded by a later load. Unlike the view, this shuffles few unrevised rows."""
        ledger_df = self.ledger.scan(state).drop(_SUPERSEDES)
        if state.load == state.first_load:
            return ledger_df.drop(LOAD_NUMBER_COLUMN)
        keys = {name: expr(key) for name, key in _get_key_aliases(state).items()}
        revisions_df = (
            self.ledger.scan(state, state.loads[1:])
            .where(_SUPERSEDES)
            .withColumns(keys)
        )
        revised_keys_df = materialize_if_large(
            revisions_df.groupBy(*keys).agg(
                F.max(LOAD_NUMBER_COLUMN).alias("_revised_in")
            ),
            "revised-keys",
        )
        is_superseded = col(LOAD_NUMBER_COLUMN) < col("_revised_in")
        if fits_broadcast(revised_keys_df):
            key_conditions = [key == col(name) for name, key in keys.items()]
            return ledger_df.join(
                broadcast(revised_keys_df),
                [*key_conditions, is_superseded],
                "left_anti",
            ).drop(LOAD_NUMBER_COLUMN)
        candidates_df, unmatched_df = split_by_bloom_filter(
            ledger_df.withColumns(keys), revised_keys_df, list(keys)
        )
        # Avoid an anti join: Spark would push it below the Bloom filter and shuffle every row.
        current_df = candidates_df.join(revised_keys_df, list(keys), "left").where(
            isnull("_revised_in") | ~is_superseded
        )
        return unmatched_df.unionByName(current_df.drop("_revised_in")).drop(
            LOAD_NUMBER_COLUMN, *keys
        )

    def _is_due_for_folding(self) -> bool:
        state = self.ledger.current_state()
        base_load, *delta_loads = state.loads
        if not 1 < len(delta_loads) < _MOST_LOADS:
            return len(delta_loads) >= _MOST_LOADS
        base_bytes, delta_bytes = (
            input_bytes(self.ledger.scan(state, loads))
            for loads in ([base_load], delta_loads)
        )
        return delta_bytes > max(base_bytes, _MIN_COMPACTION_BYTES)


def _add_supersedes_flag(rows: DataFrame, supersedes: bool) -> DataFrame:
    return rows.select(lit(supersedes).alias(_SUPERSEDES), "*")


def _get_key_aliases(state: TableState) -> dict[str, str]:
    return {f"_revised_{index}": key for index, key in enumerate(state.position[_KEYS])}


def _build_current_entries_sql(
    ledger_name: str, state: TableState, may_be_revised: bool = False
) -> str:
    """Build SQL for the rows not superseded by a later load. Revised keys are read from delta loads only.

    Rebalancing those keys puts a shuffle on both sides of the join, so Spark can split skewed partitions.
    """
    select_all_sql = (
        f"SELECT * EXCEPT ({_SUPERSEDES}, {LOAD_NUMBER_COLUMN}) FROM {ledger_name}"
    )
    if state.load == state.first_load and not may_be_revised:
        return select_all_sql
    keys = _get_key_aliases(state)
    return f"""
        {select_all_sql} ANTI JOIN (
            SELECT /*+ REBALANCE */ {", ".join(f"{key} AS {name}" for name, key in keys.items())},
                   max({LOAD_NUMBER_COLUMN}) AS _revised_in
            FROM {ledger_name} WHERE {LOAD_NUMBER_COLUMN} > {state.first_load} AND {_SUPERSEDES} GROUP BY ALL
        ) ON {" AND ".join(f"{key} = {name}" for name, key in keys.items())} AND {LOAD_NUMBER_COLUMN} < _revised_in
    """


def _build_visible_rows_sql(
    ledger_name: str, state: TableState, may_be_revised: bool = False
) -> str:
    entries_sql = _build_current_entries_sql(ledger_name, state, may_be_revised)
    metadata_columns = [name for name in LEDGER_COLUMNS if f"`{name}`" in state.columns]
    if not metadata_columns:
        return entries_sql
    return f"SELECT * EXCEPT ({', '.join(metadata_columns)}) FROM ({entries_sql}) WHERE {IS_VISIBLE}"
