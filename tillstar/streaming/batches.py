"""Idempotent `foreachBatch` sinks that write each micro-batch to a table exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.changes import ChangeFeed
from tillstar.operators.literals import empty_dataframe
from tillstar.storage.ledgers import LedgerTable, MergeFunction
from tillstar.storage.tables import Table

# The key under which a target table stores its stream's checkpoint and last committed batch ID.
STREAM = "stream"


def start(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes to `table`, resuming from its checkpoint.

    By default the query processes all available data and stops. If `every` is a trigger interval
    such as "1 minute", it keeps running.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(table.name)
        .outputMode(output_mode)
        .option("checkpointLocation", table.checkpoint_folder(STREAM))
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to `table`. Spark may replay it after a restart."""
    last_batch_id = table.position(STREAM)
    return last_batch_id is not None and last_batch_id >= batch_id


def append_once(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    comment: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Append a micro-batch to `table` unless it is already committed."""
    if not has_batch(table, batch_id):
        table.append(batch_df, comment, partition_by, {STREAM: batch_id})


def append_stream(
    stream_df: DataFrame,
    table: Table,
    comment: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and append the result to `table`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(table, transform(batch_df), batch_id, comment, partition_by)

    if not table.exists():
        empty_df = empty_dataframe(stream_df.sparkSession, stream_df.schema)
        table.create(transform(empty_df).schema, comment, partition_by)
    return start(stream_df, table, write_batch, every)


def merge_stream(
    changes_df: DataFrame,
    table: LedgerTable,
    feed: ChangeFeed,
    how: MergeFunction,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of `changes_df` into `table` with the merge function `how`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(table.ledger, batch_id):
            table.merge(batch_df, feed, how, {STREAM: batch_id})

    return start(changes_df, table.ledger, write_batch, every)
