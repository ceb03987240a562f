"""DataFrame size estimates from the plan statistics shown by `explain("cost")`. No job is run."""

import re

from pyspark.sql import DataFrame

# Spark reports a size in exabytes for sources without statistics.
_UNKNOWN_BYTES = 1 << 56

_LOOKUP_BYTES = 10 << 20
_TASK_INPUT_BYTES = 16 << 20

# Fractions of the broadcast threshold, taken as the size that one executor can safely hold.
_SMALL_INPUT_FRACTION = 1 / 10
_HASH_TABLE_FRACTION = 1 / 4

# Ratio of Parquet size to shuffle size for the same rows.
_STORED_SIZE_FRACTION = 1 / 4


def input_bytes(df: DataFrame) -> int | None:
    """Return the total size of the source files and tables of `df`, or None if it is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return size_bytes if size_bytes < _UNKNOWN_BYTES else None


def is_small(df: DataFrame) -> bool:
    """Return whether the entire input of `df` is small enough for one task to process quickly."""
    size_bytes = input_bytes(df)
    return (
        size_bytes is not None
        and size_bytes <= _broadcast_threshold(df) * _SMALL_INPUT_FRACTION
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast `df` in a join, based on its estimated size."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def is_lookup_sized(df: DataFrame) -> bool:
    """Return whether `df` is small enough for a broadcast hint, even if the session threshold is low."""
    return _estimated_bytes(df) <= max(_broadcast_threshold(df), _LOOKUP_BYTES)


def fits_hash_tables(df: DataFrame) -> bool:
    """Return whether each shuffle partition of `df` fits in task memory, assuming no skew.

    AQE may coalesce small partitions afterwards, but only up to the advisory partition size.
    """
    bytes_per_task = _estimated_bytes(df) // shuffle_partitions(df)
    return bytes_per_task <= _broadcast_threshold(df) * _HASH_TABLE_FRACTION


def fills_tasks(df: DataFrame, max_tasks: int) -> bool:
    """Return whether `df` gives every core a full-size task, with at most `max_tasks` per scan or shuffle."""
    size_bytes = input_bytes(df)
    if size_bytes is None:
        return False
    full_task_bytes = (
        _get_conf_bytes(df, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        * _STORED_SIZE_FRACTION
    )
    num_tasks = max(
        shuffle_partitions(df),
        size_bytes // _get_conf_bytes(df, "spark.sql.files.maxPartitionBytes"),
    )
    return (
        size_bytes >= full_task_bytes * df.sparkSession.sparkContext.defaultParallelism
        and num_tasks <= max_tasks
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for `df`."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def bounded_partitions(df: DataFrame) -> int:
    """Return a partition count that keeps the data per task bounded as the input of `df` grows."""
    return max(shuffle_partitions(df), (input_bytes(df) or 0) // _TASK_INPUT_BYTES)


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_threshold(df: DataFrame) -> int:
    return _get_conf_bytes(df, "spark.sql.autoBroadcastJoinThreshold")


def _get_conf_bytes(df: DataFrame, conf_key: str) -> int:
    raw_value = df.sparkSession.conf.get(conf_key)
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", raw_value.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
