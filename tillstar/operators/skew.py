"""Detection and salting of hot keys, which have too many rows for a single task.

Skew detection only affects how work is partitioned. A false negative or false positive costs time
but never changes the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    from_json,
    isnotnull,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillstar.operators.literals import literal_rows
from tillstar.operators.sizes import (
    bounded_partitions,
    input_bytes,
    is_small,
    shuffle_partitions,
)

# Enough input for several hundred sampled rows per shuffle partition.
_SAMPLE_BYTES_PER_PARTITION = 64 << 10
_MIN_SAMPLE_BYTES = 512 << 10

_MIN_HOT_KEY_ROWS = 50
_PIECES_PER_PARTITION = 4

# Returns a sample with at least the requested columns, more cheaply than computing the full
# DataFrame. It is only called when the input is large enough to need sampling.
Sampler = Callable[[Sequence[str]], DataFrame]


def planning_sample(df: DataFrame) -> DataFrame:
    """Return a sample of `df` sized by the shuffle partition count rather than the input size."""
    target_bytes = max(
        _MIN_SAMPLE_BYTES, shuffle_partitions(df) * _SAMPLE_BYTES_PER_PARTITION
    )
    size_bytes = input_bytes(df)
    return (
        df.sample(target_bytes / size_bytes, seed=1)
        if size_bytes and size_bytes > target_bytes
        else df
    )


def salt(num_buckets: Column, salt_cols: Sequence[str]) -> Column:
    """Return a salt in the range [0, `num_buckets`) that is deterministic across task retries.

    The hash includes the input partition ID so that even identical rows are spread across buckets.
    """
    return pmod(xxhash64(spark_partition_id(), *salt_cols), num_buckets).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """JSON-encoded hot values of the `keys` columns, with the number of salt buckets for each."""

    keys: tuple[str, ...]
    pieces: dict[str, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], sampler: Sampler | None = None
    ) -> "HotKeys":
        """Find the keys, including null, that each have more rows than an average shuffle partition.

        There are always fewer hot keys than shuffle partitions, regardless of data size. Very small
        inputs have no hot keys and do not trigger a job.
        """
        if is_small(df):
            return cls(tuple(keys))
        cache = sampler.hot_keys if isinstance(sampler, CachingSampler) else {}
        if tuple(keys) in cache:
            return cache[tuple(keys)]
        num_partitions = shuffle_partitions(df)
        sample_df = sampler(keys) if sampler else planning_sample(df)
        counts_df = (
            sample_df.select(to_json(struct(*keys)).alias("key")).rollup("key").count()
        )
        frequent_df = counts_df.where(col("count") >= _MIN_HOT_KEY_ROWS)
        top_counts = dict(
            frequent_df.orderBy(desc("count"), "key")
            .limit(num_partitions + 1)
            .collect()
        )
        sample_count = top_counts.pop(None, 0)
        buckets_by_key = {
            key: math.ceil(
                count / sample_count * num_partitions * _PIECES_PER_PARTITION
            )
            for key, count in top_counts.items()
            if count * num_partitions > sample_count
        }
        return cache.setdefault(tuple(keys), cls(tuple(keys), buckets_by_key))

    def with_pieces(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with the salt bucket count for each row's key, or 1 if it is not hot."""
        if not self.pieces:
            return df.withColumn(output_col, lit(1))
        hot_key_rows = [
            {"key": key, "pieces": num_buckets}
            for key, num_buckets in self.pieces.items()
        ]
        hot_keys_df = literal_rows(
            df.sparkSession, hot_key_rows, "key string, pieces int"
        ).select(
            from_json("key", df.select(*self.keys).schema).alias("_hot_key"),
            col("pieces").alias(output_col),
        )
        join_condition = [
            col(key).eqNullSafe(col("_hot_key")[key]) for key in self.keys
        ]
        joined_df = df.join(broadcast(hot_keys_df), join_condition, "left")
        return joined_df.withColumn(output_col, coalesce(output_col, lit(1))).drop(
            "_hot_key"
        )


class CachingSampler:
    """A `Sampler` that caches hot keys, so detection runs only once per combination of key columns."""

    def __init__(self, sampler: Sampler):
        self._sampler = sampler
        self.hot_keys: dict[tuple[str, ...], HotKeys] = {}

    def __call__(self, columns: Sequence[str]) -> DataFrame:
        return self._sampler(columns)


def find_duplicate_keys(
    df: DataFrame,
    key: str,
    weight_col: str | None = None,
    sampler: Sampler | None = None,
) -> DataFrame:
    """Return the `key` values that occur more than once, counting each row `weight_col` times if set.

    When most keys are unique, map-side aggregation only wastes task memory. The projected keys are
    therefore repartitioned into tasks of bounded size first, with hot keys salted.
    """
    keys_df = df.select(
        key, (col(weight_col) if weight_col else lit(1)).alias("_count")
    )
    num_buckets = col("_pieces")
    total_count = F.sum("_count").alias("_count")
    salted_df = (
        HotKeys.find(keys_df, [key], sampler)
        .with_pieces(keys_df, "_pieces")
        .withColumn("_piece", salt(num_buckets, []))
    )
    counts_df = (
        salted_df.repartition(bounded_partitions(df), key, "_piece")
        .groupBy(key, "_piece", "_pieces")
        .agg(total_count)
    )
    return (
        counts_df.where("_count > 1 OR _pieces > 1")
        .groupBy(key)
        .agg(total_count)
        .where("_count > 1")
        .select(key)
    )


def count_distinct_in_groups(
    df: DataFrame,
    key: str,
    expand_groups: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
    sampler: Sampler | None = None,
) -> DataFrame:
    """Return the `count` of distinct non-null `key` values per group produced by `expand_groups`.

    Rows are repartitioned by key before being replicated into groups, so the copies are deduplicated
    without a shuffle. Hot keys are salted, and their few rows per group are merged afterwards.
    """
    hot_keys = HotKeys.find(df, [key], sampler)
    num_buckets = col("_pieces")
    if not hot_keys:
        return (
            expand_groups(df.repartition(key))
            .groupBy(*group_cols)
            .agg(count_distinct(key).alias("count"))
        )
    salted_df = hot_keys.with_pieces(df, "_pieces").withColumn(
        "_piece", when(num_buckets > 1, salt(num_buckets, df.columns))
    )
    distinct_df = (
        expand_groups(salted_df.repartition(key, "_piece"))
        .select(key, "_piece", *group_cols)
        .distinct()
    )
    hot_key = when(isnotnull("_piece"), col(key)).alias("_hot_key")
    counts_df = distinct_df.groupBy(*group_cols, hot_key).agg(
        F.count(key).alias("count")
    )
    distinct_count = when(isnull("_hot_key"), col("count")).otherwise(1)
    return counts_df.groupBy(*group_cols).agg(F.sum(distinct_count).alias("count"))
