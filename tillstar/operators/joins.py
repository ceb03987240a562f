"""Equi-joins that handle key skew on either side."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from tillstar.operators.sizes import fits_broadcast, fits_hash_tables
from tillstar.operators.skew import HotKeys, Sampler, planning_sample, salt
from tillstar.storage.scratch import materialize

_FILTERING_JOINS = ("left_semi", "left_anti")
_JOIN_TYPES = ("inner", "left", *_FILTERING_JOINS)

# Bloom filter size in 64-bit words, enough for a few million keys. Each key sets three bits of one word.
_BLOOM_FILTER_WORDS = 1 << 19
_FILTER_WORD = f"pmod(shiftright(_hash, 18), {_BLOOM_FILTER_WORDS})"
_BLOOM_FILTER_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
    *,
    unique: Literal["left", "right"] | None = None,
    sampler: Sampler | None = None,
    trust_size: bool = True,
) -> DataFrame:
    """Compute `left.join(right, on, how)`, salting hot keys so that no task receives all rows of one.

    A right side within the broadcast threshold is left for Spark to broadcast. Otherwise both
    sides are sampled; a hot key's rows are split into salt buckets, and the other side's matching
    rows are replicated to each bucket. All other keys are shuffled as usual. If each task can
    hold its partition of the right side, a shuffle hash join avoids sorting the left side.

    `spread_by` names left columns that vary within a key, which makes the salt buckets more even.
    `unique` names a side with one or a few rows per key, so that sampling it can be skipped.
    `sampler` provides a sample of the left keys, for when that is cheaper than computing `left`.
    Disable `trust_size` if Spark underestimates the right side's size, as it does after an explode.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"Unsupported join type {how!r}; use one of {_JOIN_TYPES}")
    keys = [on] if isinstance(on, str) else list(on)
    if how in _FILTERING_JOINS:
        right = right.select(*keys).distinct()
        unique = "right"
    if trust_size and fits_broadcast(right):
        return left.join(right, keys, how)
    use_shuffle_hash = trust_size and unique != "left" and fits_hash_tables(right)

    for key in keys:
        right = right.where(col(key).isNotNull())
    left_hot_keys = None if unique == "left" else HotKeys.find(left, keys, sampler)
    right_hot_keys = None if unique == "right" else HotKeys.find(right, keys)

    salt_columns = []
    if left_hot_keys:
        left, right = _salt_join_sides(left, right, left_hot_keys, "_left", spread_by)
        salt_columns.append("_left_piece")
    if right_hot_keys:
        right, left = _salt_join_sides(
            right, left, right_hot_keys, "_right", right.columns
        )
        salt_columns.append("_right_piece")
    if use_shuffle_hash or not trust_size:
        right = right.hint("shuffle_hash" if use_shuffle_hash else "merge")
    joined_df = left.join(right.drop("_left_pieces"), keys + salt_columns, how)
    if right_hot_keys and how == "left":
        # A key that is hot on the right always has matches, so drop left rows replicated to an empty salt bucket.
        joined_df = joined_df.where(
            (col("_right_pieces") == 1) | col("_right_dealt").isNotNull()
        )
    return joined_df.drop(*salt_columns, "_right_pieces", "_left_dealt", "_right_dealt")


def join_dimensions(
    fact: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str]],
    spread_by: Sequence[str] = (),
    *,
    unique: Literal["right"] | None = None,
    sampler: Sampler | None = None,
) -> DataFrame:
    """Left-join `fact` to each (table, join key). Multiple matches duplicate a row; unmatched rows get nulls."""
    joined_df = fact
    sampler = sampler or (lambda columns: planning_sample(fact))
    for dimension_df, key in dimensions:
        joined_df = balanced_join(
            joined_df,
            dimension_df,
            key,
            "left",
            spread_by,
            unique=unique,
            sampler=sampler,
        )
    return joined_df


def materialize_if_large(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` if estimated too large to broadcast, so that Spark plans with the actual size."""
    return rows if fits_broadcast(rows) else materialize(rows, purpose)


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the keys in `wanted` if those can be broadcast; otherwise return all rows to avoid a shuffle."""
    keys_df = wanted.select(*keys)
    return (
        rows.join(keys_df.distinct(), list(keys), "left_semi")
        if fits_broadcast(keys_df)
        else rows
    )


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible key matches with `wanted` and definite non-matches.

    Only a Bloom filter of bounded size is broadcast. False positives increase with the number of keys, and each
    adds all rows of its key to the possible matches. `keys` must have the same types on both sides.
    """

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", xxhash64(*keys))
        return hashed_df.withColumns(
            {"_word": expr(_FILTER_WORD), "_mask": expr(_BLOOM_FILTER_MASK)}
        )

    bloom_df = (
        add_bloom_columns(wanted).groupBy("_word").agg(bit_or("_mask").alias("_bits"))
    )
    probed_df = add_bloom_columns(rows).join(broadcast(bloom_df), "_word", "left")
    might_match = expr("(_bits & _mask) <=> _mask")
    return probed_df.where(might_match).select(*rows.columns), probed_df.where(
        ~might_match
    ).select(*rows.columns)


def among(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the `rows` whose key is in `wanted`, prefiltering with `split_by_bloom_filter` if a shuffle is needed."""
    keys_df = wanted.select(*keys).distinct()
    if fits_broadcast(keys_df):
        return balanced_join(rows, wanted, keys, "left_semi", spread_by).select(
            *rows.columns
        )
    candidates_df, _ = split_by_bloom_filter(rows, wanted, keys)
    # Use an inner join: Spark would push a semi join below the Bloom filter and shuffle every row.
    return balanced_join(
        candidates_df, keys_df, keys, "inner", spread_by, unique="right"
    ).select(*rows.columns)


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[Column]:
    """Build a join condition on `columns` that treats nulls as equal."""
    return [left[column].eqNullSafe(right[column]) for column in columns]


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys: HotKeys,
    side: str,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign each `skewed_df` row to one salt bucket and replicate each `other_df` row to all buckets of its key."""
    count_column = f"{side}_pieces"
    salt_column = f"{side}_piece"
    salted_df = hot_keys.with_pieces(skewed_df, count_column).withColumns(
        {salt_column: salt(col(count_column), spread_by), f"{side}_dealt": lit(True)}
    )
    all_salts = explode(sequence(lit(0), col(count_column) - 1))
    return salted_df.drop(count_column), hot_keys.with_pieces(
        other_df, count_column
    ).withColumn(salt_column, all_salts)
