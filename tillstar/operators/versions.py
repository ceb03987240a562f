"""Queries on SCD Type 2 history: current versions, integrity checks and as-of joins.

A version is valid over [`start_at`, `end_at`). A null `end_at` marks the current version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillstar.operators.changes import END, START
from tillstar.operators.joins import balanced_join
from tillstar.operators.skew import Sampler, planning_sample
from tillstar.operators.timeline import (
    MAX_TIME_MICROS,
    SLICE,
    Timeline,
    to_epoch_micros,
)


def with_validity(history_df: DataFrame) -> DataFrame:
    """Rename a bronze history's validity columns and derive `is_active` solely from them."""
    validity_cols = {
        "start_at": col(START),
        "end_at": col(END),
        "is_active": isnull(END),
    }
    return history_df.withColumns(validity_cols).drop(START, END)


def current_versions(
    history_df: DataFrame, deleted_flag: str | None = None
) -> DataFrame:
    """Return the current versions. If `deleted_flag` is set, that column must also be false."""
    current_df = history_df.where("is_active")
    return current_df.where(~col(deleted_flag)) if deleted_flag else current_df


def find_history_violations(history_df: DataFrame, key: str) -> DataFrame:
    """Find the keys whose history has a gap or an overlap, or does not have exactly one open version.

    Each version is only compared with the next one.
    """
    intervals_df = history_df.select(key, "start_at", "end_at")
    start_micros = to_epoch_micros("start_at")
    end = col("end_at")
    next_start = col("next_start")
    with_next_df = Timeline.plan(intervals_df, [key], start_micros).with_next(
        intervals_df,
        "next_start",
        col("start_at"),
        start_micros,
        tie_break=[end.asc_nulls_last()],
    )
    overlaps_next = next_start.isNotNull() & (end.isNull() | (end > next_start))
    counts_df = with_next_df.groupBy(key).agg(
        count("*").alias("versions"),
        count_if(end.isNull()).alias("open_versions"),
        count_if(end < next_start).alias("gap_count"),
        count_if(overlaps_next).alias("overlap_count"),
    )
    return counts_df.where("gap_count > 0 OR overlap_count > 0 OR open_versions != 1")


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    sampler: Sampler | None = None,
) -> DataFrame:
    """Enrich each row with `value_cols` from the version of its key that was valid at `time_col`.

    Overlapping versions are resolved by latest start, then by greatest `value_cols`. The values are
    null when no version is valid. No rows are dropped or duplicated.

    Rows and versions are sorted together and the versions are forward-filled, which avoids
    O(rows * versions) work. Pass `sampler` when it can sample the keys and timestamps more cheaply
    than computing `df`.
    """
    versions_df = history_df.select(
        key,
        to_epoch_micros("start_at").alias("_from"),
        to_epoch_micros("end_at", MAX_TIME_MICROS).alias("_until"),
        struct("start_at", *value_cols).alias("_version"),
    ).where(col(key).isNotNull() & (col("_from") < col("_until")))
    start, end = col("_from"), col("_until")
    latest_df, fallback_df = _build_disjoint_intervals(
        versions_df, Timeline.plan(versions_df, [key], start)
    )
    interval = struct("_until", "_version")
    intervals_df = latest_df.withColumn("_latest", interval).unionByName(
        fallback_df.withColumn("_outlasting", interval), allowMissingColumns=True
    )

    def union_timestamps(
        version_rows_df: DataFrame, input_rows_df: DataFrame
    ) -> DataFrame:
        return version_rows_df.select(key, start).union(
            input_rows_df.select(key, to_epoch_micros(time_col))
        )

    def sample_timestamps(columns: Sequence[str]) -> DataFrame:
        sample_df = sampler([key, time_col]) if sampler else planning_sample(df)
        return union_timestamps(planning_sample(versions_df), sample_df)

    timeline = Timeline.plan(
        union_timestamps(versions_df, df), [key], start, sample_timestamps
    )
    points_df = timeline.place_points(
        df.withColumn("_from", to_epoch_micros(time_col)), start, df.columns
    )
    combined_df = points_df.withColumn("_is_row", lit(True)).unionByName(
        timeline.place_intervals(intervals_df, start, end).drop("_until", "_version"),
        allowMissingColumns=True,
    )
    fill_window = (
        Window.partitionBy(key, SLICE)
        .orderBy("_from", asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidate_cols = ("_latest", "_outlasting")
    filled_df = combined_df.withColumns(
        {name: last(name, True).over(fill_window) for name in candidate_cols}
    )
    valid_version = coalesce(
        *(
            when(start < col(name)["_until"], col(name)["_version"])
            for name in candidate_cols
        )
    )
    return filled_df.where("_is_row").select(
        *df.columns, *(valid_version[c].alias(c) for c in value_cols)
    )


def _build_disjoint_intervals(
    versions_df: DataFrame, timeline: Timeline
) -> tuple[DataFrame, DataFrame]:
    """Return the latest and fallback intervals, each set non-overlapping within a key.

    The latest intervals truncate each version at the start of the next. The fallback intervals fill
    gaps in those with the highest-priority version that extends past its successor's start. A valid
    history has no such versions.
    """
    start = col("_from")
    with_next_df = timeline.with_next(
        versions_df, "_next", start, start, tie_break=["_version", "_until"]
    )
    latest_df = with_next_df.withColumn("_until", least("_until", "_next")).where(
        "_from < _until"
    )
    overlapping_df = with_next_df.where("_until > _next")
    return latest_df.drop("_next"), _resolve_overlaps(
        overlapping_df.drop("_next"), timeline
    )


def _resolve_overlaps(versions_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Split overlapping versions into disjoint intervals, each with its highest-priority version.

    Joining every endpoint to every version of its key would be quadratic. Instead, as in a segment
    tree, each version is decomposed into aligned blocks of 2^level microseconds, each block keeps
    its greatest `_version`, and each endpoint looks up the one block per level that contains it.
    """
    keys, start = list(timeline.keys), col("_from")
    levels = explode(sequence(lit(0), lit(MAX_TIME_MICROS.bit_length())))
    block_keys = [*keys, "_level", "_block"]
    blocks_df = (
        versions_df.withColumn("_level", levels)
        .withColumn("_block", explode(_covering_blocks()))
        .where("_block IS NOT NULL")
        .groupBy(*block_keys)
        .agg(F.max("_version").alias("_version"))
    )
    lookups_df = (
        versions_df.select(*keys, explode(array("_from", "_until")).alias("_from"))
        .where(start < MAX_TIME_MICROS)
        .withColumn("_level", levels)
        .withColumn("_block", expr("shiftright(_from, _level)"))
    )
    joined_df = balanced_join(
        lookups_df,
        blocks_df,
        block_keys,
        "left",
        ["_from"],
        unique="right",
        trust_size=False,
    )
    endpoints_df = joined_df.groupBy(*keys, "_from").agg(
        F.max("_version").alias("_version")
    )
    intervals_df = timeline.with_next(endpoints_df, "_until", start, start).where(
        "_version IS NOT NULL"
    )
    return intervals_df.withColumn("_until", coalesce("_until", lit(MAX_TIME_MICROS)))


def _covering_blocks() -> Column:
    """Return the blocks at `_level` that lie within the interval but whose parent blocks do not."""
    first_block = expr("shiftright(_from - 1, _level) + 1")
    last_block = expr("shiftright(_until, _level) - 1")
    edge_blocks = array(
        when(first_block % 2 != 0, first_block), when(last_block % 2 == 0, last_block)
    )
    return when(first_block <= last_block, edge_blocks)
