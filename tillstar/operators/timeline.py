"""Time-ordered window functions per key that split hot keys across tasks to avoid skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    unix_micros,
    when,
)

from tillstar.operators.literals import literal_array
from tillstar.operators.sizes import is_small
from tillstar.operators.skew import HotKeys, Sampler, planning_sample, salt
from tillstar.storage.scratch import Workspace

SLICE = "_slice"

# Sentinels in epoch microseconds that sort before and after every calendar date.
MIN_TIME_MICROS = -(1 << 58)
MAX_TIME_MICROS = 1 << 58


def to_epoch_micros(timestamp: Column | str, default: int = MIN_TIME_MICROS) -> Column:
    """Convert a timestamp to epoch microseconds, replacing null with `default`."""
    return coalesce(unix_micros(timestamp), lit(default))


@dataclass(frozen=True)
class Timeline:
    """A range partitioning of hot-key rows into time slices with roughly equal row counts.

    Slice `i` runs from `cuts[i - 1]` to `cuts[i]`. A very frequent timestamp appears as several
    equal cut points. Keys that are not hot have a single slice.
    """

    hot: HotKeys
    cuts: tuple[int, ...]

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        at: Column,
        sampler: Sampler | None = None,
    ) -> "Timeline":
        """Compute cut points from a sample of `df`. `at` is the row's time from `to_epoch_micros`."""
        if is_small(df):
            return cls(HotKeys(tuple(keys)), ())
        sample_df = sampler(df.columns) if sampler else planning_sample(df)
        with Workspace(df.sparkSession, "sample") as workspace:
            timestamps_df = workspace.store(sample_df.select(*keys, at.alias("_at")))
            hot_keys = HotKeys.find(df, keys, lambda columns: timestamps_df)
            if not hot_keys:
                return cls(hot_keys, ())
            num_slices = sum(hot_keys.pieces.values())
            probabilities = literal_array(
                [index / num_slices for index in range(1, num_slices)], "double"
            )
            hot_rows_df = hot_keys.with_pieces(timestamps_df, "_pieces").where(
                "_pieces > 1"
            )
            cuts = hot_rows_df.agg(
                percentile_approx("_at", probabilities, 10 * num_slices)
            ).first()[0]
        return cls(hot_keys, tuple(sorted(cuts or ())))

    @property
    def keys(self) -> tuple[str, ...]:
        return self.hot.keys

    def with_previous(
        self, df: DataFrame, output_col: str, value: Column, at: Column
    ) -> DataFrame:
        """Add `output_col` as the lag of `value`, partitioned by key and ordered by `at`."""
        return self._with_neighbour(lag, df, output_col, value, self.keys, [at])

    def with_next(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        at: Column,
        tie_break: Sequence[Column | str] = (),
        apart_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add `output_col` as the lead of `value`, partitioned by key and ordered by `at`.

        The window is also partitioned by any `apart_by` columns.
        """
        partition_cols = [*self.keys, *apart_by]
        return self._with_neighbour(
            lead, df, output_col, value, partition_cols, [at, *tie_break]
        )

    def place_points(
        self, df: DataFrame, at: Column, salt_cols: Sequence[str]
    ) -> DataFrame:
        """Assign each row to one of the slices that contain its timestamp `at`."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        slice_id = col("_first") + salt(col("_last") - col("_first") + 1, salt_cols)
        return (
            self._with_slice_range(df, at, at)
            .withColumn(SLICE, slice_id)
            .drop("_first", "_last")
        )

    def place_intervals(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Replicate each row into every slice that overlaps the interval [`start`, `end`)."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        slice_ids = explode(sequence("_first", "_last"))
        slice_range_df = self._with_slice_range(df, start, end - 1)
        return slice_range_df.withColumn(SLICE, slice_ids).drop("_first", "_last")

    def _with_neighbour(
        self,
        offset_fn: Callable[[Column], Column],
        df: DataFrame,
        output_col: str,
        value: Column,
        partition_cols: Sequence[str],
        order_by: Sequence[Column | str],
    ) -> DataFrame:
        if not self.cuts:
            key_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
            return df.withColumn(output_col, offset_fn(value).over(key_window))

        slice_range_df = self._with_slice_range(df, order_by[0], order_by[0])
        slice_window = Window.partitionBy(*partition_cols, "_first").orderBy(*order_by)
        row_marker = lit(True)
        windowed_df = slice_range_df.withColumns(
            {
                output_col: offset_fn(value).over(slice_window),
                "_position": row_number().over(slice_window),
                "_looks_outside": offset_fn(row_marker).over(slice_window).isNull(),
                "_inner": lag(row_marker).over(slice_window)
                & lead(row_marker).over(slice_window),
            }
        )
        # Only the slices' first and last rows share a partition; interior rows stay split by slice.
        boundary_window = Window.partitionBy(
            *partition_cols, when(col("_inner"), col("_first"))
        )
        cross_slice_value = offset_fn(value).over(
            boundary_window.orderBy("_first", "_position")
        )
        resolved_value = when(col("_looks_outside"), cross_slice_value).otherwise(
            col(output_col)
        )
        return windowed_df.select(*df.columns, resolved_value.alias(output_col))

    def _with_slice_range(
        self, df: DataFrame, earliest: Column, latest: Column
    ) -> DataFrame:
        """Add `_first` and `_last`, the first and last slices overlapping [`earliest`, `latest`]."""
        is_hot = col("_pieces") > 1
        first_slice = self._count_cuts(lambda cut: cut < earliest)
        last_slice = self._count_cuts(lambda cut: cut <= latest)
        bounds = {
            "_first": when(is_hot, first_slice).otherwise(0),
            "_last": when(is_hot, last_slice).otherwise(0),
        }
        return self.hot.with_pieces(df, "_pieces").withColumns(bounds).drop("_pieces")

    def _count_cuts(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading cut points that satisfy `predicate`, using binary search."""
        cuts = literal_array(self.cuts, "bigint")
        strides = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]

        def advance(count: Column, stride: Column) -> Column:
            next_count = count + stride
            return when(predicate(get(cuts, next_count - 1)), next_count).otherwise(
                count
            )

        return aggregate(literal_array(strides, "int"), lit(0), advance)
