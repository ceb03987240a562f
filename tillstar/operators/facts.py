"""Fact table abstraction for aggregate queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping_id, lit

from tillstar.operators.calendar import during
from tillstar.operators.joins import join_dimensions
from tillstar.operators.metric_model import DerivedColumn
from tillstar.operators.skew import CachingSampler, planning_sample
from tillstar.periods import Period
from tillstar.storage.scratch import materialize

# Number of fact rows that a row represents: 1 in the fact table, possibly more after pre-aggregation.
WEIGHT = "_fact_rows"


@dataclass(frozen=True)
class Fact:
    """A fact table backed by `rows`, which holds either raw rows or a weighted summary.

    Subclasses that compute the fact on demand can skip work that a query doesn't need.
    `keys` are the shuffle key columns. A single sample, taken on first use, is shared by
    all of them.
    """

    rows: DataFrame
    keys: Sequence[str] = field(default=(), kw_only=True)

    def table(self) -> DataFrame:
        """Return the full fact table, with all rows and columns."""
        return self.rows

    def joined(
        self, lookups: Mapping[str, DataFrame], spread_by: Sequence[str]
    ) -> DataFrame:
        """Left-join `table` to each table in `lookups`, a mapping of join key to lookup table."""
        dimensions = [(lookup_df, key) for key, lookup_df in lookups.items()]
        return join_dimensions(self.table(), dimensions, spread_by, sampler=self.sample)

    @cached_property
    def sample(self) -> CachingSampler:
        """Sampler for hot key detection. Its small samples of `table` have at least the requested columns."""
        return CachingSampler(self._sample_with)

    def head(self, count: int) -> DataFrame:
        """Return `count` arbitrary rows of `table`, materialized so that repeated reads are consistent."""
        return materialize(self.rows.limit(count), "head")

    def for_rereading(self, columns: Sequence[str]) -> "Fact":
        """Return an equivalent fact that has at least `columns` and is cheap to scan repeatedly."""
        return self

    def extended(self, derived: Sequence[DerivedColumn]) -> "Fact":
        """Return a copy of this fact with the `derived` columns added."""
        derived_exprs = {column.name: expr(column.expression) for column in derived}
        return replace(self, rows=self.rows.withColumns(derived_exprs))

    def during(self, date_column: str, period: Period) -> "Fact":
        """Filter the fact to rows whose `date_column` falls within `period`."""
        return replace(self, rows=during(self.rows, date_column, period))

    def filtered(
        self, column: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> "Fact":
        """Filter the fact with `filter_fn`, which must depend only on `column`."""
        return replace(self, rows=filter_fn(self.rows))

    def weighted(self, grain: Sequence[str], sum_columns: Sequence[str]) -> DataFrame:
        """Return rows with a `WEIGHT` column that preserve the fact's counts and sums in any grouping by `grain`."""
        df = self.table()
        return df if WEIGHT in df.columns else df.withColumn(WEIGHT, lit(1))

    def _sample_with(self, columns: Sequence[str]) -> DataFrame:
        return (
            self._sampled_keys
            if set(columns) <= set(self.keys)
            else planning_sample(self.rows)
        )

    @cached_property
    def _sampled_keys(self) -> DataFrame:
        return materialize(planning_sample(self.rows).select(*self.keys), "sample")


@dataclass(frozen=True)
class MaterializedFact(Fact):
    """A materialized copy of the `original` fact that reuses its sample."""

    original: Fact

    @property
    def sample(self) -> CachingSampler:
        return self.original.sample


def summarise(
    weighted_df: DataFrame, grain: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Aggregate to one weighted row per combination of the `grain` columns."""
    sum_exprs = (F.sum(column).alias(column) for column in (WEIGHT, *sum_columns))
    return weighted_df.groupBy(*dict.fromkeys(grain)).agg(*sum_exprs)


def summarise_by_grains(
    weighted_df: DataFrame, grains: Sequence[Sequence[str]], sum_columns: Sequence[str]
) -> list[DataFrame]:
    """Return the `summarise` result for each of `grains`, materialized in a single pass over `weighted_df`."""
    columns = list(dict.fromkeys(column for grain in grains for column in grain))
    sum_exprs = (F.sum(column).alias(column) for column in (WEIGHT, *sum_columns))

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grain
        )

    grouping_sets = list(
        {get_grouping_id(grain): list(grain) for grain in grains}.values()
    )
    grouped_df = weighted_df.groupingSets(grouping_sets, *columns).agg(
        grouping_id().alias("_grain"), *sum_exprs
    )
    summary_df = materialize(grouped_df, "summaries")
    return [
        summary_df.where(col("_grain") == get_grouping_id(grain)).select(
            *grain, WEIGHT, *sum_columns
        )
        for grain in grains
    ]
