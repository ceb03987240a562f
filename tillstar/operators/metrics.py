"""Metric queries over a star schema.

A query joins only the tables whose dimensions it references. Multiple matches duplicate a fact row and
unmatched rows get nulls. Averages and distinct counts are computed from each group's own rows, never
rolled up from subgroup results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr, lit, stack

from tillstar.functions.formats import FORMATTERS
from tillstar.functions.money import average, zero_if_null, safe_divide, total
from tillstar.operators.conditions import Condition, as_condition
from tillstar.operators.facts import (
    WEIGHT,
    MaterializedFact,
    Fact,
    summarise,
    summarise_by_grains,
)
from tillstar.operators.joins import balanced_join
from tillstar.operators.metric_model import (
    AVERAGE_PER_ROW,
    COUNT,
    COUNT_DISTINCT,
    SUM,
    Dimension,
    Join,
    Measure,
    MetricModel,
)
from tillstar.operators.sizes import is_lookup_sized
from tillstar.operators.skew import count_distinct_in_groups
from tillstar.periods import Period
from tillstar.storage.scratch import materialize

Filters = Mapping[str, Condition | Sequence[Any]]


@dataclass(frozen=True)
class MetricView:
    """A metric model bound to its data. Fields can be referenced by any of their terms.

    `conditions` are the filters deferred until their dimension's table is joined.
    """

    model: MetricModel
    fact: Fact
    read_table: Callable[[str], DataFrame]
    conditions: tuple[tuple[Dimension, Condition], ...] = ()

    @classmethod
    def over(
        cls, model: MetricModel, read_table: Callable[[str], DataFrame]
    ) -> "MetricView":
        """Create a view of `model` that loads its tables by name with `read_table`."""
        keys = [join.key for join in model.joins if not join.fixed_size]
        return cls(
            model,
            Fact(read_table(model.fact), keys=keys).extended(model.derived),
            read_table,
        )

    def during(self, period: Period) -> "MetricView":
        """Return a view filtered to the fact rows dated within `period`."""
        return replace(self, fact=self.fact.during(self.model.date_column, period))

    def where(self, filters: Filters) -> "MetricView":
        """Return a view filtered to rows whose dimensions satisfy a `Condition` or are in a list of values.

        Each filter is pushed down as far as possible: to the fact table before any shuffle, or to
        a dimension table before it is joined. In a list, None matches null.
        """
        view = self
        for term, filter_spec in filters.items():
            view = view._filtered(self.model.dimension(term), as_condition(filter_spec))
        return view

    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        where: Filters | None = None,
    ) -> DataFrame:
        """Compute `measures` over the rows matching `where`, grouped by the dimensions in `by`."""
        measure_fields = self._measures(measures)
        dimensions = self._dimensions(by)
        joined_df = self.where(where or {})._joined(measure_fields, dimensions)
        result_df = joined_df.groupBy(*map(_dimension_alias, dimensions)).agg(
            *_aggregates(measure_fields, joined_df)
        )
        return result_df.toDF(*_output_columns([*dimensions, *measure_fields]))

    def compare(
        self,
        measures: Sequence[str],
        by: Sequence[str],
        period: Period,
        baseline: Period,
    ) -> DataFrame:
        """Return each measure for `period`, with its `baseline` value (`_before`) and relative change (`_change`).

        A group with no rows in one of the periods has nulls for that period.
        """
        keys = _output_columns(self._dimensions(by))
        measure_columns = _output_columns(self._measures(measures))
        baseline_names = {name: f"{name}_before" for name in measure_columns}
        period_dfs = [
            self.during(period).query(measures, by),
            self.during(baseline)
            .query(measures, by)
            .withColumnsRenamed(baseline_names),
        ]
        columns = []
        for name, baseline_name in baseline_names.items():
            change = safe_divide(col(name) - col(baseline_name), F.abs(baseline_name))
            columns += [name, baseline_name, change.alias(f"{name}_change")]
        return _merge_partial_results(
            period_dfs, keys, [*measure_columns, *baseline_names.values()]
        ).select(*keys, *columns)

    def rollup(self, measures: Sequence[str], by: Sequence[str]) -> DataFrame:
        """Compute `measures` for every prefix of `by`; `depth` is the number of dimensions a row is grouped by."""
        measure_fields = self._measures(measures)
        dimensions = self._dimensions(by)
        return self._in_many_groupings(
            measure_fields,
            [dimensions],
            _expand_rollup_levels,
            ["depth", *_output_columns(dimensions)],
        )

    def by_each_dimension(self, measures: Sequence[str]) -> DataFrame:
        """Compute `measures` for each `dimension` of the model and each `dimension_value`, cast to string.

        Dimensions that share the same joined rows are batched: one batch per growing table, and one
        for the fact table and the fixed-size tables, whose joins cannot duplicate rows.
        """
        measure_fields = self._measures(measures)
        keys = ["dimension", "dimension_value"]
        dimension_batches = {}
        for dimension in self.model.dimensions:
            dimension_batches.setdefault(
                tuple(self._growing_joins([dimension])), []
            ).append(dimension)
        return self._in_many_groupings(
            measure_fields, list(dimension_batches.values()), _unpivot_dimensions, keys
        )

    def summarised(self, measures: Sequence[str], by: Sequence[str]) -> "MetricView":
        """Return a view over a materialized summary of the fact that supports any query on these fields."""
        measure_fields = self._measures(measures)
        grain = self._grain(measure_fields, self._dimensions(by))
        sum_columns = _sum_columns(measure_fields)
        if not _can_preaggregate(measure_fields, grain):
            raise ValueError(
                "These measures need the fact's own rows, so no summary can answer them"
            )
        summary_df = summarise(
            self.fact.weighted(grain, sum_columns), grain, sum_columns
        )
        return replace(self, fact=Fact(materialize(summary_df, "summary")))

    def formatted(self, result_df: DataFrame) -> DataFrame:
        """Format each column of a `query` result as a string, using its field's display format."""
        formatters = {
            name: FORMATTERS[self.model.field(name).format]
            for name in result_df.columns
        }
        return result_df.select(
            *(
                formatter(col(name)).alias(name)
                for name, formatter in formatters.items()
            )
        )

    def _measures(self, terms: Sequence[str]) -> list[Measure]:
        return list(dict.fromkeys(map(self.model.measure, terms)))

    def _dimensions(self, terms: Sequence[str]) -> list[Dimension]:
        return list(dict.fromkeys(map(self.model.dimension, terms)))

    def _grain(
        self, measures: Sequence[Measure], dimensions: Sequence[Dimension]
    ) -> list[str]:
        """Return the fact columns that define the grain a query requires."""
        join_keys = [join.key for join in self._joins(dimensions)]
        fact_columns = [
            dimension.column for dimension in dimensions if not dimension.join
        ]
        return list(
            dict.fromkeys(
                [*join_keys, *fact_columns, *_count_distinct_columns(measures)]
            )
        )

    def _filtered(self, dimension: Dimension, condition: Condition) -> "MetricView":
        if not dimension.join:
            filter_fn = partial(condition.keep, column=dimension.column)
            return replace(self, fact=self.fact.filtered(dimension.column, filter_fn))
        (join,) = self.model.joins_for([dimension])
        if not join.fixed_size or condition.accepts_null:
            return replace(self, conditions=(*self.conditions, (dimension, condition)))
        matching_keys_df = condition.keep(
            self.read_table(join.table), dimension.column
        ).select(join.key)
        filter_fn = partial(
            _join_many_to_one, table=matching_keys_df, key=join.key, how="left_semi"
        )
        return replace(self, fact=self.fact.filtered(join.key, filter_fn))

    def _joins(self, dimensions: Sequence[Dimension]) -> list[Join]:
        return self.model.joins_for(
            [*dimensions, *(dimension for dimension, _ in self.conditions)]
        )

    def _growing_joins(self, dimensions: Sequence[Dimension]) -> list[Join]:
        """Return the required joins to growing tables, filtering joins first so that the others process fewer rows."""
        growing_joins = (
            join for join in self._joins(dimensions) if not join.fixed_size
        )
        return sorted(growing_joins, key=lambda join: not self._needs_match(join))

    def _needs_match(self, join: Join) -> bool:
        return any(
            d.join == join.name and not condition.accepts_null
            for d, condition in self.conditions
        )

    def _joined(
        self, measures: Sequence[Measure], dimensions: Sequence[Dimension]
    ) -> DataFrame:
        """Return weighted fact rows with a column for each of `dimensions`."""
        growing_joins = self._growing_joins(dimensions)
        grain = self._grain(measures, dimensions)
        join_keys = {join.key for join in self.model.joins if not join.fixed_size}
        id_columns = join_keys.intersection(grain).union(
            _count_distinct_columns(measures)
        )
        if (
            len(growing_joins) != 1
            or len(id_columns) > 1
            or not _can_preaggregate(measures, grain)
        ):
            # With two id columns in its grain, a summary would be about as large as the fact table.
            return self._with_fixed(
                self._with_growing(measures, dimensions), dimensions
            )
        # Pre-aggregating leaves only a few rows per id, which removes skew on the fact side of the join.
        (join,) = growing_joins
        fact_df = self._with_fixed(self._fact_rows(measures, dimensions), dimensions)
        other_columns = [
            _dimension_alias(dimension)
            for dimension in dimensions
            if dimension.join != join.name
        ]
        return self._join(
            summarise(fact_df, [join.key, *other_columns], _sum_columns(measures)),
            join,
            dimensions,
            unique="left",
        )

    def _fact_rows(
        self, measures: Sequence[Measure], dimensions: Sequence[Dimension]
    ) -> DataFrame:
        """Return weighted fact rows with the `dimensions` that require no join."""
        grain = self._grain(measures, dimensions)
        fact = (
            self.fact if _can_preaggregate(measures, grain) else Fact(self.fact.table())
        )
        weighted_df = fact.weighted(grain, _sum_columns(measures))
        return weighted_df.withColumns(
            {_dimension_alias(d): col(d.column) for d in dimensions if not d.join}
        )

    def _with_growing(
        self, measures: Sequence[Measure], dimensions: Sequence[Dimension]
    ) -> DataFrame:
        """Join `_fact_rows` to the required growing tables, adding their `dimensions`."""
        spread_by = [*self._grain(measures, dimensions), *_sum_columns(measures)]
        df = self._fact_rows(measures, dimensions)
        for join in self._growing_joins(dimensions):
            df = self._join(
                df, join, dimensions, spread_by=spread_by, sampler=self.fact.sample
            )
        return df

    def _with_fixed(
        self, rows: DataFrame, dimensions: Sequence[Dimension]
    ) -> DataFrame:
        """Join `rows` to the required fixed-size tables, adding their `dimensions`."""
        for join in self._joins(dimensions):
            if join.fixed_size:
                rows = self._join(rows, join, dimensions)
        return rows

    def _join(
        self,
        rows: DataFrame,
        join: Join,
        dimensions: Sequence[Dimension],
        **join_options,
    ) -> DataFrame:
        """Join one dimension table. Its filters run before the join unless unmatched rows would satisfy them all."""
        table_filters = [
            (dimension, condition)
            for dimension, condition in self.conditions
            if dimension.join == join.name
        ]

        def apply_filters(df: DataFrame) -> DataFrame:
            for dimension, condition in table_filters:
                df = condition.keep(df, _dimension_alias(dimension))
            return df

        columns_by_alias = {
            _dimension_alias(d): d.column
            for d in (*dimensions, *dict(table_filters))
            if d.join == join.name
        }
        select_exprs = (
            f"`{column}` AS `{alias}`" for alias, column in columns_by_alias.items()
        )
        dimension_df = self.read_table(join.table).selectExpr(
            f"`{join.key}`", *select_exprs
        )
        join_fn = (
            _join_many_to_one
            if join.fixed_size
            else partial(balanced_join, **join_options)
        )
        if self._needs_match(join):
            return join_fn(rows, apply_filters(dimension_df), join.key, "inner")
        return apply_filters(join_fn(rows, dimension_df, join.key, "left"))

    def _in_many_groupings(
        self,
        measures: Sequence[Measure],
        dimension_batches: Sequence[Sequence[Dimension]],
        grouping_fn: Callable[[Sequence[Dimension]], Column],
        keys: Sequence[str],
    ) -> DataFrame:
        """Compute `measures` by `keys`, using `grouping_fn` to expand each row into several groupings per batch.

        Spark would replicate each fact row for every grouping, and again for every distinct count. To avoid
        that, sums come from a small summary per batch, all built in one pass. A distinct count that the summary
        cannot provide takes one pass for all batches, since duplicate rows do not affect it.
        """
        summary_queries, dimensions_by_measure = [], {}
        for batch in dimension_batches:
            join_keys = [join.key for join in self._growing_joins(batch)]
            non_key_counts = [
                m
                for m in measures
                if m.aggregate == COUNT_DISTINCT and m.column not in join_keys
            ]
            for measure in non_key_counts:
                dimensions_by_measure.setdefault(measure, []).extend(batch)
            if len(non_key_counts) < len(measures):
                summary_queries.append(
                    (
                        [
                            measure
                            for measure in measures
                            if measure not in non_key_counts
                        ],
                        batch,
                    )
                )

        view = (
            self._for_passes(measures, dimension_batches)
            if len(summary_queries) + len(dimensions_by_measure) > 1
            else self
        )
        key_aliases = [f"_in_{key}" for key in keys]

        def expand_groupings(
            rows: DataFrame, dimensions: Sequence[Dimension]
        ) -> DataFrame:
            return rows.select("*", grouping_fn(dimensions).alias(*key_aliases))

        def compute_distinct_count(
            measure: Measure, dimensions: Sequence[Dimension]
        ) -> DataFrame:
            unused_columns = {WEIGHT, *_sum_columns(measures)} - {measure.column}
            return count_distinct_in_groups(
                view._with_growing([measure], dimensions).drop(*unused_columns),
                measure.column,
                lambda df: expand_groupings(
                    view._with_fixed(df, dimensions), dimensions
                ),
                key_aliases,
                view.fact.sample,
            ).toDF(*keys, measure.output)

        partial_dfs = [
            compute_distinct_count(measure, dimensions)
            for measure, dimensions in dimensions_by_measure.items()
        ]
        for summary_view, (batch_measures, batch) in zip(
            view._summaries(summary_queries), summary_queries
        ):
            batch_df = summary_view._joined(batch_measures, batch)
            if not self._growing_joins(batch) and _can_preaggregate(
                batch_measures, self._grain(batch_measures, batch)
            ):
                batch_df = summarise(
                    batch_df,
                    list(map(_dimension_alias, batch)),
                    _sum_columns(batch_measures),
                )
            result_df = (
                expand_groupings(batch_df, batch)
                .groupBy(*key_aliases)
                .agg(*_aggregates(batch_measures, batch_df))
            )
            partial_dfs.append(result_df.toDF(*keys, *_output_columns(batch_measures)))
        return _merge_partial_results(partial_dfs, keys, _output_columns(measures))

    def _for_passes(
        self,
        measures: Sequence[Measure],
        dimension_batches: Sequence[Sequence[Dimension]],
    ) -> "MetricView":
        """Prepare the view for repeated scans where possible, pre-aggregating if the grain has at most two columns."""
        grain = self._grain(measures, [d for batch in dimension_batches for d in batch])
        sum_columns = _sum_columns(measures)
        if not _can_preaggregate(measures, grain):
            return self
        if len(grain) > 2:
            return replace(self, fact=self.fact.for_rereading([*grain, *sum_columns]))
        summary_df = materialize(
            summarise(self.fact.weighted(grain, sum_columns), grain, sum_columns),
            "summary",
        )
        return replace(self, fact=MaterializedFact(summary_df, self.fact))

    def _summaries(
        self, queries: Sequence[tuple[Sequence[Measure], Sequence[Dimension]]]
    ) -> list["MetricView"]:
        """Return a view for each query, sharing a single pass over the fact table where possible."""
        grains = [self._grain(*query) for query in queries]
        measures = [
            measure for query_measures, _ in queries for measure in query_measures
        ]
        columns = [column for grain in grains for column in grain]
        if len(queries) < 2 or not _can_preaggregate(measures, columns):
            return [self] * len(queries)
        summary_dfs = summarise_by_grains(
            self.fact.weighted(columns, _sum_columns(measures)),
            grains,
            _sum_columns(measures),
        )
        return [replace(self, fact=Fact(summary_df)) for summary_df in summary_dfs]


def _join_many_to_one(
    rows: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    if is_lookup_sized(table):
        return rows.join(broadcast(table), key, how)
    return balanced_join(rows, table, key, how, unique="right")


def _can_preaggregate(measures: Sequence[Measure], grain: Sequence[str]) -> bool:
    """Return whether `measures` can be computed from rows pre-aggregated to `grain`."""
    return not any(measure.expression for measure in measures) and set(
        grain
    ).isdisjoint(_sum_columns(measures))


def _dimension_alias(dimension: Dimension) -> str:
    """Return the dimension's column alias, which avoids name collisions in joined rows."""
    return f"_by_{dimension.output}"


def _output_columns(fields: Sequence[Dimension | Measure]) -> list[str]:
    return [field.output for field in fields]


def _sum_columns(measures: Sequence[Measure]) -> list[str]:
    return list(
        dict.fromkeys(
            m.column for m in measures if m.aggregate in (SUM, AVERAGE_PER_ROW)
        )
    )


def _count_distinct_columns(measures: Sequence[Measure]) -> list[str]:
    return [
        measure.column for measure in measures if measure.aggregate == COUNT_DISTINCT
    ]


def _unpivot_dimensions(dimensions: Sequence[Dimension]) -> Column:
    """Generate one row per dimension, with its name and its value cast to string."""
    return _stack_rows(
        [[lit(d.name), col(_dimension_alias(d)).cast("string")] for d in dimensions]
    )


def _expand_rollup_levels(dimensions: Sequence[Dimension]) -> Column:
    """Generate one row per prefix of `dimensions`, with the prefix length and nulls for the remaining dimensions."""
    values = [col(_dimension_alias(d)) for d in dimensions]
    nulls = [lit(None)] * len(dimensions)
    depths = range(len(dimensions) + 1)
    return _stack_rows(
        [[lit(depth), *values[:depth], *nulls[depth:]] for depth in depths]
    )


def _stack_rows(rows: Sequence[Sequence[Column]]) -> Column:
    return stack(lit(len(rows)), *(value for row in rows for value in row))


def _merge_partial_results(
    partial_dfs: Sequence[DataFrame], keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Merge `partial_dfs`, each holding a subset of `value_columns`, into one row per group."""
    if len(partial_dfs) == 1:
        return partial_dfs[0].select(*keys, *value_columns)
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_dfs
    )
    return union_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def _aggregates(measures: Sequence[Measure], rows: DataFrame) -> list[Column]:
    dtypes = dict(rows.dtypes)

    def build_aggregate(measure: Measure) -> Column:
        if measure.expression:
            return expr(measure.expression)
        if measure.aggregate == COUNT:
            return zero_if_null(F.sum(WEIGHT))
        if measure.aggregate == COUNT_DISTINCT:
            return count_distinct(measure.column)
        if measure.aggregate == AVERAGE_PER_ROW:
            return average(F.sum(measure.column), F.sum(WEIGHT))
        is_money = dtypes[measure.column].startswith("decimal")
        return total(measure.column) if is_money else F.sum(measure.column)

    return [build_aggregate(measure).alias(measure.output) for measure in measures]
