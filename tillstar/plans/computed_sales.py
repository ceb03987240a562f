"""The sales fact for reports that run directly from bronze, without a stored gold table.

Joining every sale to its deals requires either broadcasting all deals or shuffling all sales. Most
aggregations can avoid both.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillstar.functions.dates import date_key
from tillstar.operators.facts import WEIGHT, MaterializedFact, Fact, summarise
from tillstar.operators.joins import balanced_join, join_dimensions, prefilter_by_keys
from tillstar.operators.metric_model import DerivedColumn
from tillstar.operators.sizes import fits_broadcast, is_small
from tillstar.operators.skew import planning_sample
from tillstar.plans.gold import DEAL_KEY, get_deal_links, sales, with_deal_key
from tillstar.plans.silver import SALE_COLUMNS
from tillstar.storage.scratch import materialize

_GOLD_ONLY_COLUMNS = ("customer_id", "date_key")


@dataclass(frozen=True)
class ComputedSales(Fact):
    """A sales fact computed by joining the silver sales in `rows` to the silver `deals`."""

    deals: DataFrame

    def table(self) -> DataFrame:
        return self._matched()

    def joined(
        self, lookups: Mapping[str, DataFrame], salt_columns: Sequence[str]
    ) -> DataFrame:
        if "customer_id" not in lookups or fits_broadcast(lookups["customer_id"]):
            return super().joined(lookups, salt_columns)
        other_dims = [
            (table, key) for key, table in lookups.items() if key != "customer_id"
        ]
        return join_dimensions(
            self._matched(lookups["customer_id"]),
            other_dims,
            salt_columns,
            sampler=self.sample,
        )

    def extended(self, derived: Sequence[DerivedColumn]) -> Fact:
        if any(
            name in column.expression.lower()
            for column in derived
            for name in _GOLD_ONLY_COLUMNS
        ):
            return Fact(self.table(), keys=self.keys).extended(derived)
        return super().extended(derived)

    def filtered(
        self, column: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Fact:
        if column == "customer_id":
            return Fact(filter_fn(self.table()), keys=self.keys)
        with_date_key = self.rows.withColumn("date_key", date_key("transaction_date"))
        return replace(self, rows=filter_fn(with_date_key).drop("date_key"))

    def head(self, count: int) -> DataFrame:
        head_rows = super().head(count)
        return Fact(ComputedSales(head_rows, self._deals_of(head_rows)).table()).head(
            count
        )

    def for_rereading(self, columns: Sequence[str]) -> Fact:
        return MaterializedFact(
            materialize(self.table().select(*columns), "sales"), self
        )

    def weighted(self, grain: Sequence[str], sum_columns: Sequence[str]) -> DataFrame:
        links = get_deal_links(self.deals)
        if not is_small(links):
            if "customer_id" not in grain:
                return self._weighted_by_deal_count(links, sum_columns)
            if set(grain) == {"customer_id"}:
                return self._summed_per_deal_name(links, sum_columns)
        return super().weighted(grain, sum_columns)

    def _matched(self, *customer_dims: DataFrame) -> DataFrame:
        derived = [name for name in self.rows.columns if name not in SALE_COLUMNS]
        return sales(
            self.rows,
            self.deals,
            keep=derived,
            sampler=self.sample,
            details=customer_dims,
        )

    def _sample_with(self, columns: Sequence[str]) -> DataFrame:
        silver_columns = sorted(
            {"opportunity_name", *columns} - {"customer_id", DEAL_KEY}
        )
        can_reuse_sample = set(silver_columns) <= {"opportunity_name", *self.keys}
        sample = self._sampled_keys if can_reuse_sample else planning_sample(self.rows)
        if "customer_id" not in columns:
            return with_deal_key(sample)
        links = get_deal_links(self._deals_of(sample))
        return balanced_join(
            with_deal_key(sample),
            links,
            DEAL_KEY,
            "left",
            silver_columns,
            unique="right",
            sampler=self.sample,
        )

    @cached_property
    def _sampled_keys(self) -> DataFrame:
        silver_columns = sorted(
            {"opportunity_name", *self.keys} - set(_GOLD_ONLY_COLUMNS)
        )
        return materialize(planning_sample(self.rows).select(*silver_columns), "sample")

    def _deals_of(self, sales_subset: DataFrame) -> DataFrame:
        """Prefilter deals to a superset of those matching `sales_subset` to avoid shuffling the rest."""
        return prefilter_by_keys(
            with_deal_key(self.deals, "name"), with_deal_key(sales_subset), [DEAL_KEY]
        )

    def _weighted_by_deal_count(
        self, links: DataFrame, sum_columns: Sequence[str]
    ) -> DataFrame:
        """Weight sales by deal count. Without customers, only the few duplicate deal keys need joining."""
        deal_counts = links.groupBy(DEAL_KEY).agg(F.count("*").alias(WEIGHT))
        # Materialize so that the broadcast decision is based on the actual size.
        duplicate_keys = materialize(
            deal_counts.where(col(WEIGHT) > 1), "shared-deal-names"
        )
        keyed_sales = with_deal_key(self.rows)
        joined = balanced_join(
            keyed_sales,
            duplicate_keys,
            DEAL_KEY,
            "left",
            sum_columns,
            unique="right",
            sampler=self.sample,
        )
        weight = col(WEIGHT)
        return joined.withColumns(
            {
                **{name: coalesce(weight * col(name), name) for name in sum_columns},
                WEIGHT: coalesce(weight, lit(1)),
                "date_key": date_key("transaction_date"),
            }
        )

    def _summed_per_deal_name(
        self, links: DataFrame, sum_columns: Sequence[str]
    ) -> DataFrame:
        """Pre-aggregate by deal key, since all sales with the same key join to the same customers."""
        keyed_sales = with_deal_key(self.rows).withColumn(WEIGHT, lit(1))
        return balanced_join(
            summarise(keyed_sales, [DEAL_KEY], sum_columns),
            links,
            DEAL_KEY,
            unique="left",
        )
