"""Semantic model definitions: a fact table and its joins, dimensions and measures."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import TypeVar

COUNT = "count"
SUM = "sum"
AVERAGE_PER_ROW = "average_per_row"
COUNT_DISTINCT = "count_distinct"


class UnknownTermError(LookupError):
    """Raised when a query term matches no field in the model."""


@dataclass(frozen=True)
class Join:
    """A table that is left-joined to the fact table on the shared join key `key`.

    A `fixed_size` table has one row per key and does not grow with the data. It is broadcast
    unless it turns out to be too large.
    """

    name: str
    table: str
    key: str
    fixed_size: bool = False


@dataclass(frozen=True)
class DerivedColumn:
    """A column `name` added to the fact table, defined by a SQL `expression` over its columns."""

    name: str
    expression: str


@dataclass(frozen=True, kw_only=True)
class Field:
    """Base class for dimensions and measures, holding their names, synonyms and display format."""

    name: str
    display_name: str | None = None
    synonyms: tuple[str, ...] = ()
    format: str = "plain"

    @property
    def output(self) -> str:
        """The field's column name in query results."""
        return self.name.lower().replace(" ", "_")

    @property
    def terms(self) -> set[str]:
        names = (self.name, self.output, self.display_name or self.name, *self.synonyms)
        return {name.casefold() for name in names}


@dataclass(frozen=True, kw_only=True)
class Dimension(Field):
    """A `column` to group by, from the joined table if `join` is set and from the fact table otherwise."""

    column: str
    join: str | None = None


@dataclass(frozen=True, kw_only=True)
class Measure(Field):
    """A built-in `aggregate` over a fact `column`, or a custom SQL aggregate `expression`.

    AVERAGE_PER_ROW divides a monetary sum by the row count, including rows with a null amount.
    Built-in aggregates can be computed from summaries; expressions always use the raw fact rows.
    """

    aggregate: str | None = None
    column: str | None = None
    expression: str | None = None

    def __post_init__(self):
        if bool(self.aggregate) == bool(self.expression):
            raise ValueError(f"{self.name} needs either an aggregate or an expression")
        if self.aggregate not in (None, COUNT, SUM, AVERAGE_PER_ROW, COUNT_DISTINCT):
            raise ValueError(
                f"{self.name} has the unknown aggregate {self.aggregate!r}"
            )


AnyField = TypeVar("AnyField", bound=Field)


@dataclass(frozen=True)
class MetricModel:
    """A star schema and the named fields used to query it.

    `details` can be grouped by like dimensions, but only identify or order the rows of a report,
    so they are excluded from the breakdown by every dimension. Dimensions and measures can
    reference `derived` columns like any other fact column.
    """

    fact: str
    date_column: str
    joins: tuple[Join, ...]
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]
    details: tuple[Dimension, ...] = ()
    derived: tuple[DerivedColumn, ...] = ()

    def __post_init__(self):
        fields_by_term = {}
        for field in (*self.groupable, *self.measures):
            for term in field.terms:
                if fields_by_term.setdefault(term, field) is not field:
                    raise ValueError(
                        f"{term!r} names both {fields_by_term[term].name} and {field.name}"
                    )

    @property
    def tables(self) -> list[str]:
        return [self.fact, *(join.table for join in self.joins)]

    @property
    def groupable(self) -> tuple[Dimension, ...]:
        return (*self.dimensions, *self.details)

    def dimension(self, term: str) -> Dimension:
        """Look up a dimension by its full name, display name or synonym, ignoring case."""
        return _resolve_field(term, self.groupable, "dimension")

    def measure(self, term: str) -> Measure:
        """Look up a measure by its full name, display name or synonym, ignoring case."""
        return _resolve_field(term, self.measures, "measure")

    def field(self, term: str) -> Field:
        return _resolve_field(term, (*self.groupable, *self.measures), "field")

    def joins_for(self, dimensions: Iterable[Dimension]) -> list[Join]:
        """Return the joins required by `dimensions`."""
        join_names = {dimension.join for dimension in dimensions}
        return [join for join in self.joins if join.name in join_names]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "MetricModel":
        def convert_lists_to_tuples(entry: dict) -> dict:
            return {
                key: tuple(v) if isinstance(v, list) else v for key, v in entry.items()
            }

        model_dict = json.loads(text, object_hook=convert_lists_to_tuples)
        component_types = {
            "joins": Join,
            "dimensions": Dimension,
            "measures": Measure,
            "details": Dimension,
            "derived": DerivedColumn,
        }
        components = {
            key: tuple(type_(**entry) for entry in model_dict[key])
            for key, type_ in component_types.items()
        }
        return cls(**{**model_dict, **components})


def _resolve_field(term: str, fields: Iterable[AnyField], kind: str) -> AnyField:
    for field in fields:
        if term.casefold() in field.terms:
            return field
    available_names = ", ".join(field.name for field in fields)
    raise UnknownTermError(
        f"No {kind} is called {term!r}. The model has: {available_names}"
    )
