"""Dimension filter conditions for metric requests. String values are cast to the column's type."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

Literal = Callable[[Any], Column]


class Condition:
    """Base class for filter conditions. Null matches neither a condition nor its negation unless `OneOf` lists None."""

    accepts_null = False

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Filter `df` to the rows whose `column` satisfies this condition."""
        data_type = df.schema[column].dataType

        def to_literal(value: Any) -> Column:
            return lit(value).cast(data_type) if isinstance(value, str) else lit(value)

        return df.where(self.test(col(column), to_literal))

    def test(self, value: Column, to_literal: Literal) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class OneOf(Condition):
    values: Sequence[Any]

    @property
    def accepts_null(self) -> bool:
        return None in self.values

    def test(self, value: Column, to_literal: Literal) -> Column:
        is_match = value.isin(
            [to_literal(item) for item in self.values if item is not None]
        )
        return is_match | value.isNull() if self.accepts_null else is_match


@dataclass(frozen=True)
class Between(Condition):
    """Matches values between `low` and `high`, inclusive."""

    low: Any
    high: Any

    def test(self, value: Column, to_literal: Literal) -> Column:
        return value.between(to_literal(self.low), to_literal(self.high))


@dataclass(frozen=True)
class Above(Condition):
    bound: Any

    def test(self, value: Column, to_literal: Literal) -> Column:
        return value > to_literal(self.bound)


@dataclass(frozen=True)
class Below(Condition):
    bound: Any

    def test(self, value: Column, to_literal: Literal) -> Column:
        return value < to_literal(self.bound)


@dataclass(frozen=True)
class Not(Condition):
    condition: Condition | Sequence[Any]

    def test(self, value: Column, to_literal: Literal) -> Column:
        return value.isNotNull() & ~as_condition(self.condition).test(value, to_literal)


def as_condition(spec: Condition | Sequence[Any]) -> Condition:
    """Convert `spec` to a `Condition`, wrapping a plain sequence of values in `OneOf`."""
    return spec if isinstance(spec, Condition) else OneOf(spec)
