"""Named data quality rules that either drop failing rows or only warn about them.

A rule is a SQL predicate, and a null result counts as a failure. Each rule's counts cover all
input rows, before any are dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tillstar.operators.literals import quoted

DROP = "drop"
WARN = "warn"

REPORT_COLUMNS = (
    "table_name string, rule_name string, action string, passed bigint, failed bigint"
)


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str

    def __post_init__(self):
        if self.action not in (DROP, WARN):
            raise ValueError(f"Rule {self.name} has the unknown action {self.action!r}")


@dataclass(frozen=True)
class QualityCounts:
    """Data quality metrics for one table. A row counts at most once, as either dropped or warned."""

    rows_read: int
    rows_dropped: int
    rows_warned: int
    failures: dict[Rule, int]

    def saved(self) -> dict:
        """Return the counts as a JSON-serializable dict."""
        failures = [[astuple(rule), failed] for rule, failed in self.failures.items()]
        return {
            "rows": [self.rows_read, self.rows_dropped, self.rows_warned],
            "failures": failures,
        }

    @classmethod
    def restored(
        cls, serialized: Mapping, rules: Sequence[Rule]
    ) -> "QualityCounts | None":
        """Deserialize saved counts, or return None if they were computed with different rules."""
        failures = {
            Rule(*rule_fields): failed for rule_fields, failed in serialized["failures"]
        }
        return (
            cls(*serialized["rows"], failures)
            if list(failures) == list(rules)
            else None
        )

    def report_rows(self, table_name: str) -> list[dict]:
        """Return one row per rule, with the same columns as `build_rule_report`."""
        return [
            {
                "table_name": table_name,
                "rule_name": rule.name,
                "action": rule.action,
                "passed": self.rows_read - failed,
                "failed": failed,
            }
            for rule, failed in self.failures.items()
        ]


class QualityGate:
    """Enforces rules as a table is written and counts failures in the same pass."""

    def __init__(
        self, rules: Sequence[Rule], previous_counts: QualityCounts | None = None
    ):
        """`previous_counts` holds the counts from earlier loads into the table."""
        self._rules = rules
        self._earlier = previous_counts or QualityCounts(
            0, 0, 0, dict.fromkeys(rules, 0)
        )
        self._observation = Observation()

    def admit(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every drop rule.

        Write the result without another shuffle: Spark only avoids double-counting rows from
        retried tasks in a job's final stage.
        """
        fails_drop = _fails_any(self._rules, DROP)
        fails_warn = _fails_any(self._rules, WARN)
        observed_df = df.observe(
            self._observation,
            count_if(fails_drop).alias("rows_dropped"),
            count_if(fails_warn & ~fails_drop).alias("rows_warned"),
            *_rule_count_columns(self._rules),
        )
        return drop_failing(observed_df, self._rules)

    def counts(self) -> QualityCounts:
        """Return the cumulative counts, available once the output of `admit` has been written."""
        metrics = self._observation.get
        previous = self._earlier
        return QualityCounts(
            previous.rows_read + metrics["rows_read"],
            previous.rows_dropped + metrics["rows_dropped"],
            previous.rows_warned + metrics["rows_warned"],
            {
                rule: previous.failures[rule] + metrics[_failure_column(rule)]
                for rule in self._rules
            },
        )


def one_of(column: str, values: Sequence[str]) -> str:
    """Build a SQL predicate checking that `column` exactly matches one of `values`."""
    return f"{column} IN ({', '.join(map(quoted, values))})"


def drop_failing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every drop rule, using a filter that allows predicate pushdown."""
    return df.where(_passes_all(rules, DROP))


def fails_drop_rule(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true when a row fails at least one drop rule."""
    return _fails_any(rules, DROP)


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule], table_name: str
) -> DataFrame:
    """Count the passed and failed rows for each rule in a single pass over `df`."""
    rule_structs = [
        struct(
            lit(table_name).alias("table_name"),
            lit(rule.name).alias("rule_name"),
            lit(rule.action).alias("action"),
            expr(f"rows_read - {_failure_column(rule)} AS passed"),
            expr(f"{_failure_column(rule)} AS failed"),
        )
        for rule in rules
    ]
    return df.agg(*_rule_count_columns(rules)).select(inline(array(*rule_structs)))


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, with their `failed_rules` and the resulting `action`."""
    failed_rules = concat_ws(
        ",", *(when(_fails(rule.predicate), rule.name) for rule in rules)
    )
    action = when(fails_drop_rule(rules), DROP).otherwise(WARN)
    violations_df = df.where(_fails_any(rules, DROP, WARN))
    return violations_df.withColumns({"failed_rules": failed_rules, "action": action})


def require_convertible(
    df: DataFrame, conversions: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Add checks that raise on evaluation if a conversion would turn a non-null value into null."""

    def validate_column(col_name: str) -> Column:
        value = col(col_name)
        conversion_failed = value.isNotNull() & conversions[col_name](value).isNull()
        error_message = concat(lit(f"Cannot read {col_name}: "), value.cast("string"))
        return when(conversion_failed, raise_error(error_message)).otherwise(value)

    return df.withColumns(
        {col_name: validate_column(col_name) for col_name in conversions}
    )


def _passes_all(rules: Sequence[Rule], *actions: str) -> str:
    return (
        " AND ".join(f"({rule.predicate})" for rule in rules if rule.action in actions)
        or "true"
    )


def _fails_any(rules: Sequence[Rule], *actions: str) -> Column:
    return _fails(_passes_all(rules, *actions))


def _fails(predicate: str) -> Column:
    return expr(f"({predicate}) IS NOT TRUE")


def _failure_column(rule: Rule) -> str:
    return f"failed_{rule.name}"


def _rule_count_columns(rules: Sequence[Rule]) -> list[Column]:
    failure_counts = [
        count_if(_fails(rule.predicate)).alias(_failure_column(rule)) for rule in rules
    ]
    return [count("*").alias("rows_read"), *failure_counts]
