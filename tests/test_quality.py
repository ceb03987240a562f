import pytest

from tests.support.compare import assert_same_rows
from tests.support.exports import create_dataframe
from tillstar.operators.quality import (
    DROP,
    WARN,
    QualityGate,
    Rule,
    one_of,
    build_rule_report,
    find_violations,
)

RULES = (
    Rule("has_id", "id IS NOT NULL", DROP),
    Rule("positive", "amount > 0", WARN),
    Rule("known_mode", one_of("mode", ["Cash", "Owner's card"]), WARN),
)

EXPECTED_REPORT = [
    ("t", "has_id", DROP, 3, 1),
    ("t", "positive", WARN, 2, 2),
    ("t", "known_mode", WARN, 3, 1),
]


@pytest.fixture
def rows(spark):
    values = [
        (1, 5, "Cash"),
        (2, 5, "Owner's card"),
        (3, None, "cash"),
        (None, -1, "Cash"),
    ]
    return create_dataframe(spark, "id int, amount int, mode string", values)


def test_rule_report_counts_all_rows_and_treats_null_as_failure(rows):
    assert_same_rows(build_rule_report(rows, RULES, "t"), EXPECTED_REPORT)


def test_quality_gate_filters_and_counts_in_one_pass(rows):
    gate = QualityGate(RULES)
    assert sorted(row["id"] for row in gate.admit(rows).collect()) == [1, 2, 3]
    counts = gate.counts()
    assert (counts.rows_read, counts.rows_dropped, counts.rows_warned) == (4, 1, 1)
    assert [tuple(row.values()) for row in counts.report_rows("t")] == EXPECTED_REPORT


def test_violations_list_failed_rules(rows):
    violations_df = find_violations(rows, RULES).select("id", "failed_rules", "action")
    assert_same_rows(
        violations_df,
        [(3, "positive,known_mode", WARN), (None, "has_id,positive", DROP)],
    )


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError, match="ignore"):
        Rule("any", "true", "ignore")
