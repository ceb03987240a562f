"""The silver job's summary and the quarantine table in plain SQL."""

from tillstar.plans.quality_sql import CLEANED_SQL_BY_TABLE, FAILURE_PREDICATES


def _build_failure_predicate(table: str, action: str) -> str:
    return f"({' OR '.join(FAILURE_PREDICATES[table, action].values())})"


SILVER_REFRESH_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_read,
           count(*) FILTER ({_build_failure_predicate(table, "drop")}) AS rows_dropped,
           rows_read - rows_dropped AS rows_written,
           count(*) FILTER ({_build_failure_predicate(table, "warn")} AND NOT {_build_failure_predicate(table, "drop")}) AS rows_warned
    FROM ({cleaned_sql})
    """ for table, cleaned_sql in CLEANED_SQL_BY_TABLE.items())

_FAILED_RULES_SQL = ", ".join(
    f"CASE WHEN {predicate} THEN '{rule}' END"
    for action in ("drop", "warn")
    for rule, predicate in FAILURE_PREDICATES["transactions", action].items()
)

TRANSACTION_QUARANTINE_SQL = f"""
SELECT received.* EXCLUDE (_rescued_data, _ingestion_timestamp),
       concat_ws(',', {_FAILED_RULES_SQL}) AS failed_rules,
       if({_build_failure_predicate("transactions", "drop")}, 'drop', 'warn') AS action
FROM ({CLEANED_SQL_BY_TABLE["transactions"]}) WHERE failed_rules <> ''
"""
