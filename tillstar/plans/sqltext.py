"""SQL string helpers shared by the `_sql` modules.

Each `_sql` module is a DuckDB reference implementation of the corresponding PySpark module, written
for clarity rather than scale. The SQL reads an export folder's files as views of the same names
and omits processing timestamp columns. The tests compare the results of the two implementations.
"""


def with_ctes(query: str, **tables: str) -> str:
    """Wrap `query` in a WITH clause that defines each of `tables` as a named CTE."""
    definitions = ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    return f"WITH {definitions}\nSELECT * FROM ({query})"


def override_tables(query: str, **tables: str) -> str:
    """Rewrite `query` so that references to each of `tables` read from the given SQL instead."""
    referenced_tables = {name: sql for name, sql in tables.items() if name in query}
    for name in referenced_tables:
        query = query.replace(name, f"other_{name}")
    return with_ctes(
        query, **{f"other_{name}": sql for name, sql in referenced_tables.items()}
    )


def trim_spaces(expr: str) -> str:
    return f"trim({expr}, ' ')"


def normalize_name(expr: str) -> str:
    return f"upper({trim_spaces(expr)})"


def title_case(expr: str) -> str:
    words = f"string_split(nullif({trim_spaces(expr)}, ''), ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def cast_price(expr: str) -> str:
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(10, 2))"


def sum_amount(expr: str) -> str:
    return f"CAST(sum({expr}) AS DECIMAL(22, 2))"


def sum_amount_or_zero(expr: str, predicate: str = "true") -> str:
    return f"CAST(coalesce(sum({expr}) FILTER ({predicate}), 0) AS DECIMAL(22, 2))"
