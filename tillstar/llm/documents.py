"""Helpers for joining corpus-wide findings back to their documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)

# Rows are keyed by id and text hash, so ids may be duplicated or null.
KEY_COLUMNS = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant long"

# The value of `doc` for a null id. It sorts after all other ids.
NULL_ID_SENTINEL = (1 << 63) - 1


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the `KEY_COLUMNS`, `text` and any `extra_cols` for each document."""
    return docs.select(
        *(value.alias(name) for name, value in _key_expressions().items()),
        "text",
        *extra_cols,
    )


def is_sampled(population: int, wanted: int) -> Column:
    """Return a predicate that samples about `wanted` of `population` rows by id hash.

    Every row is selected if `population` is at most `wanted`.
    """
    return pmod(xxhash64(col("doc_id").cast("long")), lit(max(population, 1))) < wanted


def unused_column_prefix(df: DataFrame, prefix: str) -> str:
    """Prepend underscores to `prefix` until no column name in `df` starts with it."""
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix = f"_{prefix}"
    return prefix


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Mapping[str, Column]], Mapping[str, Column]],
    **extra_keys: Column,
) -> DataFrame:
    """Left join `findings` to `docs` and add the columns that `build_columns` derives from them.

    `findings` must have at most one row per `KEY_COLUMNS` and `extra_keys`; its columns are null for
    unmatched documents. It grows with the corpus, so it is not broadcast, but it is much smaller
    than the texts, so it is the build side of a shuffle hash join.
    """
    prefix = unused_column_prefix(docs, "found_")
    keys = _key_expressions() | extra_keys
    left_keys = {f"{prefix}own_{name}": value for name, value in keys.items()}
    renamed = findings.toDF(*(prefix + name for name in findings.columns))
    finding_cols = {name: col(prefix + name) for name in findings.columns}
    join_conditions = [
        col(left_key) == finding_cols[name] for left_key, name in zip(left_keys, keys)
    ]
    joined = docs.withColumns(left_keys).join(
        renamed.hint("shuffle_hash"), join_conditions, "left"
    )
    return joined.withColumns(dict(build_columns(finding_cols))).drop(
        *left_keys, *renamed.columns
    )


def diff_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each `doc_id` whose texts were changed or dropped, with its `action` and `n_chars_lost`.

    The action is `dropped` if no row with the id remains, otherwise `changed`. Rows with the same
    id, including null, are compared as a group. Only hashes and lengths are shuffled.
    """

    def summarise(docs: DataFrame, is_after: bool) -> DataFrame:
        return docs.select(
            "doc_id",
            xxhash64("text").alias("variant"),
            coalesce(length("text"), lit(0)).alias("n_chars"),
            lit(is_after).alias("is_after"),
        )

    return (
        summarise(before, False)
        .union(summarise(after, True))
        .groupBy("doc_id", "variant", "n_chars")
        .agg(
            expr("sum(if(is_after, -1, 1))").alias("rows_lost"),
            bool_or("is_after").alias("is_left"),
        )
        .groupBy("doc_id")
        .agg(
            expr("if(bool_or(is_left), 'changed', 'dropped')").alias("action"),
            expr("sum(rows_lost * n_chars)").alias("n_chars_lost"),
            expr("bool_or(rows_lost != 0)").alias("differs"),
        )
        .where("differs")
        .drop("differs")
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, evaluating the struct only once."""
    temp_col = unused_column_prefix(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.fieldNames()
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def _key_expressions() -> dict[str, Column]:
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        "variant": xxhash64("text"),
    }
