"""Top-k selection, overall or per group. Each task reduces its rows locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest."""
    value_cols = [column for column in df.columns if column not in keys]
    max_row = max_by(struct(*value_cols), struct(*order_by)).alias("_greatest")
    return (
        df.groupBy(*keys).agg(max_row).select(*keys, "_greatest.*").select(*df.columns)
    )


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows by `order_by`, with a 1-based `rank_col` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group by `order_by`, with a 1-based rank in `rank_col`.

    Spark rewrites the filter as a window group limit before the shuffle, so each task shuffles at
    most `k` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)
