"""Approximate quantiles and frequent items per group, using sketches of bounded size.

Each task builds partial sketches of its own rows. A group's sketches are merged in two stages, so
no single task has to read a sketch from every input partition.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tillstar.operators.skew import salt

_MERGE_SALT_BUCKETS = 512

# The rank error of a KLL sketch is about 2.3 / k^0.97; this k keeps it near 0.02%.
_KLL_K = 16_384

# The count error of a frequent-items sketch with m slots is at most 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles and the exact `count`, `min` and `max` of `value_col` per group.

    `value_col` must be an integer column, and nulls are ignored. `quantiles` maps output column
    names to probabilities. Each estimate is a value present in the input.
    """
    partial_df = _group_with_salt(df.where(col(value_col).isNotNull()), group_col).agg(
        count("*").alias("count"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
        kll_sketch_agg_bigint(value_col, _KLL_K).alias("sketch"),
    )
    merged_df = partial_df.groupBy(group_col).agg(
        F.sum("count").alias("count"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch"),
    )
    estimates = {
        col_name: kll_sketch_get_quantile_bigint("sketch", lit(probability))
        for col_name, probability in quantiles.items()
    }
    return merged_df.withColumns(estimates).drop("sketch")


def frequent_items(
    df: DataFrame,
    group_col: str,
    item_col: str,
    guaranteed_support: float,
    min_support: float,
) -> DataFrame:
    """Find the frequent non-null items in each group, with `approx_rows` and exact `group_rows`.

    Support is an item's fraction of its group's rows. Items at or above `guaranteed_support` are
    always reported, and items below `min_support` never are. The count error, as a fraction of the
    group's rows, is less than half the gap between the two thresholds.
    """
    error_margin = (guaranteed_support - min_support) / 2
    max_candidates = math.ceil(1 / min_support)
    sketch_size = lit(
        max(max_candidates, math.ceil(_FREQUENT_ITEMS_ERROR / error_margin))
    )
    partial_df = _group_with_salt(df.where(col(item_col).isNotNull()), group_col).agg(
        count("*").alias("group_rows"),
        call_function("approx_top_k_accumulate", col(item_col), sketch_size).alias(
            "sketch"
        ),
    )
    merged_df = partial_df.groupBy(group_col).agg(
        F.sum("group_rows").alias("group_rows"),
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(max_candidates)
    )
    candidates_df = merged_df.select(
        group_col, inline(top_items).alias(item_col, "approx_rows"), "group_rows"
    )
    return candidates_df.where(
        col("approx_rows") >= col("group_rows") * (min_support + error_margin)
    )


def _group_with_salt(df: DataFrame, group_col: str):
    return df.withColumn("_branch", salt(lit(_MERGE_SALT_BUCKETS), ())).groupBy(
        group_col, "_branch"
    )
