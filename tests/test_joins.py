"""Tests that balanced joins match regular joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import count_distinct, length, lit, spark_partition_id

from tests.support.compare import assert_same_rows
from tillstar.operators.joins import balanced_join, prefilter_by_keys
from tillstar.operators.sizes import fits_broadcast, input_bytes, is_small
from tillstar.operators.skew import HotKeys, count_distinct_in_groups, planning_sample


def make_keyed_rows(spark, id_column, num_rows, key):
    """Create `num_rows` rows with a sequential `id_column` and a join key from the SQL expression `key`."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"{key} AS key", f"id AS {id_column}"
    )


@pytest.fixture
def unmerged(shuffling):
    """Return a session that does not coalesce shuffle partitions, so their sizes can be measured."""
    session = shuffling.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_regular_join(shuffling, how):
    # Key 0 is hot on the left, 1 on the right, 2 on both, and -1 is hot but has no match.
    left_key = "CASE id % 6 WHEN 0 THEN 0 WHEN 1 THEN 2 WHEN 2 THEN NULL WHEN 3 THEN -1 ELSE id - 3 END"
    right_key = "CASE id % 4 WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN NULL ELSE id END"
    left = make_keyed_rows(shuffling, "a", 420, left_key)
    right = make_keyed_rows(shuffling, "b", 280, right_key)
    assert len(HotKeys.find(left, ["key"]).pieces) == 4
    assert_same_rows(
        balanced_join(left, right, "key", how, ["a"]), left.join(right, "key", how)
    )


def test_composite_join_keys_with_special_characters(shuffling):
    key_expr = "CASE WHEN id % 2 = 0 THEN 'a \"b\\\\ दु' ELSE CAST(id AS string) END"
    left = make_keyed_rows(shuffling, "a", 400, key_expr).withColumn(
        "day", lit("2026-01-31").cast("date")
    )
    right = left.select("key", "day").distinct().withColumn("b", length("key"))
    joined_df = balanced_join(left, right, ["key", "day"], unique="right")
    assert_same_rows(joined_df, left.join(right, ["key", "day"], "left"))


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_split_across_partitions(unmerged, hot_side):
    skewed_df = make_keyed_rows(unmerged, "a", 9000, "if(id % 2 = 0, 0, id % 900)")
    uniform_df = make_keyed_rows(unmerged, "b", 900, "id")
    left, right = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    assert largest_partition_share(left.join(right, "key", "left")) > 0.5
    assert (
        largest_partition_share(
            balanced_join(left, right, "key", "left", [left.columns[1]])
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "threshold, trust_size, strategy",
    [
        ("8k", True, "ShuffledHashJoin"),
        ("1k", True, "SortMergeJoin"),
        ("1m", False, "SortMergeJoin"),
    ],
)
def test_hash_join_is_used_only_when_build_side_is_known_to_fit(
    spark, capsys, threshold, trust_size, strategy
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    left = make_keyed_rows(session, "a", 900, "if(id % 2 = 0, 0, id)")
    right = make_keyed_rows(session, "b", 900, "if(id % 3 = 1, 1, id)")
    joined_df = balanced_join(left, right, "key", "left", ["a"], trust_size=trust_size)
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(joined_df, left.join(right, "key", "left"))


def test_count_distinct_avoids_partition_skew(unmerged):
    df = make_keyed_rows(
        unmerged, "a", 900, "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 100 END"
    )
    partition_shares = []

    def explode_groups(input_df):
        partition_shares.append(largest_partition_share(input_df))
        return input_df.selectExpr("*", "explode(array(a % 3, 10 + a % 7)) AS group")

    actual_df = count_distinct_in_groups(df, "key", explode_groups, ["group"])
    assert partition_shares[0] < 0.3
    assert_same_rows(
        actual_df,
        explode_groups(df).groupBy("group").agg(count_distinct("key").alias("count")),
    )


def test_full_outer_join_is_rejected(spark):
    df = make_keyed_rows(spark, "a", 1, "id")
    with pytest.raises(ValueError, match="full"):
        balanced_join(df, df, "key", "full")


def test_prefilter_is_skipped_when_it_requires_shuffle(spark, shuffling):
    for session, expected in ((spark, 3), (shuffling, 10)):
        df = make_keyed_rows(session, "a", 10, "id")
        keys_df = make_keyed_rows(session, "b", 3, "id")
        assert prefilter_by_keys(df, keys_df, ["key"]).count() == expected


@pytest.mark.parametrize(
    "threshold, fits", [("8000", True), ("8K", True), ("7kb", False), ("-1", False)]
)
def test_size_checks_use_broadcast_threshold(spark, threshold, fits):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = session.range(1000)
    assert input_bytes(df) == 8000
    assert fits_broadcast(df) == is_small(session.range(100)) == fits
    assert not is_small(df)


def test_planning_sample_size_is_bounded(spark):
    small_count, large_count = (
        planning_sample(spark.range(num_rows)).count() for num_rows in (10**6, 10**8)
    )
    assert large_count == pytest.approx(small_count, rel=0.05)
