"""Tests that results are unchanged by task retries, such as those caused by executor loss."""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id, udf

from tillstar.operators.joins import balanced_join
from tillstar.operators.quality import DROP, WARN, QualityGate, Rule
from tillstar.session import build_session
from tillstar.storage.lakehouse import SILVER


def test_task_retry_does_not_duplicate_rows_or_quality_counts(spark, lakehouse):
    @udf("bigint")
    def fail_on_first_attempt(value):
        if value % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return value

    df = spark.range(2000, numPartitions=2).select(
        fail_on_first_attempt("id").alias("n")
    )
    quality_gate = QualityGate(
        [Rule("even", "n % 2 = 0", DROP), Rule("low", "n < 1500", WARN)]
    )
    table = lakehouse.table(SILVER, "numbers")
    table.replace(quality_gate.admit(df), "Even numbers")

    counts = quality_gate.counts()
    assert (counts.rows_read, counts.rows_dropped, counts.rows_warned) == (
        2000,
        1000,
        250,
    )
    assert sorted(row.n for row in table.read().collect()) == list(range(0, 2000, 2))


def join_before_and_after_losing_a_shuffle_file(folder):
    """Collect a skewed join before and after deleting a shuffle file.

    Return both results, including partition IDs, and whether a shuffle file was regenerated.
    """
    os.environ["SPARK_LOCAL_DIRS"] = str(folder)
    spark_conf = {
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }

    def list_shuffle_files():
        return set(folder.glob("blockmgr-*/*/shuffle_*.data"))

    with build_session("local[2]", spark_conf) as spark:
        sales_df = spark.range(3000, numPartitions=4).selectExpr(
            "if(id % 2 = 0, 0, id % 50) AS key", "id"
        )
        lookup_df = spark.range(50, numPartitions=1).selectExpr(
            "id AS key", "-id AS name"
        )
        joined_df = balanced_join(sales_df, lookup_df, "key", "left", ["id"]).select(
            "*", spark_partition_id()
        )
        existing_files = list_shuffle_files()
        rows_before = sorted(map(tuple, joined_df.collect()))
        max(
            list_shuffle_files() - existing_files, key=lambda file: file.stat().st_size
        ).unlink()
        remaining_files = list_shuffle_files()
        rows_after = sorted(map(tuple, joined_df.collect()))
        return rows_before, rows_after, bool(list_shuffle_files() - remaining_files)


def test_hot_key_partitioning_is_deterministic_after_shuffle_file_loss(tmp_path):
    # Spark treats an executor with a missing shuffle file as lost, so isolate it from other tests.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(join_before_and_after_losing_a_shuffle_file, tmp_path)
        rows_before, rows_after, was_regenerated = future.result()
    assert was_regenerated
    assert len(rows_before) == 3000 and rows_after == rows_before
