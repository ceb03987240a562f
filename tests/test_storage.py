"""Tests for stored tables: writes are atomic and visible to other sessions."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.exports import create_dataframe, timestamp_at_day
from tests.support.failures import failing_write
from tillstar.concurrency import run_concurrently
from tillstar.operators.changes import (
    ChangeFeed,
    merge_history,
    init_ledger,
    upsert,
    visible_rows,
)
from tillstar.storage import ledgers
from tillstar.storage.filesystem import Location
from tillstar.storage.lakehouse import BRONZE, GOLD, Lakehouse
from tillstar.storage.scratch import Workspace, new_scratch_path

STATE_SCHEMA = "key int, changed_at timestamp"
FEED = ChangeFeed(("key",), "changed_at")


def make_numbers_df(spark, *values):
    return create_dataframe(
        spark, "n int, part int", [(value, value % 2) for value in values]
    )


def collect_sorted_values(df):
    return sorted(value for (value,) in collect_tuples(df.select("n")))


def list_superseded_folders(table):
    return [
        folder.removeprefix(f"{table.location}/")
        for folder in table.superseded_folders()
    ]


@pytest.fixture
def table(lakehouse):
    return lakehouse.table(GOLD, "numbers")


def test_replace_updates_rows_and_comment_and_preserves_snapshots(spark, table):
    table.replace(make_numbers_df(spark, 1, 2), "First")
    old_snapshot_df = table.snapshot()
    table.replace(make_numbers_df(spark, 3), "The owner's second")
    assert collect_sorted_values(spark.table(table.name)) == [3]
    assert spark.catalog.getTable(table.name).description == "The owner's second"
    assert collect_sorted_values(old_snapshot_df) == [1, 2]
    assert list_superseded_folders(table) == ["load_number=1"]


def test_failed_write_leaves_rows_and_source_offset_unchanged(spark, table):
    table.append(make_numbers_df(spark, 1), "Numbers", position={"source": 1})
    with pytest.raises(SparkRuntimeException, match="made-up bad row"):
        failing_df = make_numbers_df(spark, 2).withColumn(
            "n", raise_error("made-up bad row").cast("int")
        )
        table.replace(failing_df, "Numbers")
    with failing_write("gold/numbers"):
        table.append(make_numbers_df(spark, 3), "Numbers", position={"source": 2})
    assert (collect_sorted_values(table.read()), table.position("source")) == ([1], 1)

    table.append(make_numbers_df(spark, 3), "Numbers", position={"source": 2})
    assert (collect_sorted_values(table.read()), table.position("source")) == (
        [1, 3],
        2,
    )
    assert list_superseded_folders(table)[-1] == f"load_number={table.state().load - 1}"


def test_table_sees_writes_from_another_job(spark, lakehouse, table):
    table.append(make_numbers_df(spark, 1), "Numbers")
    Lakehouse(spark, str(lakehouse.root)).table(GOLD, "numbers").append(
        make_numbers_df(spark, 2), "Numbers"
    )
    table.append(make_numbers_df(spark, 3), "Numbers")
    assert (
        collect_sorted_values(table.read())
        == collect_sorted_values(table.snapshot())
        == [1, 2, 3]
    )


def test_append_cost_does_not_grow_with_load_count(spark, table):
    def append_and_count_path_joins():
        with patch.object(
            Location, "__truediv__", autospec=True, side_effect=Location.__truediv__
        ) as path_join_spy:
            table.append(make_numbers_df(spark, 1), "Numbers", ["part"])
        return path_join_spy.call_count

    path_join_counts = [append_and_count_path_joins() for _ in range(9)]
    assert len(set(path_join_counts[2:])) == 1
    state_files = Path(str(table.location).removeprefix("file:")).glob("*/_state.json")
    assert len({state_file.stat().st_size for state_file in state_files}) == 1


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_replace_from_another_job_preserves_catalog_entry(
    spark, lakehouse, table, partition_by
):
    table.replace(make_numbers_df(spark, 1, 2), "First", partition_by)
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('steward' = 'sales')")
    reopened_table = Lakehouse(spark, str(lakehouse.root)).table(GOLD, "numbers")
    reopened_table.replace(make_numbers_df(spark, 3), "Second", partition_by)
    assert collect_sorted_values(spark.table(table.name)) == [3]
    assert spark.catalog.getTable(table.name).description == "Second"
    assert ("steward", "sales") in collect_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )


def test_appended_loads_can_be_read_incrementally_until_replace(spark, table):
    table.replace(make_numbers_df(spark, 1, 2, 3), "Numbers", ["part"])
    table.append(make_numbers_df(spark, 4), "Numbers", ["part"])
    assert collect_sorted_values(table.scan(loads=table.state().added_after(1))) == [4]

    table.replace(make_numbers_df(spark, 5), "Numbers", ["part"])
    assert (
        collect_sorted_values(table.read())
        == collect_sorted_values(table.snapshot())
        == [5]
    )
    assert table.state().added_after(2) is None


def test_compaction_preserves_rows_and_source_offset(spark, table):
    for value in range(3):
        table.append(
            make_numbers_df(spark, value), "Numbers", ["part"], {"source": value}
        )
    table.compact()
    assert (collect_sorted_values(table.read()), table.position("source")) == (
        [0, 1, 2],
        2,
    )
    assert len(table.superseded_folders()) == 3


def test_append_rejects_schema_mismatch(spark, table):
    table.append(make_numbers_df(spark, 1), "Numbers")
    with pytest.raises(ValueError, match="columns"):
        table.append(make_numbers_df(spark, 2).drop("part"), "Numbers")


def test_replace_does_not_drop_managed_table_with_same_name(spark, lakehouse, table):
    spark.sql(f"CREATE SCHEMA {lakehouse.name}_gold")
    make_numbers_df(spark, 7).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not an external table"):
        table.replace(make_numbers_df(spark, 1), "Numbers")
    assert collect_sorted_values(spark.table(table.name)) == [7]


def test_register_restores_missing_catalog_entries(spark, lakehouse, table):
    table.append(make_numbers_df(spark, 1, 2), "Numbers", ["part"])
    spark.sql(f"DROP TABLE {table.name}")
    reopened_lakehouse = Lakehouse(spark, str(lakehouse.root))
    assert collect_sorted_values(reopened_lakehouse.snapshot(GOLD, "numbers")) == [1, 2]
    assert not spark.catalog.tableExists(table.name)
    reopened_lakehouse.register()
    assert collect_sorted_values(spark.table(table.name)) == [1, 2]


@pytest.mark.parametrize("how", [upsert, merge_history])
def test_merge_write_size_is_proportional_to_batch_size(shuffling, how):
    def make_states_df(key_step, days):
        changed_at_expr = f"timestamp_seconds({days} * 86400) AS changed_at"
        return shuffling.range(0, 10_000, key_step).selectExpr(
            "int(id) AS key", changed_at_expr, f"{days} AS value"
        )

    initial_df = make_states_df(1, 0)
    if how is merge_history:
        initial_df = initial_df.selectExpr(
            "*", "changed_at AS __START_AT", "timestamp(NULL) AS __END_AT"
        )
    table = Lakehouse.scratch(shuffling).ledger_table(BRONZE, "states")
    table.create(initial_df, FEED.keys, "States")
    batches = [
        make_states_df(100, day).withColumn("change_id", lit(day)) for day in (2, 1)
    ]
    for batch_df in batches:
        table.merge(batch_df, FEED, how)
        assert table.ledger.scan(loads=[table.ledger.state().load]).count() <= 300
    expected_df = visible_rows(
        how(init_ledger(initial_df), batches[0].union(batches[1]), FEED).ledger
    )
    assert_same_rows(table.read(), expected_df)
    assert_same_rows(table.snapshot(), expected_df)


def test_ledger_is_compacted_at_load_threshold(spark, lakehouse):
    table = lakehouse.ledger_table(BRONZE, "states")
    table.create(
        create_dataframe(
            spark, STATE_SCHEMA, [(None, timestamp_at_day(0)), (9, timestamp_at_day(0))]
        ),
        FEED.keys,
        "States",
    )
    with patch.object(ledgers, "_MOST_LOADS", 3):
        for day in (1, 2, 5, 3):
            table.merge(
                create_dataframe(
                    spark,
                    f"change_id bigint, {STATE_SCHEMA}",
                    [(day, 7, timestamp_at_day(day))],
                ),
                FEED,
                upsert,
                {"day": day},
            )
    assert_same_rows(
        spark.table(table.name),
        [
            (None, timestamp_at_day(0)),
            (9, timestamp_at_day(0)),
            (7, timestamp_at_day(5)),
        ],
    )
    assert (table.ledger.snapshot().count(), table.ledger.position("day")) == (3, 3)


def test_workspace_deletes_temp_tables_and_restores_session_config(spark):
    original_conf = dict(spark.conf.getAll)
    with Workspace(spark, "any", release_shuffles=True) as workspace:
        stored_df, count = workspace.store_counted(spark.range(9).repartition(2))
        files = [Path(file.removeprefix("file:")) for file in stored_df.inputFiles()]
        assert count == stored_df.count() == 9
    assert files and not any(file.exists() for file in files)
    assert spark.conf.getAll == original_conf


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(9).count())]
        )
    assert results == [9]
