"""Tests for exactly-once ingestion of till files, CRM extracts and database tables."""

import json
import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.exports import timestamp_at_day
from tests.support.failures import failing_write, remove_last_checkpoint_commit
from tests.support.tills import write_till_file, make_sale_line
from tillstar.functions.text import file_name
from tillstar.jobs.ingest import (
    DEALS,
    import_bronze,
    load_changes,
    load_till_files,
)
from tillstar.plans.deliveries import rescued_line_audit
from tillstar.sources.extracts import Extract
from tillstar.sources.schemas import CHANGE_FEEDS
from tillstar.sources.till_files import read_pos_files
from tillstar.storage.lakehouse import BRONZE


def load(lakehouse, folder):
    """Load till files and return the counts (new files, new rows, new rescued rows, total table rows)."""
    return collect_tuples(load_till_files(lakehouse, str(folder)))[0]


def test_malformed_lines_are_preserved_in_rescued_data(lakehouse, tmp_path):
    # Synthetic lines; all but the first two are deliberately malformed.
    expected_by_line = {
        '1," A, ""b"" ",P,S,1,2.5,0,t,m,c': ("1", ' A, "b" ', 1, 2.5, "c", False),
        "2,back\\slash,P,S,,,,,,": ("2", "back\\slash", None, None, None, False),
        "3,A,P,S,two,2.5,0,t,m,c": ("3", "A", None, 2.5, "c", True),
        '4,A,P,S,1,"1,299.00",0,t,m,c': ("4", "A", 1, None, "c", True),
        "5,A,P,S,1,2.5,0,t,m,c,extra": ("5", "A", 1, 2.5, "c", True),
        "6,A,P": ("6", "A", None, None, None, True),
    }
    write_till_file(tmp_path, "day 1.csv", "", *expected_by_line)
    assert load(lakehouse, tmp_path) == (1, 6, 4, 6)
    columns = (
        "transaction_id",
        "opportunity_name",
        "quantity",
        "selling_price",
        "sales_channel",
    )
    actual_df = lakehouse.bronze("transactions").where(
        "_ingestion_timestamp IS NOT NULL"
    )
    assert_same_rows(
        actual_df.select(*columns, "_rescued_data", file_name("_source_file")),
        [
            (*values, line if is_malformed else None, "day 1.csv")
            for line, (*values, is_malformed) in expected_by_line.items()
        ],
    )


def test_very_wide_line_is_rescued_in_streaming_and_batch_reads(
    spark, lakehouse, tmp_path
):
    # Synthetic lines: one has too many fields, the other is valid because its commas are quoted.
    wide_line = make_sale_line("1") + "," * 100_000
    quoted_line = make_sale_line("2", '"' + "," * 100_000 + '"')
    write_till_file(tmp_path, "wide.csv", wide_line, quoted_line)
    (tmp_path / "wide header.csv").write_text(
        "," * 100_000 + f"\n{make_sale_line('3')}"
    )
    assert load(lakehouse, tmp_path) == (2, 3, 1, 3)
    for df in (lakehouse.bronze("transactions"), read_pos_files(spark, str(tmp_path))):
        actual_df = df.selectExpr(
            "transaction_id",
            "length(opportunity_name)",
            "sales_channel",
            "_rescued_data",
        )
        assert_same_rows(
            actual_df,
            [
                ("1", 6, "Store", wide_line),
                ("2", 100_000, "Store", None),
                ("3", 6, "Store", None),
            ],
        )
    assert collect_tuples(rescued_line_audit(spark, str(lakehouse.root)))[0][2:] == (
        100_010,
        None,
        None,
        None,
    )


def test_each_file_is_loaded_once_regardless_of_age(lakehouse, tmp_path):
    assert load(lakehouse, tmp_path) == (0, 0, 0, 0)
    write_till_file(tmp_path, "a.csv", make_sale_line("1"), make_sale_line("1"))
    assert load(lakehouse, tmp_path) == (1, 2, 0, 2)
    assert load(lakehouse, tmp_path) == (0, 0, 0, 2)
    write_till_file(tmp_path, "header only.csv")
    os.utime(write_till_file(tmp_path, "old copy.csv", make_sale_line("1")), (1e9, 1e9))
    assert load(lakehouse, tmp_path) == (1, 1, 0, 3)


def test_load_is_exactly_once_on_failure_before_or_after_write(lakehouse, tmp_path):
    write_till_file(tmp_path, "a.csv", make_sale_line("1"))
    load(lakehouse, tmp_path)
    write_till_file(tmp_path, "b.csv", make_sale_line("2"))
    with failing_write("bronze/transactions"):
        load(lakehouse, tmp_path)
    assert load(lakehouse, tmp_path) == (1, 1, 0, 2)
    remove_last_checkpoint_commit(lakehouse.table(BRONZE, "transactions"))
    assert load(lakehouse, tmp_path) == (0, 0, 0, 2)


def test_json_extracts_with_old_modification_times_are_merged(lakehouse, tmp_path):
    feed = Extract(str(tmp_path), CHANGE_FEEDS[DEALS.feed_name], "json")

    def write_extract(change_id, name):
        record = {"change_id": change_id, "Id": "D1", "Name": name}
        path = tmp_path / f"{change_id}.json"
        path.write_text(
            json.dumps({**record, "LastModifiedDate": timestamp_at_day(1).isoformat()})
        )
        return path

    write_extract(1, "First")
    load_changes(lakehouse, DEALS, feed)
    os.utime(write_extract(2, "Renamed"), (1e9, 1e9))
    load_changes(lakehouse, DEALS, feed)
    assert collect_tuples(lakehouse.bronze("opportunity").select("Id", "Name")) == [
        ("D1", "Renamed")
    ]


def test_initial_import_skips_already_imported_tables(
    lakehouse, awkward_export, tmp_path
):
    table_names = ["transactions", DEALS.name]
    import_bronze(lakehouse, awkward_export, table_names)
    import_bronze(lakehouse, str(tmp_path / "retired"), table_names)
    assert [table.state().load for table in lakehouse.stored_tables()] == [1, 1]


def test_missing_source_raises_file_not_found(lakehouse, tmp_path):
    feed = Extract(str(tmp_path / "mistyped.parquet"), CHANGE_FEEDS[DEALS.feed_name])
    with pytest.raises(FileNotFoundError, match="mistyped"):
        load_changes(lakehouse, DEALS, feed)
    with pytest.raises(FileNotFoundError, match="mistyped"):
        lakehouse.mount(BRONZE, DEALS.feed_name, feed.path, feed.columns)


def test_extract_schema_mismatch_fails_load(lakehouse, tmp_path):
    # Synthetic malformed record with a non-numeric Amount.
    (tmp_path / "1.json").write_text('{"change_id": 1, "Id": "D1", "Amount": "much"}')
    with pytest.raises(StreamingQueryException):
        load_changes(
            lakehouse,
            DEALS,
            Extract(str(tmp_path), CHANGE_FEEDS[DEALS.feed_name], "json"),
        )
    assert lakehouse.bronze("opportunity").isEmpty()
