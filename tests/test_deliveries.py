"""Tests for till file audits, using deliberately malformed synthetic files."""

from tests.support.compare import assert_same_rows
from tests.support.tills import HEADER, write_till_file, make_sale_line
from tillstar.functions.text import file_name
from tillstar.jobs.ingest import load_till_files
from tillstar.plans.deliveries import audit_headers, rescued_line_audit


def run_header_audit(spark, input_dir):
    return audit_headers(spark, str(input_dir)).withColumn(
        "_source_file", file_name("_source_file")
    )


def test_headers_are_validated_against_schema(spark, tmp_path):
    price_columns = "selling_price,discount_amount"
    headers = {
        "plain": HEADER,
        "dressed": "\ufeff\n  \n"
        + ", ".join(f'"{name.upper()}"' for name in HEADER.split(",")),
        "longer": f"{HEADER},coupon",
        "swapped": HEADER.replace(price_columns, "discount_amount,selling_price"),
        "renamed": HEADER.replace("store_id", "shop"),
    }
    for name, header in headers.items():
        (tmp_path / name).write_text(
            f"{header}\n{make_sale_line('1')}\n\n", encoding="utf-8"
        )
    (tmp_path / "empty").touch()
    assert_same_rows(
        run_header_audit(spark, tmp_path),
        [
            ("plain", 1, "", "", "", True),
            ("dressed", 1, "", "", "", True),
            ("longer", 1, "", "coupon", "", True),
            ("swapped", 1, "", "", price_columns, False),
            ("renamed", 1, "store_id", "shop", "", False),
        ],
    )


def test_file_split_across_partitions_has_one_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    write_till_file(
        tmp_path, "large.csv", *(make_sale_line(str(i)) for i in range(200))
    )
    assert_same_rows(
        run_header_audit(session, tmp_path), [("large.csv", 200, "", "", "", True)]
    )


def test_rescued_line_audit_reports_field_counts_and_invalid_values(
    spark, lakehouse, tmp_path
):
    malformed_lines = [
        "short,A,P",
        '"2,b",A,P,S,two,"1,299.00",,t,m,c',
        "long,A,P,S,1,2,n/a,t,m,c,extra",
    ]
    write_till_file(tmp_path, "1.csv", make_sale_line("fits"), *malformed_lines)
    load_till_files(lakehouse, str(tmp_path))
    assert_same_rows(
        rescued_line_audit(spark, str(lakehouse.root)).drop("_source_file"),
        [
            ("short", 3, None, None, None),
            ("2,b", 10, "two", "1,299.00", None),
            ("long", 11, None, None, "n/a"),
        ],
    )
