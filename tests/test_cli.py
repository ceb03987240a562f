"""Tests for the CLI and the settings file."""

from datetime import date

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.exports import append_export_file, timestamp_at_day, write_export
from tests.support.tills import write_till_file, make_sale_line
from tillstar.cli import main
from tillstar.config import Installation
from tillstar.plans.tiles_sql import TOP_PRODUCTS_SQL
from tillstar.sources.schemas import CHANGE_FEEDS
from tillstar.streaming.live import STREAMS


def make_settings_toml(folder):
    feeds = "".join(
        f'{name} = {{ path = "{folder}/{name}" }}\n' for name in CHANGE_FEEDS
    )
    return f"""
        root = "{folder}/lakehouse"
        name = "shop"
        calendar = {{ first = 2026-01-01, last = 2027-12-31 }}
        sources.till_files = "{folder}/tills"
        [sources.feeds]
        {feeds}
    """


@pytest.fixture(scope="module")
def settings(spark, tmp_path_factory):
    """Create an installation, load two sales in its first daily run, and return its settings path."""
    folder = tmp_path_factory.mktemp("shop")
    settings_path = folder / "shop.toml"
    settings_path.write_text(make_settings_toml(folder))
    for name in CHANGE_FEEDS:
        (folder / name).mkdir()
    write_till_file(
        folder / "tills",
        "1.csv",
        make_sale_line("1", day="02-Jan-2027"),
        make_sale_line("2"),
    )
    main(["daily", str(settings_path)], spark)
    return settings_path


def test_ask_queries_new_installation(spark, settings, capsys):
    root = f"{settings.parent}/lakehouse"
    query_args = ["revenue", "order count", "--by", "date"]
    main(
        [
            "ask",
            root,
            *query_args,
            "--formatted",
            "--where",
            "is weekend=true",
            "year=2027",
        ],
        spark,
    )
    assert "|2027-01-02|₹20.00|1|" in capsys.readouterr().out.replace(" ", "")


def test_ask_supports_comparison_filters_and_pricing_measures(spark, settings, capsys):
    query_args = [
        "count",
        "largest sale",
        "--where",
        "price>=10.5",
        "year<2027",
        "channel!=Online",
    ]
    main(["ask", f"{settings.parent}/lakehouse", *query_args], spark)
    assert "|1|20.00|" in capsys.readouterr().out.replace(" ", "")


def test_query_accepts_only_supported_date_options(spark, settings, capsys):
    command = ["query", "metric_query_last_month", f"{settings.parent}/lakehouse"]
    main([*command, "--run-date", "2027-02-10"], spark)
    assert "|Store|1|20.00|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(SystemExit):
        main([*command, "--between", "2027-01-01", "2027-01-31"], spark)
    assert "takes no period" in capsys.readouterr().err


def test_each_stream_populates_its_live_table(spark, settings, tmp_path):
    initial_export = write_export(
        tmp_path, transactions=[{"transaction_id": "0", "product_id": "P1"}]
    )
    live_settings = tmp_path / "live.toml"
    live_settings.write_text(
        f'sources.opening_tables = "{initial_export}"\n{settings.read_text()}'
    )
    change = {"change_id": 1, "is_delete": False, "product_id": "P1", "store_id": "S1"}
    out_of_stock = {
        "inventory_id": "I1",
        "stock_quantity": 0,
        "last_stock_update": timestamp_at_day(1),
    }
    for name, values in (
        ("inventory_changes", out_of_stock),
        ("product_changes", {"updated_at": timestamp_at_day(1)}),
    ):
        append_export_file(settings.parent / name, name, [{**change, **values}])

    for name in STREAMS:
        main(["stream", str(live_settings), name], spark)
    main(["compact", str(live_settings), "shop_live.fact_sales"], spark)
    expected = dict.fromkeys(
        ["transactions", "fact_sales", "daily_revenue", "unique_transactions"], 3
    )
    expected |= {"rule_counts": 6, "product_catalog": 1, "inventory_alerts": 1}
    assert {
        name: spark.table(f"shop_live.{name}").count() for name in expected
    } == expected


def test_check_headers_rejects_file_with_wrong_columns(spark, tmp_path):
    settings_path = tmp_path / "shop.toml"
    settings_path.write_text(make_settings_toml(tmp_path))
    write_till_file(tmp_path / "tills", "1.csv", make_sale_line("1"))
    main(["check-headers", str(settings_path)], spark)
    (tmp_path / "tills" / "headless.csv").write_text(make_sale_line("2"))
    with pytest.raises(SystemExit, match="wrong columns"):
        main(["check-headers", str(settings_path)], spark)


def test_runs_individual_steps_and_lists_superseded_folders(spark, settings, capsys):
    main(
        ["run", str(settings), "quarantine", "latest-sales", "sketches", "quarantine"],
        spark,
    )
    main(["superseded", str(settings)], spark)
    assert "/silver/transaction_quarantine/load_number=1\n" in capsys.readouterr().out


def test_query_writes_report_to_output_folder(spark, awkward_export, tmp_path):
    output = str(tmp_path / "top")
    main(["query", "top_products", awkward_export, "--output", output], spark)
    assert_matches_sql(spark.read.parquet(output), awkward_export, TOP_PRODUCTS_SQL)


def test_unknown_measure_raises_usage_error(spark, awkward_export, capsys):
    with pytest.raises(SystemExit):
        main(["ask", awkward_export, "profit"], spark)
    assert "No measure is called 'profit'" in capsys.readouterr().err


def test_list_describes_queries_and_measures(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert (
        "  stock_cover: How many days" in stdout
        and "  Total Revenue, revenue, sales" in stdout
    )


def test_reads_database_password_from_environment(monkeypatch):
    # The JDBC URL and password are fake.
    jdbc_config = '{ url = "jdbc:x", table = "t", cursor = "c", password_variable = "SHOP_PASSWORD" }'
    settings_toml = make_settings_toml("/in").replace(
        '{ path = "/in/product_changes" }', jdbc_config
    )
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    installation = Installation.from_toml(settings_toml)
    assert installation.calendar.last == date(2027, 12, 31)
    assert installation.sources.feeds["product_changes"].options == {
        "password": "made-up"
    }
    assert "made-up" not in repr(installation)


@pytest.mark.parametrize("wrong", ["root", "till_files", "account_changes", "path"])
def test_rejects_misspelled_setting(wrong):
    with pytest.raises(ValueError):
        Installation.from_toml(
            make_settings_toml("/in").replace(f"{wrong} =", f"{wrong}x =")
        )
