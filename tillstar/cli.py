"""Load, rebuild and query a retail lakehouse."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstar.config import Installation
from tillstar.jobs.daily import load_bronze, run_daily
from tillstar.jobs.dashboard import refresh_dashboard
from tillstar.jobs.gold import (
    refresh_daily_sketches,
    refresh_gold,
    refresh_latest_sales,
)
from tillstar.jobs.semantic import publish_model
from tillstar.jobs.silver import refresh_quarantine, refresh_silver
from tillstar.operators.conditions import Above, Below, Not
from tillstar.operators.metric_model import UnknownTermError
from tillstar.periods import RUN_DATE, Period
from tillstar.plans.deliveries import audit_headers
from tillstar.plans.sales_model import PRICING_MODEL, SALES_MODEL, sales_view
from tillstar.queries import QUERIES, REPORTS, SCENARIOS
from tillstar.session import build_session
from tillstar.streaming.live import STREAMS

# Standalone pipeline steps. Each takes the lakehouse plus the listed `Installation` fields as kwargs.
STEPS = {
    "bronze": (load_bronze, ["sources"]),
    "silver": (refresh_silver, ["strict"]),
    "gold": (refresh_gold, ["calendar"]),
    "model": (publish_model, []),
    "dashboard": (refresh_dashboard, []),
    "quarantine": (refresh_quarantine, []),
    "latest-sales": (refresh_latest_sales, []),
    "sketches": (refresh_daily_sketches, []),
}

_COMPARISONS = {
    "!=": lambda value: Not([value]),
    ">": Above,
    "<": Below,
    ">=": lambda value: Not(Below(value)),
    "<=": lambda value: Not(Above(value)),
}


class UsageError(Exception):
    """Raised when arguments parse successfully but describe an invalid request."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Errors propagate so that a scheduler sees a non-zero exit status."""
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _print_catalog:
        _print_catalog()
        return
    try:
        options.command(spark or build_session(), options)
    except (UnknownTermError, UsageError) as error:
        parser.error(str(error))


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    config = options.settings
    run_daily(
        config.lakehouse(spark),
        config.sources,
        config.calendar,
        options.incremental,
        config.strict,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    lakehouse = options.settings.lakehouse(spark)
    for step, setting_names in map(STEPS.get, options.steps):
        step(
            lakehouse,
            **{name: getattr(options.settings, name) for name in setting_names},
        )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    config = options.settings
    STREAMS[options.name](
        config.lakehouse(spark), config.sources, options.every
    ).awaitTermination()


def _check_headers(spark: SparkSession, options: argparse.Namespace) -> None:
    invalid_headers_df = audit_headers(
        spark, options.settings.sources.till_files
    ).where("NOT binds_correctly")
    if not invalid_headers_df.isEmpty():
        invalid_headers_df.show(truncate=False)
        raise SystemExit("Some till files would be loaded into the wrong columns")


def _compact_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    tables_by_name = options.settings.lakehouse(spark).named_tables()
    if not set(options.tables) <= set(tables_by_name):
        raise UsageError(f"The stored tables are: {', '.join(tables_by_name)}")
    for name in options.tables:
        tables_by_name[name].compact()


def _list_superseded_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    for table in options.settings.lakehouse(spark).stored_tables():
        for folder in table.superseded_folders():
            print(folder)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    optional_args = {"run_date": options.run_date, "period": _parse_period(options)}
    query_kwargs = {name: value for name, value in optional_args.items() if value}
    for name in query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise UsageError(f"{options.name} takes no {name.replace('_', ' ')}")
    _write_or_show(query(spark, options.folder, **query_kwargs), options)


def _query_metrics(spark: SparkSession, options: argparse.Namespace) -> None:
    view = sales_view(spark, options.folder, PRICING_MODEL)
    period = _parse_period(options)
    if period:
        view = view.during(period)
    equality_filters = {}
    for dimension, operator, value in options.where:
        if operator == "=":
            equality_filters.setdefault(
                SALES_MODEL.dimension(dimension).name, []
            ).append(value)
        else:
            view = view.where({dimension: _COMPARISONS[operator](value)})
    result_df = view.query(options.measures, options.by, equality_filters)
    group_columns = result_df.columns[
        : len({SALES_MODEL.dimension(dimension) for dimension in options.by})
    ]
    result_df = result_df.orderBy(*group_columns) if group_columns else result_df
    _write_or_show(
        view.formatted(result_df) if options.formatted else result_df, options
    )


def _print_catalog() -> None:
    _print_descriptions("Steps", {name: step for name, (step, _) in STEPS.items()})
    _print_descriptions("Streams", STREAMS)
    _print_descriptions("Reports", REPORTS)
    _print_descriptions("Trial runs of jobs", SCENARIOS)
    for title, fields in (
        ("Measures", PRICING_MODEL.measures),
        ("Dimensions", SALES_MODEL.groupable),
    ):
        print(f"{title}:")
        for field in fields:
            print(f"  {', '.join((field.name, *field.synonyms))}")


def _print_descriptions(title: str, functions: Mapping[str, Callable]) -> None:
    print(f"{title}:")
    for name, function in functions.items():
        print(f"  {name}: {inspect.getdoc(function).splitlines()[0]}")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _parse_period(options: argparse.Namespace) -> Period | None:
    try:
        return Period(*options.between) if options.between else None
    except ValueError as error:
        raise UsageError(str(error)) from error


def _load_settings(path: str) -> Installation:
    try:
        return Installation.from_toml(Path(path).read_text())
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_condition(text: str) -> tuple[str, str, str]:
    match = re.fullmatch("(.+?)(!=|<=|>=|[=<>])(.*)", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a dimension, one of = != < <= > >= and a value"
        )
    return match.groups()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    daily = add_command(
        "daily", _run_daily, "load what is pending and bring every layer up to date"
    )
    run = add_command("run", _run, "run single steps, in the order given")
    stream = add_command(
        "stream", _run_stream, "keep a live table current as files land"
    )
    headers = add_command(
        "check-headers", _check_headers, "fail if a till file has misplaced columns"
    )
    compact = add_command(
        "compact", _compact_tables, "rewrite tables that have many small loads"
    )
    superseded = add_command(
        "superseded",
        _list_superseded_folders,
        "list the folders that no table needs any more",
    )
    for job_parser in (daily, run, stream, headers, compact, superseded):
        job_parser.add_argument(
            "settings", type=_load_settings, help="the installation's TOML file"
        )
    daily.add_argument(
        "--incremental", action="store_true", help="update sales, don't rebuild them"
    )
    run.add_argument(
        "steps", nargs="+", choices=STEPS, metavar="step", help=", ".join(STEPS)
    )
    stream.add_argument(
        "name", choices=STREAMS, metavar="name", help=", ".join(STREAMS)
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    compact.add_argument(
        "tables", nargs="+", metavar="table", help="such as retail_live.fact_sales"
    )

    query = add_command("query", _run_query, "run a report, or a trial run of a job")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command list"
    )
    ask = add_command(
        "ask", _query_metrics, "ask the sales model for measures by dimensions"
    )
    for report_parser in (query, ask):
        report_parser.add_argument(
            "folder", help="a lakehouse, or an export folder of bronze tables"
        )
        report_parser.add_argument(
            "--between", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
        )
        report_parser.add_argument(
            "--output", help="write all rows as Parquet to this new folder"
        )
        report_parser.add_argument(
            "--rows", type=int, default=50, help="or show this many (default 50)"
        )
    query.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help=f"the day to look back from (default {RUN_DATE})",
    )
    ask.add_argument("measures", nargs="+", metavar="measure")
    ask.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    ask.add_argument(
        "--where",
        nargs="+",
        default=[],
        type=_parse_condition,
        help="such as channel=Online or 'price>100'",
    )
    ask.add_argument(
        "--formatted", action="store_true", help="as text, in the model's formats"
    )

    add_command(
        "list",
        _print_catalog,
        "describe the steps, streams, reports, measures and dimensions",
    )
    return parser
