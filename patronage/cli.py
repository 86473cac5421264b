"""Build, refresh and query a customer warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from patronage.dialect import Dialect
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.plans import catalog, profiles, refresh, report, warehouse
from patronage.queries.context import Shop, get_limits
from patronage.queries.registry import QUERIES
from patronage.session import SETTINGS
from patronage.sources.scratch import release_scratch
from patronage.sources.tables import read_with_schema


def run() -> None:
    """Run the CLI and clean up scratch data on exit."""
    try:
        main()
    finally:
        if spark := SparkSession.getActiveSession():
            release_scratch(spark)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_build(options: argparse.Namespace) -> None:
    """Build the ten warehouse tables."""
    dialect = Dialect(options.separator, options.month_first)
    source = warehouse.Source(
        options.source, warehouse.SourceKind(options.kind), dialect
    )
    store = warehouse.build_warehouse(
        _get_spark_session(),
        source,
        options.warehouse,
        _resolve_limits(options),
        resume=options.resume,
    )
    for name in catalog.REPORT_TABLES:
        store.read(name).show(vertical=True)


def _run_correct(options: argparse.Namespace) -> None:
    """Apply a table of line corrections to a warehouse."""
    store = warehouse.open_warehouse(
        _get_spark_session(), options.warehouse, to_change=True
    )
    table = "feed_corrections" if options.from_feed else "line_corrections"
    refresh.apply_corrections(
        store, read_with_schema(store.spark, options.source, table)
    )


def _run_append(options: argparse.Namespace) -> None:
    """Append a table of feed messages to a warehouse."""
    store = warehouse.open_warehouse(
        _get_spark_session(), options.warehouse, to_change=True
    )
    refresh.add_messages(
        store, read_with_schema(store.spark, options.source, "line_feed")
    )


def _run_compact(options: argparse.Namespace) -> None:
    """Compact incremental changes into the tables and list unused directories."""
    store = warehouse.open_warehouse(
        _get_spark_session(), options.warehouse, to_change=True
    )
    store.compact()
    for folder in store.unused_folders():
        print(folder)


def _run_report(options: argparse.Namespace) -> None:
    """Show the six business reports and persist them unless a rebuild is in progress."""
    store = warehouse.open_warehouse(_get_spark_session(), options.warehouse)
    results = (
        report.store_report(store)
        if store.is_latest
        else report.answer_questions(store)
    )
    for question, result_df in results.items():
        print(question)
        result_df.show(truncate=False)


def _run_profiles(options: argparse.Namespace) -> None:
    """Publish one profile per customer in a warehouse."""
    _write_or_show(
        profiles.publish_profiles(_get_spark_session(), options.warehouse),
        options.output,
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    spark = _get_spark_session()
    warehouse.publish_views(spark, options.warehouse)
    _write_or_show(spark.sql(options.statement), options.output)


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query against a directory of source tables or an existing warehouse."""
    spark = _get_spark_session()
    shop = Shop(options.data_dir, options.warehouse)
    shop = replace(shop, limits=_resolve_limits(options, get_limits(spark, shop)))
    _write_or_show(QUERIES[options.name](spark, shop), options.output)


def _list_queries(_options: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="patronage", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    build_parser = add_command("build", _run_build, "source", "warehouse")
    source_kinds = [kind.value for kind in warehouse.SourceKind]
    build_parser.add_argument(
        "--kind", choices=source_kinds, default="csv", help="the form of the source"
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="keep the tables that are finished"
    )
    build_parser.add_argument(
        "--separator", default=",", help="the character between two fields"
    )
    build_parser.add_argument(
        "--month-first", action="store_true", help="dates begin with the month"
    )
    correct_parser = add_command("correct", _run_correct, "source", "warehouse")
    correct_parser.add_argument(
        "--from-feed", action="store_true", help="the table has a received_at"
    )
    add_command("append", _run_append, "source", "warehouse")
    add_command("compact", _run_compact, "warehouse")
    add_command("report", _run_report, "warehouse")
    profiles_parser = add_command("profiles", _run_profiles, "warehouse")
    sql_parser = add_command("sql", _run_sql, "warehouse", "statement")
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir", nargs="?")
    query_parser.add_argument("--warehouse", help="a built warehouse to answer from")
    for limits_parser in (build_parser, query_parser):
        limits_parser.add_argument("--churn-days", type=int)
        limits_parser.add_argument("--high-value", type=_parse_amount)
        limits_parser.add_argument("--mid-value", type=_parse_amount)
    for output_parser in (profiles_parser, sql_parser, query_parser):
        output_parser.add_argument(
            "--output", help="a new Parquet folder for the whole result"
        )
    add_command("list", _list_queries)
    return parser


def _resolve_limits(
    options: argparse.Namespace, defaults: Limits = DEFAULT_LIMITS
) -> Limits:
    overrides = {field.name: getattr(options, field.name) for field in fields(Limits)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not an amount") from None


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("patronage").config(map=SETTINGS).getOrCreate()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
