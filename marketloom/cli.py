"""Load, check and analyse the order data of an online marketplace."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from marketloom.ingest.bucketing import write_bucketed_tables
from marketloom.ingest.checks import build_validation_report
from marketloom.ingest.deliveries import Delivery
from marketloom.ingest.loading import LoadError, MissingFiles
from marketloom.ingest.quarantine import find_invalid_records
from marketloom.ingest.recovery import recover_records
from marketloom.plans.job import STAGES, run_job, stage_folder
from marketloom.registry import discover_queries
from marketloom.session import build_session
from marketloom.sources.csv_files import write_csv
from marketloom.sources.files import VersionedFolder
from marketloom.sources.marketplace import CATALOG_PREFIX, Marketplace

# Parsers for `--set` values, keyed by the query parameter's type annotation.
OPTION_PARSERS = {
    int: int,
    str | None: str,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (LoadError, AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"marketloom: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("marketloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        return command_parser

    key_value_kwargs = {"action": "append", "type": _pair, "default": []}
    run = add_command("run", _run)
    check = add_command("check", _check)
    recover = add_command("recover", _recover)
    bucket = add_command("bucket", _bucket)
    query = add_command("query", _query)
    sql = add_command("sql", _sql)
    superseded = add_command("superseded", _superseded)
    add_command("list", _list)
    for input_parser in (run, check, recover):
        input_parser.add_argument(
            "--input", required=input_parser is not run, help="folder of CSV files"
        )
        input_parser.add_argument(
            "--file",
            metavar="TABLE=GLOB",
            help="a table's file names",
            **key_value_kwargs,
        )
    for input_parser in (bucket, query, sql):
        data_help = "folder of Parquet tables, a load's target, or catalog:DATABASE"
        input_parser.add_argument("--data", required=True, help=data_help)

    run.add_argument(
        "--output", required=True, help="folder for tables, reports and dashboard"
    )
    run.add_argument(
        "--stage", action="append", choices=STAGES, help="default: all three"
    )
    run.add_argument(
        "--reload", action="store_true", help="load even if orders are there"
    )
    run.add_argument(
        "--lenient", action="store_true", help="quarantine bad records and go on"
    )
    run.add_argument(
        "--database", help="catalog database for views of the dashboard's tables"
    )

    check.add_argument(
        "--output", help="new folder for every bad record, with file and line"
    )

    recover.add_argument(
        "--output", required=True, help="folder for the records and quarantine"
    )

    superseded.add_argument(
        "--output", required=True, help="the output folder of `run`"
    )
    superseded.add_argument(
        "--keep", type=int, default=2, help="versions to keep; default: 2"
    )

    bucket.add_argument(
        "--database", required=True, help="catalog database for the copies"
    )
    bucket.add_argument(
        "--buckets", required=True, type=int, help="aim at 1 GB of items in each"
    )

    query.add_argument("name", help="one of the names that `list` shows")
    query.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the query",
        **key_value_kwargs,
    )
    sql.add_argument("statement", help="Spark SQL that names the nine tables")
    for output_parser in (query, sql):
        output_parser.add_argument(
            "--output", help="new folder for all rows; without it, 20 are shown"
        )
    for output_parser in (check, query, sql):
        output_parser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _run(arguments: argparse.Namespace) -> int:
    """Load CSV files, export the reports and publish the dashboard."""
    spark = build_session()
    stages = arguments.stage or STAGES
    outputs = run_job(
        spark,
        arguments.input,
        arguments.output,
        stages,
        file_patterns=dict(arguments.file),
        reload=arguments.reload,
        database=arguments.database,
        lenient=arguments.lenient,
    )
    for output in outputs:
        print(
            f"{output.stage:10} {output.name:22} {output.outcome:8} {output.row_count:15,}"
        )
    for stage in stages:
        folder = VersionedFolder(spark, stage_folder(arguments.output, stage))
        print(f"{stage}: {folder.current()}")
    return 0


def _superseded(arguments: argparse.Namespace) -> int:
    """Print the old versions and incomplete writes of `run` that can be deleted, one per line."""
    spark = build_session()
    for stage in STAGES:
        folder = VersionedFolder(spark, stage_folder(arguments.output, stage))
        for path in folder.superseded(arguments.keep):
            print(path)
    return 0


def _check(arguments: argparse.Namespace) -> int:
    """List every validation rule that a folder of CSV files violates, without loading it."""
    delivery = Delivery.from_folder(
        build_session(), arguments.input, dict(arguments.file)
    )
    if delivery.missing_tables:
        raise MissingFiles(delivery.missing_tables)
    failed_rules = sorted(
        build_validation_report(delivery.records)
        .filter(col("violations") > 0)
        .collect()
    )
    for rule in failed_rules:
        print(f"{rule.table_name}.{rule.rule} ({rule.check}): {rule.violations}")
    print(f"Rules broken: {len(failed_rules)}")
    if arguments.output:
        _output_results(find_invalid_records(delivery.records), arguments)
    return 1 if failed_rules else 0


def _recover(arguments: argparse.Namespace) -> int:
    """Recover well-formed records from corrupt CSV files and quarantine the malformed lines."""
    delivery = Delivery.from_folder(
        build_session(), arguments.input, dict(arguments.file)
    )
    if not any(delivery.file_counts.values()):
        raise MissingFiles(delivery.missing_tables)
    records = recover_records(delivery.records, arguments.output)
    recovered_count, malformed_count = records.agg(
        count_if("well_formed"), count_if(~records.well_formed)
    ).first()
    print(f"Records recovered: {recovered_count}. Lines set aside: {malformed_count}.")
    return 0


def _resolve_data_dir(spark: SparkSession, location: str) -> str:
    """Resolve the `--data` location, using the current version if it is a versioned folder."""
    if location.startswith(CATALOG_PREFIX):
        return location
    return VersionedFolder(spark, location).current() or location


def _bucket(arguments: argparse.Namespace) -> int:
    """Copy loaded tables into a catalog database, bucketed for shuffle-free joins."""
    spark = build_session()
    marketplace = Marketplace.open(spark, _resolve_data_dir(spark, arguments.data))
    write_bucketed_tables(spark, marketplace, arguments.database, arguments.buckets)
    return 0


def _query(arguments: argparse.Namespace) -> int:
    """Run one query by name."""
    query = discover_queries().get(arguments.name)
    if query is None:
        raise ValueError(f"No such query: {arguments.name}")
    options = {name: _parse_option(query, name, text) for name, text in arguments.set}
    spark = build_session()
    _output_results(
        query(spark, _resolve_data_dir(spark, arguments.data), **options), arguments
    )
    return 0


def _sql(arguments: argparse.Namespace) -> int:
    """Run an ad hoc SQL statement against the loaded tables."""
    spark = build_session()
    Marketplace.open(spark, _resolve_data_dir(spark, arguments.data)).create_views()
    _output_results(spark.sql(arguments.statement), arguments)
    return 0


def _output_results(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output is None:
        df.show(truncate=40)
    elif arguments.format == "csv":
        write_csv(df, arguments.output)
    else:
        df.write.parquet(arguments.output)


def _get_configurable_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query).parameters
    return {name: p for name, p in parameters.items() if p.annotation in OPTION_PARSERS}


def _parse_option(query: Callable, name: str, text: str) -> object:
    parameter = _get_configurable_parameters(query).get(name)
    if parameter is None:
        raise ValueError(f"{query.__name__} has no parameter {name}")
    return OPTION_PARSERS[parameter.annotation](text)


def _list(arguments: argparse.Namespace) -> int:
    """List the available queries with their parameters and descriptions."""
    for name, query in discover_queries().items():
        print(
            name,
            *[
                f"{option}={p.default}"
                for option, p in _get_configurable_parameters(query).items()
            ],
        )
        print(f"    {query.__doc__.splitlines()[0]}")
    return 0
