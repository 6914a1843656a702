"""Command-line interface. Each command operates on one warehouse and exits with status 1 if data validation fails."""

import argparse
import csv
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

import tillhouse
from tillhouse.catalog import imports
from tillhouse.ingest.generator import Shop
from tillhouse.ingest.loader import RejectedLoad, load_exports, load_json_lines
from tillhouse.lineage.edges import get_declared_edges, lineage_closure
from tillhouse.plans import artifacts
from tillhouse.plans.build import build, build_domain, register_tables_and_views
from tillhouse.plans.export import import_run, read_run_metadata
from tillhouse.plans.project import DOMAINS, TABLES
from tillhouse.plans.raw_layer import attach_raw_tables, store_raw_tables
from tillhouse.plans.routine import refresh_finance, shop_overview
from tillhouse.plans.run import refresh
from tillhouse.session import build_session
from tillhouse.sources.inputs import read_input
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.warehouse import DEFAULT_PREFIX, META, REPORTS, Warehouse

# Commands that persist their results print only a preview.
MAX_DISPLAY_ROWS = 50

Command = Callable[[Warehouse, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(tillhouse.__name__).setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), options.warehouse, options.prefix)
    return 0 if options.command(warehouse, options) else 1


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name. Jobs are the public functions of each package's ``jobs`` module."""
    packages = (file.parent.name for file in Path(__file__).parent.glob("*/jobs.py"))
    modules = (
        importlib.import_module(f"tillhouse.{package}.jobs") for package in packages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _generate(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Overwrite the raw tables with synthetic shop data."""
    generator = Shop(
        options.as_of, options.products, options.customers, options.orders, options.seed
    )
    store_raw_tables(warehouse, generator.tables(warehouse.spark))
    return True


def _load(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Overwrite one raw table with a JSON-lines export, rejecting the load if any line is invalid."""
    try:
        load_json_lines(warehouse, options.table, options.path)
    except RejectedLoad as error:
        print(error, file=sys.stderr)
        return False
    return True


def _attach(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Register a data directory's Parquet files as the raw tables, without copying them."""
    attach_raw_tables(warehouse, options.data_dir, replace=True)
    return True


def _freshness(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Check the freshness of each raw table."""
    freshness = artifacts.check_freshness(warehouse, [options.as_of])
    _show(freshness.results)
    return not freshness.has_error


def _build(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Build and test all models, or only those in one domain."""
    if options.domain:
        results = build_domain(warehouse, options.domain, options.build_id)
    else:
        results = build(warehouse, build_id=options.build_id)
    _show(artifacts.record_build(warehouse, results))
    return not any(result.tests_failed for result in results)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Check freshness, build and test all models, profile them and export catalog entries."""
    if options.exports:
        load_exports(
            warehouse, read_input(warehouse.spark, options.exports, "load_records")
        )
    run = refresh(warehouse, options.as_of, options.build_id)
    _show(run.summary.orderBy("table_name"))
    return run.succeeded


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Merge order updates from a data directory, rebuild the finance marts and update the catalog."""
    refresh_finance(
        warehouse,
        read_input(warehouse.spark, options.data_dir, "order_updates"),
        options.as_of,
    )
    _show(shop_overview(warehouse).drop("logic").orderBy("table_name"))
    return True


def _import_catalog(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Import the last run's metadata into the warehouse's catalog."""
    if options.validate_only:
        errors = imports.validate_import(warehouse, *read_run_metadata(warehouse))
        _show(errors)
        return errors.isEmpty()
    _show(
        import_run(warehouse, options.as_of, prune=not options.keep_absent)
        .groupBy("action")
        .count()
    )
    return True


def _lineage(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """List a table's upstream or downstream lineage."""
    manifest = warehouse.read(META, artifacts.MODEL_GRAPH)
    start_nodes = manifest.filter(col("name") == options.table).select("node_id")
    lineage = lineage_closure(
        get_declared_edges(manifest), start_nodes, options.direction
    )
    _write_output(lineage.drop("start").orderBy("hops", "node"), options.output)
    return True


def _job(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run a job on a data directory and write its result to a table of the same name in the reports layer."""
    job = find_jobs()[options.name]
    available_kwargs = {"warehouse": warehouse, "as_of": options.as_of}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    _show(
        warehouse.table(REPORTS, options.name).replace(
            job(warehouse.spark, options.data_dir, **job_kwargs)
        )
    )
    return True


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run a Spark SQL query against the warehouse's tables and views."""
    register_tables_and_views(warehouse)
    _write_output(warehouse.spark.sql(options.query), options.output)
    return True


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_output(df: DataFrame, output: str | None) -> None:
    """Write the full result to a new Parquet directory, or stream it to stdout as TSV, one partition at a time."""
    if output:
        df.write.parquet(output)
        return
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    renamed = df.toDF(*map(str, range(len(df.columns))))
    writer.writerows(
        renamed.select(
            *(col(name).cast("string") for name in renamed.columns)
        ).toLocalIterator()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder below which all tables are stored",
    )
    parser.add_argument(
        "--prefix",
        default=DEFAULT_PREFIX,
        help="the start of every namespace (default: %(default)s)",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the time to take as now, in ISO 8601; UTC unless it has an offset",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    generate_parser = add_command("generate", _generate)
    for setting in ("products", "customers", "orders", "seed"):
        generate_parser.add_argument(
            f"--{setting}",
            type=int,
            default=getattr(Shop, setting),
            help="default: %(default)s",
        )

    load_parser = add_command("load", _load)
    load_parser.add_argument("table", choices=RAW_TABLES)
    load_parser.add_argument("path", help="a JSON-lines file, or a folder of them")

    add_command("attach", _attach).add_argument("data_dir")
    add_command("refresh", _refresh).add_argument("data_dir")
    add_command("freshness", _freshness)

    build_parser = add_command("build", _build)
    run_parser = add_command("run", _run)
    build_parser.add_argument("--domain", choices=DOMAINS)
    run_parser.add_argument(
        "--exports",
        metavar="DATA_DIR",
        help="first load the export records in this data folder",
    )
    for resumable_parser in (build_parser, run_parser):
        resumable_parser.add_argument(
            "--build-id", help="give the same id again to finish a build that stopped"
        )

    mode_group = add_command(
        "import-catalog", _import_catalog
    ).add_mutually_exclusive_group()
    mode_group.add_argument(
        "--keep-absent", action="store_true", help="prune no entries"
    )
    mode_group.add_argument(
        "--validate-only", action="store_true", help="list problems, and import nothing"
    )

    lineage_parser = add_command("lineage", _lineage)
    lineage_parser.add_argument("table", choices=TABLES, metavar="TABLE")
    lineage_parser.add_argument(
        "--direction", choices=("upstream", "downstream"), default="upstream"
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name", choices=sorted(find_jobs()), metavar="NAME", help="one of: %(choices)s"
    )
    job_parser.add_argument("data_dir")

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    for query_parser in (lineage_parser, sql_parser):
        query_parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result there as Parquet, and print nothing",
        )
    return parser
