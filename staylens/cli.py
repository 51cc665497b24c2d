"""The `staylens` command-line interface."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staylens import queries
from staylens.plans import etl, heatmap, layout, lookups, nearby
from staylens.plans.incremental import LiveListings
from staylens.plans.model import Model
from staylens.plans.views import STANDARD_VIEWS
from staylens.schema import LISTING_TYPES, to_ddl
from staylens.session import build_session
from staylens.sources.warehouse import Warehouse
from staylens.streaming.inbox import read_inbox
from staylens.streaming.listings import follow_updates
from staylens.streaming.sink import run_available_now

# Modules in `staylens.queries` that contain shared helpers rather than jobs.
_HELPER_MODULES = {"inputs", "sql_fragments"}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public `(spark, data_dir)` queries in `staylens.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name in _HELPER_MODULES:
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                queries_by_name[name] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(available_queries().items()):
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = options.run(build_session(options.master), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _run_etl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of zipped exports and publish raw table, model, reports and price grid."""
    destination = Warehouse(spark, options.destination)
    release = etl.run(options.source, destination, options.run_id, options.heatmap)
    return etl.summarise_tables(release, sorted(release.tables))


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep raw table, model, reports and price grid current from a folder of changes."""
    store = LiveListings(Warehouse(spark, options.destination), STANDARD_VIEWS)
    snapshot = (
        spark.read.schema(to_ddl(LISTING_TYPES)).parquet(options.start)
        if options.start
        else None
    )
    writer = follow_updates(
        read_inbox(spark, options.inbox, "listing_updates"), store, snapshot
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)
    release = store.warehouse.current()
    return etl.summarise_tables(release, sorted(release.tables)).drop("attempt")


def _price(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up the mean price for a neighbourhood, a room type, both or neither."""
    return lookups.lookup_average_price(
        _load_model(spark, options), options.neighbourhood, options.room_type
    )


def _price_near(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up the mean price around a point."""
    facts = layout.read_facts_by_location(
        Warehouse(spark, options.destination).current()
    )
    return nearby.lookup_average_price_near(facts, options.latitude, options.longitude)


def _heatmap(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Draw the heat map of the published facts as PNG tiles."""
    destination = Warehouse(spark, options.destination)
    release = heatmap.publish_heatmap(_load_model(spark, options).facts, destination)
    return release.read(heatmap.TILE_INDEX_TABLE)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the published tables, each written as {name}."""
    return Warehouse(spark, options.destination).current().sql(options.statement)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the listed queries on a folder of input tables."""
    query = available_queries()[options.name]
    if options.destination is None:
        return query(spark, options.data_dir)
    if "destination" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} publishes nothing; use --output to keep its result"
        )
    return query(spark, options.data_dir, destination=options.destination)


def _load_model(spark: SparkSession, options: argparse.Namespace) -> Model:
    return Model.read(Warehouse(spark, options.destination).current())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "staylens", description="Rental listing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        return subparser

    run_parser = add_command("run", _run_etl, "source", "destination")
    run_parser.add_argument(
        "--run-id", help="name the run, so that it can be resumed after a stop"
    )
    run_parser.add_argument(
        "--heatmap", action="store_true", help="publish the heat map's images too"
    )
    follow_parser = add_command("follow", _follow, "inbox", "destination")
    follow_parser.add_argument(
        "--start", help="Parquet listings to begin with, not the published ones"
    )
    follow_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    price_parser = add_command("price", _price, "destination")
    price_parser.add_argument("--neighbourhood")
    price_parser.add_argument("--room-type")
    nearby_parser = add_command("price-near", _price_near, "destination")
    nearby_parser.add_argument("latitude", type=float)
    nearby_parser.add_argument("longitude", type=float)
    add_command("heatmap", _heatmap, "destination")
    add_command("sql", _sql, "destination", "statement")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(available_queries()), metavar="name"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--destination")
    return parser
