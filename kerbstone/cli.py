"""The command line: one command per job, for a scheduler to call.

A command prints the start of its job's report. It exits with 1 if a file or a check failed.
"""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstone.plans.housing import dashboard
from kerbstone.plans.housing.datasets import (
    DATASET_KINDS,
    MUNICIPALITY,
    NATIONAL_NIS_CODE,
    Selection,
    get_expected_archives,
)
from kerbstone.plans.housing.lake import HousingLake
from kerbstone.plans.housing.monthly import run_from_source, run_month
from kerbstone.plans.housing.tables import read_tables
from kerbstone.plans.models import build
from kerbstone.plans.trips.database import ask_questions, load_database
from kerbstone.plans.trips.lake import FAILED, TripLake
from kerbstone.plans.trips.raw_csv import quarantine_bad_lines
from kerbstone.plans.trips.rides import append_months
from kerbstone.plans.trips.services import SERVICES
from kerbstone.schemas import FHV_TRIPS, PURCHASES
from kerbstone.session import build_session
from kerbstone.sources.archives import is_intact, list_releases
from kerbstone.sources.database import Database
from kerbstone.sources.delimited import read_lines
from kerbstone.sources.downloads import fetch_files
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming import consumers, purchases
from kerbstone.streaming.brokers import Broker, FolderBroker, KafkaBroker

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int]

HOUSING_REPORTS = {
    "trend": dashboard.price_rent_trend,
    "extremes": dashboard.ratio_extremes,
    "range": dashboard.ratio_range,
    "ranking": dashboard.buy_or_rent_ranking,
    "growth": dashboard.yearly_growth,
    "yield": dashboard.weighted_ratio,
}

OPTIONS = {
    "address": {
        "required": True,
        "help": "web address or shared folder that serves the files",
    },
    "prefix": {
        "nargs": 2,
        "action": "append",
        "metavar": ("KIND", "PREFIX"),
        "help": "what stands below the address in place of the kind at the start of a name",
    },
    "refresh": {
        "action": "store_true",
        "help": "fetch archives again if they have changed",
    },
    "downloads": {"required": True, "help": "folder for the downloaded files"},
    "archives": {"required": True, "help": "folder of downloaded ZIP archives"},
    "lake": {"required": True, "help": "root folder of the lake"},
    "warehouse": {"required": True, "help": "folder of the warehouse's tables"},
    "database": {
        "default": "kerbstone",
        "help": "the warehouse's name in Spark's catalog",
    },
    "kinds": {"nargs": "+", "choices": [kind.name for kind in DATASET_KINDS]},
    "datasets": {"nargs": "+"},
    "years": {"nargs": "+", "type": int},
    "territories": {"nargs": "+", "default": [NATIONAL_NIS_CODE]},
    "report": {"required": True, "choices": list(HOUSING_REPORTS)},
    "areas": {"nargs": "+", "help": "area codes of municipalities; by default all"},
    "service": {"required": True, "choices": list(SERVICES)},
    "year": {"required": True, "type": int},
    "months": {"nargs": "+", "type": int, "choices": range(1, 13), "metavar": "MONTH"},
    "source": {"required": True, "help": "file or folder to read"},
    "zones": {"required": True, "help": "CSV file of the zone lookup"},
    "quarantine": {"required": True, "help": "folder for the rows that are set aside"},
    "strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of quarantining it",
    },
    "multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted values",
    },
    "null-infinite": {"action": "store_true", "help": "store infinite amounts as null"},
    "whole-day": {"required": True, "type": dt.date.fromisoformat},
    "passenger-day": {"required": True, "type": dt.date.fromisoformat},
    "passengers": {"required": True, "nargs": "+", "type": int},
    "pickup-zone": {
        "required": True,
        "help": "name of the zone whose largest tip is asked for",
    },
    "test-run": {
        "action": "store_true",
        "help": "build the models from 100 trips only",
    },
    "url": {"required": True, "help": "JDBC address"},
    "properties": {
        "help": "local file of key=value settings for the JDBC or Kafka client"
    },
    "topic": {"default": purchases.TOPIC},
    "topic-folder": {"help": "folder that stands in for Kafka"},
    "output": {
        "required": True,
        "help": "folder for the consumer's progress and output",
    },
    "reset": {
        "action": "store_true",
        "help": "read the topic again from its beginning",
    },
    "follow": {
        "action": "store_true",
        "help": "keep running instead of stopping when caught up",
    },
}


def housing_download(spark: SparkSession, args: Arguments) -> int:
    """Fetch the quarterly housing archives of some years that are still missing."""
    names_df, source = _resolve_archive_source(spark, args)
    status_df = fetch_files(
        names_df, source, args.archives, refresh=args.refresh, is_intact=is_intact
    )
    return _report(status_df, col("status") != "ok")


def housing_update(spark: SparkSession, args: Arguments) -> int:
    """Fetch new or changed housing archives and carry them through to the price-to-rent tables."""
    lake = HousingLake(spark, args.lake)
    warehouse = _create_warehouse(spark, args)
    names_df, source = _resolve_archive_source(spark, args)
    result = run_from_source(
        names_df, source, args.archives, lake, warehouse, args.refresh
    )
    return _report(result.receipts, col("status") != "ok")


def housing_run(spark: SparkSession, args: Arguments) -> int:
    """Go from downloaded archives through the lake to the price-to-rent tables."""
    selection = Selection(args.kinds, args.datasets, args.years, args.months)
    releases = list_releases(spark, args.archives)
    lake = HousingLake(spark, args.lake)
    return _report(run_month(releases, lake, _create_warehouse(spark, args), selection))


def housing_report(spark: SparkSession, args: Arguments) -> int:
    """Replace the dashboard table housing_<report> from the warehouse's sales and leases."""
    warehouse = _create_warehouse(spark, args)
    sales, leases = (
        read_tables(warehouse, kind, [MUNICIPALITY]) for kind in DATASET_KINDS
    )
    report_df = HOUSING_REPORTS[args.report](sales, leases, args.areas)
    return _report(warehouse.replace_table(f"housing_{args.report}", report_df))


def trips_download(spark: SparkSession, args: Arguments) -> int:
    """Download the months of trips that the lake lacks, and publish them."""
    lake = TripLake(spark, args.lake, SERVICES[args.service])
    months = _get_months(args)
    report_df = lake.ingest_months(
        args.address, args.downloads, args.year, months, **_get_read_options(args)
    )
    return _report(report_df, col("status") == FAILED)


def trips_to_lake(spark: SparkSession, args: Arguments) -> int:
    """Publish monthly trip CSV files to the lake."""
    lake = TripLake(spark, args.lake, SERVICES[args.service])
    report_df = lake.publish_months(
        args.source, args.year, _get_months(args), **_get_read_options(args)
    )
    return _report(report_df, col("status") == FAILED)


def trips_to_table(spark: SparkSession, args: Arguments) -> int:
    """Append months of green or yellow trips from the lake to a warehouse table."""
    lake = TripLake(spark, args.lake, SERVICES[args.service])
    return _report(
        append_months(
            lake, _create_warehouse(spark, args), args.year, _get_months(args)
        )
    )


def trips_to_database(spark: SparkSession, args: Arguments) -> int:
    """Load trip CSV files and the zone lookup into a relational database."""
    database = Database(spark, args.url, _load_properties(args))
    service = SERVICES[args.service]
    paths = args.source, args.zones, args.quarantine
    return _report(
        load_database(database, *paths, service, args.multi_line, args.null_infinite)
    )


def ask_database(spark: SparkSession, args: Arguments) -> int:
    """Ask a loaded database for two days' trip counts, the longest trips and the largest tips."""
    database = Database(spark, args.url, _load_properties(args))
    service = SERVICES[args.service]
    dates = args.whole_day, args.passenger_day
    return _report(
        ask_questions(database, *dates, args.passengers, args.pickup_zone, service)
    )


def check_csv(spark: SparkSession, args: Arguments) -> int:
    """Quarantine the lines of raw for-hire CSV files that do not fit the trip schema."""
    bad_lines_df = quarantine_bad_lines(read_lines(spark, args.source), args.quarantine)
    return _report(bad_lines_df.groupBy("reason").count(), col("count") > 0)


def build_models(spark: SparkSession, args: Arguments) -> int:
    """Build the dimensional model from for-hire trips in Parquet, and check it."""
    warehouse = _create_warehouse(spark, args)
    read_options = {"recursiveFileLookup": "true"}
    warehouse.replace_external_table(
        build.SOURCE_TABLE, args.source, FHV_TRIPS, options=read_options
    )
    build.build_models(warehouse, args.zones, test_run=args.test_run)
    return _report(build.check_models(warehouse), ~col("passed"))


def publish(spark: SparkSession, args: Arguments) -> int:
    """Publish purchases in Parquet as keyed messages."""
    purchases_df = spark.read.schema(PURCHASES).parquet(args.source)
    purchases.publish_purchases(purchases_df, _create_broker(spark, args), args.topic)
    return 0


def consume(spark: SparkSession, args: Arguments) -> int:
    """Decode a topic's new messages into a table."""
    messages_df = _create_broker(spark, args).subscribe(args.topic)
    job = consumers.consume_decoded(messages_df, args.output, args.reset)
    if args.follow:
        job.start().awaitTermination()
        return 0
    return _report(job.drain().select("status", "printed_line"))


WAREHOUSE_OPTIONS = ("warehouse", "database")
ARCHIVE_SOURCE_OPTIONS = (
    "address",
    "prefix",
    "refresh",
    "kinds",
    "years",
    "months",
    "territories",
)
TRIP_FILE_OPTIONS = ("lake", "service", "year", "months", "strict", "multi-line")
JDBC_OPTIONS = ("url", "properties", "service")
COMMANDS: dict[Command, Sequence[str]] = {
    housing_download: (*ARCHIVE_SOURCE_OPTIONS, "archives"),
    housing_run: (
        "archives",
        "lake",
        *WAREHOUSE_OPTIONS,
        "kinds",
        "datasets",
        "years",
        "months",
    ),
    housing_update: (*ARCHIVE_SOURCE_OPTIONS, "archives", "lake", *WAREHOUSE_OPTIONS),
    housing_report: (*WAREHOUSE_OPTIONS, "report", "areas"),
    trips_download: ("address", "downloads", *TRIP_FILE_OPTIONS),
    trips_to_lake: ("source", *TRIP_FILE_OPTIONS),
    trips_to_table: ("lake", *WAREHOUSE_OPTIONS, "service", "year", "months"),
    trips_to_database: (
        "source",
        "zones",
        "quarantine",
        *JDBC_OPTIONS,
        "multi-line",
        "null-infinite",
    ),
    ask_database: (
        *JDBC_OPTIONS,
        "whole-day",
        "passenger-day",
        "passengers",
        "pickup-zone",
    ),
    check_csv: ("source", "quarantine"),
    build_models: ("source", "zones", *WAREHOUSE_OPTIONS, "test-run"),
    publish: ("source", "topic", "topic-folder", "properties"),
    consume: ("output", "topic", "topic-folder", "properties", "reset", "follow"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="kerbstone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    return args.command(
        spark or build_session(f"kerbstone {args.command.__name__}"), args
    )


def _report(report_df: DataFrame, is_failure: Column | None = None) -> int:
    report_df.show(truncate=False)
    return 0 if is_failure is None or report_df.filter(is_failure).isEmpty() else 1


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse)


def _resolve_archive_source(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, dict[str, str]]:
    """Return the requested archive names and a mapping from name prefix to URL prefix."""
    if not args.years:
        raise SystemExit("Give the --years to download")
    selection = Selection(args.kinds, None, args.years, args.months)
    prefixes = {"": "", **dict(args.prefix or ())}
    source = {
        prefix: f"{args.address.rstrip('/')}/{path}"
        for prefix, path in prefixes.items()
    }
    return get_expected_archives(spark, selection, args.territories), source


def _get_read_options(args: Arguments) -> dict[str, bool]:
    return {"strict": args.strict, "multi_line": args.multi_line}


def _get_months(args: Arguments) -> Sequence[int]:
    return args.months or range(1, 13)


def _load_properties(args: Arguments) -> dict[str, str]:
    """Load client settings from a file, which keeps passwords out of the process list."""
    if not args.properties:
        return {}
    with open(args.properties, encoding="utf-8") as file:
        pairs = [
            line.partition("=") for line in file if not line.lstrip().startswith("#")
        ]
    return {key.strip(): value.strip() for key, separator, value in pairs if separator}


def _create_broker(spark: SparkSession, args: Arguments) -> Broker:
    if bool(args.topic_folder) == bool(args.properties):
        raise SystemExit(
            "Give either --topic-folder or --properties with Kafka settings"
        )
    if args.topic_folder:
        return FolderBroker(spark, args.topic_folder)
    return KafkaBroker(spark, _load_properties(args))
