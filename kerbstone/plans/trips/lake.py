"""Ingestion of monthly trip CSV files into the data lake."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    left,
    length,
    lit,
    when,
)

from kerbstone.plans.trips.services import (
    ACCEPTED,
    TripService,
    filter_accepted,
    filter_quarantined,
    validate_trips,
)
from kerbstone.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, schema
from kerbstone.session import create_local_dataframe, get_shuffle_partitions
from kerbstone.sources.downloads import fetch_files
from kerbstone.sources.drops import CsvLandingZone
from kerbstone.sources.lake import (
    GZIP_OPTIONS,
    PartitionedDataset,
    build_partition_filter,
)
from kerbstone.sources.ledger import Ledger

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ["lake_key", "status"]
HUGE_FILE_BYTES = 256 * 1024 * 1024

PUBLISHED = "published"
UNCHANGED = "unchanged"
FAILED = "failed"
ABSENT = "absent"

# Spark error class raised when a scan fails to read a file.
UNREADABLE_FILE_ERROR = "FAILED_READ_FILE"

FILE_REPORT_SCHEMA = schema(
    source_file=STRING,
    version=LONG,
    rows_written=LONG,
    rows_quarantined=LONG,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    column_types=STRING,
)


class TripLake:
    """One service's trips as gzip Parquet in ``<root>/<service>/lake_key=<file>/status=<status>``.

    Trips are partitioned by monthly source file, regardless of pickup time. Accepted and
    quarantined trips share a dataset, so both are written with one source scan and one commit.
    """

    def __init__(self, spark: SparkSession, root: str, service: TripService) -> None:
        self.spark = spark
        self.service = service
        path = f"{root}/{service.name}"
        lake_schema = schema(service.screened_columns, lake_key=STRING)
        self.dataset = PartitionedDataset(
            spark, path, lake_schema, PARTITION_COLUMNS, write_options=GZIP_OPTIONS
        )
        self._published = Ledger(
            spark, f"{path}/_published", FILE_REPORT_SCHEMA, ["source_file"]
        )

    def trips(self) -> DataFrame:
        """Return the accepted trips with parsed timestamps."""
        return filter_accepted(self.dataset.read())

    def quarantine(self) -> DataFrame:
        """Return malformed lines and trips with invalid timestamps, including the raw values."""
        return filter_quarantined(self.dataset.read())

    def prepare(self, trips: DataFrame, strict: bool = False) -> DataFrame:
        """Validate and conform a batch or stream of raw trips, which must have ``source_file``."""
        validated = validate_trips(trips, self.service, strict)
        return validated.withColumn("lake_key", _derive_lake_key()).select(
            self.dataset.columns.names
        )

    def ingest_months(
        self,
        base_url: str,
        downloads: str,
        year: int,
        months: Sequence[int] = range(1, 13),
        **read_options: bool,
    ) -> DataFrame:
        """Download months missing from the lake to the ``downloads`` directory and publish them.

        Files are fetched from ``<base_url>/<service>/<file>``. A file that cannot be fetched or
        read is reported as ``failed`` without blocking the others, and is retried on the next run.
        Returns the same report as :meth:`publish_months`.
        """
        requested = self._month_files(year, months)
        pending = requested.join(self._published.finished(), "source_file", "left_anti")
        service_url = f"{base_url.rstrip('/')}/{self.service.name}"
        file_names = pending.select(col("source_file").alias("name"))
        fetch_results = fetch_files(
            file_names, service_url, downloads, refresh=True
        ).collect()
        outcomes = {
            result.name: result.error for result in fetch_results if result.error
        }
        if fetched := [result.name for result in fetch_results if not result.error]:
            outcomes |= self._publish(downloads, fetched, **read_options)
        return self._report(requested, outcomes)

    def publish_months(
        self,
        source: str,
        year: int,
        months: Sequence[int] = range(1, 13),
        months_per_job: int = 12,
        **read_options: bool,
    ) -> DataFrame:
        """Publish the files ``<service>_tripdata_<year>-<month>.csv.gz``; see :meth:`publish`.

        Months within a job are read in parallel. A smaller ``months_per_job`` loses less progress
        if the run is interrupted. The report has one row per ``file_month``, with row counts of 0
        for ``absent`` months.
        """
        requested = self._month_files(year, months)
        outcomes = {}
        for batch in batched(
            (month.source_file for month in requested.collect()), months_per_job
        ):
            outcomes |= self._publish(source, batch, **read_options)
        return self._report(requested, outcomes)

    def publish(
        self, source: str, file_names: Sequence[str] | None = None, **read_options: bool
    ) -> DataFrame:
        """Publish the named CSV files in ``source`` (all by default) and return a per-file report.

        Each file overwrites only its own ``lake_key`` partition, and only once fully written. Its
        ``status`` is then ``published``, or ``unchanged`` if an earlier run already published it.
        A file that is unreadable or missing a column is reported as ``failed`` with an ``error``
        and leaves the lake unmodified.

        ``read_options`` accepts ``strict`` (see :func:`validate_trips`) and ``multi_line`` (see
        :class:`CsvLandingZone`).
        """
        outcomes = self._publish(source, file_names, **read_options)
        attempted = create_local_dataframe(
            self.spark, zip(outcomes), schema(source_file=STRING)
        )
        published = _filter_source_files(self._published.finished(), file_names).select(
            "source_file"
        )
        return self._report(published.union(attempted).distinct(), outcomes)

    def file_counts(self, lake_keys: Sequence[str] | None = None) -> DataFrame:
        """Return accepted and quarantined row counts and the accepted pickup range per file."""
        df = self.dataset.read()
        if lake_keys is not None:
            df = df.filter(build_partition_filter(["lake_key"], zip(lake_keys)))
        is_accepted = col("status") == ACCEPTED
        pickup = when(is_accepted, col(self.service.pickup))
        return df.groupBy("source_file").agg(
            count_if(is_accepted).alias("rows_written"),
            count_if(~is_accepted).alias("rows_quarantined"),
            F.min(pickup).alias("first_pickup"),
            F.max(pickup).alias("last_pickup"),
        )

    def _month_files(self, year: int, months: Sequence[int]) -> DataFrame:
        keys = {month: self.service.dataset_key(year, month) for month in months}
        rows = ((month, key, f"{key}.csv.gz") for month, key in keys.items())
        output_schema = schema(file_month=INT, dataset_key=STRING, source_file=STRING)
        return create_local_dataframe(self.spark, rows, output_schema)

    def _publish(
        self,
        source: str,
        file_names: Sequence[str] | None,
        strict: bool = False,
        multi_line: bool = False,
    ) -> dict[str, str | None]:
        """Publish new or changed files and map each file name to its error, or None on success."""
        landing_zone = CsvLandingZone(
            self.spark, source, self.service.columns, multi_line
        )
        available = _filter_source_files(
            landing_zone.versions(), file_names
        ).withColumn("lake_key", _derive_lake_key())
        pending = self._published.pending(available).collect()
        log.info("%d %s files are new or changed", len(pending), self.service.name)
        errors = landing_zone.problems(file.source_file for file in pending)
        if readable := [file for file in pending if file.source_file not in errors]:
            errors |= self._store_intact(landing_zone, readable, strict)
        for name, error in errors.items():
            log.warning("%s is not published: %s", name, error)
        return dict.fromkeys(file.source_file for file in pending) | errors

    def _store_intact(
        self, landing_zone: CsvLandingZone, files: list[Row], strict: bool
    ) -> dict[str, str]:
        """Load all files in one job. On a read error, bisect the list to isolate the bad files."""
        try:
            self._store(landing_zone, files, strict)
        except (Py4JJavaError, PySparkException) as error:
            if UNREADABLE_FILE_ERROR not in str(error):
                raise
            if len(files) == 1:
                cause = str(error).rpartition("Caused by: ")[2].partition("\n")[0]
                return {files[0].source_file: cause}
            left_errors, right_errors = (
                self._store_intact(landing_zone, files[n::2], strict) for n in (0, 1)
            )
            return left_errors | right_errors
        return {}

    def _store(
        self, landing_zone: CsvLandingZone, files: list[Row], strict: bool
    ) -> None:
        lake_keys = [file.lake_key for file in files]
        trips = self.prepare(self._read_evenly(landing_zone, files), strict)
        self.dataset.replace_partitions(trips, [(key,) for key in lake_keys])
        versions = ((file.source_file, file.version) for file in files)
        self._published.record(
            create_local_dataframe(
                self.spark, versions, schema(source_file=STRING, version=LONG)
            )
            .join(self.file_counts(lake_keys), "source_file", "left")
            .fillna(0)
            .withColumn(
                "column_types", lit(self.trips().drop("lake_key").schema.toDDL())
            )
        )

    def _read_evenly(
        self, landing_zone: CsvLandingZone, files: Sequence[Row]
    ) -> DataFrame:
        """Read the files, repartitioning large ones to avoid skew, since gzip is not splittable."""
        large_files = {
            file.source_file for file in files if file.largest_piece > HUGE_FILE_BYTES
        }
        small_files = {file.source_file for file in files} - large_files
        return landing_zone.read(small_files).union(
            landing_zone.read(large_files, get_shuffle_partitions(self.spark))
        )

    def _report(
        self, requested: DataFrame, outcomes: Mapping[str, str | None]
    ) -> DataFrame:
        rows = (
            (name, FAILED if error else PUBLISHED, error)
            for name, error in outcomes.items()
        )
        attempted = create_local_dataframe(
            self.spark, rows, schema(source_file=STRING, status=STRING, error=STRING)
        )
        default_status = when(col("version").isNotNull(), UNCHANGED).otherwise(ABSENT)
        return (
            requested.join(attempted, "source_file", "left")
            .join(self._published.finished(), "source_file", "left")
            .withColumn("status", coalesce("status", default_status))
            .drop("version")
            .fillna(0)
        )


def _derive_lake_key() -> Column:
    """Map ``<name>.csv.gz`` to ``<name>.parquet``; else append ``.other`` to avoid collisions."""
    name = col("source_file")
    parquet_key = concat(left(name, length(name) - len(".csv.gz")), lit(".parquet"))
    return when(name.endswith(".csv.gz"), parquet_key).otherwise(
        concat(name, lit(".other"))
    )


def _filter_source_files(df: DataFrame, file_names: Iterable[str] | None) -> DataFrame:
    return (
        df
        if file_names is None
        else df.filter(build_partition_filter(["source_file"], zip(file_names)))
    )
