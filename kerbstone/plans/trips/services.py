"""Normalization and validation for the trip services, whose column names and types differ."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nanvl,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from kerbstone import schemas
from kerbstone.functions.text import is_missing_text
from kerbstone.functions.times import is_on_date, parse_time
from kerbstone.schemas import DOUBLE, STRING, TIMESTAMP_NTZ, schema
from kerbstone.sources.drops import CORRUPT_RECORD_COLUMN

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
RAW_TIMESTAMP_COLUMNS = ("pickup_text", "dropoff_text")


@dataclass(frozen=True)
class TripService:
    """A trip service with its CSV schema (``columns``) and timestamp column names.

    Timestamps declared as strings are checked by :func:`validate_trips`. For-hire trips are stored
    as is, so the CSV reader parses their timestamps and unparseable values become null.
    """

    name: str
    columns: StructType
    pickup: str
    dropoff: str

    @property
    def times(self) -> tuple[str, str]:
        """The pickup and drop-off timestamp column names."""
        return self.pickup, self.dropoff

    @property
    def screened_columns(self) -> StructType:
        """The output schema of :func:`validate_trips`."""
        metadata_fields = dict.fromkeys(
            ["source_file", *RAW_TIMESTAMP_COLUMNS, CORRUPT_RECORD_COLUMN, "status"],
            STRING,
        )
        return schema(
            self.columns, **dict.fromkeys(self.times, TIMESTAMP_NTZ), **metadata_fields
        )

    def dataset_key(self, year: int, month: int) -> str:
        """Return the file name for the given month, without its extension."""
        return f"{self.name}_tripdata_{year:04}-{month:02}"


GREEN = TripService(
    "green", schemas.GREEN_TRIPS, "lpep_pickup_datetime", "lpep_dropoff_datetime"
)
YELLOW = TripService(
    "yellow",
    schema(
        schemas.YELLOW_TRIPS, tpep_pickup_datetime=STRING, tpep_dropoff_datetime=STRING
    ),
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
)
FHV = TripService("fhv", schemas.FHV_TRIPS, "pickup_datetime", "dropoff_datetime")
HIGH_VOLUME_FHV = TripService(
    "fhvhv", schemas.FHV_TRIPS, "pickup_datetime", "dropoff_datetime"
)
SERVICES = {service.name: service for service in (GREEN, YELLOW, FHV, HIGH_VOLUME_FHV)}


def get_timestamp_column(trips: DataFrame, name: str) -> Column:
    """Return the named timestamp column, parsing it if it is a string."""
    return parse_time(col(name)) if trips.schema[name].dataType == STRING else col(name)


def normalize_timestamps(
    trips: DataFrame, service: TripService, pickup_date: dt.date | None = None
) -> DataFrame:
    """Parse the timestamp columns and rename them to ``pickup_datetime`` and ``dropoff_datetime``.

    If ``pickup_date`` is given, keep only trips starting on that date. Filtering before parsing
    allows predicate pushdown, so the scan can skip row groups.
    """
    if pickup_date is not None:
        pickup = col(service.pickup)
        is_string = trips.schema[service.pickup].dataType == STRING
        trips = trips.filter(
            pickup.startswith(f"{pickup_date} ")
            if is_string
            else is_on_date(pickup, pickup_date)
        )
    parsed_trips = trips.withColumns(
        {name: get_timestamp_column(trips, name) for name in service.times}
    )
    return parsed_trips.withColumnsRenamed(dict(zip(service.times, FHV.times)))


def union_services(trips_by_service: Mapping[str, DataFrame]) -> DataFrame:
    """Union trip DataFrames keyed by service name, keeping all columns.

    Adds ``service_type``, normalizes timestamp columns and replaces NaN with null. Columns missing
    from a service are filled with null.
    """
    normalized_dfs = (
        normalize_timestamps(df, SERVICES[name]).withColumn("service_type", lit(name))
        for name, df in trips_by_service.items()
    )
    return _replace_nan_with_null(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), normalized_dfs)
    )


def validate_trips(
    trips: DataFrame, service: TripService, strict: bool = False
) -> DataFrame:
    """Parse timestamps and add a validation ``status`` to batch or streaming trips.

    Missing timestamps and NaN values become null. Trips with an unparseable timestamp or a CSV
    ``malformed_line`` are marked ``quarantined`` and keep both raw timestamps in ``pickup_text``
    and ``dropoff_text``. With ``strict``, either case fails the job instead.
    """
    if CORRUPT_RECORD_COLUMN not in trips.columns:
        trips = trips.withColumn(CORRUPT_RECORD_COLUMN, lit(None).cast(STRING))
    parsed_cols = {name: get_timestamp_column(trips, name) for name in service.times}
    raw_values = [col(name).cast(STRING) for name in service.times]
    invalid_pickup, invalid_dropoff = (
        parsed.isNull() & ~is_missing_text(raw)
        for parsed, raw in zip(parsed_cols.values(), raw_values)
    )
    is_invalid = (
        invalid_pickup | invalid_dropoff | col(CORRUPT_RECORD_COLUMN).isNotNull()
    )
    error_message = coalesce(
        concat(lit("Malformed line: "), CORRUPT_RECORD_COLUMN),
        format_string("Bad time in the trip from '%s' to '%s'", *raw_values),
    )
    status = when(
        is_invalid, raise_error(error_message) if strict else QUARANTINED
    ).otherwise(ACCEPTED)
    raw_cols = {
        name: when(is_invalid, raw)
        for name, raw in zip(RAW_TIMESTAMP_COLUMNS, raw_values)
    }
    return _replace_nan_with_null(trips).withColumns(
        {**parsed_cols, **raw_cols, "status": status}
    )


def filter_accepted(validated_trips: DataFrame) -> DataFrame:
    """Return the trips that passed validation."""
    return validated_trips.filter(col("status") == ACCEPTED).drop(
        "status", *RAW_TIMESTAMP_COLUMNS, CORRUPT_RECORD_COLUMN
    )


def filter_quarantined(validated_trips: DataFrame) -> DataFrame:
    """Return the trips that failed validation."""
    return validated_trips.filter(col("status") == QUARANTINED).drop("status")


def _replace_nan_with_null(trips: DataFrame) -> DataFrame:
    double_cols = [field.name for field in trips.schema if field.dataType == DOUBLE]
    return trips.withColumns({name: nanvl(name, lit(None)) for name in double_cols})
