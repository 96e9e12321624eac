"""Dataset schemas. All fields are nullable, and codes are always strings."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order. Duplicate names use the last type given."""
    field_types = {
        field.name: field.dataType for base in base_schemas for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Trip and zone schemas follow the column order of the CSV files.
ZONES = schema(location_id=LONG, borough=STRING, zone_name=STRING, service_zone=STRING)

FHV_TRIPS = schema(
    dispatching_base_num=STRING,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    pu_location_id=LONG,
    do_location_id=LONG,
    sr_flag=STRING,
    affiliated_base_number=STRING,
)

GREEN_TRIPS = schema(
    vendor_id=LONG,
    lpep_pickup_datetime=STRING,
    lpep_dropoff_datetime=STRING,
    store_and_fwd_flag=STRING,
    ratecode_id=LONG,
    pu_location_id=LONG,
    do_location_id=LONG,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    ehail_fee=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    payment_type=INT,
    trip_type=INT,
    congestion_surcharge=DOUBLE,
)

YELLOW_TRIPS = schema(
    vendor_id=LONG,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecode_id=LONG,
    store_and_fwd_flag=STRING,
    pu_location_id=LONG,
    do_location_id=LONG,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
)

HOUSING_SALES = schema(
    source_file=STRING,
    source_row=LONG,
    nis_code=STRING,
    fictious=STRING,
    name_fre=STRING,
    name_dut=STRING,
    name_ger=STRING,
    transaction_type=STRING,
    parcel_nature=STRING,
    parcels_number=DOUBLE,
    price_p25=DOUBLE,
    price_p50=DOUBLE,
    price_p75=DOUBLE,
    parcels_area_p25=DOUBLE,
    parcels_area_p50=DOUBLE,
    parcels_area_p75=DOUBLE,
)

HOUSING_LEASES = schema(
    source_file=STRING,
    source_row=LONG,
    nis_code=STRING,
    name_fre=STRING,
    name_dut=STRING,
    name_ger=STRING,
    registration_type=STRING,
    lessor_type=STRING,
    taker_type=STRING,
    rents_number=DOUBLE,
    rent_p25=DOUBLE,
    rent_p50=DOUBLE,
    rent_p75=DOUBLE,
    charges_p25=DOUBLE,
    charges_p50=DOUBLE,
    charges_p75=DOUBLE,
    total_rent_p25=DOUBLE,
    total_rent_p50=DOUBLE,
    total_rent_p75=DOUBLE,
)

ARCHIVE_RELEASES = schema(
    archive_name=STRING, published_at=TIMESTAMP_NTZ, zip_bytes=BINARY
)

TEXT_LINES = schema(file_name=STRING, byte_offset=LONG, line_text=STRING)

PURCHASES = schema(user_id=STRING, product=STRING)

MESSAGES = schema(
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    produced_at=TIMESTAMP_NTZ,
    msg_key=BINARY,
    msg_value=BINARY,
)
