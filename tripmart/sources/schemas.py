"""Explicit input schemas and aliases for column types. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql import types
from pyspark.sql.types import DataType, StructField, StructType

BIGINT = types.LongType()
BOOLEAN = types.BooleanType()
DATE = types.DateType()
DOUBLE = types.DoubleType()
INT = types.IntegerType()
SMALLINT = types.ShortType()
TEXT = types.StringType()
DECIMAL_TOTAL = types.DecimalType(18, 2)
TIMESTAMP_NTZ = types.TimestampNTZType()


def struct(*first: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields, followed by columns given as ``name=type``."""
    return StructType(
        [*first, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


TRIP_SCHEMA = struct(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    store_and_fwd_flag=TEXT,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    surcharge_amount=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
)

RAW_TRIPS_SCHEMA = struct(StructField("source_file", TEXT), *TRIP_SCHEMA)

CLEAN_TRIPS_SCHEMA = struct(*RAW_TRIPS_SCHEMA, trip_duration=DOUBLE)

MESSAGE_SCHEMA = struct(
    trip_ref=BIGINT, message_id=BIGINT, revision=INT, received_at=TIMESTAMP_NTZ
)

TRIP_FEED_SCHEMA = struct(*MESSAGE_SCHEMA, *TRIP_SCHEMA, remark=TEXT)

ZONE_LOOKUP_SCHEMA = struct(locationid=BIGINT, borough=TEXT, zone_name=TEXT)

ZONE_REVISIONS_SCHEMA = struct(
    revision_id=BIGINT,
    locationid=BIGINT,
    valid_from=TIMESTAMP_NTZ,
    borough=TEXT,
    zone_name=TEXT,
)

INPUT_SCHEMAS = {
    "raw_trips": RAW_TRIPS_SCHEMA,
    "trip_reissues": RAW_TRIPS_SCHEMA,
    "trip_feed": TRIP_FEED_SCHEMA,
    "zone_lookup": ZONE_LOOKUP_SCHEMA,
    "zone_revisions": ZONE_REVISIONS_SCHEMA,
    "payment_codes": struct(
        payment_id=BIGINT, payment_type=TEXT, payment_category=TEXT
    ),
    "vendor_codes": struct(vendor_id=BIGINT, vendor_name=TEXT, service_type=TEXT),
    "trip_files": struct(file_name=TEXT, period_start=DATE, period_end=DATE),
}
