"""Schemas of the input tables. Columns are matched by name, regardless of case or order."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterhouse.columns import RAW_MONEY_COLUMNS

TRIP_FILE = StructType(
    [
        StructField("vendorid", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
        StructField("payment_type", LongType()),
        *(StructField(name, DoubleType()) for name in RAW_MONEY_COLUMNS),
    ]
)

# Raw records have the trip file columns plus the source filename.
TRIP_RECORDS = StructType([*TRIP_FILE, StructField("filename", StringType())])

# Legacy files store two integer columns as doubles and predate the central business district (CBD) congestion fee.
ARCHIVE_TRIP_RECORDS = StructType(
    [
        (
            StructField(field.name, DoubleType())
            if field.name in ("passenger_count", "ratecodeid")
            else field
        )
        for field in TRIP_RECORDS
        if field.name != "cbd_congestion_fee"
    ]
)

ZONES = "locationid bigint, borough string, zone_name string, service_zone string"
ZONE_CSV_LINES = "line_no bigint, line_text string"
PAYMENT_TYPES = "payment_type_code bigint, payment_type_label string"
RATE_CODES = "rate_code_id bigint, rate_code_label string"
