"""Helpers for building small raw tables. All trips, zones and labels are synthetic test data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.columns import RAW_MONEY_COLUMNS
from meterhouse.sources.schemas import ARCHIVE_TRIP_RECORDS, TRIP_RECORDS

MONDAY = datetime(2026, 1, 5, 10)

ZONES = [
    (1, "Across", "Far Airfield", "Out of Town"),
    (4, "Centre", "Old Market", "Core Area"),
    (56, "North", "Twin Park", "Outer Area"),
    (57, "North", "Twin Park", "Outer Area"),
    (132, "North", "Main Airport", "Airports"),
    (264, "N/A", None, "N/A"),
]
PAYMENT_TYPES = list(
    enumerate(
        ["App", "Card", "Cash", "Waived", "Contested", "Not recorded", "Cancelled"]
    )
)
RATE_CODES = [
    (1, "City meter"),
    (2, "Airport flat fare"),
    (5, "Agreed price"),
    (99, "Not recorded"),
]

_COLUMN_ALIASES = {
    "vendor": "vendorid",
    "dropoff": "tpep_dropoff_datetime",
    "passengers": "passenger_count",
    "distance": "trip_distance",
    "rate": "ratecodeid",
    "flag": "store_and_fwd_flag",
    "origin": "pulocationid",
    "target": "dolocationid",
    "payment": "payment_type",
    "fare": "fare_amount",
    "tip": "tip_amount",
    "total": "total_amount",
    "file": "filename",
}


def make_record(pickup: datetime | None = MONDAY, **overrides: object) -> dict:
    """Build a valid 30-minute, five-mile card trip, with ``overrides`` keyed by alias or raw column name."""
    defaults = dict.fromkeys(RAW_MONEY_COLUMNS, 0.0) | {"tpep_pickup_datetime": pickup}
    defaults |= {
        "vendor": 1,
        "dropoff": (pickup or MONDAY) + timedelta(minutes=30),
        "origin": 4,
        "target": 56,
    }
    defaults |= {"passengers": 1, "distance": 5.0, "rate": 1, "flag": "N", "payment": 1}
    defaults |= {"fare": 20.0, "tip": 4.0, "total": 24.0, "file": "01"}
    return amend_record(defaults, **overrides)


def amend_record(original: dict, **overrides: object) -> dict:
    """Return a copy of a record with ``overrides`` applied, keyed by alias or raw column name."""
    return {
        _COLUMN_ALIASES.get(name, name): value
        for name, value in (*original.items(), *overrides.items())
    }


def make_record_on_day(day: int, **overrides: object) -> dict:
    """Build a record with a pickup on the given day of January 2026."""
    return make_record(MONDAY.replace(day=day), **overrides)


def to_arrow_table(
    records: Sequence[dict], schema: StructType = TRIP_RECORDS
) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_raw_trips(spark: SparkSession, *records: dict) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(records), TRIP_RECORDS)


def make_staged_zones(spark: SparkSession, zones: Sequence[tuple] = ZONES) -> DataFrame:
    return spark.createDataFrame(
        make_lookup_table(zones, "location_id", "borough", "zone_name", "service_zone")
    )


def make_staged_payment_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        make_lookup_table(PAYMENT_TYPES, "payment_type", "payment_type_label")
    )


def make_lookup_table(
    rows: Sequence[tuple], key_column: str, *label_columns: str
) -> pa.Table:
    schema = pa.schema(
        {key_column: pa.int64()} | dict.fromkeys(label_columns, pa.string())
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_parquet_file(path: Path, table: pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_tables(
    output_dir: Path,
    trips: Sequence[dict] = (),
    late: Sequence[dict] = (),
    archive: Sequence[dict] = (),
    zones: Sequence[tuple] = ZONES,
    zone_lines: Sequence[str | None] = (),
    payment_types: Sequence[tuple] = PAYMENT_TYPES,
    rate_codes: Sequence[tuple] = RATE_CODES,
) -> str:
    """Write all input tables to ``output_dir`` as Parquet and return the directory path."""
    tables_by_name = {
        "trip_records": to_arrow_table(trips),
        "late_trip_records": to_arrow_table(late).append_column(
            "vendor_note", pa.nulls(len(late), pa.string())
        ),
        "archive_trip_records": to_arrow_table(
            archive, StructType(ARCHIVE_TRIP_RECORDS.fields[::-1])
        ),
        "taxi_zones": make_lookup_table(
            zones, "locationid", "borough", "zone_name", "service_zone"
        ),
        "zone_csv_lines": make_lookup_table(
            list(enumerate(zone_lines, 7))[::-1], "line_no", "line_text"
        ),
        "payment_types": make_lookup_table(
            payment_types, "payment_type_code", "payment_type_label"
        ),
        "rate_codes": make_lookup_table(rate_codes, "rate_code_id", "rate_code_label"),
    }
    for name, table in tables_by_name.items():
        write_parquet_file(output_dir / f"{name}.parquet", table)
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns, with nulls last."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison that counts duplicates."""
    return Counter(map(tuple, df.collect()))
