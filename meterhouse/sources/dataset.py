"""Readers for a folder of input tables, each stored as ``<table>.parquet`` (a file or a folder of part files)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.sources import schemas
from meterhouse.sources.sizing import tune_partition_sizes

TRIPS = "trip_records"
LATE_TRIPS = "late_trip_records"
ARCHIVE_TRIPS = "archive_trip_records"


@dataclass(frozen=True)
class Dataset:
    """Reads the raw tables with explicit schemas, ignoring unknown columns and skipping schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def trips(self) -> DataFrame:
        """Read records from the regular monthly files."""
        return self._read(TRIPS, schemas.TRIP_RECORDS)

    def late_trips(self) -> DataFrame:
        """Read late-arriving records from files sent after the period closed."""
        return self._read(LATE_TRIPS, schemas.TRIP_RECORDS)

    def landed_trips(self) -> DataFrame:
        """Return the union of regular and late-arriving records."""
        return self.trips().union(self.late_trips())

    def archive_trips(self) -> DataFrame:
        """Read last year's records, which use the legacy schema."""
        return self._read(ARCHIVE_TRIPS, schemas.ARCHIVE_TRIP_RECORDS)

    def zones(self) -> DataFrame:
        return self._read("taxi_zones", schemas.ZONES)

    def zone_csv_lines(self) -> DataFrame:
        """Read the manually edited version of the zone lookup, with one row per line of text."""
        return self._read("zone_csv_lines", schemas.ZONE_CSV_LINES)

    def payment_types(self) -> DataFrame:
        return self._read("payment_types", schemas.PAYMENT_TYPES)

    def rate_codes(self) -> DataFrame:
        return self._read("rate_codes", schemas.RATE_CODES)

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return tune_partition_sizes(
            self.spark.read.schema(schema).parquet(self.path(table))
        )
