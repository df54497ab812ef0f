"""Queries for resent, corrected and reversed trips over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.operators.populations import get_cleansed_records
from meterhouse.operators.staging import rename_trips, stage_trips
from meterhouse.resends import changes, history, jitter, screening
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.warehouse import Warehouse


def late_trip_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes that late-arriving files cause in the trip fact table."""
    dataset = Dataset(spark, folder)
    return changes.get_late_record_changes(
        get_cleansed_records(dataset.trips()),
        get_cleansed_records(dataset.late_trips()),
    )


def trip_version_history(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Store and return each trip's version history by source file, for auditing what each resend changed."""
    versions_df = history.build_version_history(
        stage_trips(Dataset(spark, folder).landed_trips())
    )
    return Warehouse(spark, location).store(tables.TRIP_HISTORY, versions_df)


def dedupe_jittered_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate landed records into trips, allowing up to one second of timestamp jitter between resends."""
    return jitter.group_near_duplicates(
        rename_trips(Dataset(spark, folder).landed_trips())
    )


def match_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Match negative reversal records to the charges they cancel, and report unmatched reversals."""
    return history.match_reversals(stage_trips(Dataset(spark, folder).trips()))


def screen_late_records(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the loaded trip keys and use it to identify late trips that are definitely new."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse(spark, location)
    screening.write_key_bloom_filter(warehouse, rename_trips(dataset.trips()))
    warehouse.commit()
    return screening.screen_records(
        Warehouse(spark, warehouse.location), rename_trips(dataset.late_trips())
    )
