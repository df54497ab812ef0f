"""Build individual warehouse tables from a directory of input tables.

Each table is written, validated and read back. Data quality findings are logged and stored, but no rows are removed.
The table overwrites any of the same name in the warehouse at ``location``, which defaults to a temporary warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.operators import dedupe, dimensions, direct_marts, enrichment, staging
from meterhouse.operators.populations import get_cleansed_records
from meterhouse.quality.findings import ForeignKeyCheck
from meterhouse.quality.report import run_quality_checks
from meterhouse.quality.suites import warehouse_checks
from meterhouse.settings import DEFAULT_RULES, Rules, SuspectBounds
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.warehouse import Warehouse, register_view

BOUND_SETTINGS = {
    "default": SuspectBounds(),
    "tight": SuspectBounds(
        0.1, 50, min_fare=3, max_fare=250, min_passengers=1, max_passengers=6
    ),
    "wide": SuspectBounds(
        0, 500, min_fare=-10, max_fare=5000, min_passengers=0, max_passengers=9
    ),
}


def stage_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename and cast raw columns without dropping rows, and register the result as the ``staging_trips`` view."""
    return register_view(
        tables.STAGED_TRIPS, staging.stage_trips(Dataset(spark, input_dir).trips())
    )


def cleanse_trips(
    spark: SparkSession,
    input_dir: str,
    location: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Drop invalid and out-of-period records, flagging suspect rows and keeping duplicates."""
    return Warehouse(spark, location).store(
        tables.CLEANSED, get_cleansed_records(Dataset(spark, input_dir).trips(), rules)
    )


def dedupe_trips(
    spark: SparkSession,
    input_dir: str,
    location: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate trips, keeping the record from the latest file, and add a stable id."""
    dataset = Dataset(spark, input_dir)
    return _commit_with_checks(
        dataset,
        location,
        tables.DEDUPED,
        dedupe.dedupe_trips(get_cleansed_records(dataset.trips(), rules)),
    )


def enrich_trips(
    spark: SparkSession,
    input_dir: str,
    location: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add labels, duration, speed, tip percentage and two flags to deduplicated trips, including suspect ones."""
    dataset = Dataset(spark, input_dir)
    return _commit_with_checks(
        dataset, location, tables.ENRICHED, _build_enriched_trips(dataset, rules)
    )


def trip_fact(
    spark: SparkSession,
    input_dir: str,
    location: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the trip fact table: one enriched row per trip, excluding suspect trips."""
    dataset = Dataset(spark, input_dir)
    return _commit_with_checks(
        dataset,
        location,
        tables.TRIP_FACT,
        enrichment.trip_fact(_build_enriched_trips(dataset, rules)),
    )


def dim_zone(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Build the zone dimension, with a stable surrogate key."""
    dataset = Dataset(spark, input_dir)
    return _commit_with_checks(
        dataset,
        location,
        tables.DIM_ZONE,
        dimensions.dim_zone(staging.stage_zones(dataset.zones())),
    )


def trips_by_time(
    spark: SparkSession,
    input_dir: str,
    location: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the hourly mart of trip volume, revenue, distance and duration."""
    mart = direct_marts.build_hourly_mart(Dataset(spark, input_dir), rules)
    return Warehouse(spark, location).store(tables.TRIPS_BY_TIME, mart)


def revenue_by_pickup_zone(
    spark: SparkSession,
    input_dir: str,
    location: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart of revenue, fares and tips per pickup zone."""
    dataset = Dataset(spark, input_dir)
    return _commit_with_checks(
        dataset,
        location,
        tables.REVENUE_BY_PICKUP_ZONE,
        direct_marts.build_zone_mart(dataset, rules),
    )


def payment_type_behavior(
    spark: SparkSession,
    input_dir: str,
    location: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart that compares fares, tips, distance, duration and airport trips across payment types."""
    dataset = Dataset(spark, input_dir)
    return _commit_with_checks(
        dataset,
        location,
        tables.PAYMENT_TYPE_BEHAVIOR,
        direct_marts.build_payment_mart(dataset, rules),
    )


def tip_rate_by_time(
    spark: SparkSession,
    input_dir: str,
    location: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart of tips by weekday and hour for trips whose tips are recorded, including card-only metrics."""
    mart = direct_marts.build_tip_mart(Dataset(spark, input_dir), rules)
    return Warehouse(spark, location).store(tables.TIP_RATE_BY_TIME, mart)


def rebuild_with_bounds(
    spark: SparkSession,
    input_dir: str,
    settings: Mapping[str, SuspectBounds] = BOUND_SETTINGS,
) -> DataFrame:
    """Compare trip fact totals under default, tighter and wider suspect bounds."""
    return dedupe.compare_bounds(
        get_cleansed_records(Dataset(spark, input_dir).trips()), settings
    )


def _build_enriched_trips(dataset: Dataset, rules: Rules) -> DataFrame:
    return enrichment.enrich_trips(
        dedupe.dedupe_trips(get_cleansed_records(dataset.trips(), rules)),
        staging.stage_zones(dataset.zones()),
        staging.stage_payment_types(dataset.payment_types()),
        staging.stage_rate_codes(dataset.rate_codes()),
    )


def _commit_with_checks(
    dataset: Dataset, location: str | None, table_name: str, df: DataFrame
) -> DataFrame:
    """Write a table, run its data quality checks, and commit the table and findings together."""
    warehouse = Warehouse(dataset.spark, location)
    warehouse.replace(table_name, df)
    stored = warehouse.read(table_name)
    checks = warehouse_checks(table_name)
    parents = {
        check.parent: _load_parent_table(dataset, check.parent)
        for check in checks
        if isinstance(check, ForeignKeyCheck)
    }
    run_quality_checks(warehouse, parents | {table_name: stored}, checks)
    warehouse.commit()
    return stored


def _load_parent_table(dataset: Dataset, table_name: str) -> DataFrame:
    if table_name == tables.DIM_ZONE:
        return dimensions.dim_zone(staging.stage_zones(dataset.zones()))
    return staging.stage_payment_types(dataset.payment_types())
