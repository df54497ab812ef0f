"""Queries that replay a folder of input tables through each streaming job and return its final output.

A replay delivers the records in several micro-batches, and stops and restarts the job partway through.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.columns import TIME_COLUMNS, TRIP_KEY
from meterhouse.operators.staging import stage_zones
from meterhouse.plans.live_fact import LiveFact
from meterhouse.plans.loading import routing_report
from meterhouse.settings import DEFAULT_RULES
from meterhouse.sources.dataset import LATE_TRIPS, TRIPS, Dataset
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import monitors, upkeep
from meterhouse.streaming.inbox import StreamingJob, as_two_source_job, replay


def stream_ingest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Route incoming records to the cleansed or quarantine table, and count the outcomes per file."""
    data = Dataset(spark, folder)
    return routing_report(
        replay(
            spark,
            as_two_source_job(upkeep.ingest_trips),
            data.path(TRIPS),
            data.path(LATE_TRIPS),
        )
    )


def stream_trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trip fact with streaming upserts, where a later file's version of a trip replaces an earlier one."""
    return LiveFact(
        replay(spark, upkeep.trip_fact, Dataset(spark, folder).path(TRIPS))
    ).read()


def stream_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips and revenue per pickup zone, retracting amounts when a trip is corrected or withdrawn."""
    data = Dataset(spark, folder)
    job = as_two_source_job(
        partial(upkeep.zone_revenue, zones=stage_zones(data.zones()))
    )
    columns = (
        *TRIP_KEY,
        *DEFAULT_RULES.bounds.ranges,
        "total_amount_usd",
        "source_filename",
    )
    return replay(
        spark, job, data.path(TRIPS), data.path(LATE_TRIPS), columns=columns
    ).read(tables.ZONE_REVENUE)


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct trips per hour and pickup borough, deduplicating resent records."""
    data = Dataset(spark, folder)
    job = partial(upkeep.hourly_volume, zones=stage_zones(data.zones()))
    return replay(spark, job, data.path(TRIPS), columns=TRIP_KEY).read(
        tables.HOURLY_VOLUME
    )


def stream_match_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Join resent records to their originals across two streams, and report the change in tip and total."""
    data = Dataset(spark, folder)
    job = upkeep.match_resends
    warehouse = replay(
        spark,
        job,
        data.path(TRIPS),
        data.path(LATE_TRIPS),
        columns=upkeep.VERSION_COLUMNS,
    )
    return warehouse.read(tables.RESEND_PAIRS)


def stream_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups per zone in one-hour windows that slide every 15 minutes."""
    warehouse = _replay_monitor(
        spark, folder, monitors.zone_pickups, "pickup_location_id", "store_and_fwd_flag"
    )
    return monitors.sliding_hourly_demand(warehouse.read(tables.ZONE_PICKUPS))


def stream_outage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize store-and-forward records to show where and when a vendor lost its connection."""
    columns = ("vendor_id", "pickup_location_id", "store_and_fwd_flag")
    return _replay_monitor(spark, folder, monitors.outage_sessions, *columns).read(
        tables.OUTAGE_SESSIONS
    )


def stream_zero_tip_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Count zero-tip card records per vendor and day, with an alert where their rate exceeds the threshold."""
    columns = ("vendor_id", "payment_type", "tip_amount_usd")
    return _replay_monitor(spark, folder, monitors.zero_tip_alerts, *columns).read(
        tables.ZERO_TIP_ALERTS
    )


def _replay_monitor(
    spark: SparkSession, folder: str, job: StreamingJob, *columns: str
) -> Warehouse:
    trips_path = Dataset(spark, folder).path(TRIPS)
    return Warehouse(
        spark,
        replay(
            monitors.create_monitor_session(spark),
            job,
            trips_path,
            columns=(*TIME_COLUMNS, *columns),
        ).location,
    )
