"""Streaming aggregates whose state grows with the number of zones and time buckets, not the number of records.

They use Spark's built-in state store and are small enough to be fully rewritten after every batch. None sets a
watermark: records arrive weeks late and must all be counted, and a single future timestamp would advance the watermark
past all other data. The reporting period bounds the state instead.

Each job takes a stream of raw records and a warehouse location, and returns a writer that is ready to start. Read
that stream in a session from :func:`create_monitor_session`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit
from pyspark.sql.streaming import DataStreamWriter

from meterhouse import tables
from meterhouse.functions.amounts import to_hundredths
from meterhouse.functions.clock import day_of, ticks
from meterhouse.functions.conditions import exceeds_share, literal
from meterhouse.operators.populations import get_valid_time_records
from meterhouse.settings import (
    CARD_PAYMENT,
    STORE_AND_FORWARD_YES,
    REPORTING_PERIOD,
    ZERO_TIP_LIMIT,
    Period,
)
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.sinks import commit_each_batch, overwrite_each_batch

_IS_STORE_AND_FORWARD = f"store_and_fwd_flag = {literal(STORE_AND_FORWARD_YES)}"


def create_monitor_session(
    spark: SparkSession, max_state_stores: int = 32
) -> SparkSession:
    """Create a copy of ``spark`` with few shuffle partitions for running these jobs.

    A stream commits one state store per shuffle partition in every batch. With the thousands of partitions used for
    trip data, each store would hold only a few keys.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.shuffle.partitions",
        min(spark.sparkContext.defaultParallelism, max_state_stores),
    )
    return session


def zone_pickups(
    records: DataFrame, location: str, period: Period = REPORTING_PERIOD
) -> DataStreamWriter:
    """Count total and store-and-forward pickups per zone and 15-minute window. See :func:`sliding_hourly_demand`."""
    pickup_counts = (
        get_valid_time_records(records, period)
        .filter("pickup_location_id is not null")
        .groupBy(
            "pickup_location_id",
            F.window("pickup_datetime", "15 minutes").start.alias("quarter_start"),
        )
        .agg(
            expr("count(*) as record_count"),
            expr(f"count_if({_IS_STORE_AND_FORWARD}) as held_count"),
        )
    )
    return overwrite_each_batch(pickup_counts, location, tables.ZONE_PICKUPS)


def sliding_hourly_demand(pickup_counts: DataFrame) -> DataFrame:
    """Roll up the output of :func:`zone_pickups` into one-hour windows per zone, sliding every 15 minutes.

    Summing the 15-minute counts afterwards avoids expanding every record into four windows in the stream.
    """
    hourly_df = pickup_counts.groupBy(
        "pickup_location_id", F.window("quarter_start", "60 minutes", "15 minutes")
    ).agg(
        expr("sum(record_count) as record_count"), expr("sum(held_count) as held_count")
    )
    return hourly_df.selectExpr(
        "pickup_location_id",
        "window.start as window_start",
        "window.end as window_end",
        "record_count",
        "held_count",
    )


def zero_tip_alerts(
    records: DataFrame,
    location: str,
    period: Period = REPORTING_PERIOD,
    limit: float = ZERO_TIP_LIMIT,
) -> DataStreamWriter:
    """Monitor each vendor's daily zero-tip rate on card payments. An alert clears if later records lower the rate."""
    daily_counts = (
        get_valid_time_records(records, period)
        .filter(f"payment_type = {CARD_PAYMENT}")
        .groupBy("vendor_id", day_of("pickup_datetime").alias("pickup_date"))
        .agg(
            count("*").alias("card_records"),
            count_if(to_hundredths("tip_amount_usd") == 0).alias("zero_tip_records"),
        )
        .withColumn(
            "is_alert", expr(exceeds_share("zero_tip_records", "card_records", limit))
        )
    )
    return overwrite_each_batch(daily_counts, location, tables.ZERO_TIP_ALERTS)


def outage_sessions(
    records: DataFrame,
    location: str,
    period: Period = REPORTING_PERIOD,
    gap: timedelta = timedelta(minutes=30),
) -> DataStreamWriter:
    """Sessionize store-and-forward pickups per vendor and zone. Inactivity longer than ``gap`` ends a session.

    The state is one aggregate per time bucket of length ``gap``, since pickups in a bucket always share a session.
    A session window would instead sort all the records of a busy zone in one task.
    """
    session_key = ("vendor_id", "pickup_location_id")
    buckets = (
        get_valid_time_records(records, period)
        .filter(_IS_STORE_AND_FORWARD)
        .dropna(subset=session_key)
        .groupBy(*session_key, ticks("pickup_datetime", gap).alias("slot"))
        .agg(
            expr("min(pickup_datetime) as earliest"),
            expr("max(pickup_datetime) as latest"),
            expr("count(*) as records"),
        )
    )

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        window = Window.partitionBy(*session_key).orderBy("slot")
        flagged_df = batch.withColumn(
            "starts_session", col("earliest") - lag("latest").over(window) > lit(gap)
        )
        sessionized_df = flagged_df.withColumn(
            "session", count_if("starts_session").over(window)
        )
        sessions = sessionized_df.groupBy(*session_key, "session").agg(
            expr("min(earliest) as first_pickup"),
            expr("max(latest) as last_pickup"),
            expr("sum(records) as record_count"),
        )
        warehouse.replace(tables.OUTAGE_SESSIONS, sessions.drop("session"))

    return commit_each_batch(buckets, location, process_batch, "complete")
