"""Revenue aggregations by location and time. ``trips`` must be trusted trips and ``zones`` staged zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from meterhouse.columns import RAW_CHARGE_COLUMNS, ROUTE_COLUMNS, RAW_TO_STAGED
from meterhouse.functions.amounts import TOTAL_TYPE, total, total_or_zero
from meterhouse.functions.clock import day_of, hour_of, month_of
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.operators.dimensions import date_spine
from meterhouse.operators.enrichment import (
    join_dropoff_zone,
    join_pickup_zone,
    with_airport_flag,
)
from meterhouse.settings import AIRPORT_SERVICE_ZONE, REPORTING_PERIOD, Period


def route_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the origin-destination table: trips, revenue and return trips per route, ranked within each origin."""
    routes = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            count("*").alias("trip_count"),
            total("total_amount_usd").alias("total_revenue_usd"),
        )
    )
    bidirectional_count = F.sum("trip_count").over(
        Window.partitionBy(least(*ROUTE_COLUMNS), greatest(*ROUTE_COLUMNS))
    )
    outbound_count = expr("if(pickup_location_id = dropoff_location_id, 0, trip_count)")
    origin_window = Window.partitionBy("pickup_location_id")
    rank = row_number().over(
        origin_window.orderBy(desc("trip_count"), "dropoff_location_id")
    )
    return join_dropoff_zone(join_pickup_zone(routes, zones), zones).select(
        *ROUTE_COLUMNS,
        "pickup_zone_name",
        "dropoff_zone_name",
        "trip_count",
        "total_revenue_usd",
        (bidirectional_count - outbound_count).alias("return_trip_count"),
        (col("trip_count") / F.sum("trip_count").over(origin_window)).alias(
            "origin_share"
        ),
        rank.cast("long").alias("destination_rank"),
    )


def airport_records(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep raw records that start or end at an airport. Safe before deduplication, as zones are in the trip key."""
    with_location_ids = raw_trips.selectExpr(
        "*", "pulocationid as pickup_location_id", "dolocationid as dropoff_location_id"
    )
    flagged = with_airport_flag(
        join_dropoff_zone(join_pickup_zone(with_location_ids, zones), zones)
    )
    return flagged.filter("is_airport_trip").select(*raw_trips.columns)


def airport_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and fees per airport, direction and hour. A trip between two airports counts at both."""
    airports = zones.filter(col("service_zone") == AIRPORT_SERVICE_ZONE).selectExpr(
        "location_id as airport_location_id", "zone_name as airport_name"
    )
    endpoints = trips.selectExpr(
        "total_amount_usd",
        "airport_fee_usd",
        "stack(2, 'from', pickup_location_id, pickup_datetime, 'to', dropoff_location_id, dropoff_datetime)"
        " as (direction, airport_location_id, passed_at)",
    )
    return (
        endpoints.join(broadcast_if_small(airports), "airport_location_id")
        .groupBy(
            "airport_location_id",
            "airport_name",
            "direction",
            hour_of("passed_at").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("trip_count"),
            total("total_amount_usd").alias("total_revenue_usd"),
            total("airport_fee_usd").alias("total_airport_fee_usd"),
        )
    )


def daily_trend(trips: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return trips and revenue for every day in ``period``.

    Includes the 7-day rolling mean and week-over-week change in trips, and month-to-date revenue.
    """
    daily_totals = trips.groupBy(day_of("pickup_datetime").alias("date_day")).agg(
        count("*").alias("trip_count"),
        total("total_amount_usd").alias("total_revenue_usd"),
    )
    all_days = (
        date_spine(trips.sparkSession, period)
        .join(daily_totals, "date_day", "left")
        .fillna(0)
    )
    date_window = Window.orderBy("date_day")
    rolling_window = date_window.rowsBetween(-6, Window.currentRow)
    month_to_date_window = Window.partitionBy(month_of("date_day")).orderBy("date_day")
    return all_days.withColumns(
        {
            "trips_7_day_mean": when(
                count("*").over(rolling_window) == 7,
                avg("trip_count").over(rolling_window),
            ),
            "trips_week_change": col("trip_count")
            - lag("trip_count", 7).over(date_window),
            "month_to_date_revenue_usd": F.sum("total_revenue_usd")
            .over(month_to_date_window)
            .cast(TOTAL_TYPE),
        }
    )


def monthly_charge_statement(trips: DataFrame) -> DataFrame:
    """Return the non-zero count, null count and total amount of each charge, per vendor and pickup month."""
    line_items = [
        struct(
            lit(charge).alias("charge_name"),
            expr(f"count_if({RAW_TO_STAGED[charge]} != 0)").alias("charged_trips"),
            expr(f"count_if({RAW_TO_STAGED[charge]} is null)").alias("missing_trips"),
            total_or_zero(RAW_TO_STAGED[charge]).alias("amount_usd"),
        )
        for charge in RAW_CHARGE_COLUMNS
    ]
    by_vendor_month = trips.groupBy(
        "vendor_id", month_of("pickup_datetime").alias("pickup_month")
    )
    return by_vendor_month.agg(array(*line_items).alias("lines")).select(
        "vendor_id", "pickup_month", inline("lines")
    )
