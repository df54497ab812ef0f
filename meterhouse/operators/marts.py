"""The four aggregate marts used by the dashboard.

Each takes the trip fact table, any table of trusted trips with the required columns, or trip summaries (see
:mod:`meterhouse.operators.sums`). Trips are grouped by code and labels are joined afterwards, so no strings are hashed
per trip, and partial aggregation handles the skew from busy zones and hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterhouse import tables
from meterhouse.functions import clock
from meterhouse.operators.enrichment import join_payment_label, join_pickup_zone
from meterhouse.operators.sums import to_summaries, mean_of, total_of, count_trips
from meterhouse.settings import CARD_PAYMENT

# Input columns required by each mart, in addition to the trip key.
HOURLY_INPUTS = ("trip_distance_miles", "fare_amount_usd", "total_amount_usd")
ZONE_INPUTS = ("fare_amount_usd", "tip_amount_usd", "total_amount_usd")
PAYMENT_INPUTS = (
    "payment_type",
    "trip_distance_miles",
    "fare_amount_usd",
    "tip_amount_usd",
    "total_amount_usd",
)
TIP_INPUTS = ("payment_type", "fare_amount_usd", "tip_amount_usd")


def trips_by_time(fact: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, distance and duration by pickup date and hour. Hours with no trips are omitted."""
    metrics = {
        "trip_count": count_trips(),
        "total_fare_usd": total_of("fare_amount_usd"),
        "total_revenue_usd": total_of("total_amount_usd"),
        "avg_trip_distance_miles": mean_of("trip_distance_miles"),
        "avg_trip_duration_minutes": mean_of("trip_duration_minutes"),
    }
    by_hour = to_summaries(fact).groupBy("pickup_date", "pickup_hour")
    return by_hour.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).select(
        "pickup_date",
        "pickup_hour",
        clock.iso_week("pickup_date").alias("iso_week"),
        clock.weekday_name("pickup_date").alias("day_of_week"),
        clock.is_weekend("pickup_date").alias("is_weekend"),
        *metrics,
    )


def revenue_by_pickup_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate revenue, fares and tips by pickup zone. Tips are summed over all payment types."""
    by_zone = to_summaries(fact).groupBy("pickup_location_id")
    metrics = by_zone.agg(
        count_trips().alias("trip_count"),
        total_of("total_amount_usd").alias("total_revenue_usd"),
        total_of("fare_amount_usd").alias("total_fare_usd"),
        mean_of("fare_amount_usd").alias("avg_fare_usd"),
        total_of("tip_amount_usd").alias("total_tips_usd"),
        mean_of("total_amount_usd").alias("avg_total_amount_usd"),
    )
    return join_pickup_zone(metrics, zones)


def payment_type_behavior(fact: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Aggregate fares, tips, distance, duration and airport trips by payment type."""
    by_type = to_summaries(fact).groupBy("payment_type")
    metrics = by_type.agg(
        count_trips().alias("trip_count"),
        total_of("total_amount_usd").alias("total_revenue_usd"),
        mean_of("fare_amount_usd").alias("avg_fare_usd"),
        mean_of("tip_amount_usd").alias("avg_tip_usd"),
        mean_of("tip_pct_of_fare").alias("avg_tip_pct"),
        mean_of("trip_distance_miles").alias("avg_trip_distance_miles"),
        mean_of("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        count_trips("is_airport_trip").alias("airport_trip_count"),
    )
    return join_payment_label(metrics, payment_types)


def filter_observed_tips(fact: DataFrame) -> DataFrame:
    """Keep trips whose tips are recorded. Zero tips are included, or the rate would describe only tippers."""
    return fact.filter("not is_cash_tip_unobservable")


def card_only_aggregates() -> list[Column]:
    """Return conditional aggregates for card trips, so card-only and overall metrics are computed in one pass."""
    is_card = f"payment_type = {CARD_PAYMENT}"
    return [
        count_trips(is_card).alias("cc_trip_count"),
        mean_of("tip_pct_of_fare", is_card).alias("cc_avg_tip_pct"),
    ]


def tip_rate_by_time(fact: DataFrame) -> DataFrame:
    """Aggregate tips by pickup weekday and hour. The rate is a mean of per-trip percentages, not a ratio of sums."""
    by_weekday_hour = filter_observed_tips(to_summaries(fact)).groupBy(
        clock.weekday_number("pickup_date").alias("day_of_week_num"),
        expr("pickup_hour as hour_of_day"),
    )
    metrics = by_weekday_hour.agg(
        count_trips().alias("trip_count"),
        mean_of("tip_pct_of_fare").alias("avg_tip_pct"),
        mean_of("tip_amount_usd").alias("avg_tip_usd"),
        mean_of("fare_amount_usd").alias("avg_fare_usd"),
        *card_only_aggregates(),
    )
    return metrics.select(
        clock.name_of_weekday("day_of_week_num").alias("day_of_week"), "*"
    )


def build_dashboard_marts(
    daily_sums: DataFrame, zones: DataFrame, payment_types: DataFrame
) -> dict[str, DataFrame]:
    """Build all four marts, keyed by table name, from materialized :func:`~meterhouse.operators.sums.daily_sums`."""
    by_zone = daily_sums.filter("is_by_zone")
    by_hour = daily_sums.filter("not is_by_zone")
    return {
        tables.TRIPS_BY_TIME: trips_by_time(by_hour),
        tables.REVENUE_BY_PICKUP_ZONE: revenue_by_pickup_zone(by_zone, zones),
        tables.PAYMENT_TYPE_BEHAVIOR: payment_type_behavior(by_hour, payment_types),
        tables.TIP_RATE_BY_TIME: tip_rate_by_time(by_hour),
    }
