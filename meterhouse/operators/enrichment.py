"""Enrich trips with labels and derived measures. No shuffle is needed if the lookups are small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.columns import TIME_COLUMNS
from meterhouse.functions.amounts import to_hundredths_sql
from meterhouse.functions.clock import minutes_crossed
from meterhouse.functions.conditions import holds, is_in, literal
from meterhouse.operators.combining import join_lookup
from meterhouse.operators.dedupe import drop_suspects
from meterhouse.settings import AIRPORT_SERVICE_ZONE, UNOBSERVED_TIP_PAYMENTS


def prefix_zone_columns(zones: DataFrame, prefix: str) -> DataFrame:
    """Prefix every staged zone column with ``pickup_`` or ``dropoff_``."""
    return zones.toDF(*(f"{prefix}_{name}" for name in zones.columns))


def join_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the labels of the pickup zone. Like all labels, they are null for a null or unknown code."""
    return join_lookup(
        trips, prefix_zone_columns(zones, "pickup"), "pickup_location_id"
    )


def join_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the labels of the dropoff zone."""
    return join_lookup(
        trips, prefix_zone_columns(zones, "dropoff"), "dropoff_location_id"
    )


def join_payment_label(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add ``payment_type_label``."""
    return join_lookup(trips, payment_types, "payment_type")


def join_rate_label(trips: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Add ``rate_code_label``. A null code is not mapped to the "not recorded" code."""
    return join_lookup(trips, rate_codes, "rate_code_id")


def with_trip_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_minutes``, the number of minute boundaries crossed."""
    return trips.withColumn("trip_duration_minutes", minutes_crossed(*TIME_COLUMNS))


def with_average_speed(trips: DataFrame) -> DataFrame:
    """Add ``average_speed_mph``, rounded to two decimals; null unless ``trip_duration_minutes`` is positive."""
    speed = "if(trip_duration_minutes > 0, double(trip_distance_miles) / (trip_duration_minutes / 60), null)"
    return _with_rounded_ratio(trips, "average_speed_mph", speed)


def with_tip_pct(trips: DataFrame) -> DataFrame:
    """Add ``tip_pct_of_fare``, rounded to two decimals and uncapped; null unless the fare is positive."""
    tip_pct = "if(fare_amount_usd > 0, double(tip_amount_usd) / double(fare_amount_usd) * 100, null)"
    return _with_rounded_ratio(trips, "tip_pct_of_fare", tip_pct)


def with_airport_flag(trips: DataFrame) -> DataFrame:
    """Add ``is_airport_trip``, true if pickup or dropoff is in the airport service zone. Requires zone labels."""
    is_airport_trip = f"{literal(AIRPORT_SERVICE_ZONE)} in (pickup_service_zone, dropoff_service_zone)"
    return trips.withColumn("is_airport_trip", expr(holds(is_airport_trip)))


def with_tip_observability(trips: DataFrame) -> DataFrame:
    """Add ``is_cash_tip_unobservable``. Null and unlisted payment types count as observed."""
    is_unobserved = holds(is_in("payment_type", UNOBSERVED_TIP_PAYMENTS))
    return trips.withColumn("is_cash_tip_unobservable", expr(is_unobserved))


def enrich_trips(
    deduped: DataFrame,
    zones: DataFrame,
    payment_types: DataFrame,
    rate_codes: DataFrame,
) -> DataFrame:
    """Add all labels, each after its code column, and all derived measures. Expects staged lookup tables."""
    return (
        deduped.transform(join_rate_label, rate_codes)
        .transform(join_pickup_zone, zones)
        .transform(join_dropoff_zone, zones)
        .transform(join_payment_label, payment_types)
        .transform(with_trip_duration)
        .transform(with_average_speed)
        .transform(with_tip_pct)
        .transform(with_airport_flag)
        .transform(with_tip_observability)
    )


def with_mart_measures(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add only the :func:`enrich_trips` columns that the marts need. Accepts trips with pruned columns."""
    service_zones = zones.select("location_id", "service_zone")
    return (
        trips.transform(join_pickup_zone, service_zones)
        .transform(join_dropoff_zone, service_zones)
        .transform(with_airport_flag)
        .transform(with_trip_duration)
        .transform(with_tip_pct)
        .transform(with_tip_observability)
    )


def trip_fact(enriched: DataFrame) -> DataFrame:
    """Build the trip fact table by dropping suspect trips and the columns used only for cleansing."""
    return drop_suspects(enriched).drop("source_filename")


def _with_rounded_ratio(trips: DataFrame, name: str, ratio: str) -> DataFrame:
    return trips.withColumn(name, expr(ratio)).withColumn(
        name, expr(f"{to_hundredths_sql(name)} / 100")
    )
