"""Additive trip summaries from which every mart metric can be derived exactly.

A summary row holds a ``trips`` count and, for each measure, its sum in hundredths and its non-null count.
Summaries can be re-aggregated in any order, so each day's rows can be stored and replaced independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.amounts import exact_mean, from_hundredths, to_hundredths
from meterhouse.functions.clock import day_of, hour_of

MEASURES = (
    "total_amount_usd",
    "fare_amount_usd",
    "tip_amount_usd",
    "tip_pct_of_fare",
    "trip_distance_miles",
    "trip_duration_minutes",
)

_HOURLY_GROUP_KEYS = (
    "pickup_date",
    "pickup_hour",
    "payment_type",
    "is_cash_tip_unobservable",
    "is_airport_trip",
)
_ZONE_GROUP_KEYS = ("pickup_date", "pickup_location_id")


def to_summaries(df: DataFrame) -> DataFrame:
    """Convert trusted trips to single-trip summaries of the measures present. Summaries pass through unchanged."""
    if "trips" in df.columns:
        return df
    new_columns = {
        "pickup_date": day_of("pickup_datetime"),
        "pickup_hour": hour_of("pickup_datetime"),
        "trips": expr("1L"),
    }
    for name in MEASURES:
        if name in df.columns:
            new_columns |= {
                f"{name}_sum": to_hundredths(name),
                f"{name}_count": expr(f"bigint({name} is not null)"),
            }
    return df.withColumns(new_columns)


def daily_sums(fact: DataFrame) -> DataFrame:
    """Aggregate the fact at two grains in one pass: by day and zone (``is_by_zone``), and by day, hour and trip type.

    The result has a few hundred rows per day, regardless of trip volume.
    """
    additive_columns = [
        "trips",
        *(f"{name}_{suffix}" for name in MEASURES for suffix in ("sum", "count")),
    ]
    grouped = to_summaries(fact).groupingSets(
        [_HOURLY_GROUP_KEYS, _ZONE_GROUP_KEYS],
        *_HOURLY_GROUP_KEYS,
        "pickup_location_id",
    )
    return grouped.agg(
        expr("grouping(pickup_location_id) = 0 as is_by_zone"),
        *(expr(f"sum({name}) as {name}") for name in additive_columns),
    )


def count_trips(condition: str = "true") -> Column:
    """Aggregate summaries into the number of trips that match ``condition``."""
    return expr(f"sum(if({condition}, trips, 0))")


def total_of(measure: str) -> Column:
    """Aggregate summaries into the exact total of a measure, or null if it has no values."""
    return from_hundredths(f"sum({measure}_sum)")


def mean_of(measure: str, condition: str = "true") -> Column:
    """Aggregate summaries into the exact mean of a measure over the trips that match ``condition``."""
    return exact_mean(
        f"sum(if({condition}, {measure}_sum, null))",
        f"sum(if({condition}, {measure}_count, 0))",
    )
