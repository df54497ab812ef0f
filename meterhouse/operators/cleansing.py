"""Filter out invalid records and flag suspect ones. Duplicates are left for the deduplication step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr

from meterhouse.functions.conditions import (
    all_of,
    any_of,
    holds,
    is_outside,
    literal,
    matching_condition_names,
    within,
)
from meterhouse.settings import (
    DEFAULT_RULES,
    REPORTING_PERIOD,
    Period,
    Rules,
    SuspectBounds,
)

ENDS_AFTER_START = "(pickup_datetime < dropoff_datetime)"


def in_period(period: Period) -> str:
    """Return a SQL predicate that checks that both pickup and dropoff fall within ``period``."""
    return all_of(within("pickup_datetime", period), within("dropoff_datetime", period))


def is_valid_trip(fare_floor: float) -> str:
    """Return a SQL predicate for valid trips. Small negative fares are adjustments, so the floor is below zero."""
    return all_of(
        ENDS_AFTER_START,
        "trip_distance_miles >= 0",
        f"fare_amount_usd >= {literal(fare_floor)}",
    )


def is_suspect(bounds: SuspectBounds) -> str:
    """Return a SQL predicate, never null, for a non-null distance, fare or passenger count that is out of bounds."""
    return holds(
        any_of(
            *(
                is_outside(name, low, high)
                for name, (low, high) in bounds.ranges.items()
            )
        )
    )


def filter_time_window(
    trips: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Keep records whose pickup and dropoff fall within ``period``. Records with a null timestamp are dropped."""
    return trips.filter(in_period(period))


def filter_valid_trips(
    trips: DataFrame, fare_floor: float = DEFAULT_RULES.fare_floor
) -> DataFrame:
    """Keep valid trip records. Records with a null timestamp, distance or fare are dropped."""
    return trips.filter(is_valid_trip(fare_floor))


def flag_suspect_rows(
    trips: DataFrame, bounds: SuspectBounds = DEFAULT_RULES.bounds
) -> DataFrame:
    """Add ``is_suspect_row``. Suspect rows are not dropped yet, since one may be the latest version of its trip."""
    return trips.withColumn("is_suspect_row", expr(is_suspect(bounds)))


def cleanse_trips(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the staged records that pass ``rules``, with ``is_suspect_row`` added."""
    valid_trips = filter_valid_trips(
        filter_time_window(staged, rules.period), rules.fare_floor
    )
    return flag_suspect_rows(valid_trips, rules.bounds)


def get_deferred_trips(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the additional records that :func:`cleanse_trips` would keep if the period had no end date."""
    start = literal(rules.period.start)
    end = literal(rules.period.end)
    deferred = staged.filter(
        f"pickup_datetime >= {start} and dropoff_datetime >= {end}"
    )
    return flag_suspect_rows(
        filter_valid_trips(deferred, rules.fare_floor), rules.bounds
    )


def get_rejected_trips(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return exactly the records that :func:`cleanse_trips` drops, with every failed rule listed in ``reasons``."""
    violations = {
        "missing_time": "pickup_datetime is null or dropoff_datetime is null",
        "outside_period": f"not {in_period(rules.period)}",
        "time_order": f"not {ENDS_AFTER_START}",
        "bad_distance": "trip_distance_miles is null or trip_distance_miles < 0",
        "bad_fare": f"fare_amount_usd is null or fare_amount_usd < {literal(rules.fare_floor)}",
    }
    return staged.filter(any_of(*violations.values())).withColumn(
        "reasons", array_join(matching_condition_names(violations), ",")
    )
