"""Exact percentiles of speeds and fares. Both public functions expect plausible records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, expr, greatest, lit, when

from meterhouse.columns import ROUTE_COLUMNS, TIME_COLUMNS, TRIP_KEY
from meterhouse.functions import clock
from meterhouse.functions.amounts import to_amount, to_hundredths
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.operators.enrichment import join_pickup_zone
from meterhouse.operators.ranks import (
    covers_position,
    exact_percentiles,
    with_positions,
)
from meterhouse.sources.scratch import materialize

SPEED_PERCENTILES = {"p10_mph": 0.1, "median_mph": 0.5, "p90_mph": 0.9}


def borough_speed_profile(
    records: DataFrame, zones: DataFrame, min_seconds: int = 60
) -> DataFrame:
    """Compute exact speed percentiles and overall speed per pickup borough, weekend flag and hour."""
    group_cols = ["pickup_borough", "is_weekend", "hour_of_day"]
    with_duration = join_pickup_zone(records, zones).withColumn(
        "seconds", clock.elapsed_seconds(*TIME_COLUMNS)
    )
    speeds = with_duration.filter(col("seconds") >= min_seconds).select(
        "pickup_borough",
        clock.is_weekend("pickup_datetime").alias("is_weekend"),
        clock.hour_of("pickup_datetime").alias("hour_of_day"),
        "trip_distance_miles",
        expr("seconds / 3600 as hours"),
        expr("trip_distance_miles / (seconds / 3600) as mph"),
    )
    overall = speeds.groupBy(*group_cols).agg(
        expr("sum(trip_distance_miles) / sum(hours) as overall_mph")
    )
    percentiles = exact_percentiles(speeds, group_cols, "mph", SPEED_PERCENTILES)
    join_condition = expr(
        " and ".join(f"ranked.{name} <=> overall.{name}" for name in group_cols)
    )
    joined = (
        percentiles.alias("ranked")
        .join(overall.alias("overall"), join_condition)
        .select("ranked.*", "overall_mph")
    )
    return joined.withColumnRenamed("group_size", "record_count")


def route_fare_outliers(
    records: DataFrame,
    min_records: int = 10,
    mad_multiplier: float = 6,
    min_deviation_usd: float = 5,
) -> DataFrame:
    """Return fare outliers with their route's record count, median fare and median absolute deviation (MAD).

    An outlier differs from the route median by more than both ``mad_multiplier`` times the MAD and
    ``min_deviation_usd``. The median and MAD are exact. They are computed from a histogram of fares in cents, whose
    size is limited by the fare bounds regardless of the route's record count.
    """
    fares = records.dropna(subset=ROUTE_COLUMNS).withColumn(
        "cents", to_hundredths("fare_amount_usd")
    )
    histogram = with_positions(
        fares.groupBy(*ROUTE_COLUMNS, "cents").count(), ROUTE_COLUMNS, "cents"
    )
    deviations = (
        histogram.filter(col("group_size") >= min_records)
        .withColumn(
            "median",
            avg(_value_if_median_row("cents")).over(Window.partitionBy(*ROUTE_COLUMNS)),
        )
        .withColumn("gap", expr("abs(cents - median)"))
    )
    route_stats = materialize(
        with_positions(deviations, ROUTE_COLUMNS, "gap")
        .groupBy(*ROUTE_COLUMNS, "group_size", "median")
        .agg(avg(_value_if_median_row("gap")).alias("deviation"))
    )
    is_outlier = expr("abs(cents - median)") > greatest(
        mad_multiplier * col("deviation"), lit(100 * min_deviation_usd)
    )
    return (
        fares.join(broadcast_if_small(route_stats), list(ROUTE_COLUMNS))
        .filter(is_outlier)
        .select(
            *TRIP_KEY,
            to_amount("fare_amount_usd").alias("fare_amount_usd"),
            col("group_size").alias("route_records"),
            expr("median / 100 as route_median_usd"),
            expr("deviation / 100 as route_deviation_usd"),
        )
    )


def _value_if_median_row(value_col: str) -> Column:
    """Return ``value_col`` for a group's one or two middle histogram rows, else null, so its mean is the median."""
    return when(
        covers_position(expr("(group_size - 1) div 2"))
        | covers_position(expr("group_size div 2")),
        col(value_col),
    )
