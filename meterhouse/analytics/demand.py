"""Period comparisons and anomaly detection for demand per zone. All functions expect distinct rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, date_add, datediff, expr, lit, when

from meterhouse.columns import TIME_COLUMNS
from meterhouse.functions.clock import at_hour, day_of, hour_of, minutes_crossed
from meterhouse.operators.combining import union_with_label
from meterhouse.operators.enrichment import join_pickup_zone
from meterhouse.settings import REPORTING_PERIOD, Period


def hourly_pickups(rides: DataFrame) -> DataFrame:
    """Count ``trips`` per non-null ``pickup_location_id``, ``day`` and ``hour``. Hours without trips are omitted."""
    return (
        rides.filter("pickup_location_id is not null")
        .groupBy(
            "pickup_location_id",
            day_of("pickup_datetime").alias("day"),
            hour_of("pickup_datetime").alias("hour"),
        )
        .agg(count("*").alias("trips"))
    )


def compare_periods(
    prior: DataFrame, current: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compare two periods per pickup zone: ride counts, percentage growth and mean durations."""
    rides = union_with_label("period", {"prior": prior, "current": current}).withColumn(
        "minutes", minutes_crossed(*TIME_COLUMNS)
    )
    by_zone = (
        rides.filter("pickup_location_id is not null")
        .groupBy("pickup_location_id")
        .agg(
            expr("count_if(period = 'prior') as prior_trips"),
            expr("count_if(period = 'current') as current_trips"),
            expr(
                "try_divide(100 * sum(if(period = 'current', 1, -1)), count_if(period = 'prior')) as growth_pct"
            ),
            expr("avg(if(period = 'prior', minutes, null)) as prior_mean_minutes"),
            expr("avg(if(period = 'current', minutes, null)) as current_mean_minutes"),
        )
    )
    return join_pickup_zone(by_zone, zones.select("location_id", "zone_name"))


def demand_spikes(
    rides: DataFrame,
    period: Period = REPORTING_PERIOD,
    watch_threshold: int = 2,
    alert_threshold: int = 4,
) -> DataFrame:
    """Find hours in ``period`` when a zone's pickup count was unusually high or low, including hours with no pickups.

    ``baseline`` is the mean for the same weekday and hour in the other weeks, and ``score`` is
    ``(trip_count - baseline) / sqrt(baseline + 1)``. ``watch_threshold`` and ``alert_threshold`` are the minimum
    absolute scores for each severity. They are compared using integer arithmetic, so rounding error cannot exclude a
    score exactly on a threshold.
    """
    first_matching_weekday = date_add(
        lit(period.start), datediff("day", lit(period.start)) % 7
    )
    weekly_slots = (
        hourly_pickups(rides)
        .groupBy(
            "pickup_location_id", first_matching_weekday.alias("first_day"), "hour"
        )
        .agg(
            F.sum("trips").alias("all_weeks"),
            expr("map_from_entries(collect_list(struct(day, trips))) as by_day"),
        )
        .withColumn(
            "weeks", ceil(datediff(lit(period.end), "first_day") / 7).cast("int")
        )
        .filter("weeks > 1")
    )
    hourly_counts = (
        weekly_slots.withColumn(
            "day",
            expr(
                "explode(transform(sequence(0, weeks - 1), week -> first_day + 7 * week))"
            ),
        )
        .withColumn("trip_count", expr("coalesce(by_day[day], 0)"))
        .withColumn("baseline", expr("(all_weeks - trip_count) / (weeks - 1)"))
    )

    def meets_threshold(threshold: int) -> Column:
        scaled_diff = expr("cast(trip_count * weeks - all_weeks as decimal(18,0))")
        return scaled_diff * scaled_diff >= expr(
            f"{threshold * threshold} * (weeks - 1) * (all_weeks - trip_count + weeks - 1)"
        )

    return hourly_counts.filter(meets_threshold(watch_threshold)).select(
        "pickup_location_id",
        at_hour("day", "hour").alias("hour_start"),
        "trip_count",
        "baseline",
        expr("(trip_count - baseline) / sqrt(baseline + 1) as score"),
        when(meets_threshold(alert_threshold), "alert")
        .otherwise("watch")
        .alias("severity"),
    )
