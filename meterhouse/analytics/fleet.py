"""Fleet metrics: concurrent trips, net flow per zone and wait times. All functions expect distinct rides."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from meterhouse.columns import ROUTE_COLUMNS, TRIP_KEY
from meterhouse.functions import clock
from meterhouse.operators.combining import broadcast_if_few_rows
from meterhouse.operators.dimensions import date_spine
from meterhouse.settings import REPORTING_PERIOD, Period

_MINUTES_PER_DAY = clock.DAY // clock.MINUTE


def peak_trips_in_progress(
    rides: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each day's peak concurrent rides, when the peak was first reached, and carryover from the previous day.

    Rides must fall within ``period`` and are active over the half-open interval [pickup, dropoff). Per-minute totals
    prune most minutes, and only the remaining events are sorted, partitioned by minute. Counts are relative to
    midnight until the final step, which carries active rides forward across days.
    """
    deltas = rides.selectExpr(
        "stack(2, pickup_datetime, 1, dropoff_datetime, -1) as (instant, change)"
    )
    midnight_events = date_spine(rides.sparkSession, period).selectExpr(
        "cast(date_day as timestamp_ntz)", "0"
    )
    events = deltas.union(midnight_events).withColumn(
        "minute", clock.ticks("instant", clock.MINUTE)
    )

    candidate_minutes = broadcast_if_few_rows(
        _candidate_peak_minutes(events), at_most=period.days * _MINUTES_PER_DAY
    )
    candidate_events = events.join(candidate_minutes, "minute")
    net_deltas = candidate_events.groupBy(*candidate_minutes.columns, "instant").agg(
        expr("sum(change) as net")
    )
    running_counts = _with_opening_level(
        net_deltas, Window.partitionBy("minute").orderBy("instant")
    )
    daily_stats = (
        running_counts.withColumn("level", expr("minute_opening + opening + net"))
        .groupBy(
            clock.day_of("instant").alias("date_day"),
            col("day_net").alias("net"),
            "ended_at_midnight",
        )
        .agg(
            expr("max(level) as peak"),
            expr("min(struct(-level, instant)).instant as peak_at"),
        )
    )
    peaks = _with_opening_level(daily_stats, Window.orderBy("date_day")).selectExpr(
        "date_day",
        "opening + peak as peak_trips",
        "peak_at",
        "opening - ended_at_midnight as carried_over",
    )
    return peaks.filter("peak_trips > 0")


def zone_net_flow(rides: DataFrame) -> DataFrame:
    """Compute departures, arrivals, net flow and cumulative net flow since midnight per zone and hour."""
    movements = rides.dropna(subset=ROUTE_COLUMNS).selectExpr(
        "stack(2, pickup_location_id, pickup_datetime, -1, dropoff_location_id, dropoff_datetime, 1)"
        " as (location_id, moved_at, change)"
    )
    hourly_flows = movements.groupBy(
        "location_id", clock.hour_start("moved_at").alias("hour_start")
    ).agg(
        expr("count_if(change < 0) as departures"),
        expr("count_if(change > 0) as arrivals"),
        F.sum("change").alias("net_flow"),
    )
    zone_day_window = Window.partitionBy(
        "location_id", clock.day_of("hour_start")
    ).orderBy("hour_start")
    return hourly_flows.withColumn(
        "running_net_flow", F.sum("net_flow").over(zone_day_window)
    )


def next_pickup_wait(rides: DataFrame, max_wait: timedelta = clock.HOUR) -> DataFrame:
    """Aggregate the wait until the same vendor's next pickup in the dropoff zone, per zone and hour of day.

    This is a forward as-of join with tolerance ``max_wait``, implemented as a window over the combined dropoff and
    pickup events. Events are shuffled once, by minute, to avoid skew from a busy zone or hour. A second window, over
    one row per minute, finds the first pickup after each minute.
    """
    max_wait_us, second_us, minute_us, hour_us = (
        s // clock.MICROSECOND
        for s in (max_wait, clock.SECOND, clock.MINUTE, clock.HOUR)
    )
    with_ticks = rides.dropna(subset=TRIP_KEY).withColumns(
        {
            "pickup": clock.ticks("pickup_datetime"),
            "dropoff": clock.ticks("dropoff_datetime"),
        }
    )
    events = with_ticks.selectExpr(
        "vendor_id",
        "stack(2, dropoff_location_id, dropoff, false, pickup_location_id, pickup, true)"
        " as (location_id, instant, is_pickup)",
    ).withColumn("minute", expr(f"instant div {minute_us}"))

    group_cols = ["location_id", "vendor_id"]
    partition_cols = ["minute", *group_cols]
    # Apply the join's inferred not-null filter up front so both windows have the same input and reuse one shuffle.
    events = events.filter(
        "minute is not null and location_id is not null and vendor_id is not null"
    ).repartition(*partition_cols)
    pickups_after_minute = _dropoffs_with_next_pickup(
        events, group_cols, "minute"
    ).selectExpr(*partition_cols, "next_pickup as after_minute")
    wait_expr = "coalesce(next_pickup, after_minute) - instant"
    waits = (
        _dropoffs_with_next_pickup(events, partition_cols, "instant")
        .join(pickups_after_minute, partition_cols, "left")
        .withColumn(
            "seconds",
            expr(
                f"if({wait_expr} <= {max_wait_us}, ({wait_expr}) / {second_us}, null)"
            ),
        )
    )
    return waits.groupBy(
        "location_id", expr(f"instant div {hour_us} % 24").alias("hour_of_day")
    ).agg(
        F.sum("dropoffs").alias("dropoff_count"),
        expr("sum(if(seconds is null, 0, dropoffs)) as matched_count"),
        expr(
            "try_divide(sum(seconds * dropoffs), sum(if(seconds is null, 0, dropoffs))) as mean_wait_seconds"
        ),
        F.max("seconds").alias("max_wait_seconds"),
    )


def _dropoffs_with_next_pickup(
    events: DataFrame, group_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return non-zero dropoff counts per group and ``time_col``, with the group's next pickup after that time."""
    aggregated = events.groupBy(*group_cols, time_col).agg(
        expr("min(if(is_pickup, instant, null)) as pickup"),
        expr("count_if(not is_pickup) as dropoffs"),
    )
    lookahead_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(time_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return aggregated.withColumn(
        "next_pickup", F.min("pickup").over(lookahead_window)
    ).filter("dropoffs > 0")


def _candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return minutes whose upper bound (opening count plus pickups) reaches the day's highest end-of-minute count."""
    minute_totals = events.groupBy("minute").agg(
        expr("sum(change) as net"),
        expr("count_if(change > 0) as pickups"),
        expr(
            "count_if(change < 0 and instant = cast(date(instant) as timestamp_ntz)) as ended_at_midnight"
        ),
    )
    day_window = Window.partitionBy(expr(f"minute div {_MINUTES_PER_DAY}")).orderBy(
        "minute"
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = _with_opening_level(minute_totals, day_window).select(
        "minute",
        col("opening").alias("minute_opening"),
        F.sum("net").over(full_day_window).alias("day_net"),
        F.sum("ended_at_midnight").over(full_day_window).alias("ended_at_midnight"),
        (
            expr("opening + pickups")
            >= expr("max(opening + net)").over(full_day_window)
        ).alias("may_peak"),
    )
    return flagged.filter("may_peak").drop("may_peak")


def _with_opening_level(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``opening``: the running sum of ``net`` over ``window``, excluding the current row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("opening", F.sum("net").over(running_window) - col("net"))
