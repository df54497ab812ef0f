"""Sketches and other bounded-size aggregations that avoid shuffling every record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from meterhouse.columns import ROUTE_COLUMNS, TRIP_KEY
from meterhouse.functions.clock import day_of, hour_of
from meterhouse.functions.keys import key_hash

QUANTILE_COLUMNS = ("fare_amount", "trip_distance", "tip_amount")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A HyperLogLog sketch of 2^15 registers takes 16 kB and has a standard error of 0.6%.
_SKETCH_BITS = 15


def zone_quantiles(raw_trips: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of raw fares, distances and tips per pickup zone, ignoring null and NaN.

    Each estimate is an observed value from the zone, with a rank error of at most ``relative_error * value_count``.
    """

    def build_summary(col_name: str) -> Column:
        value = expr(f"nanvl({col_name}, null)")
        estimates = percentile_approx(
            value, list(QUANTILES.values()), round(1 / relative_error)
        )
        return struct(
            lit(col_name).alias("column_name"),
            count(value).alias("value_count"),
            estimates.alias("at"),
        )

    by_zone = raw_trips.groupBy(col("pulocationid").alias("pickup_location_id"))
    summaries = by_zone.agg(
        array(*map(build_summary, QUANTILE_COLUMNS)).alias("summaries")
    )
    return (
        summaries.select("pickup_location_id", inline("summaries"))
        .filter("value_count > 0")
        .withColumns({name: col("at")[index] for index, name in enumerate(QUANTILES)})
        .drop("at")
    )


def daily_sketches(records: DataFrame) -> DataFrame:
    """Compute the record count and mergeable HyperLogLog sketches of trip keys and routes per pickup day."""
    return records.groupBy(day_of("pickup_datetime").alias("day")).agg(
        count("*").alias("record_count"),
        hll_sketch_agg(key_hash(TRIP_KEY), _SKETCH_BITS).alias("trips"),
        hll_sketch_agg(key_hash(ROUTE_COLUMNS), _SKETCH_BITS).alias("routes"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per day, month and quarter by merging the output of :func:`daily_sketches`.

    A day may have several rows, so sketches for late-arriving files can simply be appended.
    """
    with_period_starts = sketches.withColumns(
        {grain: trunc("day", grain) for grain in ("month", "quarter")}
    )
    periods = with_period_starts.unpivot(
        ["record_count", "trips", "routes"],
        ["day", "month", "quarter"],
        "grain",
        "period_start",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("record_count").alias("record_count"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("approx_trips"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("approx_routes"),
    )


def busiest_routes(records: DataFrame, support_denominator: int = 2000) -> DataFrame:
    """Return the route and pickup hour combinations that account for at least ``1 / support_denominator`` of records.

    Cardinality is at most 24 times the number of zones squared, so partial aggregates are already bounded in size.
    Unlike a frequent-items sketch, they are exact and are merged in parallel.
    """
    by_route_hour = records.dropna(subset=ROUTE_COLUMNS).groupBy(
        *ROUTE_COLUMNS, hour_of("pickup_datetime").alias("hour_of_day")
    )
    counts = by_route_hour.agg(count("*").alias("approx_count"))
    total_records = counts.agg(F.sum("approx_count")).scalar()
    return counts.withColumn("total_records", total_records).filter(
        f"approx_count * {support_denominator} >= total_records"
    )
