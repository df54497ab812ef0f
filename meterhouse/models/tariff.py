"""Estimation of the effective tariff from metered fares."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, when

from meterhouse.functions.clock import month_of
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.settings import METERED_RATE
from meterhouse.sources.scratch import materialize

# Relative tolerance below which a difference of sums of squares is only floating-point rounding error.
_NOISE_TOLERANCE = 1e-13

# Below this fraction of unexplained variance, the closed-form error loses too much precision to cancellation.
_NEAR_PERFECT_FIT_THRESHOLD = 1e-6


def fit_monthly_tariff(records: DataFrame) -> DataFrame:
    """Fit the least-squares price per trip, mile and minute of metered records per pickup month, with its RMSE.

    ``records`` must have ``actual_seconds``. The coefficients and RMSE are null where distance or duration is constant,
    or the two are collinear. The fit is computed in closed form from a single pass of means and covariances.
    """
    rides = records.filter(col("rate_code_id") == METERED_RATE).select(
        month_of("pickup_datetime").alias("pickup_month"),
        col("trip_distance_miles").alias("miles"),
        (col("actual_seconds") / 60).alias("minutes"),
        col("fare_amount_usd").alias("fare"),
    )
    measures = ("miles", "minutes", "fare")
    moments = rides.groupBy("pickup_month").agg(
        count("*").alias("record_count"),
        expr(
            "count(*) > 2 and min(miles) < max(miles) and min(minutes) < max(minutes) as both_vary"
        ),
        *(avg(name).alias(f"mean_{name}") for name in measures),
        *(
            covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(measures, 2)
        ),
    )
    determinant = expr("miles_miles * minutes_minutes - miles_minutes * miles_minutes")
    has_unique_solution = col("both_vary") & (
        determinant > expr("miles_miles * minutes_minutes") * _NOISE_TOLERANCE
    )
    fits = materialize(
        moments.withColumn(
            "determinant", when(has_unique_solution, determinant)
        ).selectExpr(
            "pickup_month",
            "record_count",
            "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / determinant as per_mile_usd",
            "(minutes_fare * miles_miles - miles_fare * miles_minutes) / determinant as per_minute_usd",
            "mean_fare - per_mile_usd * mean_miles - per_minute_usd * mean_minutes as base_usd",
            "fare_fare - per_mile_usd * miles_fare - per_minute_usd * minutes_fare as unexplained",
            f"unexplained <= fare_fare * {_NEAR_PERFECT_FIT_THRESHOLD} as is_nearly_perfect",
        )
    )
    # Usually no month has a near-perfect fit, in which case Spark skips this second pass over the records.
    recomputed_mse = (
        rides.join(broadcast_if_small(fits.filter("is_nearly_perfect")), "pickup_month")
        .groupBy("pickup_month")
        .agg(
            expr(
                "avg(pow(fare - base_usd - per_mile_usd * miles - per_minute_usd * minutes, 2)) as measured"
            )
        )
    )
    return fits.join(recomputed_mse, "pickup_month", "left").selectExpr(
        "pickup_month",
        "record_count",
        "base_usd",
        "per_mile_usd",
        "per_minute_usd",
        "sqrt(coalesce(measured, unexplained)) as rmse_usd",
    )
