"""Aggregations that cannot be derived from the four marts. Inputs are trusted trips with ``pickup_borough``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, grouping, trunc

from meterhouse.functions.amounts import TOTAL_TYPE, to_hundredths, total
from meterhouse.functions.clock import day_of
from meterhouse.functions.conditions import matching_condition_names
from meterhouse.operators.enrichment import with_tip_observability
from meterhouse.settings import APP_PAYMENT, CARD_PAYMENT

_FILTER_COLUMNS = {
    "by_date": "pickup_date",
    "by_borough": "pickup_borough",
    "by_payment": "payment_type",
}

_HAS_TIP_RATE = "fare_amount_usd > 0 and tip_amount_usd is not null"
_TIP_PERCENT = "100 * double(tip_amount_usd) / double(fare_amount_usd)"


def filter_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and revenue for every combination of the date, borough and payment filters.

    The ``by_`` flags distinguish an unused filter from a null value. Trips are pre-aggregated to the finest grain
    so that the cube does not expand every trip into eight rows.
    """
    pre_aggregated = (
        trips.withColumn("pickup_date", day_of("pickup_datetime"))
        .groupBy(*_FILTER_COLUMNS.values())
        .agg(count("*").alias("trips"), total("total_amount_usd").alias("revenue"))
    )
    cube_totals = pre_aggregated.cube(*_FILTER_COLUMNS.values()).agg(
        *(
            (grouping(column) == 0).alias(flag)
            for flag, column in _FILTER_COLUMNS.items()
        ),
        F.sum("trips").alias("trip_count"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue_usd"),
    )
    return cube_totals.select(
        *_FILTER_COLUMNS, *_FILTER_COLUMNS.values(), "trip_count", "total_revenue_usd"
    )


def tip_population_bias(trips: DataFrame) -> DataFrame:
    """Compute tip rates per borough for five overlapping populations of trips with a positive fare and non-null tip.

    Counting cash trips (``all``) understates tipping, and counting only ``tippers`` overstates it.
    """
    pre_aggregated = (
        trips.filter(_HAS_TIP_RATE)
        .groupBy(
            "pickup_borough",
            "payment_type",
            (col("tip_amount_usd") > 0).alias("tipped"),
        )
        .agg(
            count("*").alias("trips"),
            expr(f"sum({_TIP_PERCENT}) as percents"),
            F.sum(to_hundredths("tip_amount_usd")).alias("tips"),
            F.sum(to_hundredths("fare_amount_usd")).alias("fares"),
        )
    )
    population_filters = {
        "all": "true",
        "observed": "not is_cash_tip_unobservable",
        "card": f"payment_type = {CARD_PAYMENT}",
        "app": f"payment_type = {APP_PAYMENT}",
        "tippers": "tipped",
    }
    by_population = with_tip_observability(pre_aggregated).withColumn(
        "population", explode(matching_condition_names(population_filters))
    )
    return by_population.groupBy("pickup_borough", "population").agg(
        F.sum("trips").alias("trip_count"),
        expr("sum(if(tipped, trips, 0)) / sum(trips) as tipped_share"),
        expr("sum(percents) / sum(trips) as mean_tip_pct"),
        expr("100D * sum(tips) / sum(fares) as pooled_tip_pct"),
    )


def tip_mix_effect(trips: DataFrame) -> DataFrame:
    """Compute weekly mean tip percentage over all payment types and decompose its deviation from the period mean.

    Cash tips are recorded as zero, so the rate falls when more riders pay cash. ``mix_effect`` is the deviation due
    to the week's payment mix, holding each type's tip rate at its period mean. ``behaviour_effect`` is the residual.
    """
    pre_aggregated = (
        trips.filter(_HAS_TIP_RATE)
        .groupBy(
            trunc(day_of("pickup_datetime"), "week").alias("week_start"), "payment_type"
        )
        .agg(expr("count(*) as trips"), expr(f"sum({_TIP_PERCENT}) as percents"))
    )
    payment_window = Window.partitionBy("payment_type")
    expected_pct_sum = (
        col("trips")
        * F.sum("percents").over(payment_window)
        / F.sum("trips").over(payment_window)
    )
    weekly_rates = (
        pre_aggregated.withColumn("percents_as_usual", expected_pct_sum)
        .groupBy("week_start")
        .agg(
            expr("sum(trips) as trip_count"),
            expr("sum(percents) / sum(trips) as mean_tip_pct"),
            expr("sum(percents_as_usual) / sum(trips) as expected"),
        )
    )
    period_mean_sql = "sum(mean_tip_pct * trip_count) over () / sum(trip_count) over ()"
    effects = {
        "mix_effect": f"expected - {period_mean_sql}",
        "behaviour_effect": "mean_tip_pct - expected",
    }
    return weekly_rates.withColumns(
        {name: expr(effect) for name, effect in effects.items()}
    ).drop("expected")
