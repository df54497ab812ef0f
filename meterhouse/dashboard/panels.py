"""Transformations that build each dashboard panel. Widget values are passed as plain arguments.

All panels read marts, whose size depends on the calendar and lookup tables rather than on the number of trips.
This makes the few unpartitioned windows here safe.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    asc_nulls_last,
    col,
    concat_ws,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    lpad,
    row_number,
    struct,
    try_divide,
)

from meterhouse import tables
from meterhouse.functions import clock
from meterhouse.functions.amounts import TOTAL_TYPE

ZONE_METRICS = {
    "revenue": "total_revenue_usd",
    "trips": "trip_count",
    "avg_fare": "avg_fare_usd",
}
TOP_ZONE_COUNTS = range(5, 51)
GRAINS = ("day", "week", "hour")
TIP_POPULATIONS = ("observed", "card")
_ZONE_COLUMNS = (
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone_name",
    "trip_count",
    "total_revenue_usd",
    "avg_fare_usd",
)


def display_order(mart_name: str) -> list[Column]:
    """Return a mart's dashboard sort order. Ties are broken by ascending ID, with nulls last."""
    return {
        tables.TRIPS_BY_TIME: [asc("pickup_date"), asc("pickup_hour")],
        tables.REVENUE_BY_PICKUP_ZONE: _zone_ranking_order("total_revenue_usd"),
        tables.PAYMENT_TYPE_BEHAVIOR: [
            desc("trip_count"),
            asc_nulls_last("payment_type"),
        ],
        tables.TIP_RATE_BY_TIME: [asc("day_of_week_num"), asc("hour_of_day")],
    }[mart_name]


def row_label(mart_name: str) -> Column:
    """Format a mart's row key as the string column ``row_label``. A null ID gives a null label."""
    return {
        tables.TRIPS_BY_TIME: concat_ws(
            " ", col("pickup_date").cast("string"), _zero_pad("pickup_hour")
        ),
        tables.REVENUE_BY_PICKUP_ZONE: col("pickup_location_id").cast("string"),
        tables.PAYMENT_TYPE_BEHAVIOR: col("payment_type").cast("string"),
        tables.TIP_RATE_BY_TIME: concat_ws(
            " ", col("day_of_week_num").cast("string"), _zero_pad("hour_of_day")
        ),
    }[mart_name].alias("row_label")


def format_mart_listing(mart_name: str, df: DataFrame) -> DataFrame:
    """Format a mart as a dashboard listing with ``row_position``, ``row_label`` and ``trip_count``."""
    position = _row_number(Window.orderBy(*display_order(mart_name)))
    return df.select(position.alias("row_position"), row_label(mart_name), "trip_count")


def kpi_totals() -> list[Column]:
    """Return aggregate expressions for total trips and total revenue over the hourly mart."""
    return [
        expr("coalesce(sum(trip_count), 0) as total_trips"),
        expr(
            f"cast(coalesce(sum(total_revenue_usd), 0) as {TOTAL_TYPE}) as total_revenue_usd"
        ),
    ]


def kpi_weighted_means() -> list[Column]:
    """Return aggregate expressions that average the hourly mart's already rounded means, weighted by trip count."""
    return [
        try_divide(
            F.sum(col(column) * col("trip_count")).cast("double"), F.sum("trip_count")
        ).alias(column)
        for column in ("avg_trip_distance_miles", "avg_trip_duration_minutes")
    ]


def headline_figures(hourly: DataFrame) -> DataFrame:
    """Return a single row of dashboard KPIs: totals and weighted means."""
    return hourly.agg(*kpi_totals(), *kpi_weighted_means())


def volume_by_day(hourly: DataFrame) -> DataFrame:
    """Count trips per date."""
    return _sum_trip_counts(hourly, "pickup_date")


def volume_by_week(hourly: DataFrame, with_year: bool = False) -> DataFrame:
    """Count trips per ISO week number, combined across years unless ``with_year`` is set."""
    if with_year:
        return _sum_trip_counts(
            hourly, clock.iso_year("pickup_date").alias("iso_year"), "iso_week"
        )
    return _sum_trip_counts(hourly, "iso_week")


def volume_by_hour(hourly: DataFrame) -> DataFrame:
    """Count trips per hour of day, across all dates."""
    return _sum_trip_counts(hourly, "pickup_hour")


def volume_by_grain(hourly: DataFrame, grain: str | None = None) -> DataFrame:
    """Count trips by ``grain`` and sortable ``bucket`` string, for one grain or all three in a single pass."""
    buckets = hourly.select(
        "trip_count",
        col("pickup_date").cast("string").alias("day"),
        _zero_pad("iso_week").alias("week"),
        _zero_pad("pickup_hour").alias("hour"),
    )
    return _sum_trip_counts(
        buckets.unpivot("trip_count", grain, "grain", "bucket"), "grain", "bucket"
    )


def calendar_coverage(hourly: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add each day's trip count and ``empty_hours`` (hours missing from the mart) to the date dimension."""
    daily_counts = hourly.groupBy(col("pickup_date").alias("date_day")).agg(
        expr("sum(trip_count) as trip_count"), expr("24 - count(*) as empty_hours")
    )
    return dim_date.join(daily_counts, "date_day", "left").fillna(
        {"trip_count": 0, "empty_hours": 24}
    )


def distinct_boroughs(zone_mart: DataFrame) -> DataFrame:
    """Return the borough filter options, with ``sort_position`` in code point order."""
    boroughs = zone_mart.select("pickup_borough").dropna().distinct()
    return boroughs.withColumn(
        "sort_position", _row_number(Window.orderBy("pickup_borough"))
    )


def filter_borough(zone_mart: DataFrame, borough: str | None = None) -> DataFrame:
    """Filter zones to one borough, or return all zones if ``borough`` is ``None``."""
    return (
        zone_mart
        if borough is None
        else zone_mart.filter(col("pickup_borough") == borough)
    )


def top_zones(
    zone_mart: DataFrame,
    metric: str = "revenue",
    count: int = 15,
    borough: str | None = None,
) -> DataFrame:
    """Return the top ``count`` zones by ``metric``, sorted in ascending order for a horizontal bar chart."""
    _check_zone_count(count)
    metric_column = ZONE_METRICS[metric]
    top_ranked = (
        filter_borough(zone_mart, borough)
        .orderBy(*_zone_ranking_order(metric_column))
        .limit(count)
    )
    return top_ranked.select(*_ZONE_COLUMNS).orderBy(
        metric_column, desc_nulls_first("pickup_location_id")
    )


def zone_rankings(
    zone_mart: DataFrame,
    count: int = 15,
    metric: str | None = None,
    borough: str | None = None,
) -> DataFrame:
    """Return the top ``count`` zones for every metric, citywide (``borough_filter`` is null) and per borough.

    Passing ``metric`` or ``borough`` selects a single ranking. In that case the metric defaults to revenue and
    the scope to citywide.
    """
    _check_zone_count(count)
    borough_filters = array_distinct(array(lit(None), "pickup_borough"))
    metric_structs = [
        struct(
            lit(metric).alias("sort_metric"),
            col(column).cast("decimal(21,2)").alias("value"),
        )
        for metric, column in ZONE_METRICS.items()
    ]
    candidates = zone_mart.withColumn(
        "borough_filter", explode(borough_filters)
    ).select("*", inline(array(*metric_structs)))
    if metric is not None or borough is not None:
        is_selected = (col("sort_metric") == (metric or "revenue")) & col(
            "borough_filter"
        ).eqNullSafe(borough)
        candidates = candidates.filter(is_selected)
    rank_window = Window.partitionBy("borough_filter", "sort_metric").orderBy(
        *_zone_ranking_order("value")
    )
    top_ranked = candidates.withColumn(
        "zone_rank", row_number().over(rank_window)
    ).filter(col("zone_rank") <= count)
    return top_ranked.select(
        "borough_filter", "sort_metric", col("zone_rank").cast("long"), *_ZONE_COLUMNS
    )


def payment_share(payment_mart: DataFrame) -> DataFrame:
    """Compute trip count, trip share and revenue per payment label. Codes with the same label are combined."""
    label_totals = payment_mart.groupBy("payment_type_label").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_revenue_usd").cast(TOTAL_TYPE).alias("total_revenue_usd"),
    )
    rank_window = Window.orderBy(
        desc("trip_count"), asc_nulls_last("payment_type_label")
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return label_totals.select(
        "payment_type_label",
        "trip_count",
        (100.0 * col("trip_count") / F.sum("trip_count").over(total_window)).alias(
            "trip_share_pct"
        ),
        "total_revenue_usd",
        _row_number(rank_window).alias("sort_position"),
    )


def payment_table(payment_mart: DataFrame) -> DataFrame:
    """Return all metrics for each payment type, sorted by descending trip count."""
    return payment_mart.orderBy(*display_order(tables.PAYMENT_TYPE_BEHAVIOR))


def payment_comparison(payment_mart: DataFrame) -> DataFrame:
    """Compare behaviour metrics across payment types, sorted by descending trip count."""
    return payment_table(payment_mart).drop("payment_type", "total_revenue_usd")


def pivot_tip_rate(tip_mart: DataFrame, population: str | None = None) -> DataFrame:
    """Pivot mean tip percentage by weekday and hour, for the ``observed`` or ``card`` population, or both."""
    return _heatmap(
        tip_mart, {"observed": "avg_tip_pct", "card": "cc_avg_tip_pct"}, population
    )


def pivot_trip_count(tip_mart: DataFrame, population: str | None = None) -> DataFrame:
    """Return the trip count for each cell of :func:`pivot_tip_rate`. Cells with no observed trips are null."""
    return _heatmap(
        tip_mart, {"observed": "trip_count", "card": "cc_trip_count"}, population
    )


def _heatmap(
    tip_mart: DataFrame, value_columns: Mapping[str, str], population: str | None
) -> DataFrame:
    """Pivot the tip mart to exactly seven rows per population (Monday first) and hour columns ``h00`` to ``h23``."""
    selected_columns = (
        dict(value_columns)
        if population is None
        else {population: value_columns[population]}
    )
    hourly_values = tip_mart.selectExpr(
        "day_of_week",
        "hour_of_day",
        *(f"{selected_columns[name]} as {name}" for name in selected_columns),
    )
    pivoted = (
        hourly_values.unpivot(
            ["day_of_week", "hour_of_day"], None, "population", "value"
        )
        .groupBy("population", "day_of_week")
        .agg(
            *(
                expr(f"max(if(hour_of_day = {hour}, value, null)) as h{hour:02d}")
                for hour in clock.HOURS_OF_DAY
            )
        )
    )
    weekdays = tip_mart.sparkSession.tvf.posexplode(lit(list(clock.WEEKDAYS)))
    weekday_spine = weekdays.select(
        explode(lit(list(selected_columns))).alias("population"),
        col("col").alias("day_of_week"),
        (col("pos") + 1).cast("long").alias("day_position"),
    )
    return weekday_spine.join(pivoted, ["population", "day_of_week"], "left")


def _sum_trip_counts(hourly: DataFrame, *group_columns: Column | str) -> DataFrame:
    return hourly.groupBy(*group_columns).agg(F.sum("trip_count").alias("trip_count"))


def _zone_ranking_order(column: str) -> list[Column]:
    return [desc_nulls_last(column), asc_nulls_last("pickup_location_id")]


def _check_zone_count(count: int) -> None:
    if count not in TOP_ZONE_COUNTS:
        raise ValueError(
            f"a ranking shows {TOP_ZONE_COUNTS[0]} to {TOP_ZONE_COUNTS[-1]} zones, not {count}"
        )


def _row_number(window: WindowSpec) -> Column:
    return row_number().over(window).cast("long")


def _zero_pad(column: str) -> Column:
    return lpad(col(column).cast("string"), 2, "0")


# Maps each panel name to its source mart and builder function.
PANELS = {
    "dashboard_kpis": (tables.TRIPS_BY_TIME, headline_figures),
    "trip_volume_by_grain": (tables.TRIPS_BY_TIME, volume_by_grain),
    "pickup_boroughs": (tables.REVENUE_BY_PICKUP_ZONE, distinct_boroughs),
    "top_zones": (tables.REVENUE_BY_PICKUP_ZONE, top_zones),
    "top_pickup_zones": (tables.REVENUE_BY_PICKUP_ZONE, zone_rankings),
    "payment_share": (tables.PAYMENT_TYPE_BEHAVIOR, payment_share),
    "payment_type_behavior": (tables.PAYMENT_TYPE_BEHAVIOR, payment_table),
    "payment_comparison": (tables.PAYMENT_TYPE_BEHAVIOR, payment_comparison),
    "tip_rate_heatmap": (tables.TIP_RATE_BY_TIME, pivot_tip_rate),
    "tip_sample_heatmap": (tables.TIP_RATE_BY_TIME, pivot_trip_count),
}
