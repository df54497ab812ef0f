"""Dashboard panels computed from a folder of input tables. ``MartReader.panel`` serves them from stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.dashboard import panels, slices
from meterhouse.operators.dimensions import dim_date
from meterhouse.operators.direct_marts import (
    build_hourly_mart,
    build_payment_mart,
    build_payment_totals,
    build_tip_mart,
    build_zone_mart,
)
from meterhouse.operators.enrichment import join_pickup_zone
from meterhouse.operators.populations import get_trusted_trips
from meterhouse.operators.staging import stage_zones
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.warehouse import Warehouse


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard KPIs: total trips, total revenue, and mean distance and duration."""
    return panels.headline_figures(build_hourly_mart(Dataset(spark, folder)))


def trip_volume_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by day, by ISO week and by hour of day."""
    return panels.volume_by_grain(build_hourly_mart(Dataset(spark, folder)))


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips and empty hours for each day in the date dimension, to show gaps that the volume charts omit."""
    return panels.calendar_coverage(
        build_hourly_mart(Dataset(spark, folder)), dim_date(spark)
    )


def pickup_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """List the boroughs that have trips, as sorted options for the borough filter."""
    return panels.distinct_boroughs(build_zone_mart(Dataset(spark, folder)))


def top_zones(
    spark: SparkSession,
    folder: str,
    metric: str = "revenue",
    count: int = 15,
    borough: str | None = None,
) -> DataFrame:
    """Return the top pickup zones in bar chart order. Defaults to the top 15 by revenue."""
    return panels.top_zones(
        build_zone_mart(Dataset(spark, folder)), metric, count, borough
    )


def top_pickup_zones(spark: SparkSession, folder: str, count: int = 15) -> DataFrame:
    """Rank the top pickup zones by revenue, trip count and mean fare, citywide and within each borough."""
    return panels.zone_rankings(build_zone_mart(Dataset(spark, folder)), count)


def payment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trip share and revenue per payment label."""
    return panels.payment_share(build_payment_totals(Dataset(spark, folder)))


def payment_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean fare, tip, distance and duration across payment labels, sorted by descending trip count."""
    return panels.payment_comparison(build_payment_mart(Dataset(spark, folder)))


def tip_rate_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mean tip percentage by weekday and hour, for all recorded tips and for card payments only."""
    return panels.pivot_tip_rate(build_tip_mart(Dataset(spark, folder)))


def tip_sample_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip count for each cell of the tip heatmap."""
    return panels.pivot_trip_count(build_tip_mart(Dataset(spark, folder)))


def dashboard_filter_totals(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Materialize trip counts and revenue for every combination of the date, borough and payment filters."""
    trips = _trips_with_borough(
        Dataset(spark, folder), "payment_type", "total_amount_usd"
    )
    return Warehouse(spark, location).store(
        tables.FILTER_TOTALS, slices.filter_totals(trips)
    )


def tip_population_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the tip rate changes when cash trips are included or only tipped trips are counted."""
    trips = _trips_with_borough(
        Dataset(spark, folder), "payment_type", "fare_amount_usd", "tip_amount_usd"
    )
    return slices.tip_population_bias(trips)


def tip_mix_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each week's deviation from the overall tip rate is explained by payment mix."""
    trips = get_trusted_trips(
        Dataset(spark, folder).trips(),
        ("payment_type", "fare_amount_usd", "tip_amount_usd"),
    )
    return slices.tip_mix_effect(trips)


def _trips_with_borough(dataset: Dataset, *columns: str) -> DataFrame:
    return join_pickup_zone(
        get_trusted_trips(dataset.trips(), columns), stage_zones(dataset.zones())
    )
