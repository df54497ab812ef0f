"""Analytics queries over a directory of input tables.

Revenue queries use *trusted trips*, movement queries use *distinct rides* and distributions use *plausible records*;
see :mod:`meterhouse.operators.populations`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.analytics import (
    communities,
    demand,
    distributions,
    fleet,
    network,
    revenue,
    summaries,
)
from meterhouse.columns import TRIP_KEY
from meterhouse.functions.conditions import within
from meterhouse.operators.cleansing import ENDS_AFTER_START
from meterhouse.operators.populations import (
    get_distinct_rides,
    plausible_records,
    get_valid_time_records,
    get_trusted_trips,
)
from meterhouse.operators.staging import rename_trips, stage_zones
from meterhouse.settings import Period
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.warehouse import Warehouse


def route_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the origin-destination table of trips and revenue, ranking each zone's destinations."""
    dataset = Dataset(spark, folder)
    return revenue.route_flows(
        get_trusted_trips(dataset.trips(), ["total_amount_usd"]),
        stage_zones(dataset.zones()),
    )


def airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips, revenue and fees by airport, direction and hour."""
    dataset = Dataset(spark, folder)
    zones = stage_zones(dataset.zones())
    trips = get_trusted_trips(
        revenue.airport_records(dataset.trips(), zones),
        ["total_amount_usd", "airport_fee_usd"],
    )
    return revenue.airport_traffic(trips, zones)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips and revenue for every day, with a 7-day mean, week-over-week change and month-to-date revenue."""
    return revenue.daily_trend(
        get_trusted_trips(Dataset(spark, folder).trips(), ["total_amount_usd"])
    )


def monthly_charge_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each tax, fee and surcharge to be remitted, per vendor and month."""
    return revenue.monthly_charge_statement(
        get_trusted_trips(Dataset(spark, folder).trips())
    )


def january_year_over_year(
    spark: SparkSession, folder: str, year: int = 2026
) -> DataFrame:
    """Compare each zone's January demand and trip duration with archived data from the previous January."""
    dataset = Dataset(spark, folder)
    prior = _january_rides(dataset.archive_trips(), year - 1)
    current = _january_rides(dataset.trips(), year)
    return demand.compare_periods(prior, current, stage_zones(dataset.zones()))


def zone_demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours when a zone's demand was unusually high or low compared with the same hour in other weeks."""
    return demand.demand_spikes(_read_rides(spark, folder))


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, a lower bound on the required fleet size."""
    return fleet.peak_trips_in_progress(_read_rides(spark, folder))


def zone_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net vehicle flow (arrivals minus departures) per zone and hour."""
    return fleet.zone_net_flow(_read_rides(spark, folder))


def next_pickup_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the wait between a dropoff and the same vendor's next pickup in that zone."""
    return fleet.next_pickup_wait(_read_rides(spark, folder))


def borough_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact speed percentiles by borough, weekend flag and hour to measure congestion."""
    dataset = Dataset(spark, folder)
    return distributions.borough_speed_profile(
        plausible_records(dataset.trips()), stage_zones(dataset.zones())
    )


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find per-route fare outliers that fixed citywide bounds miss."""
    return distributions.route_fare_outliers(
        plausible_records(Dataset(spark, folder).trips())
    )


def approx_trip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fare, distance and tip quantiles per pickup zone, to help tune the suspect bounds."""
    return summaries.zone_quantiles(Dataset(spark, folder).trips())


def approx_distinct_trips(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct trips and routes per day, month and quarter from stored daily HyperLogLog sketches."""
    sketches = summaries.daily_sketches(
        get_valid_time_records(Dataset(spark, folder).landed_trips())
    )
    return summaries.distinct_estimates(
        Warehouse(spark, location).store(tables.DAILY_SKETCHES, sketches)
    )


def approx_busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route and hour combinations that account for at least 0.05% of records."""
    return summaries.busiest_routes(
        get_valid_time_records(Dataset(spark, folder).trips())
    )


def zone_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones by PageRank, weighted by trip counts."""
    return network.zone_rank(_read_rides(spark, folder))


def fastest_zone_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest travel time between all connected zone pairs, including those with few direct rides."""
    return network.fastest_paths(network.zone_links(_read_rides(spark, folder)))


def zone_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster zones into service areas whose trips are mostly internal."""
    return communities.zone_communities(_read_rides(spark, folder))


def _read_rides(spark: SparkSession, folder: str) -> DataFrame:
    return get_distinct_rides(Dataset(spark, folder).trips())


def _january_rides(raw_trips: DataFrame, year: int) -> DataFrame:
    """Return distinct rides that start in January of ``year``, including those that end after January."""
    starts_in_january = within(
        "pickup_datetime", Period(date(year, 1, 1), date(year, 2, 1))
    )
    return (
        rename_trips(raw_trips)
        .filter(starts_in_january)
        .filter(ENDS_AFTER_START)
        .select(*TRIP_KEY)
        .distinct()
    )
