"""Build the marts directly from raw records, for when no warehouse has been built.

Each mart reads and shuffles only the columns that its metrics depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.operators import enrichment, marts, sums
from meterhouse.operators.populations import get_trusted_trips
from meterhouse.operators.staging import stage_payment_types, stage_zones
from meterhouse.settings import DEFAULT_RULES, Rules
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.scratch import materialize


def build_hourly_mart(dataset: Dataset, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate trips by pickup date and hour."""
    trips = get_trusted_trips(dataset.trips(), marts.HOURLY_INPUTS, rules)
    return marts.trips_by_time(enrichment.with_trip_duration(trips))


def build_zone_mart(dataset: Dataset, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate revenue by pickup zone."""
    trips = get_trusted_trips(dataset.trips(), marts.ZONE_INPUTS, rules)
    return marts.revenue_by_pickup_zone(trips, stage_zones(dataset.zones()))


def build_payment_mart(dataset: Dataset, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate trip metrics by payment type."""
    trips = _get_trips_with_measures(
        dataset.trips(), stage_zones(dataset.zones()), rules
    )
    return marts.payment_type_behavior(
        trips, stage_payment_types(dataset.payment_types())
    )


def build_payment_totals(dataset: Dataset, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build only the payment mart's labels, trip counts and revenue, which need no zones or derived measures."""
    trips = get_trusted_trips(
        dataset.trips(), ("payment_type", "total_amount_usd"), rules
    )
    metrics = sums.count_trips().alias("trip_count"), sums.total_of(
        "total_amount_usd"
    ).alias("total_revenue_usd")
    by_type = sums.to_summaries(trips).groupBy("payment_type").agg(*metrics)
    return enrichment.join_payment_label(
        by_type, stage_payment_types(dataset.payment_types())
    )


def build_tip_mart(dataset: Dataset, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate tip rates by weekday and hour."""
    trips = get_trusted_trips(dataset.trips(), marts.TIP_INPUTS, rules)
    return marts.tip_rate_by_time(
        enrichment.with_tip_observability(enrichment.with_tip_pct(trips))
    )


def build_all_marts(
    dataset: Dataset, rules: Rules = DEFAULT_RULES, with_late_files: bool = False
) -> dict[str, DataFrame]:
    """Build all four marts, keyed by table name, in a single pass over the records."""
    raw = dataset.landed_trips() if with_late_files else dataset.trips()
    zones = stage_zones(dataset.zones())
    daily_sums = materialize(
        sums.daily_sums(_get_trips_with_measures(raw, zones, rules))
    )
    return marts.build_dashboard_marts(
        daily_sums, zones, stage_payment_types(dataset.payment_types())
    )


def _get_trips_with_measures(
    raw: DataFrame, zones: DataFrame, rules: Rules
) -> DataFrame:
    return enrichment.with_mart_measures(
        get_trusted_trips(raw, marts.PAYMENT_INPUTS, rules), zones
    )
