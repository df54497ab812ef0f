"""Tests for dashboard panel options and reconciliation of totals across panels."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from meterhouse import tables
from meterhouse.dashboard import panels
from meterhouse.operators.direct_marts import build_all_marts
from meterhouse.operators.populations import get_trusted_trips
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.scratch import materialize
from tests.records import to_multiset, values


@pytest.fixture(scope="module")
def marts(spark, folders):
    return {
        name: materialize(df)
        for name, df in build_all_marts(Dataset(spark, folders["sample"])).items()
    }


def test_marts_and_rollups_reconcile_with_fact_table(spark, folders, marts):
    fact_df = get_trusted_trips(Dataset(spark, folders["sample"]).trips())
    trip_count, revenue = fact_df.agg(F.count("*"), F.sum("total_amount_usd")).first()
    for name in (
        tables.TRIPS_BY_TIME,
        tables.REVENUE_BY_PICKUP_ZONE,
        tables.PAYMENT_TYPE_BEHAVIOR,
    ):
        assert marts[name].agg(
            F.sum("trip_count"), F.sum("total_revenue_usd")
        ).first() == (trip_count, revenue)
    for rollup, num_buckets in (
        (panels.volume_by_day, 90),
        (panels.volume_by_week, 14),
        (panels.volume_by_hour, 24),
    ):
        counts = values(rollup(marts[tables.TRIPS_BY_TIME]), "trip_count")
        assert (len(counts), sum(counts)) == (num_buckets, trip_count)


def test_weekly_volume_groups_by_year_only_when_requested(spark):
    hourly_df = spark.createDataFrame(
        [(date(2024, 12, 31), 1, 2), (date(2026, 1, 1), 1, 3)],
        "pickup_date date, iso_week long, trip_count long",
    )
    assert values(panels.volume_by_week(hourly_df), "iso_week", "trip_count") == [
        (1, 5)
    ]
    assert values(
        panels.volume_by_week(hourly_df, with_year=True), "iso_year", "trip_count"
    ) == [(2025, 2), (2026, 3)]


@pytest.mark.parametrize("metric", panels.ZONE_METRICS)
def test_top_zones_returns_ranking_in_reverse_order(marts, metric):
    zone_revenue_df = marts[tables.REVENUE_BY_PICKUP_ZONE]
    borough = (
        zone_revenue_df.groupBy("pickup_borough")
        .count()
        .orderBy(desc("count"))
        .first()[0]
    )
    rankings_df = panels.zone_rankings(zone_revenue_df, 5)
    borough_ranking_df = rankings_df.filter(
        (col("borough_filter") == borough) & (col("sort_metric") == metric)
    )
    top_zone_ids = [
        row.pickup_location_id
        for row in panels.top_zones(zone_revenue_df, metric, 5, borough).collect()
    ]
    assert len(top_zone_ids) == 5
    assert top_zone_ids[::-1] == [
        zone
        for _, zone in values(borough_ranking_df, "zone_rank", "pickup_location_id")
    ]


@pytest.mark.parametrize("count", [4, 51])
def test_top_zones_rejects_out_of_range_count(marts, count):
    with pytest.raises(ValueError, match="5 to 50"):
        panels.top_zones(marts[tables.REVENUE_BY_PICKUP_ZONE], count=count)


def test_tip_rate_pivot_filters_by_population(marts):
    all_df, card_df = (
        panels.pivot_tip_rate(marts[tables.TIP_RATE_BY_TIME], population)
        for population in (None, "card")
    )
    assert to_multiset(card_df) == to_multiset(all_df.filter("population = 'card'"))
    assert values(card_df, "day_position") == list(range(1, 8))
