"""Tests that sketches, probabilistic filters and samples stay within their documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterhouse import tables
from meterhouse.analytics import summaries
from meterhouse.analytics.queries import approx_distinct_trips, approx_trip_quantiles
from meterhouse.columns import TRIP_KEY
from meterhouse.operators.staging import rename_trips
from meterhouse.quality.queries import sample_trips_for_checks
from meterhouse.quality.sampling import sample_trips
from meterhouse.resends.queries import screen_late_records
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.files import input_file_sizes
from meterhouse.sources.warehouse import Warehouse
from tests.comparison import run_duckdb_query
from tests.records import to_multiset

TRIP_KEY_SQL = ", ".join(TRIP_KEY)


def count_records_per_key(folder, origin):
    rows = run_duckdb_query(
        folder,
        f"select {TRIP_KEY_SQL}, count(*) from renamed where origin = '{origin}' group by all",
    )
    return {row[:-1]: row[-1] for row in rows}


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    groups = {
        (zone, name): np.array(group_values)
        for name in summaries.QUANTILE_COLUMNS
        for zone, group_values in run_duckdb_query(
            folder,
            f"select pulocationid, list({name}) from trip_records where not isnan({name}) group by all",
        )
    }
    actual = approx_trip_quantiles(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group_values = groups[row.pickup_location_id, row.column_name]
        assert row.value_count == len(group_values)
        for name, quantile in summaries.QUANTILES.items():
            assert row[name] in group_values
            assert (group_values < row[name]).sum() <= (quantile + 0.001) * len(
                group_values
            ) + 1
            assert (group_values <= row[name]).sum() >= (quantile - 0.001) * len(
                group_values
            ) - 1


def test_distinct_estimates_are_within_three_percent(spark, folder):
    exact_counts = run_duckdb_query(
        folder,
        f"""select grain, date_trunc(grain, pickup_datetime)::date, count(*), count(distinct ({TRIP_KEY_SQL})),
            count(distinct (pickup_location_id, dropoff_location_id))
        from (select *, unnest(['day', 'month', 'quarter']) as grain from renamed where origin != 'archive')
        where pickup_datetime >= '2026-01-01' and pickup_datetime < dropoff_datetime and dropoff_datetime < '2026-04-01'
        group by all""",
    )
    for actual, expected in zip(
        sorted(approx_distinct_trips(spark, folder).collect()),
        sorted(exact_counts),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_screening_has_no_false_negatives_and_few_false_positives(
    spark, folder, location
):
    loaded_counts = count_records_per_key(folder, "regular")
    late_counts = count_records_per_key(folder, "late")
    actual = screen_late_records(spark, folder, location).collect()
    assert {row[:5]: row.record_count for row in actual} == late_counts
    assert all(row.maybe_loaded for row in actual if row[:5] in loaded_counts)
    new_key_flags = [row.maybe_loaded for row in actual if row[:5] not in loaded_counts]
    assert 0 < len(new_key_flags) < len(actual)
    assert sum(new_key_flags) <= 0.01 * len(new_key_flags) + 2
    key_filter_df = Warehouse(spark, location).read(tables.LOADED_KEY_FILTER)
    assert sum(input_file_sizes(key_filter_df)) < 3 * sum(loaded_counts.values())


def test_sample_is_stratified_by_zone_and_keeps_all_records_per_key(
    spark, folder, location
):
    population = count_records_per_key(folder, "regular")
    sample = {
        row[:5]: row.record_count
        for row in sample_trips_for_checks(spark, folder, location).collect()
    }
    assert sample.items() <= population.items()

    zones = [key[3] for key in population]
    sampled_zones = [key[3] for key in sample]
    zone_sizes = {zone: zones.count(zone) for zone in set(zones)}
    assert {zone: sampled_zones.count(zone) for zone in zone_sizes} == {
        zone: math.ceil(n / 20) for zone, n in zone_sizes.items()
    }
    inclusion_prob = {
        key: math.ceil(zone_sizes[key[3]] / 20) / zone_sizes[key[3]]
        for key in population
    }
    for get_attribute in (lambda key: key[0], lambda key: key[1] and key[1].weekday()):
        for value in set(map(get_attribute, population)):
            deviation = sum(
                (key in sample) - inclusion_prob[key]
                for key in population
                if get_attribute(key) == value
            )
            assert abs(deviation) <= 2 * math.sqrt(len(sample))

    stored_df = Warehouse(spark, location).read(tables.TRIP_SAMPLE)
    assert stored_df.exceptAll(Dataset(spark, folder).trips()).isEmpty()


def test_sample_depends_only_on_keys_and_seed(spark, folders):
    def get_sampled_keys(df, seed=0):
        return set(
            to_multiset(rename_trips(sample_trips(df, seed=seed)).select(*TRIP_KEY))
        )

    raw_df = Dataset(spark, folders["odd"]).trips()
    baseline = get_sampled_keys(raw_df)
    assert (
        get_sampled_keys(
            raw_df.union(raw_df.filter(col("vendorid") == 1)).repartition(7)
        )
        == baseline
        != get_sampled_keys(raw_df, seed=1)
    )
