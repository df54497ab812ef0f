"""Tests that partitioning trips by day shuffles each record only once."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from meterhouse.operators import dedupe
from meterhouse.operators.populations import get_cleansed_records
from meterhouse.plans.build import Inputs, build_warehouse
from meterhouse.plans.queries import extend_reporting_period
from meterhouse.sources.dataset import Dataset
from meterhouse.streaming.queries import stream_trip_fact
from meterhouse.tables import LIVE_FACT
from tests.records import (
    MONDAY,
    to_multiset,
    make_record_on_day,
    make_raw_trips,
    make_record,
    write_tables,
)
from tests.work import count_shuffles

TRIPS = [
    make_record_on_day(day, file=file) for file in ("01", "02") for day in (1, 2, 3)
]


@pytest.fixture
def fact_shuffles(monkeypatch):
    """Record the number of shuffles in each write to the live fact table."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        if "/live/trip_fact/" in path:
            shuffle_counts.append(count_shuffles(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return shuffle_counts


def test_build_deduplicates_and_partitions_in_one_shuffle(
    spark, tmp_path, fact_shuffles
):
    inputs = Inputs.of(Dataset(spark, write_tables(tmp_path, TRIPS)))
    fact_df = build_warehouse(
        inputs, None, by_day=True, stop_after=LIVE_FACT
    ).relations[LIVE_FACT]
    assert fact_shuffles == [1] and fact_df.count() == len(fact_df.inputFiles()) == 3


def test_hot_key_is_deduplicated_before_repartitioning(spark):
    duplicates = [
        make_record(tip=float(i % 5), file=f"0{i % 2}") for i in range(20_000)
    ]
    cleansed_df = get_cleansed_records(make_raw_trips(spark, *duplicates, *TRIPS))
    repartitioned_df = dedupe.repartition_by_pickup_time(cleansed_df)
    assert repartitioned_df.count() == len(TRIPS) + 1
    assert to_multiset(dedupe.preferred_records(repartitioned_df)) == to_multiset(
        dedupe.preferred_records(cleansed_df)
    )


def test_stream_shuffles_each_batch_once(spark, tmp_path, fact_shuffles):
    fact_df = stream_trip_fact(spark, write_tables(tmp_path, TRIPS))
    assert (
        max(fact_shuffles) == 1
        and [row.source_filename for row in fact_df.collect()] == ["02"] * 3
    )


def test_period_extension_shuffles_each_record_once(spark, tmp_path, fact_shuffles):
    daily_counts_df = extend_reporting_period(
        spark, write_tables(tmp_path, [*TRIPS, make_record(MONDAY.replace(month=4))])
    )
    assert fact_shuffles == [1, 1]
    assert [
        row.date_day
        for row in daily_counts_df.filter("trips_after > trips_before").collect()
    ] == [date(2026, 4, 5)]
