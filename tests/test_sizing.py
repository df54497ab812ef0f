"""Test that task count, rather than task size, grows with the trips table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from meterhouse.catalog import all_queries
from meterhouse.operators.populations import get_trusted_trips
from meterhouse.sources import sizing
from meterhouse.sources.dataset import Dataset
from tests.records import to_arrow_table, make_record_on_day, write_tables
from tests.work import max_tasks_per_stage

SPLITS, RECORDS_PER_SPLIT = 24, 500
SIZED_QUERIES = [
    "build_warehouse",
    "warehouse_quality_report",
    "resume_stopped_build",
    "store_build_findings",
    "dedupe_trips",
    "trip_fact",
    "monthly_charge_statement",
    "check_key_collisions",
    "check_negative_revenue",
    "check_zero_tip_rate",
    "enrich_trips",
    "payment_comparison",
    "payment_type_behavior",
    "pickup_boroughs",
]


def make_oversized_input(spark, tmp_path, monkeypatch):
    """Return a session configured for a single task and a folder whose trips span ``SPLITS`` input splits."""
    folder = write_tables(tmp_path)
    session = spark.newSession()
    trips_path = Path(Dataset(session, folder).path("trip_records"))
    records = [
        make_record_on_day(5, total=float(i)) for i in range(SPLITS * RECORDS_PER_SPLIT)
    ]
    for i, record in enumerate(records):
        record["tpep_pickup_datetime"] = record["tpep_pickup_datetime"].replace(
            microsecond=i
        )
    pq.write_table(
        to_arrow_table(records), trips_path, row_group_size=RECORDS_PER_SPLIT
    )
    monkeypatch.setattr(sizing, "SPLIT_BYTES", trips_path.stat().st_size // SPLITS)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session, folder


def test_scan_and_shuffle_partition_sizes_are_bounded(spark, tmp_path, monkeypatch):
    session, folder = make_oversized_input(spark, tmp_path, monkeypatch)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    raw_df = Dataset(session, folder).trips()
    for df in (raw_df, get_trusted_trips(raw_df)):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == SPLITS * RECORDS_PER_SPLIT
            and max(partition_sizes) <= 2 * RECORDS_PER_SPLIT
        )


def test_config_is_unchanged_for_small_tables_and_stricter_settings(
    spark, tmp_path, monkeypatch
):
    session, folder = make_oversized_input(spark, tmp_path, monkeypatch)
    original_conf = session.conf.getAll
    Dataset(session, folder).zones()
    assert session.conf.getAll == original_conf
    stricter_conf = {
        sizing.SPLIT_SETTING: "1k",
        sizing.ADVISORY_PARTITION_SIZE_SETTING: "2KB",
        "spark.sql.shuffle.partitions": "500",
    }
    for key, value in stricter_conf.items():
        session.conf.set(key, value)
    Dataset(session, folder).trips()
    assert session.conf.getAll == original_conf | stricter_conf


@pytest.mark.parametrize("name", SIZED_QUERIES)
def test_query_task_count_scales_with_input_size(spark, tmp_path, monkeypatch, name):
    session, folder = make_oversized_input(spark, tmp_path, monkeypatch)
    assert (
        max_tasks_per_stage(
            session, lambda: all_queries()[name](session, folder).collect()
        )
        >= SPLITS
    )
