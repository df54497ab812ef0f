"""Tests for warehouse commits, snapshot isolation, partitioning and maintenance."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from meterhouse.operators.staging import rename_trips
from meterhouse.plans import maintenance
from meterhouse.sources.warehouse import (
    BY_PICKUP_DAY,
    BY_PICKUP_MONTH,
    ConcurrentUpdateError,
    Warehouse,
)
from tests.records import make_record_on_day, make_raw_trips, make_record, values

TABLE = "layer.numbers"


def trips(spark, *days_and_vendors):
    return rename_trips(
        make_raw_trips(
            spark,
            *(
                make_record_on_day(day, vendor=vendor)
                for day, vendor in days_and_vendors
            )
        )
    )


def test_commit_publishes_tables_atomically(spark, location):
    writer = Warehouse(spark, location)
    writer.replace_all({"a.one": spark.range(1), "b.two": spark.range(2)})
    assert Warehouse(spark, location).tables == []
    writer.commit()
    assert Warehouse(spark, location).tables == ["a.one", "b.two"]


def test_opening_warehouse_does_not_create_directory(spark, location):
    with pytest.raises(LookupError):
        Warehouse(spark, location).read(TABLE)
    assert not Path(location).exists()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, location):
    snapshot_df = Warehouse(spark, location).store(TABLE, spark.range(2))
    Warehouse(spark, location).store(TABLE, spark.range(5, 6))
    assert (
        values(snapshot_df, "id")
        == values(Warehouse(spark, location, version=1).read(TABLE), "id")
        == [0, 1]
    )
    assert values(Warehouse(spark, location).read(TABLE), "id") == [5]


def test_failed_write_leaves_table_unchanged(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.store(TABLE, spark.range(2))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(
            TABLE,
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) as id"),
        )
    warehouse.commit()
    assert values(Warehouse(spark, location).read(TABLE), "id") == [0, 1]


def test_stale_writer_raises_concurrent_update_error(spark, location):
    first_writer = Warehouse(spark, location)
    second_writer = Warehouse(spark, location)
    first_writer.store(TABLE, spark.range(1))
    with pytest.raises(ConcurrentUpdateError):
        second_writer.store(TABLE, spark.range(2))
    assert values(Warehouse(spark, location).read(TABLE), "id") == [0]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, location
):
    warehouse = Warehouse(spark, location)
    warehouse.replace(TABLE, trips(spark, (1, 1), (2, 2), (3, 3)), BY_PICKUP_DAY)
    snapshot = warehouse.frozen()
    warehouse.replace_partitions(
        TABLE,
        trips(spark, (2, 20)),
        BY_PICKUP_DAY,
        [date(2026, 1, 2), date(2026, 1, 3)],
    )
    assert values(warehouse.read(TABLE), "vendor_id") == [1, 20]
    assert values(warehouse.read(TABLE, since=snapshot), "vendor_id") == [20]
    assert values(snapshot.read(TABLE, [date(2026, 1, 3)]), "vendor_id") == [3]
    assert warehouse.read(TABLE, [date(2026, 1, 3)]).isEmpty()


def test_rows_with_null_partition_key_are_preserved(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.replace(
        TABLE,
        rename_trips(make_raw_trips(spark, make_record(), make_record(None))),
        BY_PICKUP_MONTH,
    )
    assert (warehouse.read(TABLE).count(), warehouse.partitions(TABLE)) == (
        2,
        [date(2026, 1, 1)],
    )


def test_append_rejects_schema_or_partitioning_mismatch(spark, location):
    warehouse = Warehouse(spark, location)
    warehouse.append(TABLE, trips(spark, (1, 1)))
    with pytest.raises(ValueError, match="holds"):
        warehouse.append(TABLE, spark.range(1))
    with pytest.raises(ValueError, match="partitioned"):
        warehouse.append(TABLE, trips(spark, (1, 1)), BY_PICKUP_DAY)


@pytest.mark.parametrize(
    ("partitioning", "folders_left", "rewritten"), [(None, 1, 3), (BY_PICKUP_DAY, 2, 2)]
)
def test_compaction_merges_appends(
    spark, location, partitioning, folders_left, rewritten
):
    warehouse = Warehouse(spark, location)
    warehouse.append(TABLE, trips(spark, (1, 1), (2, 2)), partitioning)
    warehouse.append(TABLE, trips(spark, (2, 3)), partitioning)
    snapshot = warehouse.frozen()
    maintenance.compact(warehouse, TABLE)
    assert values(warehouse.read(TABLE), "vendor_id") == [1, 2, 3]
    assert (
        len(warehouse.folders(TABLE)),
        warehouse.read(TABLE, since=snapshot).count(),
    ) == (folders_left, rewritten)


def test_superseded_folders_exclude_those_referenced_by_retained_versions(
    spark, location
):
    warehouse = Warehouse(spark, location)
    warehouse.store("layer.untouched", spark.range(1))
    written_folders = []
    for row_count in (1, 2, 3):
        warehouse.store(TABLE, spark.range(row_count))
        written_folders += warehouse.folders(TABLE)
    assert (
        maintenance.find_superseded_folders(warehouse, keep_versions=2)
        == written_folders[:1]
    )
    assert all(Path(folder).exists() for folder in written_folders)
