"""Tests for incremental warehouse updates, data quality findings and version comparison."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from meterhouse import tables
from meterhouse.catalog import all_queries, expected_sql
from meterhouse.plans import queries, versions
from meterhouse.plans.build import Inputs, build_warehouse
from meterhouse.plans.incremental import Updater
from meterhouse.plans.snapshots import MartReader
from meterhouse.settings import Period, Rules
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.warehouse import DRAFT, Warehouse
from tests.comparison import connect
from tests.records import (
    MONDAY,
    ZONES,
    to_multiset,
    make_record_on_day,
    make_raw_trips,
    make_record,
    make_staged_zones,
    values,
    write_tables,
)

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)
PUBLISHED_TABLES = (
    tables.TRIP_FACT,
    tables.DIM_DATE,
    tables.DIM_ZONE,
    *tables.DASHBOARD_MARTS,
)
TRIPS = [
    make_record_on_day(5),
    make_record_on_day(6, target=999),
    make_record_on_day(7, origin=57),
    make_record(datetime(2026, 3, 31, 23, 50)),
    make_record(MONDAY.replace(month=4)),
    make_record(MONDAY.replace(month=4), file="02", total=30.0),
    make_record(MONDAY.replace(month=5)),
]


def build_test_warehouse(
    spark, folder, trips=TRIPS, rules=Rules(), by_day=True, **lookups
):
    inputs = Inputs.of(Dataset(spark, write_tables(folder, trips, **lookups)))
    result = build_warehouse(
        inputs, None, rules, keep=[tables.CLEANSED], by_day=by_day, accept_errors=True
    )
    return Warehouse(spark, result.location)


def latest(warehouse):
    return Warehouse(warehouse.spark, warehouse.location)


def snapshot_tables(warehouse):
    return {name: to_multiset(warehouse.read(name)) for name in PUBLISHED_TABLES}


def run_expected_sql(connection, query_name):
    return (
        connection.sql(expected_sql(all_queries()[query_name]))
        .to_arrow_table()
        .to_pylist()
    )


@pytest.mark.parametrize("by_day", [True, False])
def test_extend_period_matches_full_rebuild(spark, tmp_path, by_day):
    initial = build_test_warehouse(spark, tmp_path / "first", by_day=by_day)
    updater = Updater.of(spark, initial.location)
    affected_dates = [date(2026, 3, 31), date(2026, 4, 5)]
    assert updater.extend_period(MAY) == affected_dates
    assert updater.extend_period(MAY) == []
    assert latest(initial).version == initial.version + 1
    rebuilt = build_test_warehouse(
        spark, tmp_path / "again", rules=Rules(Period(date(2026, 1, 1), MAY))
    )
    assert snapshot_tables(latest(initial)) == snapshot_tables(rebuilt)
    if by_day:
        assert (
            latest(initial).partitions(tables.TRIP_FACT, since=initial)
            == affected_dates
        )
    with pytest.raises(ValueError, match="shorter"):
        updater.extend_period(date(2026, 4, 15))


def test_updates_use_extended_period_and_exclude_withdrawn_files(spark, tmp_path):
    initial = build_test_warehouse(spark, tmp_path)
    updater = Updater.of(spark, initial.location)
    updater.withdraw_file("02")
    updater.extend_period(MAY)
    new_records = [
        make_record(MONDAY.replace(month=month, day=9), file="03", total=float(month))
        for month in (4, 5)
    ]
    assert updater.take_new_files(make_raw_trips(spark, *new_records)) == [
        date(2026, 4, 9)
    ]
    assert updater.extend_period(JUNE) == [date(2026, 5, 5), date(2026, 5, 9)]
    assert values(latest(initial).read(tables.TRIP_FACT), "total_amount_usd") == [
        4,
        5,
        *[24] * 6,
    ]


def test_loaded_files_are_skipped_even_if_all_records_were_rejected(spark, tmp_path):
    initial = build_test_warehouse(
        spark,
        tmp_path,
        [make_record_on_day(5), make_record_on_day(6, file="rejected", fare=None)],
    )
    updater = Updater.of(spark, initial.location)
    last_year = MONDAY.replace(year=2025)
    assert (
        updater.take_new_files(
            make_raw_trips(spark, make_record_on_day(6, file="rejected"))
        )
        == []
    )
    archive_df = make_raw_trips(
        spark,
        make_record(last_year, file="old", total=9.0),
        make_record(last_year, vendor=2, file="01"),
    )
    assert updater.backfill_new_files(archive_df, queries.ARCHIVE_MONTH) == [
        last_year.date()
    ]
    assert updater.backfill_new_files(archive_df, queries.ARCHIVE_MONTH) == []
    assert values(latest(initial).read(tables.TRIP_FACT), "total_amount_usd") == [9, 24]
    assert latest(initial).partitions(tables.TRIP_FACT, since=initial) == [
        last_year.date()
    ]
    assert updater.loaded_filenames() == {"01", "rejected", "old"}


def test_relabel_zones_matches_full_rebuild_and_rewrites_only_affected_data(
    spark, tmp_path
):
    initial = build_test_warehouse(spark, tmp_path / "first")
    zone_updates = [
        (57, None, "Twin Park", "Outer Area"),
        (999, "South", "New Airfield", "Airports"),
    ]
    updater = Updater.of(spark, initial.location)
    affected_dates = [date(2026, 1, 6), date(2026, 1, 7)]
    assert (
        updater.relabel_zones(make_staged_zones(spark, [*zone_updates, ZONES[1]]))
        == affected_dates
    )
    assert updater.relabel_zones(make_staged_zones(spark, zone_updates)) == []
    relabelled = latest(initial)
    merged_zones = [*zone_updates, *(zone for zone in ZONES if zone[0] != 57)]
    assert relabelled.version == initial.version + 1
    assert snapshot_tables(relabelled) == snapshot_tables(
        build_test_warehouse(spark, tmp_path / "again", zones=merged_zones)
    )
    assert relabelled.partitions(tables.TRIP_FACT, since=initial) == affected_dates
    for mart in (tables.TRIPS_BY_TIME, tables.TIP_RATE_BY_TIME):
        assert relabelled.folders(mart) == initial.folders(mart)
    with pytest.raises(ValueError, match="more than once"):
        updater.relabel_zones(make_staged_zones(spark, zone_updates * 2))


def test_blocked_build_stores_findings_idempotently(spark, tmp_path, location):
    folder = write_tables(
        tmp_path / "inputs",
        [make_record(origin=999)],
        late=[make_record(origin=999, file="02")],
    )
    for _ in range(2):
        findings_df = queries.store_build_findings(spark, folder, location)
    assert Warehouse(spark, location).tables == []
    assert values(
        findings_df, "check_name", "severity", "record_count", "source_filename"
    ) == [
        ("fact_zone_known", "error", 1, "02"),
        ("key_collisions", "warn", 2, "02"),
    ]
    fact_df = Warehouse(spark, location, DRAFT).read(tables.TRIP_FACT)
    assert (
        values(findings_df, "trip_surrogate_id")
        == values(fact_df, "trip_surrogate_id") * 2
    )


def test_compare_builds_reports_changed_mart_cells(spark, folder):
    def get_mart_cells(connection):
        cells = {}
        for mart, key_columns in versions.MART_KEYS.items():
            for row in run_expected_sql(
                connection, mart_name := tables.short_name(mart)
            ):
                leading_key, *hours = (row.pop(column) for column in key_columns)
                label = (
                    None
                    if leading_key is None
                    else " ".join(
                        [str(leading_key), *(f"{hour:02d}" for hour in hours)]
                    )
                )
                cells |= {
                    (mart_name, label, column): value for column, value in row.items()
                }
        return cells

    def format_value(value):
        return value if value is None or isinstance(value, str) else str(value).lower()

    connection = connect(folder)
    old_cells = get_mart_cells(connection)
    trip_paths = [
        f"{folder}/{name}.parquet" for name in ("trip_records", "late_trip_records")
    ]
    connection.read_parquet(trip_paths, union_by_name=True).create_view("trip_records")
    new_cells = get_mart_cells(connection)
    expected = Counter()
    for cell in {cell for cell, _ in old_cells.items() ^ new_cells.items()}:
        old_value = old_cells.get(cell)
        new_value = new_cells.get(cell)
        change_type = (
            "insert"
            if cell not in old_cells
            else "delete" if cell not in new_cells else "update"
        )
        delta = (
            new_value - old_value
            if {type(old_value), type(new_value)} <= {int, Decimal}
            else None
        )
        expected[
            (
                *cell,
                change_type,
                format_value(old_value),
                format_value(new_value),
                delta,
            )
        ] += 1
    diff_df = queries.compare_builds(spark, folder)
    assert expected and to_multiset(diff_df) == expected
    assert all("/marts/" in path for path in diff_df.inputFiles())
