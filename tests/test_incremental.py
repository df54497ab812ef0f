"""Tests that loads, merges, withdrawals and backfills match a full rebuild and leave unrelated data unchanged."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from meterhouse import tables
from meterhouse.operators import marts
from meterhouse.operators.enrichment import with_mart_measures
from meterhouse.operators.populations import get_cleansed_records, get_trusted_trips
from meterhouse.operators.staging import stage_zones
from meterhouse.plans import live_fact, loading, lookups
from meterhouse.plans.build import Inputs, build_warehouse
from meterhouse.plans.incremental import Updater
from meterhouse.plans.live_fact import LiveFact
from meterhouse.plans.queries import upsert_zone_lookup
from meterhouse.settings import Period, Rules, SuspectBounds
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.warehouse import BY_PICKUP_DAY, BY_PICKUP_MONTH, Warehouse
from tests.odd_tables import LATE_FILES
from tests.records import (
    MONDAY,
    to_multiset,
    make_record_on_day,
    make_raw_trips,
    make_record,
    make_staged_payment_types,
    make_staged_zones,
    values,
    write_tables,
)

PARAMETRIZE_PARTITIONING = pytest.mark.parametrize(
    "partitioning", [BY_PICKUP_DAY, BY_PICKUP_MONTH], ids=lambda spec: spec.grain
)

INITIAL_RECORDS = [make_record_on_day(1), make_record_on_day(2), make_record_on_day(3)]
LATE_RECORDS = [
    make_record_on_day(2, file="02", total=30.0),
    make_record_on_day(3, file="02", passengers=9),
    make_record_on_day(1, file="02", fare=None),
]
AFFECTED_DATES = [date(2026, 1, 2), date(2026, 1, 3)]


def revenue_by_day(warehouse, mart):
    return {
        day.day: revenue
        for day, revenue in values(
            warehouse.read(mart), "pickup_date", "total_revenue_usd"
        )
    }


@PARAMETRIZE_PARTITIONING
def test_out_of_order_and_repeated_merges_match_full_rebuild(
    spark, folders, partitioning
):
    dataset = Dataset(spark, folders["odd"])
    fact = LiveFact(Warehouse(spark), partitioning)
    is_recent_file = col("filename") > LATE_FILES[2]
    for batch_df in (
        dataset.late_trips().filter(is_recent_file),
        dataset.trips(),
        dataset.late_trips(),
    ):
        fact.merge(get_cleansed_records(batch_df))
    assert to_multiset(fact.read()) == to_multiset(
        get_trusted_trips(dataset.landed_trips())
    )


def test_merge_does_not_restore_withdrawn_files(spark, folders):
    landed_df = Dataset(spark, folders["odd"]).landed_trips()
    fact = LiveFact(Warehouse(spark))
    cleansed_df = get_cleansed_records(landed_df)
    fact.merge(cleansed_df)
    for filename in (LATE_FILES[4], LATE_FILES[3]):
        assert fact.retract(filename, cleansed_df)
    expected = to_multiset(
        get_trusted_trips(landed_df.filter(~col("filename").isin(LATE_FILES[3:])))
    )
    assert to_multiset(fact.read()) == expected
    assert (
        fact.retract(LATE_FILES[4], cleansed_df)
        == fact.retract("never sent", cleansed_df)
        == []
    )
    fact.merge(cleansed_df)
    assert to_multiset(fact.read()) == expected


def test_withdrawing_unknown_file_is_noop_and_blocked_records_are_logged(spark, caplog):
    fact = LiveFact(Warehouse(spark))
    initial_df, late_df = (
        get_cleansed_records(make_raw_trips(spark, *records))
        for records in (INITIAL_RECORDS, LATE_RECORDS)
    )
    fact.merge(initial_df)
    assert fact.retract("02", initial_df) == [] and not fact.warehouse.notes
    fact.merge(late_df)
    assert values(fact.read(), "total_amount_usd") == [24, 30]
    fact.retract("02", initial_df.union(late_df))
    fact.merge(late_df)
    assert "2 records were turned away, because 02 was withdrawn" in caplog.text


def test_merge_ranks_only_incoming_keys_and_rewrites_only_partitions_with_deletes(
    spark, monkeypatch
):
    fact = LiveFact(Warehouse(spark))
    ranked_counts = []
    original_rank = live_fact.preferred_records
    existing_records = [
        make_record_on_day(day, vendor=vendor)
        for day in (1, 2, 3)
        for vendor in range(2000)
    ]
    fact.merge(get_cleansed_records(make_raw_trips(spark, *existing_records)))
    folders = fact.warehouse.folders(tables.LIVE_FACT)

    def rank_spy(df, *args):
        ranked_counts.append(df.count())
        return original_rank(df, *args)

    monkeypatch.setattr(live_fact, "preferred_records", rank_spy)
    correction = make_record_on_day(1, vendor=7, file="02", total=30.0)
    duplicate = make_record_on_day(2, vendor=7)
    new_record = make_record_on_day(3, vendor=None)
    changes = fact.apply(
        get_cleansed_records(make_raw_trips(spark, correction, duplicate, new_record))
    )
    assert ranked_counts == [5] and fact.read().count() == 6001
    assert (
        values(changes.gained, "total_amount_usd"),
        values(changes.lost, "total_amount_usd"),
    ) == ([24, 30], [24])
    assert [
        folder in fact.warehouse.folders(tables.LIVE_FACT) for folder in folders
    ] == [False, True, True]


def test_incremental_updates_after_build_match_full_rebuild(spark, tmp_path, location):
    inputs = Inputs.of(Dataset(spark, write_tables(tmp_path, INITIAL_RECORDS)))
    updater = Updater(
        location, make_staged_zones(spark), make_staged_payment_types(spark)
    )

    def assert_matches_rebuild(*records):
        rebuild_inputs = replace(inputs, trips=make_raw_trips(spark, *records))
        rebuilt = build_warehouse(
            rebuild_inputs, None, keep=(), stop_after=tables.TRIPS_BY_TIME
        ).relations
        for name in (tables.TRIP_FACT, *tables.DASHBOARD_MARTS):
            published_df = Warehouse(spark, location).read(name)
            assert (published_df.columns, to_multiset(published_df)) == (
                rebuilt[name].columns,
                to_multiset(rebuilt[name]),
            )

    assert build_warehouse(inputs, location).published
    assert (
        updater.take_new_files(make_raw_trips(spark, *LATE_RECORDS)) == AFFECTED_DATES
    )
    assert updater.loaded_filenames() == {"01", "02"}
    assert_matches_rebuild(*INITIAL_RECORDS, *LATE_RECORDS)

    backfill_record = make_record_on_day(1, file="00", total=9.0)
    correction = make_record_on_day(1, file="03", total=11.0)
    updater.backfill_period(
        make_raw_trips(spark, backfill_record),
        Period(date(2026, 1, 1), date(2026, 1, 2)),
    )
    assert_matches_rebuild(backfill_record, *INITIAL_RECORDS[1:], *LATE_RECORDS)

    updater.take_new_files(make_raw_trips(spark, correction))
    for filename in ("02", "03"):
        updater.withdraw_file(filename)
    assert_matches_rebuild(backfill_record, *INITIAL_RECORDS[1:])

    assert build_warehouse(
        replace(inputs, trips=make_raw_trips(spark, *INITIAL_RECORDS, *LATE_RECORDS)),
        location,
        keep=(),
    ).published
    assert (
        values(Warehouse(spark, location).read(tables.TRIP_FACT), "total_amount_usd")
        == [24] * 3
    )
    with pytest.raises(ValueError, match="did not keep its cleansed records"):
        updater.take_new_files(make_raw_trips(spark, make_record_on_day(9, file="04")))


@PARAMETRIZE_PARTITIONING
def test_backfill_overwrites_only_target_period(spark, partitioning):
    fact = LiveFact(Warehouse(spark), partitioning)
    existing_records = [
        make_record_on_day(1, vendor=1),
        make_record_on_day(2, vendor=2),
        make_record_on_day(3, vendor=3),
        make_record(MONDAY.replace(month=2), vendor=4),
    ]
    fact.merge(get_cleansed_records(make_raw_trips(spark, *existing_records)))
    snapshot = fact.warehouse.frozen()
    for _ in range(2):
        incoming_df = get_cleansed_records(
            make_raw_trips(
                spark,
                make_record_on_day(2, vendor=20),
                make_record_on_day(9, vendor=90),
            )
        )
        fact.backfill(incoming_df, Period(date(2026, 1, 2), date(2026, 1, 4)))
    assert values(fact.read(), "vendor_id") == [1, 4, 20]
    assert fact.warehouse.partitions(tables.LIVE_FACT, since=snapshot) == [
        partitioning.holding(date(2026, 1, 2))
    ]


def test_hourly_mart_refreshes_only_affected_dates(spark):
    fact = LiveFact(Warehouse(spark))
    fact.refresh_hourly_mart(
        fact.merge(get_cleansed_records(make_raw_trips(spark, *INITIAL_RECORDS)))
    )
    snapshot = fact.warehouse.frozen()
    for _ in range(2):
        fact.refresh_hourly_mart(
            fact.merge(get_cleansed_records(make_raw_trips(spark, *LATE_RECORDS)))
        )
        assert revenue_by_day(fact.warehouse, tables.LIVE_TRIPS_BY_TIME) == {
            1: 24,
            2: 30,
        }
    assert (
        fact.warehouse.partitions(tables.LIVE_TRIPS_BY_TIME, since=snapshot)
        == AFFECTED_DATES[:1]
    )


def test_updates_rewrite_only_affected_partitions(spark, location):
    updater = Updater(
        location, make_staged_zones(spark), make_staged_payment_types(spark)
    )
    updater.take_new_files(make_raw_trips(spark, *INITIAL_RECORDS))
    snapshot = Warehouse(spark, location)

    assert (
        updater.take_new_files(make_raw_trips(spark, *INITIAL_RECORDS, *LATE_RECORDS))
        == AFFECTED_DATES
    )
    assert (
        updater.take_new_files(make_raw_trips(spark, *INITIAL_RECORDS, *LATE_RECORDS))
        == []
    )
    assert revenue_by_day(Warehouse(spark, location), tables.TRIPS_BY_TIME) == {
        1: 24,
        2: 30,
    }
    assert updater.withdraw_file("02") == AFFECTED_DATES
    assert revenue_by_day(Warehouse(spark, location), tables.TRIPS_BY_TIME) == {
        1: 24,
        2: 24,
        3: 24,
    }
    for name in (tables.LIVE_FACT, tables.LIVE_DAILY_SUMS):
        assert (
            Warehouse(spark, location).partitions(name, since=snapshot)
            == AFFECTED_DATES
        )

    with pytest.raises(ValueError, match="bounds"):
        replace(updater, rules=Rules(bounds=SuspectBounds(max_fare=10))).withdraw_file(
            "01"
        )
    with pytest.raises(ValueError, match="more than once"):
        replace(updater, zones=updater.zones.union(updater.zones)).withdraw_file("01")


def test_refreshed_marts_match_full_rebuild_after_airport_zones_change(spark, folders):
    dataset = Dataset(spark, folders["odd"])
    fact = LiveFact(Warehouse(spark))
    zones_df = stage_zones(dataset.zones())
    payment_types_df = make_staged_payment_types(spark)
    batches = [
        dataset.trips().filter(f"month(tpep_pickup_datetime) = {month}")
        for month in (1, 2, 3)
    ]
    for batch_df, batch_zones_df in zip(
        batches, (make_staged_zones(spark), zones_df, zones_df)
    ):
        fact.refresh_marts(
            fact.merge(get_cleansed_records(batch_df)), batch_zones_df, payment_types_df
        )
    trips_df = with_mart_measures(get_trusted_trips(dataset.trips()), zones_df)
    assert [
        to_multiset(fact.warehouse.read(name)) for name in tables.DASHBOARD_MARTS
    ] == [
        to_multiset(marts.trips_by_time(trips_df)),
        to_multiset(marts.revenue_by_pickup_zone(trips_df, zones_df)),
        to_multiset(marts.payment_type_behavior(trips_df, payment_types_df)),
        to_multiset(marts.tip_rate_by_time(trips_df)),
    ]


def test_load_retry_is_idempotent_after_failure_before_ledger_write(
    spark, location, monkeypatch
):
    incoming_df = make_raw_trips(
        spark, make_record(), make_record(), make_record(file="all rejected", fare=None)
    )
    interrupted_warehouse = Warehouse(spark, location)

    def fail_on_ledger_append(name, df):
        if name == tables.LOADED_FILES:
            raise KeyboardInterrupt
        Warehouse.append(interrupted_warehouse, name, df)

    monkeypatch.setattr(interrupted_warehouse, "append", fail_on_ledger_append)
    with pytest.raises(KeyboardInterrupt):
        loading.load_new_files(interrupted_warehouse, incoming_df)
    assert interrupted_warehouse.tables == [tables.CLEANSED]

    restarted_warehouse = Warehouse(spark, location)
    loading.load_new_files(restarted_warehouse, incoming_df)
    report_df = loading.load_report(restarted_warehouse)
    assert values(report_df, *report_df.columns) == [
        ("01", 1, 2, 2, 0),
        ("all rejected", 1, 1, 0, 0),
    ]


def test_valid_files_are_published_once_and_rejected_files_are_revalidated(spark):
    warehouse = Warehouse(spark)
    out_of_period_record = make_record(MONDAY.replace(year=2009), file="stray")

    def publish_and_report(*records):
        loading.publish_valid_files(
            warehouse,
            make_raw_trips(
                spark, make_record(file="good"), out_of_period_record, *records
            ),
            make_staged_zones(spark),
        )
        return values(
            loading.file_validation_report(warehouse),
            "source_filename",
            "status",
            "published_rows",
        )

    published = [("good", "pass", 1), ("stray", "warn", 1)]
    for _ in range(2):
        assert publish_and_report(
            make_record(file="bad"), make_record(file="bad", origin=999)
        ) == [("bad", "error", 0), *published]
        assert values(warehouse.read(tables.REJECTED_RECORDS), "pulocationid") == [
            4,
            999,
        ]
    assert publish_and_report(
        make_record(file="bad"), make_record(file="bad", origin=1)
    ) == [("bad", "pass", 2), *published]
    assert warehouse.read(tables.REJECTED_RECORDS).isEmpty()


def test_zone_lookup_upsert_is_idempotent(spark, folders, location):
    first_run_df = upsert_zone_lookup(spark, folders["odd"], location)
    merged_zones = to_multiset(Warehouse(spark, location).read(tables.ZONES))
    assert (
        to_multiset(first_run_df.drop("change_type", "affected_records"))
        == merged_zones
    )
    second_run_df = upsert_zone_lookup(spark, folders["odd"], location)
    assert set(values(second_run_df, "change_type", "affected_records")) == {
        ("absent", 0),
        ("unchanged", 0),
    }
    assert to_multiset(Warehouse(spark, location).read(tables.ZONES)) == merged_zones


def test_code_tables_are_overwritten_validated_and_registered_as_views(
    spark, tmp_path, location
):
    (tmp_path / "rates.csv").write_text("id,label\n1,City meter\n")
    for payments_csv in ("code,label\n9,Barter\n", "code,label\n1,Card\n1,\n"):
        (tmp_path / "payments.csv").write_text(payments_csv)
        lookups.load_code_tables(
            Warehouse(spark, location),
            f"{tmp_path}/payments.csv",
            f"{tmp_path}/rates.csv",
        )
    assert values(spark.table("staging_payment_types"), "payment_type") == [1, 1]
    findings_df = Warehouse(spark, location).read(tables.FINDINGS)
    assert values(findings_df, "check_name", "bad_value") == [
        ("not_null", None),
        ("unique", "1"),
    ]
