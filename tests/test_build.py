"""End-to-end tests for the warehouse build: publishing, blocking quality checks, stop/resume and export."""

import pyarrow.parquet as pq
import pytest

from meterhouse import tables
from meterhouse.catalog import all_queries
from meterhouse.dashboard.panels import PANELS
from meterhouse.operators import enrichment
from meterhouse.plans import build, queries, snapshots
from meterhouse.plans.build import (
    INTERMEDIATE_TRIPS,
    TRIP_TABLES,
    Inputs,
    build_warehouse,
)
from meterhouse.settings import Rules, SuspectBounds
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.files import as_glob
from meterhouse.sources.warehouse import DRAFT, Warehouse
from tests.records import (
    MONDAY,
    ZONES,
    to_multiset,
    make_record_on_day,
    make_record,
    values,
    write_tables,
)

TRIPS = [
    make_record(),
    make_record(file="02", total=30.0),
    make_record_on_day(6, origin=132, payment=2),
    make_record_on_day(7, total=-1.0),
    make_record_on_day(8, fare=2000.0),
    make_record(MONDAY.replace(month=2)),
    make_record(MONDAY.replace(year=2009)),
]


def make_inputs(spark, input_dir, trips=TRIPS, **lookups):
    return Inputs.of(Dataset(spark, write_tables(input_dir, trips, **lookups)))


def snapshot_tables(warehouse):
    return {name: to_multiset(warehouse.read(name)) for name in warehouse.tables}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return make_inputs(spark, tmp_path_factory.mktemp("inputs"))


@pytest.fixture(scope="module")
def unbroken(inputs):
    return build_warehouse(inputs, None)


@pytest.fixture(scope="module")
def published(spark, unbroken):
    return Warehouse(spark, unbroken.location)


def test_warnings_do_not_block_publishing(unbroken, published):
    assert unbroken.published
    assert {
        *TRIP_TABLES,
        *tables.DASHBOARD_MARTS,
        tables.DIM_DATE,
        tables.DIM_ZONE,
    } <= set(published.tables)
    assert values(published.read(tables.TRIP_FACT), "total_amount_usd") == [
        -1,
        24,
        24,
        30,
    ]
    quality_report_df = published.read(tables.QUALITY_REPORT)
    assert quality_report_df.count() == 49
    assert values(
        quality_report_df.filter("status != 'pass'"),
        "check_name",
        "status",
        "violations",
    ) == [
        ("in_range", "warn", 1),
        ("in_range", "warn", 1),
        ("key_collisions", "warn", 1),
        ("negative_revenue", "warn", 1),
    ]


def test_rerun_replaces_all_build_tables_unless_blocked_by_quality_error(
    spark, tmp_path, location, inputs
):
    Warehouse(spark, location).store("other.table", spark.range(1))
    build_warehouse(inputs, location)
    version = Warehouse(spark, location).version

    blocked_build = build_warehouse(
        make_inputs(spark, tmp_path / "doubled", zones=[*ZONES, ZONES[1]]), location
    )
    assert not blocked_build.published
    assert Warehouse(spark, location).version == version
    findings_df = Warehouse(spark, location, DRAFT).read(tables.FINDINGS)
    assert values(
        findings_df.filter("table_name = 'raw.taxi_zones'"), "bad_value", "row_count"
    ) == [("4", 2)]
    assert findings_df.filter("check_name = 'trip_key_unique'").count() == 3

    assert build_warehouse(
        make_inputs(spark, tmp_path / "smaller", [make_record_on_day(9)]),
        location,
        keep=(),
    ).published
    rebuilt_warehouse = Warehouse(spark, location)
    assert values(rebuilt_warehouse.read(tables.TRIPS_BY_TIME), "trip_count") == [1]
    assert rebuilt_warehouse.read(tables.QUALITY_REPORT).count() == 49
    assert "other.table" in rebuilt_warehouse.tables
    assert not set(INTERMEDIATE_TRIPS) & set(rebuilt_warehouse.tables)


@pytest.mark.parametrize(
    "stop_after", [tables.CLEANSED, tables.DEDUPED, tables.TRIPS_BY_TIME]
)
def test_resumed_build_matches_uninterrupted_build(
    spark, location, inputs, published, stop_after
):
    assert not build_warehouse(inputs, location, stop_after=stop_after).published
    assert Warehouse(spark, location).tables == []
    completed_stage_dirs = Warehouse(spark, location, DRAFT).folders(stop_after)
    build_warehouse(inputs, location, resume=True)
    assert Warehouse(spark, location).folders(stop_after) == completed_stage_dirs
    assert snapshot_tables(Warehouse(spark, location)) == snapshot_tables(published)


def test_build_resumes_after_fact_table_write_failure(
    spark, location, inputs, published, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        failing_predicate = (
            "if(month(pickup_datetime) = 2, raise_error('disk full'), true)"
        )
        patch.setattr(
            enrichment, "trip_fact", lambda enriched: enriched.filter(failing_predicate)
        )
        build_warehouse(inputs, location)
    draft = Warehouse(spark, location, DRAFT)
    assert tables.TRIP_FACT not in draft.tables
    build_warehouse(inputs, location, resume=True)
    assert Warehouse(spark, location).folders(tables.ENRICHED) == draft.folders(
        tables.ENRICHED
    )
    assert snapshot_tables(Warehouse(spark, location)) == snapshot_tables(published)


def test_resume_recomputes_stages_when_rules_or_input_files_change(
    spark, tmp_path, location
):
    def compute_suspect_flags(inputs, rules):
        partial_build = build_warehouse(
            inputs, location, rules, resume=True, stop_after=tables.CLEANSED
        )
        return values(partial_build.relations[tables.CLEANSED], "is_suspect_row")

    inputs = make_inputs(spark, tmp_path, [make_record()])
    strict_rules = Rules(bounds=SuspectBounds(max_fare=10))
    assert compute_suspect_flags(inputs, Rules()) == [False]
    assert compute_suspect_flags(inputs, strict_rules) == [True]
    assert compute_suspect_flags(
        make_inputs(spark, tmp_path, [make_record(), make_record_on_day(6)]),
        strict_rules,
    ) == [True, True]


def test_snapshot_export_is_idempotent_and_matches_marts(spark, location, published):
    for _ in range(2):
        report_df = snapshots.export_marts(published, location)
    assert values(report_df, "mart_name", "row_count", "trip_count") == [
        ("payment_type_behavior", 2, 4),
        ("revenue_by_pickup_zone", 2, 4),
        ("tip_rate_by_time", 3, 3),
        ("trips_by_time", 4, 4),
    ]
    for name in tables.DASHBOARD_MARTS:
        path = f"{location}/marts/{tables.short_name(name)}"
        assert to_multiset(spark.read.parquet(as_glob(path))) == to_multiset(
            published.read(name)
        )
        assert pq.read_table(path).num_rows == published.read(name).count()


def test_mart_reader_prefers_warehouse_and_falls_back_to_snapshots(
    spark, tmp_path, location, published
):
    missing_path = str(tmp_path / "nowhere")
    snapshots.export_marts(published, location)
    for warehouse_path, expected_source in (
        (published.location, "warehouse"),
        (missing_path, "snapshot"),
    ):
        reader = snapshots.MartReader.open(spark, warehouse_path, location)
        assert reader.source == expected_source
        assert [
            row.pickup_location_id
            for row in reader.read_mart(tables.REVENUE_BY_PICKUP_ZONE).collect()
        ] == [4, 132]
    with pytest.raises(LookupError):
        snapshots.MartReader.open(spark, missing_path, missing_path)


@pytest.mark.parametrize("name", PANELS)
def test_panel_reads_only_its_mart_and_matches_query_on_raw_records(
    spark, tmp_path, published, name
):
    panel_df = snapshots.MartReader.open(spark, published.location).panel(name)
    assert set(panel_df.inputFiles()) == set(
        published.read(PANELS[name][0]).inputFiles()
    )
    assert to_multiset(panel_df) == to_multiset(
        all_queries()[name](spark, write_tables(tmp_path, TRIPS))
    )


def test_findings_report_ids_of_failing_trips(published):
    refund_df = published.read(tables.TRIP_FACT).filter("total_amount_usd < 0")
    findings_df = published.read(tables.FINDINGS).filter(
        "check_name = 'negative_revenue'"
    )
    assert values(findings_df, "bad_value") == values(refund_df, "trip_surrogate_id")


def test_summary_does_not_rescan_trip_tables(unbroken, published):
    scanned_files = set(unbroken.summary().inputFiles())
    assert all(
        scanned_files.isdisjoint(published.read(name).inputFiles())
        for name in TRIP_TABLES
    )


def test_resume_query_writes_same_tables_as_uninterrupted_build(
    spark, tmp_path, published, monkeypatch
):
    builds = []

    def build_and_record(*args, **kwargs):
        builds.append(build_warehouse(*args, **kwargs))
        return builds[-1]

    monkeypatch.setattr(build, "build_warehouse", build_and_record)
    queries.resume_stopped_build(spark, write_tables(tmp_path, TRIPS))
    assert snapshot_tables(Warehouse(spark, builds[-1].location)) == snapshot_tables(
        published
    )
