"""Test the query plan properties that jobs need to scale to 1000x the data."""

import pytest
from pyspark.sql.functions import dayofmonth

from meterhouse.catalog import all_queries, expected_sql
from meterhouse.operators import combining, dedupe, enrichment, staging
from meterhouse.operators.populations import get_cleansed_records
from meterhouse.plans.build import Inputs
from meterhouse.quality.findings import find_violations
from meterhouse.quality.suites import source_checks
from meterhouse.resends import jitter
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import BY_PICKUP_DAY, Warehouse
from tests.comparison import assert_same_rows, connect
from tests.records import make_record_on_day, make_record, write_tables

QUERIES = all_queries()
HOT_KEY_RECORD_COUNT = 20_000


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with adaptive query execution, automatic broadcast joins and ANSI mode disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.ansi.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory):
    """Write skewed input tables in which nearly all records share one trip key."""
    duplicates = [
        make_record(target=132, tip=float(i % 5), file=f"0{i % 2}")
        for i in range(HOT_KEY_RECORD_COUNT)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        [*duplicates, *(make_record_on_day(day) for day in range(1, 21))],
        [make_record()],
    )


def find_plan_nodes(df, prefix):
    """Return the nodes in the physical plan of ``df`` whose name starts with ``prefix``."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        matches += [node] if node.nodeName().startswith(prefix) else []
    return matches


def get_shuffle_row_counts(df):
    """Return the number of rows written by each shuffle when ``df`` was collected."""
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in find_plan_nodes(df, "Exchange")
    ]


def build_trip_fact(dataset):
    lookups = (
        staging.stage_zones(dataset.zones()),
        staging.stage_payment_types(dataset.payment_types()),
        dataset.rate_codes(),
    )
    return enrichment.trip_fact(
        enrichment.enrich_trips(
            dedupe.dedupe_trips(get_cleansed_records(dataset.trips())), *lookups
        )
    )


def test_trip_fact_uses_one_shuffle_and_no_python_udfs(unaided, folders):
    fact_df = build_trip_fact(Dataset(unaided, folders["sample"]))
    assert (
        len(find_plan_nodes(fact_df, "Exchange")),
        len(find_plan_nodes(fact_df, "BroadcastHashJoin")),
    ) == (1, 4)
    assert not any("Python" in node.nodeName() for node in find_plan_nodes(fact_df, ""))


def test_large_or_unknown_size_tables_are_not_broadcast(unaided, folders, monkeypatch):
    df = unaided.range(5)
    assert not find_plan_nodes(
        df.join(combining.broadcast_if_small(df), "id"), "Broadcast"
    )
    assert not find_plan_nodes(
        df.join(combining.broadcast_if_few_rows(df, at_most=10**9), "id"), "Broadcast"
    )
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", 100)
    assert not find_plan_nodes(
        build_trip_fact(Dataset(unaided, folders["sample"])), "Broadcast"
    )


@pytest.mark.parametrize(
    "name",
    [
        "trip_fact",
        "check_relationships",
        "late_trip_changes",
        "dedupe_jittered_trips",
        "peak_trips_in_progress",
        "borough_speed_profile",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    unaided, folders, monkeypatch, name
):
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_ROWS", 0)
    expected = connect(folders["odd"]).sql(expected_sql(QUERIES[name])).to_arrow_table()
    assert_same_rows(QUERIES[name](unaided, folders["odd"]).toArrow(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "monthly_charge_statement",
        "rebuild_with_bounds",
        "airport_traffic",
        "cleansing_funnel",
        "check_key_collisions",
        "match_reversals",
        "profile_trip_files",
        "peak_trips_in_progress",
        "next_pickup_wait",
        "resend_spikes",
    ],
)
def test_hot_key_is_aggregated_before_any_shuffle(unaided, hot_folder, name):
    df = QUERIES[name](unaided, hot_folder)
    df.collect()
    assert 0 < max(get_shuffle_row_counts(df)) < HOT_KEY_RECORD_COUNT / 100
    assert not find_plan_nodes(df, "CartesianProduct") + find_plan_nodes(
        df, "BroadcastNestedLoopJoin"
    )


def test_fuzzy_deduplication_aggregates_hot_key_before_every_shuffle(
    unaided, hot_folder, monkeypatch
):
    shuffle_row_counts = []

    def measure_and_materialize(df):
        df.collect()
        shuffle_row_counts.extend(get_shuffle_row_counts(df))
        return materialize(df)

    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(jitter, "materialize", measure_and_materialize)
    measure_and_materialize(QUERIES["dedupe_jittered_trips"](unaided, hot_folder))
    assert 0 < max(shuffle_row_counts) < HOT_KEY_RECORD_COUNT / 100


def test_as_of_join_shuffles_events_once_for_both_passes(unaided, folders):
    waits_df = QUERIES["next_pickup_wait"](unaided, folders["sample"])
    waits_df.collect()
    assert (
        sum(get_shuffle_row_counts(waits_df))
        < 6.5 * Dataset(unaided, folders["sample"]).trips().count()
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [("daily_trend", 10), ("zone_net_flow", 5), ("source_freshness", 2)],
)
def test_scans_prune_unused_columns(unaided, folders, name, columns):
    scans = find_plan_nodes(QUERIES[name](unaided, folders["sample"]), "Scan parquet")
    assert {scan.requiredSchema().size() for scan in scans} == {columns}


def test_write_splits_only_large_partitions_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    # Use far more shuffle partitions than days, as on a cluster. Days in the same partition would be split together.
    session.conf.set("spark.sql.shuffle.partitions", 200)
    pickup_expr = "timestamp_ntz '2026-01-05' + if(id % 1000 = 0, interval 1 day, interval 0 days) as pickup_datetime"
    warehouse = Warehouse(session)
    warehouse.replace(
        "any.trips",
        session.range(200_000, numPartitions=8).selectExpr("id", pickup_expr),
        BY_PICKUP_DAY,
    )
    large_day_files, small_day_files = (
        len(warehouse.read("any.trips", [day]).inputFiles())
        for day in warehouse.partitions("any.trips")
    )
    assert large_day_files > small_day_files == 1


def test_row_check_predicates_are_pushed_down_to_skip_valid_row_groups(
    unaided, folders
):
    for scan in find_plan_nodes(
        QUERIES["check_not_null"](unaided, folders["sample"]), "Scan parquet"
    ):
        assert "IsNull(vendorid)" in scan.metadata().apply("PushedFilters")


def test_check_suite_scans_each_table_once_and_shuffles_once(unaided, folders):
    findings_df = find_violations(
        Inputs.of(Dataset(unaided, folders["sample"])).relations(), source_checks()
    )
    assert (
        len(find_plan_nodes(findings_df, "Scan parquet")),
        len(find_plan_nodes(findings_df, "Exchange")),
    ) == (4, 1)


def test_pickup_day_filter_is_pushed_below_deduplication(unaided, hot_folder):
    single_day_df = build_trip_fact(Dataset(unaided, hot_folder)).filter(
        dayofmonth("pickup_datetime") == 9
    )
    assert len(single_day_df.collect()) == 1
    assert get_shuffle_row_counts(single_day_df) == [1]
