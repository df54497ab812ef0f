"""Test that tracing quality findings back to their trips avoids partition skew and does not shuffle valid trips."""

import pytest

from meterhouse.operators import combining
from meterhouse.plans.build import Inputs, build_warehouse
from meterhouse.quality.offenders import offending_trips
from meterhouse.sources.dataset import Dataset
from tests.records import MONDAY, make_record, write_tables
from tests.test_scaling import get_shuffle_row_counts, find_plan_nodes

TRIPS, RESENT, UNKNOWN_ZONE = 2000, 5, 999
OFFENDING_ROWS = [
    ("fact_zone_known", UNKNOWN_ZONE, 0, 1, "01"),
    *(("key_collisions", 4, n, 2, "02") for n in range(RESENT)),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from many trips in one zone, a few of them resent, plus one trip from an unknown zone."""
    counts_by_file = {"01": TRIPS, "02": RESENT}
    trips = [
        make_record(MONDAY.replace(microsecond=n), file=file)
        for file, count in counts_by_file.items()
        for n in range(count)
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("traced"), [*trips, make_record(origin=UNKNOWN_ZONE)]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return build_warehouse(Inputs.of(Dataset(session, folder)), None)


def traced(build, broadcast_threshold):
    """Collect a build's offending trips, assert that they match ``OFFENDING_ROWS`` and return the DataFrame."""
    build.report.findings.sparkSession.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold
    )
    trips_df = offending_trips(build.relations, build.report)
    assert OFFENDING_ROWS == sorted(
        (
            row.check_name,
            row.pickup_location_id,
            row.pickup_datetime.microsecond,
            row.record_count,
            row.source_filename,
        )
        for row in trips_df.collect()
    )
    return trips_df


def test_large_findings_table_does_not_cause_skewed_shuffle_by_zone(built, monkeypatch):
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", 0)
    assert max(get_shuffle_row_counts(traced(built, -1))) < TRIPS / 100


def test_bad_values_over_row_limit_are_not_broadcast_despite_small_files(
    built, monkeypatch
):
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_ROWS", RESENT - 1)
    broadcasts = [
        node
        for node in find_plan_nodes(traced(built, "10m"), "BroadcastExchange")
        if "bad_value" in str(node.output())
    ]
    assert [node.metrics().apply("numOutputRows").value() for node in broadcasts] == [1]


def test_only_candidate_trips_are_shuffled_when_bad_values_exceed_broadcast_limit(
    built, monkeypatch
):
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_ROWS", RESENT - 1)
    monkeypatch.setattr(combining, "SIEVE_WORDS", RESENT - 1)
    assert max(get_shuffle_row_counts(traced(built, -1))) < TRIPS / 100
