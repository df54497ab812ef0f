"""Test that updates with too many keys to broadcast still filter out most stored trips before the shuffle."""

import pytest

from meterhouse.operators import combining, dedupe
from meterhouse.operators.populations import get_cleansed_records, get_trusted_trips
from meterhouse.plans.live_fact import LiveFact
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse
from tests.records import to_multiset, make_record_on_day, make_raw_trips
from tests.test_scaling import get_shuffle_row_counts

STORED_RECORDS = [
    make_record_on_day(day, vendor=vendor)
    for day in (1, 2)
    for vendor in [None, *range(999)]
]
LATE_RECORDS = [
    make_record_on_day(1, vendor=vendor, file="02", total=30.0)
    for vendor in [None, *range(990, 1010)]
]


def test_only_candidate_key_matches_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_df, late_df = (
        materialize(get_cleansed_records(make_raw_trips(session, *records)))
        for records in (STORED_RECORDS, LATE_RECORDS)
    )
    matched_df = dedupe.TripKeys(late_df).rivals_in(stored_df)
    assert len(matched_df.collect()) == 10 and max(
        get_shuffle_row_counts(matched_df)
    ) <= len(LATE_RECORDS)
    unmatched_df = dedupe.exclude_stored_trips(stored_df, late_df)
    assert len(unmatched_df.collect()) == 1990 and max(
        get_shuffle_row_counts(unmatched_df)
    ) <= len(LATE_RECORDS)


@pytest.mark.parametrize("capacity", [0, 100])
def test_saturated_bloom_filter_does_not_change_merge_result(
    spark, monkeypatch, capacity
):
    monkeypatch.setattr(combining, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(combining, "SIEVE_WORDS", 1)
    monkeypatch.setattr(dedupe, "SIEVE_CAPACITY", capacity)
    fact = LiveFact(Warehouse(spark))
    for records in (STORED_RECORDS, LATE_RECORDS):
        fact.merge(get_cleansed_records(make_raw_trips(spark, *records)))
    assert to_multiset(fact.read()) == to_multiset(
        get_trusted_trips(make_raw_trips(spark, *STORED_RECORDS, *LATE_RECORDS))
    )
