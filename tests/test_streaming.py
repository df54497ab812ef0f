"""Test streaming jobs with late and out-of-order data, restarting after each input batch."""

from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from meterhouse import tables
from meterhouse.operators.populations import get_trusted_trips
from meterhouse.plans.live_fact import LiveFact
from meterhouse.sources.landing import scan_parquet_glob
from meterhouse.sources.schemas import TRIP_FILE
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import monitors, upkeep
from meterhouse.streaming.inbox import read_inbox, replay
from tests.records import (
    MONDAY,
    to_arrow_table,
    to_multiset,
    make_record_on_day,
    make_record,
    make_staged_zones,
    values,
    write_parquet_file,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a batch to each source's inbox and runs the job until all input is processed."""
    location = str(tmp_path / "warehouse")

    def run_job(job, *source_batches):
        inboxes = [tmp_path / f"inbox-{i}" for i in range(len(source_batches))]
        for inbox, records in zip(inboxes, source_batches):
            write_parquet_file(inbox / f"{uuid4()}.parquet", to_arrow_table(records))
        streams = (read_inbox(spark, str(inbox)) for inbox in inboxes)
        job(*streams, location).trigger(availableNow=True).start().awaitTermination()
        return Warehouse(spark, location)

    return run_job


def test_suspect_latest_version_supersedes_late_arriving_older_version(deliver):
    def ingest_and_get_totals(*records):
        return values(
            LiveFact(deliver(upkeep.trip_fact, records)).read(), "total_amount_usd"
        )

    assert ingest_and_get_totals(
        make_record(file="02", total=2.0), make_record_on_day(6, total=6.0)
    ) == [2, 6]
    assert ingest_and_get_totals(make_record(file="04", passengers=9)) == [6]
    assert ingest_and_get_totals(make_record(file="03", total=3.0)) == [6]
    assert ingest_and_get_totals(make_record(file="05", total=5.0)) == [5, 6]


def test_zone_revenue_retracts_superseded_trips_and_drops_empty_zones(spark, deliver):
    def ingest_and_get_revenue(*records):
        warehouse = deliver(
            partial(upkeep.zone_revenue, zones=make_staged_zones(spark)), records
        )
        return values(
            warehouse.read(tables.ZONE_REVENUE),
            "pickup_location_id",
            "trip_count",
            "total_revenue_usd",
        )

    assert ingest_and_get_revenue(
        make_record(), make_record_on_day(6), make_record(origin=None)
    ) == [(4, 2, 48), (None, 1, 24)]
    assert ingest_and_get_revenue(
        make_record(file="02", total=None),
        make_record(origin=None, file="02", fare=-1.0),
    ) == [(4, 2, 24)]


def test_hourly_volume_deduplicates_and_loses_no_trips_after_future_timestamp(
    spark, deliver
):
    job = partial(upkeep.hourly_volume, zones=make_staged_zones(spark))
    deliver(job, [make_record(vendor=None), make_record(datetime(2041, 1, 1))])
    hourly_df = deliver(job, [make_record(vendor=None, file="02"), make_record()]).read(
        tables.HOURLY_VOLUME
    )
    assert values(hourly_df, *hourly_df.columns) == [(MONDAY, "Centre", 2, 60)]


def test_resend_pairs_are_appended_once_regardless_of_arrival_order(deliver):
    resend = make_record(file="02", tip=5.0)
    assert (
        deliver(upkeep.match_resends, [], [resend]).read(tables.RESEND_PAIRS).count()
        == 0
    )
    assert (
        deliver(upkeep.match_resends, [make_record()], [])
        .read(tables.RESEND_PAIRS)
        .count()
        == 1
    )
    pairs_df = deliver(upkeep.match_resends, [make_record()], [resend, resend]).read(
        tables.RESEND_PAIRS
    )
    assert values(pairs_df, "tip_change_usd") == [1] * 6


def test_all_hot_key_pairs_are_written_across_multiple_tasks(deliver):
    pairs_df = deliver(
        upkeep.match_resends, [make_record()] * 1501, [make_record(file="02")] * 700
    ).read(tables.RESEND_PAIRS)
    rows_per_file = values(pairs_df.groupBy("_metadata.file_path").count(), "count")
    assert sum(rows_per_file) == 1501 * 700
    assert max(rows_per_file) < sum(rows_per_file) / 2


def test_late_record_merges_two_sessions(deliver):
    def ingest_and_get_session_sizes(*minutes):
        buffered_trips = [
            make_record(MONDAY + timedelta(minutes=minute), flag="Y")
            for minute in minutes
        ]
        return values(
            deliver(monitors.outage_sessions, buffered_trips).read(
                tables.OUTAGE_SESSIONS
            ),
            "record_count",
        )

    assert ingest_and_get_session_sizes(0, 60, 90.001) == [1, 1, 1]
    assert ingest_and_get_session_sizes(30) == [1, 3]


def test_alert_clears_when_zero_tip_rate_drops(deliver):
    def ingest_and_get_alerts(*records):
        return values(
            deliver(monitors.zero_tip_alerts, records).read(tables.ZERO_TIP_ALERTS),
            "is_alert",
        )

    assert ingest_and_get_alerts(make_record(tip=0.0)) == [True]
    assert ingest_and_get_alerts(*[make_record()] * 6) == [False]


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
@pytest.mark.parametrize(
    ("job", "table", "count"),
    [
        (upkeep.ingest_trips, tables.CLEANSED, "count(*)"),
        (monitors.zone_pickups, tables.ZONE_PICKUPS, "sum(record_count)"),
    ],
)
def test_writes_exactly_once_after_mid_batch_crash(
    deliver, monkeypatch, job, table, count, committed
):
    original_commit = Warehouse.commit

    def crash_on_commit(warehouse):
        if committed:
            original_commit(warehouse)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Warehouse, "commit", crash_on_commit)
        deliver(job, [make_record(), make_record()])
    assert deliver(job, [make_record()]).read(table).selectExpr(count).first()[0] == 3


def test_monitor_session_caps_state_stores_and_inherits_other_settings(spark):
    parent_session = spark.newSession()
    parent_session.conf.set("spark.sql.shuffle.partitions", 20_000)
    parent_session.conf.set("spark.sql.parquet.compression.codec", "zstd")
    monitor_session = monitors.create_monitor_session(
        parent_session, max_state_stores=2
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (parent_session, monitor_session)
    ] == ["20000", "2"]
    assert monitor_session.conf.get("spark.sql.parquet.compression.codec") == "zstd"


def test_new_checkpoint_raises_instead_of_skipping_batches(deliver, tmp_path):
    def ingest_with_new_checkpoint(stream_df, location):
        return upkeep.ingest_trips(stream_df, location).option(
            "checkpointLocation", str(tmp_path / "other")
        )

    deliver(upkeep.ingest_trips, [make_record()])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(ingest_with_new_checkpoint, [make_record()])


def test_streaming_and_batch_deduplication_agree_on_multipart_files(
    spark, tmp_path, location
):
    inbox = tmp_path / "in box"
    write_parquet_file(
        inbox / "2026-02.parquet" / "part-00007.parquet",
        to_arrow_table([make_record(total=10.0)], TRIP_FILE),
    )
    write_parquet_file(
        inbox / "2026-03.parquet" / "part-00001.parquet",
        to_arrow_table([make_record(total=99.0)], TRIP_FILE),
    )
    upkeep.trip_fact(read_inbox(spark, str(inbox)), location).trigger(
        availableNow=True
    ).start().awaitTermination()
    streamed_df = LiveFact(Warehouse(spark, location)).read()
    assert values(streamed_df, "source_filename", "total_amount_usd") == [
        ("2026-03.parquet", 99)
    ]
    assert to_multiset(streamed_df) == to_multiset(
        get_trusted_trips(scan_parquet_glob(spark, str(inbox), "*.parquet"))
    )


def test_replay_respects_max_batch_bytes(spark, tmp_path):
    for day in range(1, 6):
        write_parquet_file(
            tmp_path / f"day-{day}.parquet",
            to_arrow_table([make_record_on_day(day)], TRIP_FILE),
        )
    warehouse = replay(spark, upkeep.ingest_trips, str(tmp_path), max_batch_bytes=1)
    assert warehouse.version == 5
    source_files = values(warehouse.read(tables.CLEANSED), "source_filename")
    assert source_files == sorted(file.name for file in tmp_path.iterdir())


def test_replay_splits_single_file_into_batches_with_one_restart(spark, tmp_path):
    write_parquet_file(
        tmp_path / "all.parquet",
        to_arrow_table([make_record_on_day(day) for day in range(1, 31)]),
    )
    versions_at_start = []

    def record_version_and_ingest(stream_df, location):
        versions_at_start.append(Warehouse(spark, location).version)
        return upkeep.ingest_trips(stream_df, location)

    warehouse = replay(spark, record_version_and_ingest, str(tmp_path / "all.parquet"))
    assert (versions_at_start, warehouse.version) == ([0, 1], 3)
    assert warehouse.read(tables.CLEANSED).count() == 30
