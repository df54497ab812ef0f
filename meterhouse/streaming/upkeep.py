"""Streaming jobs that maintain tables incrementally and need per-trip state to do so.

A correction can arrive at any time, so state can never be evicted. A state store would end up holding all trips and
would send every duplicate of a key to one task. These jobs keep their state in Parquet tables partitioned by pickup
time instead: each batch is deduplicated before the shuffle, and is compared only with the stored rows that have a
matching key in the affected partitions.

Each job takes streams of raw records and a warehouse location, and returns a writer that is ready to start.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from meterhouse import tables
from meterhouse.columns import TIME_COLUMNS, TRIP_KEY, TRIP_SORT_KEY
from meterhouse.functions import clock
from meterhouse.functions.amounts import TOTAL_TYPE, total_or_zero
from meterhouse.functions.conditions import within
from meterhouse.operators.combining import broadcast_if_small, union_with_label
from meterhouse.operators.dedupe import drop_suspects, prune_columns
from meterhouse.operators.enrichment import join_pickup_zone
from meterhouse.operators.populations import (
    get_cleansed_records,
    get_valid_time_records,
)
from meterhouse.operators.staging import stage_trips
from meterhouse.plans.live_fact import LiveFact, read_matching_records
from meterhouse.plans.loading import route_records
from meterhouse.session import run_concurrently
from meterhouse.settings import DEFAULT_RULES, REPORTING_PERIOD, Period, Rules
from meterhouse.sources.warehouse import BY_PICKUP_DAY, Partitioning, Warehouse
from meterhouse.streaming.sinks import commit_each_batch

# Columns that identify a version of a trip when resends are matched with originals.
VERSION_COLUMNS = (*TRIP_KEY, "source_filename", "tip_amount_usd", "total_amount_usd")

_PAIRS_PER_CHUNK = 100_000


def ingest_trips(
    records: DataFrame, location: str, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Cast and validate incoming records, and append each to either the cleansed or the quarantine table."""
    return commit_each_batch(records, location, partial(route_records, rules=rules))


def trip_fact(
    records: DataFrame,
    location: str,
    rules: Rules = DEFAULT_RULES,
    partitioning: Partitioning = BY_PICKUP_DAY,
) -> DataStreamWriter:
    """Upsert incoming records into the live fact table. Duplicates are resolved by precedence, not arrival order."""

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        LiveFact(warehouse, partitioning).merge(batch)

    return commit_each_batch(
        get_cleansed_records(records, rules), location, process_batch
    )


def zone_revenue(
    records: DataFrame,
    location: str,
    zones: DataFrame,
    rules: Rules = DEFAULT_RULES,
    partitioning: Partitioning = BY_PICKUP_DAY,
) -> DataStreamWriter:
    """Maintain trip counts and revenue per pickup zone. A correction retracts the amount of the record it replaces."""

    def aggregate_by_zone(records: DataFrame, sign: int) -> DataFrame:
        trips = drop_suspects(records)
        return trips.groupBy("pickup_location_id").agg(
            (sign * count("*")).alias("trip_count"),
            (sign * total_or_zero("total_amount_usd"))
            .cast(TOTAL_TYPE)
            .alias("total_revenue_usd"),
        )

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        changes = LiveFact(warehouse, partitioning).apply(batch)
        deltas = aggregate_by_zone(changes.gained, +1).union(
            aggregate_by_zone(changes.lost, -1)
        )
        totals = _add_deltas_to_totals(
            warehouse, tables.ZONE_REVENUE, deltas, ["pickup_location_id"]
        )
        enriched_df = join_pickup_zone(
            totals.filter("trip_count > 0"), zones.select("location_id", "zone_name")
        )
        warehouse.replace(tables.ZONE_REVENUE, enriched_df)

    return commit_each_batch(
        prune_columns(get_cleansed_records(records, rules), ["total_amount_usd"]),
        location,
        process_batch,
    )


def hourly_volume(
    records: DataFrame,
    location: str,
    zones: DataFrame,
    period: Period = REPORTING_PERIOD,
    partitioning: Partitioning = BY_PICKUP_DAY,
) -> DataStreamWriter:
    """Maintain trip counts and minutes per pickup hour and borough, deduplicating by key with no lateness limit."""

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        snapshot = warehouse.frozen()
        keys = batch.selectExpr("*", "false as is_known")
        if tables.SEEN_RIDES in snapshot.tables:
            keys = keys.union(
                read_matching_records(snapshot, tables.SEEN_RIDES, batch).selectExpr(
                    "*", "true as is_known"
                )
            )
        distinct_keys = keys.groupBy(*TRIP_KEY).agg(expr("max(is_known) as is_known"))
        warehouse.append(
            tables.SEEN_RIDES,
            distinct_keys.filter("not is_known").drop("is_known"),
            partitioning,
        )
        deltas = join_pickup_zone(
            warehouse.read(tables.SEEN_RIDES, since=snapshot), zones
        ).select(
            clock.hour_start("pickup_datetime").alias("hour_start"),
            "pickup_borough",
            expr("1L as trip_count"),
            clock.minutes_crossed(*TIME_COLUMNS).alias("total_minutes"),
        )
        hourly_totals = _add_deltas_to_totals(
            warehouse, tables.HOURLY_VOLUME, deltas, ["hour_start", "pickup_borough"]
        )
        warehouse.replace(tables.HOURLY_VOLUME, hourly_totals)

    return commit_each_batch(
        get_valid_time_records(records, period).select(*TRIP_KEY),
        location,
        process_batch,
    )


def match_resends(
    originals: DataFrame,
    resends: DataFrame,
    location: str,
    period: Period = REPORTING_PERIOD,
    partitioning: Partitioning = BY_PICKUP_DAY,
) -> DataStreamWriter:
    """Append exactly one row for each (original, resend) pair of a trip, regardless of arrival order.

    Identical records are aggregated to counts before the join, and only the joined pairs are expanded again.
    """

    def select_versions(records: DataFrame) -> DataFrame:
        non_null_df = stage_trips(records).dropna(subset=TRIP_KEY)
        return non_null_df.filter(within("pickup_datetime", period)).select(
            *VERSION_COLUMNS
        )

    sides = {
        tables.SEEN_ORIGINALS: select_versions(originals),
        tables.SEEN_RESENDS: select_versions(resends),
    }

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        def append_join_state(side: str) -> None:
            warehouse.append(
                side,
                batch.filter(col("side") == side).groupBy(*VERSION_COLUMNS).count(),
                partitioning,
            )

        snapshot = warehouse.frozen()
        run_concurrently(warehouse.spark, append_join_state, sides)
        originals_df = warehouse.read(
            tables.SEEN_ORIGINALS,
            warehouse.partitions(tables.SEEN_RESENDS, since=snapshot),
        )
        pairs = _match_resends(
            originals_df, warehouse.read(tables.SEEN_RESENDS, since=snapshot)
        )
        if tables.SEEN_RESENDS in snapshot.tables:
            prior_resends = snapshot.read(
                tables.SEEN_RESENDS,
                warehouse.partitions(tables.SEEN_ORIGINALS, since=snapshot),
            )
            pairs = pairs.union(
                _match_resends(
                    warehouse.read(tables.SEEN_ORIGINALS, since=snapshot), prior_resends
                )
            )
        warehouse.append(tables.RESEND_PAIRS, _explode_copies(pairs))

    return commit_each_batch(union_with_label("side", sides), location, process_batch)


def _add_deltas_to_totals(
    warehouse: Warehouse, name: str, deltas: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sum the non-key columns of ``deltas`` per ``key``, including the totals in table ``name`` if it exists."""
    sums = [
        F.sum(column).cast(data_type).alias(column)
        for column, data_type in deltas.dtypes
        if column not in key
    ]
    if name in warehouse.tables:
        deltas = deltas.union(warehouse.read(name).select(*deltas.columns))
    return deltas.groupBy(*key).agg(*sums)


def _match_resends(originals: DataFrame, resends: DataFrame) -> DataFrame:
    matched_df = originals.alias("original").join(
        broadcast_if_small(resends).alias("resend"), list(TRIP_SORT_KEY)
    )
    return matched_df.selectExpr(
        *TRIP_KEY,
        "original.source_filename as original_filename",
        "resend.source_filename as resend_filename",
        f"cast(resend.tip_amount_usd - original.tip_amount_usd as {TOTAL_TYPE}) as tip_change_usd",
        f"cast(resend.total_amount_usd - original.total_amount_usd as {TOTAL_TYPE}) as total_change_usd",
        "original.count * resend.count as copies",
    )


def _explode_copies(pairs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, in chunks distributed across tasks to avoid skew from hot keys."""
    chunks = pairs.withColumn(
        "done", expr(f"explode(sequence(0, copies - 1, {_PAIRS_PER_CHUNK}))")
    )
    # Set the partition count explicitly, because AQE would coalesce partitions based on their small pre-explode size.
    repartitioned_df = chunks.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    explode_expr = expr(
        f"explode(array_repeat(true, int(least(copies - done, {_PAIRS_PER_CHUNK}))))"
    )
    return repartitioned_df.withColumn("copy", explode_expr).drop(
        "copies", "done", "copy"
    )
