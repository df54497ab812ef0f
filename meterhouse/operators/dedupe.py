"""Deduplicate records by trip key."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, expr, inline, lit, struct

from meterhouse.columns import STAGED_COLUMNS, TRIP_KEY, TRIP_SORT_KEY
from meterhouse.functions.amounts import total
from meterhouse.functions.clock import day_of
from meterhouse.functions.keys import key_hash, trip_id
from meterhouse.operators.cleansing import is_suspect
from meterhouse.operators.combining import (
    SIEVE_CAPACITY,
    broadcast_if_small,
    is_small,
    split_by_bloom_filter,
)
from meterhouse.settings import SuspectBounds
from meterhouse.sources.scratch import materialize

# Prefer the latest file, even if its record is suspect. Within a file, prefer clean records, then the highest total.
_DEDUPE_ORDER = {
    "source_filename": "desc",
    "is_suspect_row": "asc",
    "total_amount_usd": "desc",
}

# Break ties on the remaining columns, so the result is deterministic regardless of input order or task retries.
_DEDUPE_ORDER |= {
    name: "asc" for name in STAGED_COLUMNS if name not in (*TRIP_KEY, *_DEDUPE_ORDER)
}

# Hot key detection: minimum estimated records per key, sampling rate (1 in N), and maximum number of hot keys.
HOT_RECORDS = 2048
HOT_SAMPLE_STRIDE = 256
MAX_HOT_TRIPS = 1000


def preferred_records(cleansed: DataFrame, *last_resort: str) -> DataFrame:
    """Keep the preferred record per trip key. Accepts full cleansed records or the output of :func:`prune_columns`.

    Spark keeps each task's top record per key before the shuffle, so a heavily duplicated key sends one row per task.
    The SQL sort expressions in ``last_resort`` are the final tie-breakers.
    """
    order_columns = _get_ordering_columns(cleansed.columns)
    order_by = ", ".join(
        [
            *(f"{name} {_DEDUPE_ORDER[name]} nulls last" for name in order_columns),
            *last_resort,
        ]
    )
    row_number = expr(
        f"row_number() over (partition by {', '.join(TRIP_SORT_KEY)} order by {order_by})"
    )
    return cleansed.withColumn("place", row_number).filter("place = 1").drop("place")


def repartition_by_pickup_time(cleansed: DataFrame, *last_resort: str) -> DataFrame:
    """Range-partition records by pickup time, keeping all records of a trip in the same partition.

    Neither :func:`preferred_records` nor writing its result by day then needs another shuffle. Hot keys are
    deduplicated first to avoid skew. The sample that detects them affects only the query plan, never the result.
    """
    key = key_hash(TRIP_KEY)
    counts = (
        cleansed.select(key.alias("key"))
        .sample(1 / HOT_SAMPLE_STRIDE, seed=0)
        .groupBy("key")
        .count()
    )
    frequent_keys = counts.filter(
        col("count") * HOT_SAMPLE_STRIDE >= HOT_RECORDS
    ).orderBy(desc("count"))
    if hot_keys := [row.key for row in frequent_keys.take(MAX_HOT_TRIPS)]:
        cleansed = cleansed.filter(~key.isin(hot_keys)).union(
            preferred_records(cleansed.filter(key.isin(hot_keys)), *last_resort)
        )
    return cleansed.repartitionByRange(*TRIP_SORT_KEY)


def prune_columns(cleansed: DataFrame, needed: Collection[str]) -> DataFrame:
    """Reduce shuffle size by dropping columns that cannot affect the ``needed`` columns after deduplication.

    The dropped columns only break ties between records that match on all needed columns. The trip key, source
    filename and suspect flag are always kept.
    """
    return cleansed.drop(
        *(name for name in _DEDUPE_ORDER if name not in _get_ordering_columns(needed))
    )


class TripKeys:
    """A materialized set of trip key hashes and their distinct pickup ``days``, which are few enough to collect."""

    def __init__(self, records: DataFrame) -> None:
        keys = records.select(
            day_of("pickup_datetime").alias("rival_day"),
            key_hash(TRIP_KEY).alias("rival_hash"),
        )
        self._keys = materialize(keys.distinct())
        self.days = sorted(
            row.rival_day for row in self._keys.select("rival_day").distinct().collect()
        )

    def rivals_in(self, records: DataFrame) -> DataFrame:
        """Return the ``records`` that match one of these keys. For large key sets, only likely matches are shuffled.

        A hash collision includes all records of an unrelated trip, which does not change the deduplication result.
        """
        hashes = self._keys.select("rival_hash")
        key = key_hash(TRIP_KEY)
        if not is_small(hashes) and hashes.count() > SIEVE_CAPACITY:
            hashes = materialize(
                hashes.join(
                    records.select(key.alias("rival_hash")), "rival_hash", "left_semi"
                )
            )
        if not is_small(hashes):
            records, _ = split_by_bloom_filter(records, key, hashes)
        return records.join(
            broadcast_if_small(hashes), key == col("rival_hash"), "left_semi"
        )


def find_matching_records(records: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Return the ``cleansed`` rows that share a trip key with ``records``, searching only the matching pickup days."""
    keys = TripKeys(records)
    return keys.rivals_in(cleansed.filter(day_of("pickup_datetime").isin(keys.days)))


def join_on_trip_key(records: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe ``left_semi`` or ``left_anti`` join of ``records`` with ``stored`` on the trip key."""
    keys = broadcast_if_small(stored).select(
        *(col(name).alias(f"other_{name}") for name in TRIP_SORT_KEY)
    )
    return records.join(
        keys, [expr(f"{name} <=> other_{name}") for name in TRIP_SORT_KEY], how
    )


def exclude_stored_trips(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop ``records`` whose trip key exists in ``stored``, preserving any clustering by day."""
    if is_small(stored):
        return join_on_trip_key(records, stored, "left_anti")
    candidates, unmatched = split_by_bloom_filter(
        records, key_hash(TRIP_KEY), stored.select(key_hash(TRIP_KEY).alias("key"))
    )
    false_positives = join_on_trip_key(candidates, stored, "left_anti").withColumn(
        "pickup_day", day_of("pickup_datetime")
    )
    return unmatched.union(
        false_positives.hint("rebalance", "pickup_day").drop("pickup_day")
    )


def dedupe_trips(cleansed: DataFrame) -> DataFrame:
    """Deduplicate trips and add ``trip_surrogate_id``. The id is added last to reduce shuffle size."""
    return with_trip_id(preferred_records(cleansed))


def with_trip_id(records: DataFrame) -> DataFrame:
    """Add ``trip_surrogate_id`` as the first column."""
    return records.select(trip_id().alias("trip_surrogate_id"), "*")


def drop_suspects(deduped: DataFrame) -> DataFrame:
    """Remove trips whose preferred record is suspect.

    This must run after deduplication: a suspect correction invalidates the clean record that it supersedes.
    """
    return deduped.filter("not is_suspect_row").drop("is_suspect_row")


def compare_bounds(
    cleansed: DataFrame, settings: Mapping[str, SuspectBounds]
) -> DataFrame:
    """Compute the fact table's trip count, suspect count and revenue under each named set of bounds.

    Bounds affect which record is preferred, so each setting is deduplicated separately within one shared shuffle.
    """
    preferred_aggs, setting_metrics = [], []
    for index, (name, bounds) in enumerate(settings.items()):
        preferred_col = f"winner_{index}"
        record = f"struct(source_filename, not {is_suspect(bounds)} as is_clean, total_amount_usd)"
        preferred_aggs.append(expr(f"max({record}) as {preferred_col}"))
        setting_metrics.append(
            struct(
                lit(name).alias("setting_name"),
                expr(f"count_if({preferred_col}.is_clean) as trip_count"),
                expr(f"count_if(not {preferred_col}.is_clean) as suspect_count"),
                total(
                    f"if({preferred_col}.is_clean, {preferred_col}.total_amount_usd, null)"
                ).alias("total_revenue_usd"),
            )
        )
    per_trip = cleansed.groupBy(*TRIP_SORT_KEY).agg(*preferred_aggs)
    return per_trip.agg(array(*setting_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def _get_ordering_columns(columns: Collection[str]) -> list[str]:
    """Return the deduplication sort columns up to the last one in ``columns``, always including the suspect flag."""
    order_columns = list(_DEDUPE_ORDER)
    while order_columns[-1] not in ("is_suspect_row", *columns):
        order_columns.pop()
    return order_columns
