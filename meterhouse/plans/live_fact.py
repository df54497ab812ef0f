"""A trip fact table that supports late-arriving records, backfills and withdrawals without a full rebuild.

The table holds the preferred record of every trip, partitioned by pickup time. Pickup time is part of the trip key,
so all versions of a trip share a partition and a change rewrites only the affected partitions.

A trip whose preferred record is suspect is soft-deleted: that record is kept as a tombstone, hidden from readers.
The tombstone prevents an older, clean record from restoring the trip, regardless of file arrival order.

This module writes but never commits, so that a caller can publish the fact and its aggregates atomically.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    explode,
    lit,
    struct,
    to_json,
    xxhash64,
)

from meterhouse import tables
from meterhouse.columns import ROUTE_COLUMNS
from meterhouse.functions.conditions import is_in, within
from meterhouse.operators.combining import broadcast_if_small, union_all
from meterhouse.operators.dedupe import (
    TripKeys,
    repartition_by_pickup_time,
    drop_suspects,
    join_on_trip_key,
    preferred_records,
    find_matching_records,
    with_trip_id,
    exclude_stored_trips,
)
from meterhouse.operators.enrichment import (
    enrich_trips,
    with_mart_measures,
    with_trip_duration,
)
from meterhouse.operators.marts import build_dashboard_marts, trips_by_time
from meterhouse.operators.sums import daily_sums
from meterhouse.settings import AIRPORT_SERVICE_ZONE, Period
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import BY_PICKUP_DAY, Partitioning, Warehouse

log = logging.getLogger(__name__)

WITHDRAWN_FILES = "withdrawn_files"


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge: the partitions of the incoming records, and the records added and removed."""

    touched: list[date]
    gained: DataFrame
    lost: DataFrame


def read_matching_records(
    warehouse: Warehouse, name: str, incoming: DataFrame
) -> DataFrame:
    """Read the rows of a partitioned table that share a trip key with an ``incoming`` record.

    Incoming records for empty partitions are skipped. These make up most of an on-time batch, so the remaining keys
    are usually few enough to broadcast.
    """
    partitioning = warehouse.partitioning(name)
    keys = TripKeys(
        incoming.filter(partitioning.value().isin(warehouse.partitions(name)))
    )
    return keys.rivals_in(
        warehouse.read(name, set(map(partitioning.holding, keys.days)))
    )


class LiveFact:
    """The live fact table of a warehouse. Methods take cleansed records, which should all share the same bounds.

    ``partitioning`` applies when the table is first written. Daily partitions suit small batches; monthly ones are
    cheaper if each batch affects most days of a month anyway.
    """

    def __init__(
        self, warehouse: Warehouse, partitioning: Partitioning = BY_PICKUP_DAY
    ) -> None:
        self.warehouse = warehouse
        self.partitioning = (
            warehouse.partitioning(tables.LIVE_FACT) if self.is_stored else partitioning
        )

    @property
    def is_stored(self) -> bool:
        return tables.LIVE_FACT in self.warehouse.tables

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the trusted trips as staged records, optionally limited to ``partitions``."""
        return drop_suspects(self.warehouse.read(tables.LIVE_FACT, partitions))

    def merge(self, cleansed: DataFrame) -> list[date]:
        """Merge records with :meth:`apply` and return the affected partitions."""
        return self.apply(cleansed).touched

    def apply(self, cleansed: DataFrame) -> MergeResult:
        """Apply records as inserts, updates and deletes.

        The result equals a rebuild from all records seen so far, so merges are idempotent and order-independent.
        Existing records are ranked only if they match an incoming key. New preferred records are appended, and a
        partition is rewritten, without a shuffle, only if one of its records is superseded.
        """
        incoming = self._admitted(cleansed)
        snapshot = self.warehouse.frozen()
        name = tables.LIVE_FACT
        if not self.is_stored:
            self._append(self._winners(incoming))
            return MergeResult(
                self.warehouse.partitions(name),
                self.warehouse.read(name),
                self.warehouse.read(name, ()),
            )
        partitions = sorted(self.partitioning.touched_by(incoming))
        matched = materialize(read_matching_records(snapshot, name, incoming))
        candidates = matched.withColumn("is_new", lit(False)).unionByName(
            incoming.withColumn("is_new", lit(True))
        )
        self._append(
            self._winners(candidates, "is_new").filter("is_new").drop("is_new")
        )
        added = self.warehouse.read(name, since=snapshot)
        superseded = materialize(join_on_trip_key(matched, added, "left_semi"))
        self._thin_out(
            self.partitioning.touched_by(superseded),
            snapshot,
            lambda df: exclude_stored_trips(df, superseded),
        )
        return MergeResult(partitions, added, superseded)

    def retract(self, filename: str, history: DataFrame) -> list[date]:
        """Roll back ``filename`` as if it had never been loaded, and return the rewritten partitions.

        The fact does not retain superseded records, so they are restored from ``history``, the records merged so far.
        If any record of the file was merged, its name is blocklisted, and a corrected file needs a new one.
        An unknown filename is a no-op.
        """
        is_withdrawn = col("source_filename") == filename
        snapshot = self.warehouse.frozen()
        partitions = self.partitioning.touched_by(
            snapshot.read(tables.LIVE_FACT).filter(is_withdrawn)
        )
        if not partitions and history.filter(is_withdrawn).isEmpty():
            log.warning(
                "no record of %s was merged, so there is nothing to withdraw", filename
            )
            return []
        self.refuse(filename)
        if partitions:
            retracted = snapshot.read(tables.LIVE_FACT, partitions).filter(is_withdrawn)
            candidates = find_matching_records(retracted, history).filter(
                ~col("source_filename").isin(self._withdrawn)
            )
            restored = preferred_records(candidates.select(*retracted.columns))
            self.warehouse.append(tables.LIVE_FACT, restored, self.partitioning)
            self._thin_out(partitions, snapshot, lambda df: df.filter(~is_withdrawn))
        return partitions

    def refuse(self, filename: str) -> None:
        """Blocklist a file so that future merges reject its records."""
        self.warehouse.notes[WITHDRAWN_FILES] = sorted({filename, *self._withdrawn})

    def backfill(self, cleansed: DataFrame, period: Period) -> list[date]:
        """Replace the trips picked up in ``period`` with those in ``cleansed``, and return the rewritten partitions."""
        partitions = sorted({self.partitioning.holding(day) for day in period.dates()})
        in_period = within("pickup_datetime", period)
        snapshot = self.warehouse.frozen()
        self._append(self._winners(self._admitted(cleansed).filter(in_period)))
        if tables.LIVE_FACT in snapshot.tables:
            existing_partitions = set(partitions) & set(
                snapshot.partitions(tables.LIVE_FACT)
            )
            self._thin_out(
                existing_partitions, snapshot, lambda df: df.filter(f"not {in_period}")
            )
        return partitions

    def refresh_hourly_mart(self, partitions: Collection[date]) -> None:
        """Recompute the live hourly mart for ``partitions`` of the fact. Hours with no remaining trips are removed."""
        self._refresh(
            tables.LIVE_TRIPS_BY_TIME,
            lambda trips: trips_by_time(with_trip_duration(trips)),
            partitions,
        )

    def partitions_in_zones(self, zones: DataFrame) -> list[date]:
        """Return the partitions with a trip that starts or ends in one of the materialized ``zones``."""
        locations = self.read().select(
            "pickup_datetime", explode(array(*ROUTE_COLUMNS)).alias("location_id")
        )
        return self.partitioning.touched_by(
            locations.join(broadcast_if_small(zones), "location_id", "left_semi")
        )

    def adopt_daily_sums(self, sums: DataFrame) -> None:
        """Reuse daily sums computed from exactly the same trips, instead of recomputing them."""
        self.warehouse.replace(tables.LIVE_DAILY_SUMS, sums, self._by_date)

    def note_lookups(
        self, zones: DataFrame, payment_types: DataFrame, rate_codes: DataFrame
    ) -> None:
        """Mark the enriched fact and the daily sums as up to date with these lookups, to avoid a full refresh."""
        self._note_digest(tables.TRIP_FACT, zones, payment_types, rate_codes)
        self._note_digest(tables.LIVE_DAILY_SUMS, _get_airport_zone_ids(zones))

    def refresh_marts(
        self,
        partitions: Collection[date],
        zones: DataFrame,
        payment_types: DataFrame,
        marts: Collection[str] = tables.DASHBOARD_MARTS,
    ) -> None:
        """Rebuild ``marts``, reading only ``partitions`` of the fact and reusing stored daily sums for the rest.

        Labels always come from the given staged lookups. The daily sums include the airport flag, so they are fully
        recomputed if the airport zones have changed.
        """
        self._drop_if_changed(tables.LIVE_DAILY_SUMS, _get_airport_zone_ids(zones))
        self._refresh(
            tables.LIVE_DAILY_SUMS,
            lambda trips: daily_sums(with_mart_measures(trips, zones)),
            partitions,
        )
        rebuilt_marts = build_dashboard_marts(
            self.warehouse.read(tables.LIVE_DAILY_SUMS), zones, payment_types
        )
        self.warehouse.replace_all({name: rebuilt_marts[name] for name in marts})

    def refresh_trip_fact(
        self, partitions: Collection[date], *lookups: DataFrame
    ) -> None:
        """Rewrite ``partitions`` of the published, enriched fact, or the whole table if a staged lookup changed.

        The ``lookups`` are the zones, the payment types and the rate codes.
        """
        self._drop_if_changed(tables.TRIP_FACT, *lookups)
        trips = with_trip_id(self._stale_trips(tables.TRIP_FACT, partitions))
        enriched = enrich_trips(trips, *lookups).drop("source_filename")
        self.warehouse.replace_partitions(
            tables.TRIP_FACT,
            enriched,
            self.partitioning,
            partitions,
            already_grouped=True,
        )

    def _winners(self, records: DataFrame, *tiebreakers: str) -> DataFrame:
        """Deduplicate ``records`` by trip key, using a shuffle that also groups them for :meth:`_append`."""
        if self.partitioning.grain == "day":
            records = repartition_by_pickup_time(records, *tiebreakers)
        return preferred_records(records, *tiebreakers)

    def _append(self, deduped: DataFrame) -> None:
        self.warehouse.replace_partitions(
            tables.LIVE_FACT, deduped, self.partitioning, (), already_grouped=True
        )

    def _refresh(
        self,
        name: str,
        aggregate: Callable[[DataFrame], DataFrame],
        partitions: Collection[date],
    ) -> None:
        aggregated = aggregate(self._stale_trips(name, partitions))
        self.warehouse.replace_partitions(name, aggregated, self._by_date, partitions)

    @property
    def _by_date(self) -> Partitioning:
        return Partitioning("pickup_date", self.partitioning.grain)

    def _stale_trips(
        self, derived_table: str, partitions: Collection[date]
    ) -> DataFrame:
        """Read the trips in ``partitions``, or all trips if ``derived_table`` does not exist."""
        return self.read(partitions if derived_table in self.warehouse.tables else None)

    def _drop_if_changed(self, derived_table: str, *lookups: DataFrame) -> None:
        if self._note_digest(derived_table, *lookups):
            self.warehouse.drop(derived_table)

    def _note_digest(self, derived_table: str, *lookups: DataFrame) -> bool:
        """Store a digest of the lookups that ``derived_table`` depends on, and return whether it changed."""
        hashes = union_all(
            lookup.select(xxhash64(to_json(struct("*"))).alias("hash"))
            for lookup in lookups
        )
        digest = hashes.agg(bit_xor("hash")).first()[0]
        metadata_key = f"lookups of {derived_table}"
        has_changed = self.warehouse.notes.get(metadata_key) != digest
        self.warehouse.notes[metadata_key] = digest
        return has_changed

    def _thin_out(
        self,
        partitions: Collection[date],
        snapshot: Warehouse,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` with the ``snapshot`` records that ``filter_fn`` keeps, plus any appended since."""
        if partitions:
            appended = self.warehouse.read(tables.LIVE_FACT, partitions, since=snapshot)
            records = filter_fn(snapshot.read(tables.LIVE_FACT, partitions)).union(
                appended
            )
            self.warehouse.replace_partitions(
                tables.LIVE_FACT,
                records,
                self.partitioning,
                partitions,
                already_grouped=True,
            )

    @property
    def _withdrawn(self) -> list[str]:
        return self.warehouse.notes.get(WITHDRAWN_FILES, [])

    def _admitted(self, records: DataFrame) -> DataFrame:
        """Filter out records from withdrawn files, logging the rejected count per file."""
        if not self._withdrawn:
            return records
        is_withdrawn = col("source_filename").isin(self._withdrawn)
        for filename, count in (
            records.filter(is_withdrawn).groupBy("source_filename").count().collect()
        ):
            log.warning(
                "%d records were turned away, because %s was withdrawn", count, filename
            )
        return records.filter(~is_withdrawn)


def _get_airport_zone_ids(zones: DataFrame) -> DataFrame:
    return zones.filter(is_in("service_zone", [AIRPORT_SERVICE_ZONE])).select(
        "location_id"
    )
