"""Incremental, file-by-file warehouse updates, starting from an empty warehouse or a full build."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse import tables
from meterhouse.functions.conditions import within
from meterhouse.operators.cleansing import in_period
from meterhouse.operators.dimensions import dim_date, dim_zone
from meterhouse.operators.populations import get_cleansed_records
from meterhouse.operators.staging import stage_payment_types, stage_rate_codes
from meterhouse.plans import loading
from meterhouse.plans.build import BUILD, RULES
from meterhouse.plans.live_fact import LiveFact
from meterhouse.plans.lookups import merge_zones
from meterhouse.quality.checks import check_unique
from meterhouse.session import run_concurrently
from meterhouse.settings import DEFAULT_RULES, Period, Rules
from meterhouse.sources import schemas
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Intermediate tables that a full build writes but incremental updates do not maintain.
_DERIVED_TABLES = (tables.DEDUPED, tables.ENRICHED, tables.DAILY_SUMS)

_MARTS_WITH_ZONES = (tables.REVENUE_BY_PICKUP_ZONE, tables.PAYMENT_TYPE_BEHAVIOR)


@dataclass(frozen=True)
class Updater:
    """Jobs that update the ledger, the cleansed records, the trip fact and the four marts in a single commit.

    Jobs operate on the tables published by a build at ``location``, if any. If that build did not partition trips by
    day, the first job repartitions them. Each job is safe to rerun or restart, and returns the affected pickup dates.
    Lookups must be staged; ``rate_codes`` defaults to the last ones used. The period in ``rules`` applies to a new
    warehouse; after that, only :meth:`extend_period` or a build changes it.
    """

    location: str
    zones: DataFrame
    payment_types: DataFrame
    rules: Rules = DEFAULT_RULES
    rate_codes: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> Updater:
        """Create an updater from the lookups and rules that the published warehouse was last written with."""
        warehouse = Warehouse(spark, location)
        zones, payment_types, rate_codes = _load_lookups(warehouse)
        return cls(location, zones, payment_types, _load_rules(warehouse), rate_codes)

    def loaded_filenames(self) -> set[str]:
        """Return the filenames in the ledger, so they can be skipped when listing a landing directory."""
        return loading.loaded_filenames(
            Warehouse(self.zones.sparkSession, self.location)
        )

    def take_new_files(self, raw: DataFrame, accept_errors: bool = False) -> list[date]:
        """Ingest the files in ``raw`` that have not been loaded yet, and merge their records.

        Unless ``accept_errors`` is set, a file that fails an error-level check is quarantined and can be resubmitted.
        """
        fact = self._open()
        rules = replace(self.rules, period=_load_rules(fact.warehouse).period)
        if rules != self.rules:
            log.warning(
                "the warehouse keeps its period, from %s up to %s",
                rules.period.start,
                rules.period.end,
            )
        fact.warehouse.drop(tables.HELD_FILES)
        if not accept_errors:
            raw = loading.filter_valid_files(
                fact.warehouse, raw, self.zones, rules.period
            )
        snapshot = fact.warehouse.frozen()
        loading.load_new_files(fact.warehouse, raw, rules, defer_later_records=True)
        return self._merge_and_publish(fact, snapshot)

    def withdraw_file(self, filename: str) -> list[date]:
        """Roll back a loaded file, restoring the records that it superseded."""
        fact = self._open()
        # A loaded file may contain only deferred records, which must be excluded too.
        if (
            not fact.warehouse.read(tables.LOADED_FILES)
            .filter(col("source_filename") == filename)
            .isEmpty()
        ):
            fact.refuse(filename)
        return self._publish(
            fact, fact.retract(filename, fact.warehouse.read(tables.CLEANSED))
        )

    def backfill_new_files(self, raw: DataFrame, period: Period) -> list[date]:
        """Backfill a historical ``period`` from the files in ``raw`` not loaded yet. Existing trips are kept."""
        fact = self._open()
        snapshot = fact.warehouse.frozen()
        loading.load_new_files(fact.warehouse, raw, replace(self.rules, period=period))
        return self._merge_and_publish(fact, snapshot)

    def backfill_period(self, raw: DataFrame, period: Period) -> list[date]:
        """Overwrite the trips in ``period`` with those in ``raw``, which may have an older schema."""
        fact = self._open()
        records = get_cleansed_records(raw, replace(self.rules, period=period))
        if tables.CLEANSED in fact.warehouse.tables:
            # Delete the period's old cleansed records too, or a later withdrawal would restore some of them.
            existing = fact.warehouse.read(tables.CLEANSED)
            is_replaced = within("pickup_datetime", period)
            if not existing.filter(is_replaced).isEmpty():
                fact.warehouse.replace(
                    tables.CLEANSED, existing.filter(f"not {is_replaced}")
                )
        loading.list_new_files(fact.warehouse, raw)
        snapshot = fact.warehouse.frozen()
        fact.warehouse.append(tables.CLEANSED, records)
        return self._publish(
            fact,
            fact.backfill(fact.warehouse.read(tables.CLEANSED, since=snapshot), period),
        )

    def extend_period(self, end: date) -> list[date]:
        """Extend the period to ``end`` (exclusive), and merge the deferred records that now fall within it.

        Deferred records were stored at load time, so no trip file is read. Passing the current end is a no-op.
        """
        fact = self._open()
        warehouse = fact.warehouse
        rules = _load_rules(fact.warehouse)
        if end < rules.period.end:
            raise ValueError(
                f"the period runs up to {rules.period.end}; a shorter one needs a rebuild"
            )
        if end == rules.period.end:
            return []
        period = Period(rules.period.start, end)
        snapshot = warehouse.frozen()
        deferred = warehouse.read(tables.DEFERRED_RECORDS)
        warehouse.append(tables.CLEANSED, deferred.filter(in_period(period)))
        warehouse.replace(
            tables.DEFERRED_RECORDS, deferred.filter(f"not {in_period(period)}")
        )
        warehouse.replace(tables.DIM_DATE, dim_date(warehouse.spark, period))
        warehouse.notes[RULES] = replace(rules, period=period).to_dict()
        return self._merge_and_publish(fact, snapshot)

    def relabel_zones(self, new_zones: DataFrame) -> list[date]:
        """Upsert the staged ``new_zones`` into the zone lookup, and propagate the changes to the fact and the marts.

        Only days with a trip in an inserted or updated zone are rewritten; the hourly and tip marts are unchanged.
        This is a no-op if no zone is inserted or updated.
        """
        fact = self._open()
        zones, payment_types, rate_codes = _load_lookups(fact.warehouse)
        merged = materialize(merge_zones(zones, new_zones))
        _require_unique_key(merged)
        changed = merged.filter("change_type in ('inserted', 'updated')")
        if changed.isEmpty():
            return []
        updater = Updater(
            self.location,
            merged.drop("change_type"),
            payment_types,
            self.rules,
            rate_codes,
        )
        fact.note_lookups(updater.zones, payment_types, rate_codes)
        return updater._publish(
            fact, fact.partitions_in_zones(changed), _MARTS_WITH_ZONES
        )

    def _open(self) -> LiveFact:
        warehouse = Warehouse(self.zones.sparkSession, self.location)
        lookups = self.zones, self.payment_types, self._rate_codes(warehouse)
        run_concurrently(warehouse.spark, _require_unique_key, lookups)
        warehouse.notes.setdefault(RULES, self.rules.to_dict())
        # The suspect flag affects deduplication ranking, so all records must be flagged with the same bounds.
        if (bounds := _load_rules(warehouse).bounds) != self.rules.bounds:
            raise ValueError(
                f"the stored trips were flagged with the bounds {bounds}; other bounds need a rebuild"
            )
        if warehouse.notes.pop(BUILD, None):
            self._take_over_build(warehouse)
        return LiveFact(warehouse)

    def _take_over_build(self, warehouse: Warehouse) -> None:
        if tables.CLEANSED not in warehouse.tables:
            raise ValueError(
                "the last build did not keep its cleansed records, so it cannot be updated; build again"
            )
        fact = LiveFact(warehouse)
        if not fact.is_stored:
            fact.merge(warehouse.read(tables.CLEANSED))
            warehouse.drop(tables.TRIP_FACT)
        fact.adopt_daily_sums(warehouse.read(tables.DAILY_SUMS))
        fact.note_lookups(*_load_lookups(warehouse))
        warehouse.drop(*_DERIVED_TABLES)

    def _rate_codes(self, warehouse: Warehouse) -> DataFrame:
        if self.rate_codes is not None:
            return self.rate_codes
        if tables.RATE_CODES in warehouse.tables:
            return stage_rate_codes(warehouse.read(tables.RATE_CODES))
        return warehouse.spark.read.schema(schemas.RATE_CODES).parquet()

    def _merge_and_publish(self, fact: LiveFact, snapshot: Warehouse) -> list[date]:
        return self._publish(
            fact, fact.merge(fact.warehouse.read(tables.CLEANSED, since=snapshot))
        )

    def _publish(
        self,
        fact: LiveFact,
        partitions: list[date],
        marts: Collection[str] = tables.DASHBOARD_MARTS,
    ) -> list[date]:
        rate_codes = self._rate_codes(fact.warehouse)
        lookups = {
            tables.DIM_ZONE: dim_zone(self.zones),
            tables.PAYMENT_TYPES: self.payment_types.withColumnRenamed(
                "payment_type", "payment_type_code"
            ),
            tables.RATE_CODES: rate_codes,
        }
        writes = (
            partial(
                fact.refresh_trip_fact,
                partitions,
                self.zones,
                self.payment_types,
                rate_codes,
            ),
            partial(
                fact.refresh_marts, partitions, self.zones, self.payment_types, marts
            ),
            partial(fact.warehouse.replace_all, lookups),
        )
        run_concurrently(fact.warehouse.spark, call, writes)
        fact.warehouse.commit()
        return sorted(partitions)


def _load_rules(warehouse: Warehouse) -> Rules:
    return Rules.from_dict(warehouse.notes[RULES])


def _load_lookups(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the staged zones, payment types and rate codes that the stored trips were enriched with."""
    return (
        warehouse.read(tables.DIM_ZONE).drop("zone_key"),
        stage_payment_types(warehouse.read(tables.PAYMENT_TYPES)),
        stage_rate_codes(warehouse.read(tables.RATE_CODES)),
    )


def _require_unique_key(lookup: DataFrame) -> None:
    key = lookup.columns[0]
    if duplicate := check_unique(lookup, key).first():
        raise ValueError(
            f"{key} {duplicate[key]} is listed more than once, which would multiply its trips"
        )
