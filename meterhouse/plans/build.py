"""The full build, from raw records and lookups to validated and published dimensions, trip fact and marts.

Tables are written to a draft branch of the warehouse, with a commit after each stage so that an interrupted build
can resume. Quality checks run concurrently with the later stages, and the draft is published atomically unless an
error-level check fails.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterhouse import tables
from meterhouse.functions.amounts import TOTAL_TYPE, total
from meterhouse.operators import dimensions, enrichment, marts, staging, sums
from meterhouse.operators.cleansing import cleanse_trips, get_deferred_trips
from meterhouse.operators.combining import union_with_label, union_all
from meterhouse.operators.dedupe import (
    repartition_by_pickup_time,
    dedupe_trips,
    preferred_records,
    with_trip_id,
)
from meterhouse.plans.live_fact import WITHDRAWN_FILES
from meterhouse.plans.loading import build_ledger_entries
from meterhouse.quality.findings import Check, Relations, find_violations
from meterhouse.quality.offenders import offending_trips
from meterhouse.quality.report import QualityReport, run_quality_checks
from meterhouse.quality.suites import source_checks, warehouse_checks
from meterhouse.session import run_concurrently
from meterhouse.settings import DEFAULT_RULES, Rules
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.files import fingerprint
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import (
    BY_PICKUP_DAY,
    BY_PICKUP_MONTH,
    DRAFT,
    Partitioning,
    Warehouse,
    register_view,
)

log = logging.getLogger(__name__)

STAGING_VIEWS = (
    tables.STAGED_TRIPS,
    tables.STAGED_ZONES,
    tables.STAGED_PAYMENT_TYPES,
    tables.STAGED_RATE_CODES,
)
INTERMEDIATE_TRIPS = (tables.CLEANSED, tables.DEDUPED, tables.ENRICHED)
TRIP_TABLES = (*INTERMEDIATE_TRIPS, tables.TRIP_FACT)

# Metadata keys that tell incremental updates that the tables are unchanged since a build, and which rules it used.
BUILD, RULES = "build", "rules"
_INCREMENTAL_STATE_TABLES = (
    tables.LIVE_FACT,
    tables.LIVE_DAILY_SUMS,
    tables.LIVE_TRIPS_BY_TIME,
    tables.LOADED_FILES,
)


@dataclass(frozen=True)
class Inputs:
    """The raw input tables of a build."""

    trips: DataFrame
    zones: DataFrame
    payment_types: DataFrame
    rate_codes: DataFrame

    @classmethod
    def of(cls, dataset: Dataset, with_late_files: bool = False) -> Inputs:
        trips = dataset.landed_trips() if with_late_files else dataset.trips()
        return cls(
            trips, dataset.zones(), dataset.payment_types(), dataset.rate_codes()
        )

    def relations(self) -> dict[str, DataFrame]:
        return {
            tables.RAW_TRIPS: staging.conform_trips(self.trips),
            tables.RAW_ZONES: self.zones,
            tables.RAW_PAYMENT_TYPES: self.payment_types,
            tables.RAW_RATE_CODES: self.rate_codes,
        }


@dataclass(frozen=True)
class BuildResult:
    """The outputs of a build and their location. ``report`` is None if ``stop_after`` ended the build early.

    ``sizes`` holds the row count and revenue, as strings, observed while writing a relation.
    """

    location: str
    relations: Relations
    sizes: Mapping[str, Sequence]
    report: QualityReport | None = None
    published: bool = False

    def summary(self) -> DataFrame:
        """Return the ``row_count`` and, where applicable, the revenue of each relation from staging to the marts."""
        table_names = (
            *TRIP_TABLES,
            tables.DIM_ZONE,
            tables.DIM_DATE,
            *tables.DASHBOARD_MARTS,
        )
        names_by_label = {"staged": tables.STAGED_TRIPS} | {
            tables.short_name(n): n for n in table_names if n in self.relations
        }
        return union_with_label(
            "relation_name",
            {label: self._size_of(name) for label, name in names_by_label.items()},
        )

    def _size_of(self, name: str) -> DataFrame:
        df = self.relations[name]
        if name not in self.sizes:
            return df.agg(*_size_aggregates(df))
        row_count, revenue = map(lit, self.sizes[name])
        metrics = row_count.cast("long").alias("row_count"), revenue.cast(
            TOTAL_TYPE
        ).alias("total_revenue_usd")
        return df.sparkSession.range(1, numPartitions=1).select(*metrics)


def build_warehouse(
    inputs: Inputs,
    location: str | None,
    rules: Rules = DEFAULT_RULES,
    *,
    checks: Sequence[Check] | None = None,
    keep: Collection[str] = INTERMEDIATE_TRIPS,
    by_day: bool = False,
    accept_errors: bool = False,
    resume: bool = False,
    stop_after: str | None = None,
) -> BuildResult:
    """Build and validate every table at ``location``, and replace the published ones if no error-level check fails.

    The result overwrites anything merged by incremental updates. Withdrawn files remain excluded.

    :param checks: the suite to run, by default all source and warehouse checks.
    :param keep: the intermediate trip tables to materialize, which is most of a build's cost. The others are
        registered as views and are still checked. Incremental updates require the cleansed table to be materialized.
    :param by_day: partition the trips by day, as incremental updates require. Otherwise the first update does so, at
        the cost of an extra shuffle and a rewrite of the fact.
    :param accept_errors: publish even if an error-level check fails. Checks still run and their results are stored.
    :param resume: reuse the completed stages of a previous run, if it had the same input files and settings.
    :param stop_after: stop without publishing after the stage that produces this table.
    """
    spark = inputs.trips.sparkSession
    relations = inputs.relations()
    views = [*STAGING_VIEWS, *(name for name in INTERMEDIATE_TRIPS if name not in keep)]
    checks = checks or [*source_checks(rules.period), *warehouse_checks()]

    draft = Warehouse(spark, location, DRAFT)
    withdrawn = Warehouse(spark, draft.location).notes.get(WITHDRAWN_FILES, [])
    run_config = {
        "input_files": fingerprint(*relations.values()),
        "rules": rules.to_dict(),
        "views": views,
        "less": withdrawn,
    }
    run_config["by_day"] = by_day
    if not (
        resume and run_config["input_files"] and draft.notes.get(BUILD) == run_config
    ):
        draft.drop(*draft.tables)
        draft.notes = {BUILD: run_config, RULES: rules.to_dict(), "sizes": {}}
    if withdrawn:
        log.warning("the withdrawn files %s are left out", withdrawn)
        relations[tables.RAW_TRIPS] = relations[tables.RAW_TRIPS].filter(
            ~col("filename").isin(withdrawn)
        )

    partitionings = {
        tables.LIVE_FACT: BY_PICKUP_DAY,
        tables.TRIP_FACT: BY_PICKUP_DAY if by_day else BY_PICKUP_MONTH,
    }
    dedupe_stages = (_build_live_fact, _assign_trip_ids) if by_day else (_dedupe,)

    def write_or_register(relation: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = relation
        return name, (
            register_view(name, df)
            if name in views
            else _write_if_absent(draft, name, df, partitionings.get(name))
        )

    def evaluate_checks(check_batch: Sequence[Check]) -> DataFrame:
        return materialize(find_violations(relations, check_batch))

    with ThreadPoolExecutor(1) as executor:
        early_checks, futures = [], []
        for stage in (
            partial(_load, rules=rules),
            *dedupe_stages,
            _enrich,
            _select_fact,
            _build_daily_sums,
            _build_marts,
        ):
            relations.update(
                run_concurrently(spark, write_or_register, stage(relations).items())
            )
            draft.commit()
            if stop_after in relations:
                return BuildResult(draft.location, relations, draft.notes["sizes"])
            # Start checks in the background: the remaining stages are small and would leave most cores idle.
            if stage is _select_fact and (
                early_checks := [check for check in checks if check.table in relations]
            ):
                futures.append(
                    executor.submit(
                        inheritable_thread_target(spark)(evaluate_checks), early_checks
                    )
                )
        late_checks = [check for check in checks if check not in early_checks]
        findings = union_all(
            [
                *([evaluate_checks(late_checks)] if late_checks else []),
                *(future.result() for future in futures),
            ]
        )

    report = run_quality_checks(draft, relations, checks, findings)
    quality_tables = {
        tables.QUALITY_REPORT: report.grades(),
        tables.OFFENDING_TRIPS: offending_trips(relations, report),
    }
    draft.replace_all(quality_tables)
    draft.commit()
    if should_publish := report.passed or accept_errors:
        published = Warehouse(spark, draft.location)
        published.drop(*views, *_INCREMENTAL_STATE_TABLES)
        published.adopt(draft)
        published.commit()
    return BuildResult(
        draft.location, relations, draft.notes["sizes"], report, should_publish
    )


def _write_if_absent(
    draft: Warehouse, name: str, rows: DataFrame, partitioning: Partitioning | None
) -> DataFrame:
    """Write a table unless a previous run did. Trip table metrics are observed during the write to save a scan."""
    if name in draft.tables:
        log.info("%s is kept from the earlier run", name)
    elif name in TRIP_TABLES:
        observation = Observation()
        draft.replace_partitions(
            name,
            rows.observe(observation, *_size_aggregates(rows)),
            partitioning,
            (),
            already_grouped=True,
        )
        # Spark may optimise the observation away when the plan turns out to produce no rows.
        if not draft.read(name).isEmpty():
            draft.notes["sizes"][name] = [
                None if value is None else str(value)
                for value in observation.get.values()
            ]
    else:
        draft.replace_partitions(name, rows, partitioning, (), already_grouped=True)
    return draft.read(name)


# Build stages, in order. Each derives mutually independent relations from the outputs of upstream stages.


def _load(made: Relations, rules: Rules) -> Relations:
    staged_trips = staging.stage_trips(made[tables.RAW_TRIPS])
    staged_zones = staging.stage_zones(made[tables.RAW_ZONES])
    return {
        tables.CLEANSED: cleanse_trips(staged_trips, rules),
        tables.DEFERRED_RECORDS: get_deferred_trips(staged_trips, rules),
        tables.LOADED_FILES: build_ledger_entries(made[tables.RAW_TRIPS]),
        tables.STAGED_TRIPS: staged_trips,
        tables.STAGED_ZONES: staged_zones,
        tables.PAYMENT_TYPES: made[tables.RAW_PAYMENT_TYPES],
        tables.RATE_CODES: made[tables.RAW_RATE_CODES],
        tables.DIM_ZONE: dimensions.dim_zone(staged_zones),
        tables.DIM_DATE: dimensions.dim_date(staged_zones.sparkSession, rules.period),
    }


def _dedupe(made: Relations) -> Relations:
    return {tables.DEDUPED: dedupe_trips(made[tables.CLEANSED])}


def _build_live_fact(made: Relations) -> Relations:
    return {
        tables.LIVE_FACT: preferred_records(
            repartition_by_pickup_time(made[tables.CLEANSED])
        )
    }


def _assign_trip_ids(made: Relations) -> Relations:
    return {tables.DEDUPED: with_trip_id(made[tables.LIVE_FACT])}


def _enrich(made: Relations) -> Relations:
    payment_types = staging.stage_payment_types(made[tables.PAYMENT_TYPES])
    rate_codes = staging.stage_rate_codes(made[tables.RATE_CODES])
    enriched = enrichment.enrich_trips(
        made[tables.DEDUPED], made[tables.STAGED_ZONES], payment_types, rate_codes
    )
    return {
        tables.STAGED_PAYMENT_TYPES: payment_types,
        tables.STAGED_RATE_CODES: rate_codes,
        tables.ENRICHED: enriched,
    }


def _select_fact(made: Relations) -> Relations:
    return {tables.TRIP_FACT: enrichment.trip_fact(made[tables.ENRICHED])}


def _build_daily_sums(made: Relations) -> Relations:
    return {tables.DAILY_SUMS: sums.daily_sums(made[tables.TRIP_FACT])}


def _build_marts(made: Relations) -> Relations:
    return marts.build_dashboard_marts(
        made[tables.DAILY_SUMS],
        made[tables.STAGED_ZONES],
        made[tables.STAGED_PAYMENT_TYPES],
    )


def _size_aggregates(rows: DataFrame) -> tuple[Column, Column]:
    revenue = lit(None)
    if "total_amount_usd" in rows.columns:
        revenue = total("total_amount_usd")
    elif "total_revenue_usd" in rows.columns:
        revenue = F.sum("total_revenue_usd")
    return count("*").alias("row_count"), revenue.cast(TOTAL_TYPE).alias(
        "total_revenue_usd"
    )
