"""End-to-end jobs that read a folder of input tables and write warehouse tables.

Jobs that are given a ``location`` write to the warehouse at that path. All others use a temporary warehouse that
lasts until the application ends.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from meterhouse import tables
from meterhouse.dashboard.page import Widgets
from meterhouse.functions import clock
from meterhouse.functions.amounts import total
from meterhouse.operators.combining import union_with_label, union_all
from meterhouse.operators.dedupe import prune_columns
from meterhouse.operators.direct_marts import build_all_marts
from meterhouse.operators.marts import HOURLY_INPUTS, PAYMENT_INPUTS
from meterhouse.operators.populations import get_cleansed_records
from meterhouse.operators.staging import stage_payment_types, stage_zones
from meterhouse.plans import build, loading, lookups, snapshots, versions
from meterhouse.plans.incremental import Updater
from meterhouse.plans.live_fact import LiveFact
from meterhouse.resends.changes import daily_impact
from meterhouse.settings import DEFAULT_RULES, Period, Rules
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.lookups import get_accepted_zones, parse_zone_lines
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.sources.warehouse import BY_PICKUP_MONTH, DRAFT, Warehouse

ARCHIVE_MONTH = Period(date(2025, 1, 1), date(2025, 2, 1))
EXTENDED_END = date(2026, 5, 1)
FAULTY_RESEND = "landing/trips_2026-04-21_resend.parquet"


def build_warehouse(
    spark: SparkSession,
    input_folder: str,
    location: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run a full build and report row count and revenue per relation, even if a check blocks publishing."""
    return build.build_warehouse(
        build.Inputs.of(Dataset(spark, input_folder)), location, rules
    ).summary()


def resume_stopped_build(
    spark: SparkSession, input_folder: str, stop_after: str = tables.DEDUPED
) -> DataFrame:
    """Stop a build midway, resume it, and report monthly trip count and revenue from the resulting fact table."""
    inputs = build.Inputs.of(Dataset(spark, input_folder))
    partial_build = build.build_warehouse(inputs, None, stop_after=stop_after)
    fact_df = build.build_warehouse(
        inputs, partial_build.location, resume=True
    ).relations[tables.TRIP_FACT]
    return fact_df.groupBy(clock.month_of("pickup_datetime").alias("pickup_month")).agg(
        count("*").alias("trip_count"),
        total("total_amount_usd").alias("total_revenue_usd"),
    )


def export_marts(
    spark: SparkSession, input_folder: str, snapshot_folder: str | None = None
) -> DataFrame:
    """Build the four marts, export them as Parquet snapshots and report the size of each snapshot."""
    warehouse = _build_mart_warehouse(Dataset(spark, input_folder))
    return snapshots.export_marts(
        warehouse, snapshot_folder or create_scratch_folder(spark, "snapshots")
    ).drop("location")


def serve_marts(spark: SparkSession, input_folder: str) -> DataFrame:
    """List the mart rows in dashboard order, as read from both the snapshot fallback and the warehouse."""
    warehouse = _build_mart_warehouse(Dataset(spark, input_folder))
    host_folder = create_scratch_folder(spark, "host")
    snapshots.export_marts(warehouse, f"{host_folder}/snapshots")
    readers = [
        snapshots.MartReader.open(spark, location, f"{host_folder}/snapshots")
        for location in (f"{host_folder}/warehouse", warehouse.location)
    ]
    return union_with_label(
        "read_from", {reader.source: reader.listings() for reader in readers}
    )


def serve_dashboard(
    spark: SparkSession,
    input_folder: str,
    snapshot_folder: str | None = None,
    widgets: Widgets = Widgets(),
) -> DataFrame:
    """Publish and export the four marts, and return every cell of the eight dashboard panels using only the marts."""
    warehouse = _build_mart_warehouse(Dataset(spark, input_folder))
    snapshot_folder = snapshot_folder or create_scratch_folder(spark, "snapshots")
    snapshots.export_marts(warehouse, snapshot_folder)
    return snapshots.MartReader.open(spark, warehouse.location, snapshot_folder).page(
        widgets
    )


def compare_builds(spark: SparkSession, input_folder: str) -> DataFrame:
    """Publish the marts without and then with the late files, and return a cell-level diff of the two versions."""
    dataset = Dataset(spark, input_folder)
    warehouse = _build_mart_warehouse(dataset)
    base_version = warehouse.version
    warehouse.replace_all(build_all_marts(dataset, with_late_files=True))
    warehouse.commit()
    old, new = (
        Warehouse(spark, warehouse.location, version=version)
        for version in (base_version, warehouse.version)
    )
    return versions.compare_marts(old, new)


def store_build_findings(
    spark: SparkSession, input_folder: str, location: str | None = None
) -> DataFrame:
    """Build from the regular and late files, and return the trips that violate checks, even if publishing is blocked."""
    inputs = build.Inputs.of(Dataset(spark, input_folder), with_late_files=True)
    return Warehouse(
        spark, build.build_warehouse(inputs, location).location, DRAFT
    ).read(tables.OFFENDING_TRIPS)


def maintain_warehouse(
    spark: SparkSession,
    input_folder: str,
    location: str | None = None,
    period: Period = ARCHIVE_MONTH,
    filename: str = FAULTY_RESEND,
) -> DataFrame:
    """Build, merge the late files, backfill the archive and retract a file, and report key metrics after each run."""
    dataset = Dataset(spark, input_folder)
    published_versions = [
        _build_incremental_warehouse(build.Inputs.of(dataset), location)
    ]
    updater = Updater.of(spark, published_versions[0].location)
    for run_update in (
        lambda: updater.take_new_files(dataset.late_trips(), accept_errors=True),
        lambda: updater.backfill_new_files(dataset.archive_trips(), period),
        lambda: updater.withdraw_file(filename),
    ):
        run_update()
        published_versions.append(Warehouse(spark, updater.location))
    run_metrics = enumerate(map(versions.key_figures, published_versions), 1)
    return union_all(
        df.selectExpr(f"{run_number}L as run_no", "*") for run_number, df in run_metrics
    )


def extend_reporting_period(
    spark: SparkSession,
    input_folder: str,
    location: str | None = None,
    end: date = EXTENDED_END,
) -> DataFrame:
    """Build from all landed files, extend the reporting period to ``end``, and report the daily impact."""
    baseline = _build_incremental_warehouse(
        build.Inputs.of(Dataset(spark, input_folder), with_late_files=True), location
    )
    Updater.of(spark, baseline.location).extend_period(end)
    return versions.extension_report(baseline, Warehouse(spark, baseline.location))


def relabel_warehouse(
    spark: SparkSession, input_folder: str, location: str | None = None
) -> DataFrame:
    """Build, propagate the updated zone file to the stored tables, and return each trip's new zone labels."""
    dataset = Dataset(spark, input_folder)
    baseline = _build_incremental_warehouse(build.Inputs.of(dataset), location)
    Updater.of(spark, baseline.location).relabel_zones(
        get_accepted_zones(parse_zone_lines(dataset.zone_csv_lines()))
    )
    return versions.relabelled_trips(baseline, Warehouse(spark, baseline.location))


def quarantine_rejected_trips(
    spark: SparkSession, input_folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Quarantine the regular and late records that fail cleansing, and return them with all rejection reasons."""
    warehouse = Warehouse(spark)
    loading.route_records(warehouse, Dataset(spark, input_folder).landed_trips(), rules)
    warehouse.commit()
    return warehouse.read(tables.QUARANTINE)


def validate_and_publish_landed_files(
    spark: SparkSession, input_folder: str, location: str | None = None
) -> DataFrame:
    """Validate each landed file, publish those without errors, reject the rest and return the validation report."""
    dataset = Dataset(spark, input_folder)
    warehouse = Warehouse(spark, location)
    loading.publish_valid_files(
        warehouse, dataset.landed_trips(), stage_zones(dataset.zones())
    )
    warehouse.commit()
    return loading.file_validation_report(warehouse)


def incremental_file_load(
    spark: SparkSession, input_folder: str, location: str | None = None
) -> DataFrame:
    """Load the regular files, then submit all files twice, and return the load report. Each file loads only once."""
    dataset = Dataset(spark, input_folder)
    location = location or create_scratch_folder(spark, "warehouse")
    for batch_df in (dataset.trips(), dataset.landed_trips(), dataset.landed_trips()):
        warehouse = Warehouse(spark, location)
        loading.load_new_files(warehouse, batch_df)
        warehouse.commit()
    return loading.load_report(Warehouse(spark, location))


def upsert_zone_lookup(
    spark: SparkSession, input_folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the updated zone file into the lookup table and count the affected records per zone."""
    dataset = Dataset(spark, input_folder)
    warehouse = Warehouse(spark, location)
    if tables.ZONES not in warehouse.tables:
        warehouse.store(tables.ZONES, stage_zones(dataset.zones()))
    changes_df = lookups.upsert_zones(
        warehouse, get_accepted_zones(parse_zone_lines(dataset.zone_csv_lines()))
    )
    warehouse.commit()
    return lookups.with_affected_records(changes_df, dataset.trips())


def merge_late_trips(
    spark: SparkSession, input_folder: str, location: str | None = None
) -> DataFrame:
    """Build the fact table from the regular files if it does not exist, merge in the late files and return it."""
    dataset = Dataset(spark, input_folder)
    fact = LiveFact(Warehouse(spark, location))
    _store_fact_if_absent(fact, get_cleansed_records(dataset.trips()))
    fact.merge(get_cleansed_records(dataset.late_trips()))
    fact.warehouse.commit()
    return fact.read()


def refresh_hourly_mart(spark: SparkSession, input_folder: str) -> DataFrame:
    """Build the hourly mart, refresh only the dates affected by late files, and return it with those dates flagged."""
    dataset = Dataset(spark, input_folder)
    fact = LiveFact(Warehouse(spark))
    for batch_df in (dataset.trips(), dataset.late_trips()):
        affected_dates = fact.merge(
            prune_columns(get_cleansed_records(batch_df), HOURLY_INPUTS)
        )
        fact.refresh_hourly_mart(affected_dates)
        fact.warehouse.commit()
    mart_df = fact.warehouse.read(tables.LIVE_TRIPS_BY_TIME).drop(
        "iso_week", "day_of_week", "is_weekend"
    )
    return mart_df.withColumn("was_refreshed", col("pickup_date").isin(affected_dates))


def refresh_all_marts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Build the four marts, refresh them from only the dates affected by late files, and report sizes before and after."""
    dataset = Dataset(spark, input_folder)
    fact = LiveFact(Warehouse(spark))
    zones_df = stage_zones(dataset.zones())
    payment_types_df = stage_payment_types(dataset.payment_types())
    sizes = {}
    for batch_name, batch_df in {
        "regular_files": dataset.trips(),
        "late_files": dataset.late_trips(),
    }.items():
        fact.refresh_marts(
            fact.merge(prune_columns(get_cleansed_records(batch_df), PAYMENT_INPUTS)),
            zones_df,
            payment_types_df,
        )
        fact.warehouse.commit()
        sizes[batch_name] = snapshots.mart_sizes(fact.warehouse).drop("location")
    return union_with_label("loaded", sizes)


def backfill_archive_month(
    spark: SparkSession,
    input_folder: str,
    location: str | None = None,
    period: Period = ARCHIVE_MONTH,
) -> DataFrame:
    """Backfill an archived period into the fact table, and report trips, revenue and CBD fees per ISO year and week."""
    dataset = Dataset(spark, input_folder)
    fact = LiveFact(Warehouse(spark, location), BY_PICKUP_MONTH)
    _store_fact_if_absent(fact, get_cleansed_records(dataset.trips()))
    fact.backfill(get_cleansed_records(dataset.archive_trips(), Rules(period)), period)
    fact.warehouse.commit()
    by_week = fact.read().groupBy(
        clock.iso_year("pickup_datetime").alias("iso_year"),
        clock.iso_week("pickup_datetime").alias("iso_week"),
    )
    return by_week.agg(
        count("*").alias("trip_count"),
        total("total_amount_usd").alias("total_revenue_usd"),
        total("cbd_congestion_fee_usd").alias("total_cbd_fee_usd"),
    )


def retract_source_file(
    spark: SparkSession,
    input_folder: str,
    location: str | None = None,
    filename: str = FAULTY_RESEND,
) -> DataFrame:
    """Build the fact table from all files, retract one file, and report what was removed and restored per day."""
    cleansed_df = get_cleansed_records(Dataset(spark, input_folder).landed_trips())
    fact = LiveFact(Warehouse(spark, location))
    _store_fact_if_absent(fact, cleansed_df)
    previous_fact = LiveFact(fact.warehouse.frozen())
    affected_dates = fact.retract(filename, cleansed_df)
    fact.warehouse.commit()
    unaffected_dates = set(fact.warehouse.partitions(tables.LIVE_FACT)) - set(
        affected_dates
    )
    return daily_impact(
        previous_fact.read(affected_dates),
        fact.read(affected_dates),
        fact.read(unaffected_dates),
    )


def _build_incremental_warehouse(
    inputs: build.Inputs, location: str | None
) -> Warehouse:
    build_result = build.build_warehouse(
        inputs, location, keep=[tables.CLEANSED], by_day=True, accept_errors=True
    )
    return Warehouse(inputs.trips.sparkSession, build_result.location)


def _build_mart_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = Warehouse(dataset.spark)
    warehouse.replace_all(build_all_marts(dataset))
    warehouse.commit()
    return warehouse


def _store_fact_if_absent(fact: LiveFact, cleansed_df: DataFrame) -> None:
    if not fact.is_stored:
        fact.merge(cleansed_df)
        fact.warehouse.commit()
