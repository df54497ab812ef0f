"""Data quality checks, reports and profiles for a folder of input tables. Columns are reported by their raw names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, substring_index

from meterhouse import tables
from meterhouse.columns import STAGED_TO_RAW, TRIP_KEY
from meterhouse.functions.amounts import TOTAL_TYPE, to_hundredths
from meterhouse.operators.combining import union_with_label
from meterhouse.operators.dedupe import prune_columns, preferred_records
from meterhouse.operators.populations import (
    get_cleansed_records,
    get_valid_time_records,
    get_trusted_trips,
)
from meterhouse.operators.staging import rename_trips, stage_trips
from meterhouse.plans.build import Inputs, build_warehouse
from meterhouse.quality import checks, deliveries, profiling, suites
from meterhouse.quality.report import VERDICT, run_quality_checks
from meterhouse.quality.sampling import sample_trips
from meterhouse.settings import (
    DEFAULT_RULES,
    REPORTING_PERIOD,
    ZERO_TIP_LIMIT,
    Period,
    Rules,
    SuspectBounds,
)
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.lookups import extract_zone_line_ids
from meterhouse.sources.warehouse import Warehouse

FRESHNESS_AS_OF = datetime(2026, 6, 1)


def source_quality_report(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Run all checks on the landed trips and lookup tables, and report each as pass, warn or error.

    The check results, findings and overall status are stored in the warehouse at ``location``.
    """
    inputs = Inputs.of(Dataset(spark, folder), with_late_files=True)
    warehouse = Warehouse(spark, location)
    report = run_quality_checks(warehouse, inputs.relations(), suites.source_checks())
    results = warehouse.store(tables.QUALITY_REPORT, report.grades())
    return results.withColumn("table_name", substring_index("table_name", ".", -1))


def warehouse_quality_report(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build from the regular and late files, and report the results of the named key, lookup and business checks.

    The generic ``unique`` and ``not_null`` checks on each table's key also run and affect the overall status.
    That status and all check results are stored in the warehouse at ``location``; the build itself is temporary.
    """
    inputs = Inputs.of(Dataset(spark, folder), with_late_files=True)
    report = build_warehouse(
        inputs, None, checks=suites.warehouse_checks(), keep=[tables.DEDUPED]
    ).report
    warehouse = Warehouse(spark, location)
    warehouse.notes[VERDICT] = report.verdict
    results = warehouse.store(tables.QUALITY_REPORT, report.grades())
    return results.filter("check_name not in ('unique', 'not_null')").select(
        "check_name", "violations", "status"
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed records with a null vendor, timestamp or zone, one row per null value."""
    violations = checks.check_not_null(
        Dataset(spark, folder).landed_trips(), *suites.REQUIRED_RAW_COLUMNS
    )
    return violations.select("column_name", *_record_id_columns())


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys that occur more than once, and so would multiply trips when labels are added."""
    dataset = Dataset(spark, folder)
    keys_by_table = {
        "taxi_zones": dataset.zones().select("locationid"),
        "payment_types": dataset.payment_types().select("payment_type_code"),
        "rate_codes": dataset.rate_codes().select("rate_code_id"),
        "zone_csv_lines": extract_zone_line_ids(dataset.zone_csv_lines()).select(
            "location_id"
        ),
    }
    duplicates = {
        table: checks.check_unique(df.toDF("key_value"), "key_value")
        for table, df in keys_by_table.items()
    }
    return union_with_label("table_name", duplicates)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vendor, rate, flag and payment values in landed records that are not accepted values."""
    return checks.check_accepted_values(
        Dataset(spark, folder).landed_trips(), suites.ACCEPTED_RAW_VALUES
    )


def check_time_range(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return records with a pickup or dropoff outside the reporting period, one row per out-of-range timestamp."""
    violations = checks.check_between(
        Dataset(spark, folder).trips(), suites.raw_time_ranges(period)
    )
    return violations.select("column_name", *_record_id_columns())


def check_numeric_ranges(
    spark: SparkSession, folder: str, bounds: SuspectBounds = DEFAULT_RULES.bounds
) -> DataFrame:
    """Return distances, fares and passenger counts that are outside ``bounds`` after rounding."""
    ranges = {STAGED_TO_RAW[name]: limits for name, limits in bounds.ranges.items()}
    rounded = {
        name: to_hundredths(name) / 100 for name in ("trip_distance", "fare_amount")
    }
    violations = checks.check_between(
        Dataset(spark, folder).trips().withColumns(rounded), ranges
    )
    bad_value = checks.violating_value(ranges, TOTAL_TYPE).alias("bad_value")
    return violations.select("column_name", bad_value, *_record_id_columns())


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed records whose zone, payment type or rate code is not in its lookup, one row per missing key."""
    dataset = Dataset(spark, folder)
    zone_ids = dataset.zones().select("locationid")
    parent_keys = {
        "pulocationid": zone_ids,
        "dolocationid": zone_ids,
        "payment_type": dataset.payment_types().select("payment_type_code"),
        "ratecodeid": dataset.rate_codes().select("rate_code_id"),
    }
    missing_key = checks.violating_value(parent_keys, "long").alias("missing_key")
    orphans = checks.check_relationships(dataset.landed_trips(), parent_keys)
    return orphans.select("column_name", missing_key, *_record_id_columns())


def check_negative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact trips with a negative total, excluding no-charge, disputed and voided trips."""
    columns = (
        "payment_type",
        "fare_amount_usd",
        "tip_amount_usd",
        "tolls_amount_usd",
        "total_amount_usd",
    )
    return checks.check_negative_revenue(
        get_trusted_trips(Dataset(spark, folder).trips(), columns)
    ).select(*TRIP_KEY, *columns)


def check_pickup_before_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed records whose dropoff is at or before their pickup."""
    violations = checks.check_pickup_before_dropoff(
        rename_trips(Dataset(spark, folder).landed_trips())
    )
    return violations.select(*TRIP_KEY, "source_filename", "fault")


def check_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys that occur more than once after cleansing, before deduplication hides them."""
    return checks.check_key_collisions(
        get_cleansed_records(Dataset(spark, folder).trips())
    )


def check_zero_tip_rate(
    spark: SparkSession, folder: str, limit: float = ZERO_TIP_LIMIT
) -> DataFrame:
    """Return one row that warns if the card zero-tip rate exceeds ``limit``, which suggests broken tip capture."""
    trips = get_trusted_trips(
        Dataset(spark, folder).trips(), ("payment_type", "tip_amount_usd")
    )
    return checks.zero_tip_rate(trips, limit)


def reconcile_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, per vendor and payment type."""
    return profiling.reconcile_totals(Dataset(spark, folder).trips())


def profile_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the numeric measures in every regular, late and archived file."""
    dataset = Dataset(spark, folder)
    return profiling.profile_files(
        dataset.trips(), dataset.late_trips(), dataset.archive_trips()
    )


def file_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each landed file's fares, distances and tips against last year's data."""
    dataset = Dataset(spark, folder)
    return profiling.distribution_drift(dataset.landed_trips(), dataset.archive_trips())


def source_freshness(
    spark: SparkSession,
    folder: str,
    as_of: datetime = FRESHNESS_AS_OF,
    max_age_days: int = 60,
) -> DataFrame:
    """Return the age of each vendor's latest record at ``as_of``, ignoring future timestamps."""
    return profiling.check_freshness(
        Dataset(spark, folder).landed_trips(), as_of, max_age_days
    )


def cleansing_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each landed file's records by pipeline outcome, and flag files with too many dropped records."""
    return profiling.record_funnel(stage_trips(Dataset(spark, folder).landed_trips()))


def file_month_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickup months in each landed file, which determine the lookback needed to load it."""
    return deliveries.pickup_month_distribution(
        rename_trips(Dataset(spark, folder).landed_trips())
    )


def resend_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's daily duplicate rate, flagging days far above the baseline."""
    return deliveries.resend_rates(
        get_cleansed_records(Dataset(spark, folder).landed_trips())
    )


def vendor_silences(spark: SparkSession, folder: str, min_hours: int = 3) -> DataFrame:
    """Find gaps of consecutive hours with no pickups from a vendor, which may indicate missing records."""
    return deliveries.find_vendor_gaps(
        get_valid_time_records(Dataset(spark, folder).landed_trips()),
        min_hours=min_hours,
    )


def suspect_trip_reasons(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the suspect trips and revenue excluded from the fact table, per vendor and violated bound."""
    cleansed = get_cleansed_records(Dataset(spark, folder).trips(), rules)
    deduped = preferred_records(
        prune_columns(cleansed, (*rules.bounds.ranges, "total_amount_usd"))
    )
    return deliveries.suspect_reasons(deduped, rules.bounds)


def sample_trips_for_checks(
    spark: SparkSession, folder: str, location: str | None = None, one_in: int = 20
) -> DataFrame:
    """Store a deterministic sample of whole trips, stratified by zone, and return the record count per trip key."""
    sample = sample_trips(Dataset(spark, folder).trips(), one_in)
    stored = Warehouse(spark, location).store(tables.TRIP_SAMPLE, sample)
    return rename_trips(stored).groupBy(*TRIP_KEY).agg(count("*").alias("record_count"))


def _record_id_columns() -> list[Column]:
    """Return the columns that locate a raw record: its trip key and source filename."""
    return [
        expr(f"{STAGED_TO_RAW[name]} as {name}")
        for name in (*TRIP_KEY, "source_filename")
    ]
