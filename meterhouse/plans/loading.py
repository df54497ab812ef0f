"""Load landed records into a warehouse.

These functions write but do not commit. The data and the file ledger therefore become visible atomically in the
caller's commit, and a run that fails before the commit can safely be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from meterhouse import tables
from meterhouse.functions.amounts import total
from meterhouse.functions.conditions import any_of
from meterhouse.operators.cleansing import (
    cleanse_trips,
    get_deferred_trips,
    get_rejected_trips,
)
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.operators.staging import conform_trips, stage_trips
from meterhouse.quality.checks import with_orphan_flag
from meterhouse.quality.findings import ERROR, PASS, WARN
from meterhouse.quality.suites import landed_trip_checks
from meterhouse.session import run_concurrently
from meterhouse.settings import DEFAULT_RULES, REPORTING_PERIOD, Period, Rules
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse


def route_records(
    warehouse: Warehouse, raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Append valid records to the cleansed table and rejected records, with reasons, to the quarantine table."""
    staged_df = stage_trips(raw)
    outputs = {
        tables.CLEANSED: cleanse_trips(staged_df, rules),
        tables.QUARANTINE: get_rejected_trips(staged_df, rules),
    }
    run_concurrently(
        warehouse.spark, lambda name: warehouse.append(name, outputs[name]), outputs
    )


def routing_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total amount per file and ``outcome`` (``clean``, ``suspect`` or ``rejected``)."""
    cleansed_df = warehouse.read(tables.CLEANSED).selectExpr(
        "*", "if(is_suspect_row, 'suspect', 'clean') as outcome"
    )
    rejected_df = warehouse.read(tables.QUARANTINE).selectExpr(
        "*", "'rejected' as outcome"
    )
    return (
        cleansed_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("source_filename", "outcome")
        .agg(
            count("*").alias("row_count"),
            total("total_amount_usd").alias("total_amount_usd"),
        )
    )


def load_new_files(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    defer_later_records: bool = False,
) -> None:
    """Append cleansed records from incoming files that are not yet in the ledger, and add those files to it.

    With ``defer_later_records``, records that end after the reporting period are deferred until it is extended.
    """
    is_first_run = tables.LOADED_FILES not in warehouse.tables
    new_entries_df = _start_run(warehouse, incoming_df)
    if is_first_run or not new_entries_df.isEmpty():
        staged_df = stage_trips(_filter_by_files(incoming_df, new_entries_df))
        outputs = {tables.CLEANSED: cleanse_trips(staged_df, rules)}
        if defer_later_records:
            outputs[tables.DEFERRED_RECORDS] = get_deferred_trips(staged_df, rules)
        run_concurrently(
            warehouse.spark, lambda name: warehouse.append(name, outputs[name]), outputs
        )
        warehouse.append(tables.LOADED_FILES, new_entries_df)


def list_new_files(warehouse: Warehouse, incoming_df: DataFrame) -> None:
    """Register new incoming files in the ledger. The caller is responsible for writing their records."""
    warehouse.append(tables.LOADED_FILES, _start_run(warehouse, incoming_df))


def build_ledger_entries(raw: DataFrame, run_number: int = 0) -> DataFrame:
    """Return one ledger entry per file in ``raw``, with ``load_run`` and ``raw_rows``. A full build is run 0."""
    return _group_by_file(raw).agg(
        lit(run_number).cast("long").alias("load_run"), count("*").alias("raw_rows")
    )


def loaded_filenames(warehouse: Warehouse) -> set[str]:
    """Return the filenames recorded in the ledger."""
    if tables.LOADED_FILES not in warehouse.tables:
        return set()
    return {
        row.source_filename
        for row in warehouse.read(tables.LOADED_FILES)
        .select("source_filename")
        .collect()
    }


def load_report(warehouse: Warehouse) -> DataFrame:
    """Return the ledger with each file's ``cleansed_rows`` and ``suspect_rows`` counts from the cleansed table."""
    by_file = warehouse.read(tables.CLEANSED).groupBy("source_filename")
    counts_df = by_file.agg(
        count("*").alias("cleansed_rows"),
        count_if("is_suspect_row").alias("suspect_rows"),
    )
    return (
        warehouse.read(tables.LOADED_FILES)
        .join(counts_df, "source_filename", "left")
        .fillna(0, counts_df.columns[1:])
    )


def validate_files(
    raw: DataFrame, zones: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each file's total, error and warning row counts and its status. An unknown pickup zone is an error."""
    checks = landed_trip_checks(period)
    is_error = any_of(
        "unknown_zone", *(check.offence for check in checks if check.severity == ERROR)
    )
    is_warning = any_of(*(check.offence for check in checks if check.severity == WARN))
    counts_df = _group_by_file(
        with_orphan_flag(
            raw, "pulocationid", zones.select("location_id"), "unknown_zone"
        )
    ).agg(
        expr("count(*) as row_count"),
        expr(f"count_if({is_error}) as error_rows"),
        expr(f"count_if({is_warning}) as warn_rows"),
    )
    status = (
        when(col("error_rows") > 0, ERROR)
        .when(col("warn_rows") > 0, WARN)
        .otherwise(PASS)
    )
    return counts_df.withColumn("status", status)


def publish_valid_files(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    zones: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> None:
    """Publish each error-free incoming file in full, and store rejected files separately for inspection.

    Files that are already published are skipped. A rejected file is revalidated whenever it is resubmitted, since
    the file or the zone lookup may have been fixed.
    """
    incoming_df = conform_trips(incoming_df)
    is_first_run = tables.FILE_VALIDATION_RESULTS not in warehouse.tables
    if not is_first_run:
        incoming_df = _exclude_files(
            incoming_df,
            warehouse.read(tables.FILE_VALIDATION_RESULTS).filter(
                col("status") != ERROR
            ),
        )
    results_df = materialize(validate_files(incoming_df, zones, period))
    accepted_df = _filter_by_files(
        incoming_df, results_df.filter(col("status") != ERROR)
    )
    rejected_df = _filter_by_files(
        incoming_df, results_df.filter(col("status") == ERROR)
    )
    if not is_first_run:
        rejected_df = rejected_df.unionByName(
            _exclude_files(warehouse.read(tables.REJECTED_RECORDS), results_df)
        )
        previous_results_df = warehouse.read(tables.FILE_VALIDATION_RESULTS).join(
            results_df, "source_filename", "left_anti"
        )
        results_df = results_df.unionByName(previous_results_df)
    warehouse.append(tables.ACCEPTED_RECORDS, accepted_df)
    warehouse.replace_all(
        {
            tables.REJECTED_RECORDS: rejected_df,
            tables.FILE_VALIDATION_RESULTS: results_df,
        }
    )


def filter_valid_files(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    zones: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return the records of error-free incoming files. Only the validation results of failed files are written."""
    incoming_df = conform_trips(incoming_df)
    results_df = materialize(validate_files(incoming_df, zones, period))
    warehouse.replace(tables.HELD_FILES, results_df.filter(col("status") == ERROR))
    return _filter_by_files(incoming_df, results_df.filter(col("status") != ERROR))


def file_validation_report(warehouse: Warehouse) -> DataFrame:
    """Return each file's latest validation result, with ``published_rows`` counted from the published table."""
    published_counts_df = _group_by_file(warehouse.read(tables.ACCEPTED_RECORDS)).agg(
        count("*").alias("published_rows")
    )
    return (
        warehouse.read(tables.FILE_VALIDATION_RESULTS)
        .join(published_counts_df, "source_filename", "left")
        .fillna(0)
    )


def _start_run(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Increment the load run counter and return entries for incoming files that are not yet in the ledger."""
    run_number = warehouse.notes["load_runs"] = warehouse.notes.get("load_runs", 0) + 1
    entries_df = build_ledger_entries(incoming_df, run_number)
    if tables.LOADED_FILES in warehouse.tables:
        entries_df = entries_df.join(
            warehouse.read(tables.LOADED_FILES), "source_filename", "left_anti"
        )
    return materialize(entries_df)


def _group_by_file(raw: DataFrame) -> GroupedData:
    return raw.groupBy(col("filename").alias("source_filename"))


def _filter_by_files(raw: DataFrame, files_df: DataFrame) -> DataFrame:
    # The filename range predicate is pushed down to the Parquet scan, which skips the row groups of other files.
    min_filename, max_filename = files_df.agg(
        F.min("source_filename"), F.max("source_filename")
    ).first()
    in_range_df = raw.filter(col("filename").between(min_filename, max_filename))
    return in_range_df.join(
        broadcast_if_small(files_df), expr("filename = source_filename"), "left_semi"
    )


def _exclude_files(raw: DataFrame, files_df: DataFrame) -> DataFrame:
    return raw.join(
        broadcast_if_small(files_df), expr("filename = source_filename"), "left_anti"
    )
