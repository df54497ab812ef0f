"""Trace a build's data quality findings back to their trips and source files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from meterhouse import tables
from meterhouse.columns import STAGED_TO_RAW, TRIP_KEY
from meterhouse.functions.conditions import any_of
from meterhouse.operators.combining import filter_by_values, union_all
from meterhouse.operators.dedupe import drop_suspects, with_trip_id
from meterhouse.quality.findings import (
    Check,
    Relations,
    RowCheck,
    is_finding_of,
    labels_array,
)
from meterhouse.quality.report import QualityReport

_LINEAGE_COLUMNS = (*TRIP_KEY, "source_filename")
_ALWAYS_PASSES = RowCheck(tables.RAW_TRIPS, "", "", "false")


def offending_trips(relations: Relations, report: QualityReport) -> DataFrame:
    """Return one row per check and violating trip key, with its ``record_count`` and latest ``source_filename``.

    Covers checks on raw records, cleansed records and the fact table; ``column_name`` is set only for raw records.
    Only checks with violations are traced, and only violating rows are aggregated.
    """
    checked_tables = {
        tables.RAW_TRIPS: relations[tables.RAW_TRIPS].withColumns(
            {name: col(STAGED_TO_RAW[name]) for name in _LINEAGE_COLUMNS}
        ),
        tables.CLEANSED: with_trip_id(relations[tables.CLEANSED]),
        # Same rows as the fact table, but before the source filename is dropped.
        tables.TRIP_FACT: drop_suspects(relations[tables.ENRICHED]),
    }
    violation_dfs = []
    for table, df in checked_tables.items():
        failed_checks = [check for check in report.violations if check.table == table]
        if row_checks := [
            check for check in failed_checks if isinstance(check, RowCheck)
        ]:
            violation_dfs.append(_find_row_violations(df, row_checks))
        violation_dfs += [
            _find_rows_with_bad_values(df, check, report.findings)
            for check in failed_checks
            if check not in row_checks
        ]
    violations = union_all(
        violation_dfs
        or [_find_row_violations(checked_tables[tables.RAW_TRIPS], [_ALWAYS_PASSES])]
    )

    raw_column = when(col("table_name") == tables.RAW_TRIPS, col("column_name")).alias(
        "column_name"
    )
    trips = violations.groupBy("check_name", raw_column, "severity", *TRIP_KEY).agg(
        count("*").alias("record_count"),
        F.max("source_filename").alias("source_filename"),
    )
    return with_trip_id(trips).select(
        "check_name",
        "column_name",
        "severity",
        "trip_surrogate_id",
        *TRIP_KEY,
        "record_count",
        "source_filename",
    )


def _find_row_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return one row per input row and violated check, using a single scan."""
    predicates = [check.offence for check in checks]
    failed_labels = f"filter({labels_array(checks)}, (labels, number) -> array({', '.join(predicates)})[number])"
    return df.filter(any_of(*predicates)).selectExpr(
        f"inline({failed_labels})", *_LINEAGE_COLUMNS
    )


def _find_rows_with_bad_values(
    df: DataFrame, check: Check, findings: DataFrame
) -> DataFrame:
    bad_values = findings.filter(is_finding_of(check)).select("bad_value")
    violations = filter_by_values(df, expr(f"string({check.column})"), bad_values)
    return violations.selectExpr(f"inline({labels_array([check])})", *_LINEAGE_COLUMNS)
