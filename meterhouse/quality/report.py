"""Run a suite of data quality checks and report each as pass, warn or error.

Every check runs even if others fail. Findings are persisted so that failures can be investigated.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse import tables
from meterhouse.quality.findings import (
    ERROR,
    LABELS,
    PASS,
    Check,
    Relations,
    UniqueCheck,
    confirm_duplicates,
    find_violations,
    labels_array,
)
from meterhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VERDICT = "verdict"


@dataclass(frozen=True)
class QualityReport:
    """The result of a check suite: its findings and the violation count of each check with violations."""

    checks: Sequence[Check]
    findings: DataFrame
    violations: Mapping[Check, int]

    @property
    def passed(self) -> bool:
        """Whether the suite passed. Warnings do not count as failures."""
        return all(check.severity != ERROR for check in self.violations)

    @property
    def verdict(self) -> str:
        return PASS if self.passed else ERROR

    def grades(self) -> DataFrame:
        """Return one row per check, with its ``violations`` and ``status``."""
        one_row = self.findings.sparkSession.range(1, numPartitions=1)
        zero_counts = one_row.selectExpr(
            f"inline({labels_array(self.checks)})", "0L as violations"
        )
        totals = _sum_violations(
            zero_counts.union(self.findings.select(*LABELS, "violations"))
        )
        return totals.withColumn(
            "status", expr(f"if(violations > 0, severity, '{PASS}')")
        ).drop("severity")


def run_quality_checks(
    warehouse: Warehouse,
    relations: Relations,
    checks: Sequence[Check],
    findings: DataFrame | None = None,
) -> QualityReport:
    """Run ``checks`` and write their findings and the overall status to ``warehouse`` without committing.

    Pass ``findings`` to reuse a precomputed :func:`find_violations` result for the same checks.
    """
    if not checks or len({check.labels for check in checks}) < len(checks):
        raise ValueError(
            "a suite needs at least one check, and checks on the same column need different names"
        )
    report = _store_findings(
        warehouse,
        checks,
        find_violations(relations, checks) if findings is None else findings,
    )
    if unconfirmed_checks := [
        check for check in report.violations if isinstance(check, UniqueCheck)
    ]:
        report = _store_findings(
            warehouse,
            checks,
            confirm_duplicates(report.findings, relations, unconfirmed_checks),
        )

    for check, count in report.violations.items():
        level = logging.ERROR if check.severity == ERROR else logging.WARNING
        log.log(
            level,
            "%s.%s has %d violations of %s",
            check.table,
            check.column,
            count,
            check.name,
        )
    warehouse.notes[VERDICT] = report.verdict
    log.log(
        logging.INFO if report.passed else logging.ERROR, "verdict: %s", report.verdict
    )
    return report


def _store_findings(
    warehouse: Warehouse, checks: Sequence[Check], findings: DataFrame
) -> QualityReport:
    warehouse.replace(tables.FINDINGS, findings)
    stored = warehouse.read(tables.FINDINGS)
    totals = {
        row[: len(LABELS)]: row.violations for row in _sum_violations(stored).collect()
    }
    return QualityReport(
        checks,
        stored,
        {check: totals[check.labels] for check in checks if check.labels in totals},
    )


def _sum_violations(findings: DataFrame) -> DataFrame:
    return findings.groupBy(*LABELS).agg(expr("sum(violations) as violations"))
