"""Data quality check definitions and batched evaluation of check suites.

Most checks reduce to a filtered row count grouped by some value. Each table is therefore scanned once for all its
checks, and all tables share one aggregation. The result is a *findings* table with one row per check and violating
value, including its ``row_count`` and the number of ``violations`` it represents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.conditions import (
    all_of,
    any_of,
    exceeds_share,
    is_in,
    literal,
)
from meterhouse.operators.combining import broadcast_if_small, union_all
from meterhouse.quality.checks import check_unique

PASS, WARN, ERROR = "pass", "warn", "error"
LABELS = ("table_name", "column_name", "check_name", "severity")

Relations = Mapping[str, DataFrame]


class CountSpec(NamedTuple):
    """A count of ``table`` rows matching ``condition``, grouped by value or hash, with a subcount matching ``mark``."""

    table: str
    condition: str
    value: str = "null"
    value_hash: str = "null"
    mark: str = "false"


@dataclass(frozen=True)
class Check:
    """Base class holding a check's report metadata. ``severity`` is the status reported if it has violations."""

    table: str
    column: str
    name: str
    severity: str = field(default=ERROR, kw_only=True)

    @property
    def labels(self) -> tuple[str, str, str, str]:
        return self.table, self.column, self.name, self.severity

    def tallies(self) -> list[CountSpec]:
        """Return the count specs needed to evaluate this check."""
        return []

    def violations(self) -> str:
        """Return SQL for the violation count of one value, given its ``row_count`` and ``marked_rows``."""
        return "1"

    def bad_value(self) -> str:
        """Return SQL for the value reported in a finding."""
        return "coalesce(value, string(value_hash))"


@dataclass(frozen=True)
class RowCheck(Check):
    """Count a violation for each row matching the SQL predicate ``offence``, or each distinct value if ``per_value``.

    Findings identify violating rows by the ``row_id`` column if set, and otherwise only report a count.
    """

    offence: str
    per_value: bool = False
    row_id: str = "null"

    def tallies(self) -> list[CountSpec]:
        return [
            CountSpec(
                self.table, self.offence, self.column if self.per_value else self.row_id
            )
        ]

    def violations(self) -> str:
        return "1" if self.per_value else "row_count"


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Check that a column is unique. Each duplicated value counts as one violation."""

    name: str = "unique"

    def tallies(self) -> list[CountSpec]:
        # Every row must be shuffled, so use a hash, which is a quarter the size of a trip ID. See confirm_duplicates.
        return [
            CountSpec(
                self.table,
                f"{self.column} is not null",
                value_hash=f"xxhash64({self.column})",
            )
        ]

    def violations(self) -> str:
        return "if(row_count > 1, 1, 0)"


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """Check that every non-null value exists in ``parent_column`` of ``parent``. Each orphaned row is a violation."""

    parent: str
    parent_column: str

    def tallies(self) -> list[CountSpec]:
        return [
            CountSpec(self.table, f"{self.column} is not null", self.column),
            CountSpec(self.parent, "true", self.parent_column, mark="true"),
        ]

    def violations(self) -> str:
        return "if(marked_rows > 0, 0, row_count)"


@dataclass(frozen=True)
class RatioCheck(Check):
    """Report one violation if the fraction of ``population`` rows matching ``offence`` exceeds ``limit``."""

    population: str
    offence: str
    limit: float

    def tallies(self) -> list[CountSpec]:
        return [CountSpec(self.table, self.population, mark=self.offence)]

    def violations(self) -> str:
        return f"if({exceeds_share('marked_rows', 'row_count', self.limit)}, 1, 0)"

    def bad_value(self) -> str:
        return "concat(marked_rows, ' of ', row_count)"


@dataclass(frozen=True)
class QueryCheck(Check):
    """A custom check. ``find`` takes the table and returns a ``bad_value`` and a ``row_count`` per violation."""

    find: Callable[[DataFrame], DataFrame]


def find_violations(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    """Return findings for ``checks``. :class:`UniqueCheck` findings are provisional until :func:`confirm_duplicates`."""
    query_findings = [
        _to_findings(c, c.find(relations[c.table]))
        for c in checks
        if isinstance(c, QueryCheck)
    ]
    batched_checks = [check for check in checks if check.tallies()]
    return union_all(
        [*query_findings, _run_batched_checks(relations, batched_checks)]
        if batched_checks
        else query_findings
    )


def confirm_duplicates(
    findings: DataFrame, relations: Relations, checks: Sequence[UniqueCheck]
) -> DataFrame:
    """Replace the duplicate hashes reported by ``checks`` in stored ``findings`` with confirmed duplicate values."""
    confirmed = [findings.filter(f"not {any_of(*map(is_finding_of, checks))}")]
    for check in checks:
        hashes = findings.filter(is_finding_of(check)).selectExpr(
            "try_cast(bad_value as bigint) as repeated_hash"
        )
        has_duplicate_hash = expr(f"xxhash64({check.column}) = repeated_hash")
        candidates = relations[check.table].join(
            broadcast_if_small(hashes), has_duplicate_hash, "left_semi"
        )
        confirmed.append(
            _to_findings(
                check,
                check_unique(candidates, check.column).toDF("bad_value", "row_count"),
            )
        )
    return union_all(confirmed)


def labels_array(checks: Sequence[Check]) -> str:
    """Return SQL for an array with one struct of ``LABELS`` per check."""
    structs = (
        ", ".join(
            f"{literal(value)} as {name}" for name, value in zip(LABELS, c.labels)
        )
        for c in checks
    )
    return f"array({', '.join(f'struct({fields})' for fields in structs)})"


def _run_batched_checks(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    specs_by_table: dict[str, list[tuple[int, CountSpec]]] = {}
    for check_no, check in enumerate(checks):
        for spec in check.tallies():
            specs_by_table.setdefault(spec.table, []).append((check_no, spec))
    counts = (
        union_all(
            _evaluate_count_specs(relations[table], specs)
            for table, specs in specs_by_table.items()
        )
        .groupBy("check_no", "value", "value_hash")
        .agg(expr("count(*) as row_count"), expr("count_if(mark) as marked_rows"))
    )
    return (
        counts.withColumn(
            "violations",
            expr(_select_by_check_sql([check.violations() for check in checks])).cast(
                "long"
            ),
        )
        .filter("violations > 0")
        .selectExpr(
            f"inline(array({labels_array(checks)}[check_no]))",
            f"{_select_by_check_sql([check.bad_value() for check in checks])} as bad_value",
            "row_count",
            "violations",
        )
    )


def _select_by_check_sql(expressions: Sequence[str]) -> str:
    """Build a SQL CASE expression that selects from ``expressions`` by ``check_no``."""
    check_nos_by_expr: dict[str, list[int]] = {}
    for check_no, expression in enumerate(expressions):
        check_nos_by_expr.setdefault(expression, []).append(check_no)
    cases = " ".join(
        f"when {is_in('check_no', check_nos)} then {sql}"
        for sql, check_nos in check_nos_by_expr.items()
    )
    return f"case {cases} end"


def _evaluate_count_specs(
    df: DataFrame, specs: Sequence[tuple[int, CountSpec]]
) -> DataFrame:
    stack_args = ", ".join(
        f"{check_no}, {spec.condition}, string({spec.value}), bigint({spec.value_hash}), {spec.mark}"
        for check_no, spec in specs
    )
    return (
        df.filter(any_of(*(spec.condition for _, spec in specs)))
        .selectExpr(
            f"stack({len(specs)}, {stack_args}) as (check_no, counts, value, value_hash, mark)"
        )
        .filter("counts")
    )


def _to_findings(check: Check, violations: DataFrame) -> DataFrame:
    labels = f"inline({labels_array([check])})"
    return violations.selectExpr(
        labels, "string(bad_value) as bad_value", "row_count", "1L as violations"
    )


def is_finding_of(check: Check) -> str:
    """Return a SQL predicate matching the findings of ``check``."""
    return all_of(
        *(f"{name} = {literal(value)}" for name, value in zip(LABELS, check.labels))
    )
