"""SQL predicate strings that can be passed to ``where``, and defined and combined without a SparkSession.

Every returned string is parenthesized so that ``not`` and other operators apply to the whole expression.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meterhouse.settings import Period

Value = str | float | date


def literal(value: Value) -> str:
    """Render a SQL literal. Dates and naive datetimes become ``timestamp_ntz``, which is time zone independent."""
    if isinstance(value, date):
        return f"(timestamp_ntz '{value.isoformat()}')"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"('{escaped}')"
    return f"({value})"


def all_of(*conditions: str) -> str:
    """Combine ``conditions`` with AND."""
    return f"(({') and ('.join(conditions)}))"


def any_of(*conditions: str) -> str:
    """Combine ``conditions`` with OR."""
    return f"(({') or ('.join(conditions)}))"


def holds(condition: str) -> str:
    """Convert ``condition`` to a boolean flag that treats null as false. Filters do not need this."""
    return f"(coalesce({condition}, false))"


def within(timestamp_col: str, period: Period) -> str:
    """Check that ``timestamp_col`` falls within ``period``, start inclusive and end exclusive."""
    return all_of(
        f"{timestamp_col} >= {literal(period.start)}",
        f"{timestamp_col} < {literal(period.end)}",
    )


def is_outside(column: str, low: Value, high: Value, strictly: bool = False) -> str:
    """Check that ``column`` is outside the range ``low`` to ``high``. With ``strictly``, the bounds are outside too."""
    lower_op, upper_op = ("<=", ">=") if strictly else ("<", ">")
    return any_of(
        f"{column} {lower_op} {literal(low)}", f"{column} {upper_op} {literal(high)}"
    )


def is_in(column: str, values: Collection[Value]) -> str:
    """Check that ``column`` is one of ``values``. Like any comparison, this evaluates to null for null input."""
    if not values:
        return f"(if({column} is null, null, false))"
    return f"({column} in ({', '.join(map(literal, values))}))"


def is_finite(value: str) -> str:
    """Check that ``value`` is neither infinite nor NaN. Evaluates to null for null input."""
    return f"(abs({value}) < double('inf'))"


def exceeds_share(count: str, total: str, threshold: float) -> str:
    """Check that ``count`` strictly exceeds ``threshold * total``, using decimals to avoid floating-point error."""
    return f"(({count}) > ({total}) * cast({threshold} as decimal(12,10)))"


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names of the conditions that are true, in input order."""
    name_exprs = ", ".join(
        f"if({condition}, {literal(name)}, null)"
        for name, condition in conditions.items()
    )
    return expr(f"array_compact(array({name_exprs}))")
