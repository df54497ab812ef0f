"""Exact fixed-point arithmetic in hundredths, for money, distances and percentages.

Arguments are column names or SQL expressions. Per-row arithmetic uses longs, because Spark's ``round`` and
high-precision decimal sums allocate a ``BigDecimal`` for every value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(18,2)"

# Adding this offset and truncating rounds every double correctly; adding 0.5 would wrongly round this value up.
_JUST_UNDER_HALF = math.nextafter(0.5, 0)


def to_hundredths_sql(value: str) -> str:
    """Return the SQL expression for :func:`to_hundredths`."""
    # Keep this short: eleven copies share one generated method, and the JVM only JIT-compiles methods under 8 kB.
    return f"bigint(nanvl(double({value}) * 100 + signum(double({value})) * {_JUST_UNDER_HALF}D, null))"


def to_amount_sql(value: str) -> str:
    """Return the SQL expression for :func:`to_amount`."""
    # An interval is stored as a scaled long. Casting it is the only conversion to decimal that stays in long
    # arithmetic, and it raises on overflow whether or not ANSI mode is enabled.
    return f"cast(interval '0.01' second * {to_hundredths_sql(value)} as {AMOUNT_TYPE})"


def to_hundredths(value: str) -> Column:
    """Round the double ``value * 100`` to the nearest integer, with ties away from zero. NaN becomes null.

    Rounding uses the binary floating-point value: 1.005 is stored as slightly less than 1.005 and gives 100.
    """
    return expr(to_hundredths_sql(value))


def to_amount(value: str) -> Column:
    """Convert ``value`` to decimal(10,2), rounding as in :func:`to_hundredths`. Overflow fails the job."""
    return expr(to_amount_sql(value))


def from_hundredths(hundredths: str) -> Column:
    """Convert an integer number of hundredths to decimal(18,2). Intended for aggregated values."""
    return expr(f"cast(cast({hundredths} as decimal(19,0)) / 100 as {TOTAL_TYPE})")


def total(value: str) -> Column:
    """Return the exact sum of a group's non-null values as decimal(18,2), or null if there are none."""
    return from_hundredths(f"sum({to_hundredths_sql(value)})")


def total_or_zero(value: str) -> Column:
    """Return the same aggregate as :func:`total`, or zero if there are no non-null values."""
    return from_hundredths(f"coalesce(sum({to_hundredths_sql(value)}), 0)")


def exact_mean(sum_hundredths: str, count: str) -> Column:
    """Compute the mean from ``sum_hundredths`` and ``count``, rounding ties away from zero. Null if ``count`` is 0.

    Avoids Spark's ``avg``, which rounds decimals twice and depends on row order for doubles.
    """
    return expr(
        f"cast(try_divide(cast({sum_hundredths} as decimal(19,0)), 100 * {count}) as {AMOUNT_TYPE})"
    )
