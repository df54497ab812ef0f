"""Null-safe identifiers and hashes derived from key columns. Nulls are treated as equal to each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.columns import ROUTE_COLUMNS


def surrogate_key(columns: Sequence[str]) -> Column:
    """Build a deterministic key from numeric and time columns: the MD5 of their dash-separated string values."""
    return F.expr(f"md5(concat_ws('-', {_cast_to_strings_sql(columns)}))")


def trip_id() -> Column:
    """Build a staged trip's ID from its pickup time in epoch microseconds, duration, both zones and vendor.

    Unlike a hash, this ID is collision-free and sorts by time. An MD5 would also take more space in Parquet than all
    other trip columns combined. If the pickup time is null, the duration is measured from the epoch.
    """
    epoch = "timestamp_ntz '1970-01-01'"
    key_parts = (
        f"(pickup_datetime - {epoch}) div interval 1 microsecond",
        f"(dropoff_datetime - coalesce(pickup_datetime, {epoch})) div interval 1 microsecond",
        *ROUTE_COLUMNS,
        "vendor_id",
    )
    return F.expr(f"concat_ws('_', {_cast_to_strings_sql(key_parts)})")


def key_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the key columns. Different seeds give independent hashes."""
    # Spark's hash functions skip nulls, so (null, 5) and (5, null) would collide without the null indicators.
    hash_args = ", ".join(
        [str(seed), *columns, *(f"{name} is null" for name in columns)]
    )
    return F.expr(f"xxhash64({hash_args})")


def _cast_to_strings_sql(exprs: Sequence[str]) -> str:
    return ", ".join(f"coalesce(string({expr}), 'null')" for expr in exprs)
