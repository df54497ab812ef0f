"""Join and union helpers: size-aware broadcast joins, Bloom filter pre-filtering and labelled unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from meterhouse.functions.conditions import literal
from meterhouse.sources.files import input_file_sizes

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 1_000_000

# Bloom filter size in 64-bit words, and capacity in hashes. At capacity, the false positive rate is about 1 in 6.
SIEVE_WORDS = 1_000_000
SIEVE_CAPACITY = 16_000_000


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is file-backed and its input files total at most ``BROADCAST_LIMIT_BYTES``."""
    total_bytes = 0
    for file_size in input_file_sizes(df):
        total_bytes += file_size
        if total_bytes > BROADCAST_LIMIT_BYTES:
            return False
    return total_bytes > 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its input files total at most ``BROADCAST_LIMIT_BYTES``.

    ``df`` must have no more rows than its input files. If they exceed the limit, or there are none, no hint is added:
    the join then shuffles, and adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if is_small(df) else df


def broadcast_if_few_rows(keys: DataFrame, at_most: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a narrow derived DataFrame whose row count is bounded by ``at_most``."""
    return broadcast(keys) if at_most <= BROADCAST_LIMIT_ROWS else keys


def split_by_bloom_filter(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for the 64-bit ``hashes`` and non-matches.

    Uses a fixed-size Bloom filter, for when there are too many hashes to broadcast. Only the possible matches need
    to go through the exact join.
    """

    def get_word_index(value: Column) -> Column:
        return pmod(value, lit(SIEVE_WORDS))

    def build_bit_mask(value: Column) -> Column:
        offsets = (
            shiftright(value, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        first, second, third = (
            call_function("shiftleft", expr("1L"), offset) for offset in offsets
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    hash_col = col(hashes.columns[0])
    bloom = hashes.groupBy(get_word_index(hash_col).alias("sieve_word")).agg(
        bit_or(build_bit_mask(hash_col)).alias("sieve_bits")
    )
    joined = rows.join(
        broadcast_if_few_rows(bloom, SIEVE_WORDS),
        get_word_index(row_hash) == col("sieve_word"),
        "left",
    )
    might_match = coalesce("sieve_bits", lit(0)).bitwiseAND(
        build_bit_mask(row_hash)
    ) == build_bit_mask(row_hash)
    return joined.filter(might_match).drop(*bloom.columns), joined.filter(
        ~might_match
    ).drop(*bloom.columns)


def filter_by_values(rows: DataFrame, value: Column, values: DataFrame) -> DataFrame:
    """Keep ``rows`` whose ``value`` is in ``values``, a materialized single-column DataFrame of the same type.

    The values are counted, since file size is a poor estimate for filtered or highly compressed data.
    If there are too many to broadcast, only the possible matches from :func:`split_by_bloom_filter` are shuffled.
    """
    lookup_col = col(values.columns[0])
    if values.count() <= BROADCAST_LIMIT_ROWS:
        return rows.join(broadcast(values), value == lookup_col, "left_semi")
    rows, _ = split_by_bloom_filter(
        rows, xxhash64(value), values.select(xxhash64(lookup_col).alias("value_hash"))
    )
    # Force a sort-merge join, or Spark might still broadcast the values based on their file size.
    return rows.join(values.hint("merge"), value == lookup_col, "left_semi")


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup``, placing its other columns after ``key``. They are null for a null or unmatched key."""
    columns = rows.columns
    insert_at = columns.index(key) + 1
    columns[insert_at:insert_at] = [name for name in lookup.columns if name != key]
    return rows.join(broadcast_if_small(lookup), key, "left").selectExpr(
        *(f"`{name}`" for name in columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name. They must have the same columns, in any order."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, adding a leading ``label_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.selectExpr(f"{literal(name)} as {label_column}", "*")
        for name, df in dfs.items()
    )
