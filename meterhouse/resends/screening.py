"""Distinguish new trips from possible resends without rescanning the loaded records.

Loaded keys are summarised in a blocked Bloom filter that uses about two bytes per record. Each key sets eight bits
in one four-word block. Blocks are stored as table rows, so the filter is built, written and probed in parallel and
never has to fit on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, count, pmod

from meterhouse import tables
from meterhouse.columns import TRIP_KEY
from meterhouse.functions.conditions import all_of, holds
from meterhouse.functions.keys import key_hash
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.sources.warehouse import Warehouse

# 20 keys per 256-bit block gives a false positive rate of about 0.4%.
_KEYS_PER_BLOCK = 20
_WORD_INDICES = range(4)
_BLOCK_COUNT = "loaded_key_blocks"


def write_key_bloom_filter(warehouse: Warehouse, loaded_df: DataFrame) -> None:
    """Write a Bloom filter of the trip keys in ``loaded_df``, sized by its row count. Does not commit."""
    num_blocks = warehouse.notes[_BLOCK_COUNT] = (
        loaded_df.count() // _KEYS_PER_BLOCK + 1
    )
    word_aggs = (bit_or(f"mask_{word}").alias(f"word_{word}") for word in _WORD_INDICES)
    warehouse.replace(
        tables.LOADED_KEY_FILTER,
        _with_bloom_masks(loaded_df, num_blocks).groupBy("block").agg(*word_aggs),
    )


def screen_records(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Return each incoming trip key with its ``record_count`` and ``maybe_loaded`` (false means definitely new)."""
    keys_df = incoming_df.groupBy(*TRIP_KEY).agg(count("*").alias("record_count"))
    bloom_filter_df = broadcast_if_small(warehouse.read(tables.LOADED_KEY_FILTER))
    probed_df = _with_bloom_masks(keys_df, warehouse.notes[_BLOCK_COUNT]).join(
        bloom_filter_df, "block", "left"
    )
    all_bits_set = all_of(
        *(f"(word_{word} & mask_{word}) = mask_{word}" for word in _WORD_INDICES)
    )
    return probed_df.selectExpr(
        *keys_df.columns, f"{holds(all_bits_set)} as maybe_loaded"
    )


def _with_bloom_masks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Add the ``block`` index of each row's trip key and a two-bit mask for each word in that block."""

    def build_bit_mask(hash_index: int) -> str:
        return f"shiftleft(1L, int(shiftright(bit_hash, {6 * hash_index}) & 63))"

    hashed_df = df.withColumns(
        {
            "block": pmod(key_hash(TRIP_KEY), num_blocks),
            "bit_hash": key_hash(TRIP_KEY, seed=1),
        }
    )
    return hashed_df.selectExpr(
        "*",
        *(
            f"{build_bit_mask(2 * word)} | {build_bit_mask(2 * word + 1)} as mask_{word}"
            for word in _WORD_INDICES
        ),
    )
