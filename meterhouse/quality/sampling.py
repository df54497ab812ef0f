"""Deterministic stratified sampling of landed records for trial builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, shiftright, struct

from meterhouse.columns import STAGED_TO_RAW, TRIP_KEY
from meterhouse.functions.keys import key_hash
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.operators.ranks import values_at_ranks
from meterhouse.sources.scratch import materialize

_RAW_KEY = [STAGED_TO_RAW[name] for name in TRIP_KEY]
_RECORDS_PER_BAND = 1_000_000
_MIN_BAND_BITS = 6


def sample_trips(raw: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` trip keys per pickup zone, rounded up, and return all their raw records unchanged.

    Every zone is covered and a trip's duplicates stay together, so checks and deduplication behave as on the full data.
    The keys with the lowest hashes in each zone are selected, so the sample depends only on the set of keys and the
    seed. Only each zone's cutoff is computed, which avoids sorting whole zones or shuffling full records.
    """
    trip_hash = key_hash(_RAW_KEY, seed)
    sort_key = struct(trip_hash.alias("hash"), *_RAW_KEY)
    band_bits = max(_MIN_BAND_BITS, (raw.count() // _RECORDS_PER_BAND).bit_length())
    cutoff_keys = values_at_ranks(
        raw.select(*_RAW_KEY).distinct(),
        ["pulocationid"],
        value=sort_key,
        band=shiftright(trip_hash, 64 - band_bits),
        ranks={"last_winner": lambda key_count: floor((key_count - 1) / one_in)},
    )
    cutoffs = materialize(
        cutoff_keys.select(col("pulocationid").alias("zone"), "last_winner")
    )
    is_sampled = expr("pulocationid <=> zone") & (sort_key <= col("last_winner"))
    return raw.join(broadcast_if_small(cutoffs), is_sampled, "left_semi")
