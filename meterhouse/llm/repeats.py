"""Find duplicate hashes among a very large number of occurrences without shuffling one row per occurrence.

Occurrences are packed into one row per text batch and hash bucket, and only the repeated ones are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.llm.batches import Columns, map_texts
from meterhouse.llm.words import prefix_sums

Occurrences = dict[str, np.ndarray]

REPEATS_SCHEMA = "doc_id long, word int, seed long, asks boolean, follows boolean"
# Bytes of input text per bucket, which corresponds to one or two million occurrences.
BUCKET_TEXT_BYTES = 8 << 20
# Approximate cap on the occurrences of one seed that a text batch sends to that seed's hash bucket.
MAX_UNRESOLVED = 64

_PACKED_DTYPES = {
    "doc_id": np.int64,
    "word": np.int32,
    "home": np.int32,
    "code": np.uint32,
    "asks": bool,
    "follows": bool,
}
_PACKED_SCHEMA = ", ".join(
    ["bucket int", *(f"{name} binary" for name in _PACKED_DTYPES)]
)


def find_repeated_occurrences(
    texts: DataFrame,
    text_bytes: int,
    extract_fn: Callable[..., Occurrences],
    *extra_columns: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return occurrences whose ``seed`` is in multiple texts. ``follows`` is true if a lower ``doc_id`` has the seed.

    ``extract_fn`` takes a batch of texts and their ``extra_columns``, and returns each occurrence's ``doc_id``,
    ``word``, 64-bit ``seed`` and ``asks``, plus any 64-bit pass-through columns named in ``carried``. ``text_bytes`` is
    the total size of the texts.

    Returned seeds are truncated, and a seed repeated very often within one text may be flagged as ``follows``. Use this
    as a prefilter before an exact comparison: it can produce false positives, but never false negatives.
    """
    n_buckets = text_bytes // BUCKET_TEXT_BYTES + 1

    def pack_batches(batches: Iterator[tuple]) -> Iterator[Columns]:
        return (
            _pack_into_buckets(extract_fn(*columns), n_buckets, carried)
            for columns in batches
        )

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        return _find_repeats(bucket, carried)

    packed = map_texts(
        texts,
        pack_batches,
        _PACKED_SCHEMA + "".join(f", {name} binary" for name in carried),
        *extra_columns,
    )
    schema = REPEATS_SCHEMA + "".join(f", {name} long" for name in carried)
    return (
        packed.repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_repeats, schema)
    )


def _pack_into_buckets(
    places: Occurrences, n_buckets: int, carried: Sequence[str] = ()
) -> Columns:
    """Hash-partition occurrences by seed into one packed row per bucket.

    A seed's bucket receives this batch's occurrences with the lowest id, plus one other to show that the seed is
    shared. The rest are already known to be repeats and go to random buckets, so frequent seeds do not cause skew.
    """
    seeds, doc_ids = places["seed"], places["doc_id"]
    order, starts, counts = _sort_into_runs(seeds)
    ids = doc_ids[order]
    is_min_id = ids == np.repeat(np.minimum.reduceat(ids, starts), counts)
    min_id_offsets = prefix_sums(is_min_id)[:-1]
    is_resolved = np.empty(len(ids), bool)
    is_resolved[order] = ~is_min_id | (
        min_id_offsets - np.repeat(min_id_offsets[starts], counts) >= MAX_UNRESOLVED
    )
    later_rows = order[~is_min_id]
    is_resolved[later_rows[_run_starts(seeds[later_rows])]] = False

    hash_buckets = ((seeds >> 32) * n_buckets >> 32).astype(np.int32)
    target_buckets = hash_buckets.astype(np.min_scalar_type(n_buckets))
    target_buckets[is_resolved] = np.random.default_rng(seeds[-1:]).integers(
        n_buckets, size=np.count_nonzero(is_resolved)
    )
    order = np.argsort(target_buckets, kind="stable")
    target_buckets = target_buckets[order]
    starts = _run_starts(target_buckets)
    packed = {"bucket": target_buckets[starts]}
    columns = places | {"home": hash_buckets, "code": seeds, "follows": is_resolved}
    for name, dtype in (_PACKED_DTYPES | dict.fromkeys(carried, np.int64)).items():
        values = columns[name].astype(dtype, copy=False)[order]
        packed[name] = [
            values[start:end].tobytes()
            for start, end in pairwise([*starts.tolist(), len(values)])
        ]
    return packed


def _find_repeats(packed: pa.Table, carried: Sequence[str]) -> pa.Table:
    doc_ids, words, hash_buckets, codes, is_query, is_resolved = (
        np.frombuffer(b"".join(packed[name].to_numpy()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    seeds = hash_buckets.astype(np.int64) << 32 | codes
    order, _, counts = _sort_into_runs(seeds)
    repeat_rows = order[np.repeat(counts > 1, counts) | is_resolved[order]]
    doc_ids = doc_ids[repeat_rows]
    seeds = seeds[repeat_rows]
    starts = _run_starts(seeds)
    counts = np.diff(starts, append=len(repeat_rows))
    has_earlier = is_resolved[repeat_rows] | (
        doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
    )
    rows = pa.table(
        {
            "doc_id": doc_ids,
            "word": words[repeat_rows],
            "seed": seeds,
            "asks": is_query[repeat_rows],
            "follows": has_earlier,
        }
    )
    for name in carried:
        rows = rows.append_column(
            name,
            [np.frombuffer(b"".join(packed[name].to_numpy()), np.int64)[repeat_rows]],
        )
    return rows.filter(np.repeat(np.logical_or.reduceat(has_earlier, starts), counts))


def _sort_into_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``values``, and the start and length of each run of equal values in that order."""
    order = np.argsort(values)
    starts = _run_starts(values[order])
    return order, starts, np.diff(starts, append=len(values))


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)
