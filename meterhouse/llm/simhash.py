"""Near-duplicate detection using SimHash fingerprints and pigeonring similarity search.

The 64 bits are split into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, then some segment
starts a chain whose first ``l`` segments differ in at most ``l * d / m`` bits, for every ``l``. See Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018). The search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, count, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from meterhouse.llm.batches import Columns, with_text_metrics
from meterhouse.llm.frames import (
    join_annotations,
    materialize_lookup,
    deduplicate_by_doc_id,
    store,
)
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.operators.components import connected_components

SHINGLES_PER_BLOCK = 65_535
# Bucket keys are sized so that, on average, at most this many unrelated fingerprints collide on a key.
RANDOM_BUCKET_SIZE = 32


@dataclass(frozen=True)
class SimHash:
    """SimHash over XXH64 hashes of ``shingle_words``-word shingles, with a Hamming threshold of ``max_distance``."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in over half of the shingle hashes as a signed integer, or 0 if there are no words.

        The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``shingle_words``
        words forms a single shingle.
        """
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_BLOCK):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_BLOCK].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


class Pigeonring:
    """Bucket key masks and the chain filter for a pigeonring search with a given maximum Hamming distance."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance < 32:
            raise ValueError("the greatest distance must be from 0 to 31 bits")
        self.max_distance = max_distance
        self.size = 2 * (max_distance + 1)
        boundaries = [64 * segment // self.size for segment in range(self.size + 1)]
        segments = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
        self._chains = [
            segments[start:] + segments[:start] for start in range(self.size)
        ]
        self._prefixes = np.array(
            [list(accumulate(chain)) for chain in self._chains], np.uint64
        )
        # Only the longest prefix per error budget needs checking: if it passes, so do the shorter ones.
        self.lengths = [
            length
            for length in range(1, self.size)
            if self.budget(length) < self.budget(length + 1)
        ]

    def budget(self, length: int) -> int:
        """Return the error budget: the number of bits that may differ in a chain's first ``length`` segments."""
        return length * self.max_distance // self.size

    def key_length(self, n_fingerprints: int) -> int:
        """Choose the chain prefix length for bucket keys.

        A longer prefix produces more and longer keys, but does not change which fingerprints match.
        """
        lengths = self.lengths[1:] + [self.size]
        key_bits = {
            length: (length - self.budget(length)) * 64 / self.size
            for length in lengths
        }
        return next(
            (
                n
                for n in lengths
                if n_fingerprints <= RANDOM_BUCKET_SIZE * 2 ** key_bits[n]
            ),
            self.size,
        )

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` pairs. A chain within its budgets matches under at least one mask for its start."""
        patterns = [
            differing
            for differing in combinations(range(length), self.budget(length))
            if all(
                n_errors <= self.budget(position + 1)
                for n_errors, position in enumerate(differing, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    chain[position]
                    for position in range(length)
                    if position not in differing
                ),
            )
            for start, chain in enumerate(self._chains)
            for differing in patterns
        ]

    def close(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the XORed pairs that pass both the chain filter and the full Hamming check."""
        candidates = np.arange(len(differences))
        for length in self.lengths:
            distances = np.bitwise_count(
                differences[candidates] & self._prefixes[starts[candidates], length - 1]
            )
            candidates = candidates[distances <= self.budget(length)]
        return candidates[
            np.bitwise_count(differences[candidates]) <= self.max_distance
        ]


def near_duplicate_groups(
    documents: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Null and empty texts get fingerprint 0, which is matched like any other. Rows are deduplicated by id, keeping the
    maximum text. A row with a null id creates no edges, and is assigned a component only if another row has an
    identical fingerprint. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_components(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), method
    )


def drop_near_duplicates(
    documents: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Keep the lowest-id document in each group from :func:`near_duplicate_groups`, plus all rows with a null id."""
    documents = deduplicate_by_doc_id(documents)
    duplicates = (
        _compute_components(documents, method)
        .filter("doc_id != component_id")
        .select("doc_id", "component_id")
    )
    annotated, component_col = join_annotations(
        documents, materialize_lookup(duplicates)
    )
    return annotated.filter(col(component_col).isNull()).drop(component_col)


def link_fingerprints(
    nodes: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges that connect nodes with fingerprints within ``max_distance``, directly or transitively.

    Each fingerprint is assigned to one bucket per probe. To handle skew, a bucket larger than ``tile_size`` is hashed
    into slices, and each pair of slices forms a tile. This spreads a large cluster of near-duplicates across tasks
    while still comparing every pair. Each tile emits a spanning forest rather than all matching pairs.
    """
    ring = Pigeonring(max_distance)
    starts, masks = zip(*ring.probes(ring.key_length(nodes.count())))
    signed_masks = array(
        *(
            lit(mask).cast("long")
            for mask in np.array(masks, np.uint64).view(np.int64).tolist()
        )
    )
    probed = nodes.select(
        "node", "fingerprint", posexplode(signed_masks).alias("probe", "mask")
    )
    keyed = probed.select(
        "node",
        "fingerprint",
        "probe",
        col("fingerprint").bitwiseAND(col("mask")).alias("key"),
    )

    sizes = keyed.groupBy("probe", "key").agg(
        ceil(F.count("*") / tile_size).alias("slices")
    )
    sliced = keyed.join(
        materialize_lookup(sizes.filter("slices > 1")), ["probe", "key"], "left"
    ).fillna({"slices": 1})
    row_slice = pmod(xxhash64("fingerprint"), col("slices"))
    other_slice = col("other")
    tiled = sliced.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    ).select(
        "node",
        "fingerprint",
        "probe",
        xxhash64(
            "key", least(row_slice, other_slice), greatest(row_slice, other_slice)
        ).alias("tile"),
    )

    def build_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, fingerprints, probes, _), ends in _rebatch_by_tile(batches):
            roots = _spanning_forest(
                ring, fingerprints.view(np.uint64), np.array(starts)[probes], ends
            )
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                [ids[linked], ids[roots[linked]]], ["node", "neighbour"]
            )

    by_tile = tiled.repartition("probe", "tile").sortWithinPartitions(
        "tile", "probe", "node"
    )
    return by_tile.mapInArrow(build_tile_edges, "node long, neighbour long")


def _compute_components(documents: DataFrame, method: SimHash) -> DataFrame:
    def fingerprint_batch(texts: list[bytes]) -> Columns:
        return {"fingerprint": [method.fingerprint(text) for text in texts]}

    rows = documents.select(col("doc_id").cast("long"), "text")
    hashed = store(
        with_text_metrics(rows, fingerprint_batch, "fingerprint long").drop("text")
    )
    # Deduplicate identical fingerprints into one node so that exact duplicates add no comparisons.
    nodes = store(
        hashed.filter("doc_id is not null")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    roots = broadcast_if_small(
        connected_components(link_fingerprints(nodes, method.max_distance))
    )
    with_roots = hashed.join(broadcast_if_small(nodes), "fingerprint", "left").join(
        roots, "node", "left"
    )
    return with_roots.select(
        "doc_id", "fingerprint", coalesce("root", "node").alias("component_id")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding the columns and the end offset of each row's tile."""
    pending = np.empty((4, 0), np.int64)
    for batch in batches:
        columns = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        ends = np.flatnonzero((columns[2:, 1:] != columns[2:, :-1]).any(axis=0)) + 1
        last_boundary = ends[-1] if len(ends) else 0
        yield columns[:, :last_boundary], np.repeat(ends, np.diff(ends, prepend=0))
        pending = columns[:, last_boundary:]
    yield pending, np.full(pending.shape[1], pending.shape[1])


def _spanning_forest(
    ring: Pigeonring, fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each row's root: the first row connected to it in its tile. Step ``n`` compares rows ``n`` apart."""
    roots = np.arange(len(ends))
    active = np.arange(len(ends))
    for step in count(1):
        active = active[active + step < ends[active]]
        if not len(active):
            return roots
        unmerged = active[roots[active] != roots[active + step]]
        linked = unmerged[
            ring.close(
                fingerprints[unmerged] ^ fingerprints[unmerged + step], starts[unmerged]
            )
        ]
        pairs = np.stack([linked, linked + step])
        while (roots[pairs[0]] != roots[pairs[1]]).any():
            np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
