"""Vectorized context matching to determine whether a shared anchor is part of a shared passage.

A *context* is a row of word codes centred on the anchor. Positions beyond the text are padded with ``OUTSIDE``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from meterhouse.llm.chaining import Alignment, compute_edit_cost, aligned_source_length
from meterhouse.llm.words import HASH_BASE, prefix_sums

# Padding must not match padding, so ``OUTSIDE`` is replaced with ``UNMATCHED`` on the query side of a comparison.
OUTSIDE, UNMATCHED, FIRST_CODE = 0, 1, 2
# Above this many candidate sources per query, an inverted word index is faster than aligning against each one.
SMALL_CANDIDATE_COUNT = 64
PAIRS_AT_ONCE = 4096
ASKERS_AT_ONCE = 512
CANDIDATES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class ContextMatcher:
    """Finds all shared passages of ``min_words`` to ``2 * min_words`` words that start and end on a matching word."""

    min_words: int
    min_identity: float

    @cached_property
    def anchor_words(self) -> int:
        """The largest anchor length for which every passage has more whole, non-overlapping anchors than edits."""
        sizes = range(1, self.min_words + 1)
        return max(
            size
            for size in sizes
            if all((n - size + 1) // size > limit for n, limit in self._edits.items())
        )

    @cached_property
    def reach(self) -> int:
        """The number of context words on each side of the anchor."""
        return 2 * self.min_words - self.anchor_words + self._max_edits

    @cached_property
    def width(self) -> int:
        """The total number of words in a context."""
        return 2 * self.reach + self.anchor_words

    def may_lie_in_passage(self, anchors: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Return a mask of the ``anchors`` that could be part of a shared passage.

        ``shared`` holds the sorted positions of the n-grams (of ``anchor_words`` words) that occur in other texts,
        including the anchors. Any other n-gram requires an edit.
        """
        if not len(anchors):
            return np.zeros(0, bool)
        left = self._furthest(-anchors, -shared[::-1])
        right = self._furthest(anchors, shared)
        is_viable = np.zeros(len(anchors), bool)
        right_edits = np.arange(len(right))[:, None]
        for left_edits, left_lengths in enumerate(left):
            min_lengths = np.maximum(
                self.min_words,
                compute_edit_cost(self.min_identity) * (left_edits + right_edits),
            )
            is_viable |= (left_lengths + self.anchor_words + right >= min_lengths).any(
                axis=0
            )
        return is_viable

    def first_partners(
        self,
        contexts: np.ndarray,
        queries: np.ndarray,
        sources: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """For each row in ``queries``, return the first row in its ``sources[start:end]`` sharing a passage, or -1."""
        query_ctx = np.maximum(contexts[queries], UNMATCHED)
        source_ctx = contexts[sources]
        # Prefilter on the low byte of each code: it is faster to compare and cannot cause false negatives.
        low_bytes = query_ctx.astype(np.uint8), source_ctx.astype(np.uint8)
        checks = [
            (self._may_share_passage, *low_bytes),
            (self._share_passage, query_ctx, source_ctx),
        ]
        first_matches = np.full(len(queries), len(sources))
        for query_idx, source_idx in self._candidates(
            query_ctx, source_ctx, starts, ends
        ):
            # Check the earliest sources first, so queries in a large near-duplicate cluster finish after a few pairs.
            for batch in _iter_query_batches(query_idx):
                batch = batch[source_idx[batch] < first_matches[query_idx[batch]]]
                for check, words, source in checks:
                    chunks = [
                        batch[offset : offset + PAIRS_AT_ONCE]
                        for offset in range(0, len(batch), PAIRS_AT_ONCE)
                    ]
                    passed = [
                        pairs[check(words[query_idx[pairs]], source[source_idx[pairs]])]
                        for pairs in chunks
                    ]
                    batch = np.concatenate([batch[:0], *passed])
                np.minimum.at(first_matches, query_idx[batch], source_idx[batch])
        return np.append(sources, -1)[first_matches]

    def align(
        self, words: list, start: int, source: list, source_start: int
    ) -> Alignment | None:
        """Return the highest-scoring alignment around the anchor at ``start`` and ``source_start``, or ``None``."""
        codes: dict = {}

        def encode_context(text: list, anchor: int, pad_code: int) -> np.ndarray:
            positions = range(
                anchor - self.reach, anchor + self.anchor_words + self.reach
            )
            encoded = {
                i: codes.setdefault(text[i], FIRST_CODE + len(codes))
                for i in positions
                if 0 <= i < len(text)
            }
            return np.array([[encoded.get(i, pad_code) for i in positions]])

        end = start + self.anchor_words
        source_end = source_start + self.anchor_words
        edits = self._side_edits(
            encode_context(words, start, UNMATCHED),
            encode_context(source, source_start, OUTSIDE),
        )
        scores = self._worth(edits[0]) + self.anchor_words + self._worth(edits[1]).T
        lengths = np.indices(scores.shape).sum(axis=0) + self.anchor_words
        scores[lengths < self.min_words] = -1
        if scores.max() < 0 or words[start:end] != source[source_start:source_end]:
            return None
        left, right = divmod(
            int(np.where(scores == scores.max(), lengths, 0).argmax()), len(scores)
        )
        left_edits = int(edits[0][left, 0])
        right_edits = int(edits[1][right, 0])
        source_start -= aligned_source_length(
            words[start - left : start][::-1], source[:source_start][::-1], left_edits
        )
        source_end += aligned_source_length(
            words[end : end + right], source[source_end:], right_edits
        )
        return Alignment(
            start - left,
            end + right,
            source_start,
            source_end,
            left_edits + right_edits,
        )

    @cached_property
    def _edits(self) -> dict[int, int]:
        """The maximum number of edits allowed for each passage length."""
        return {
            n: int(n / compute_edit_cost(self.min_identity))
            for n in range(self.min_words, 2 * self.min_words + 1)
        }

    @cached_property
    def _max_edits(self) -> int:
        return max(self._edits.values())

    @cached_property
    def _edit_cost(self) -> np.number:
        """The cost of one edit, in the narrowest dtype that keeps summed scores exact."""
        cost = compute_edit_cost(self.min_identity)
        return (
            np.int16(cost)
            if cost.is_integer() and 8 * cost * self.width < 1 << 15
            else np.float64(cost)
        )

    @cached_property
    def _sides(self) -> tuple[slice, slice]:
        return slice(self.reach - 1, None, -1), slice(-self.reach, None)

    def _furthest(self, anchors: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Return each anchor's maximum extension in words for each edit count, placing edits as late as possible."""
        run_ends = np.flatnonzero(np.diff(shared, append=shared[-1]) != 1)
        next_unshared = np.repeat(shared[run_ends] + 1, np.diff(run_ends, prepend=-1))
        extensions = np.empty((self._max_edits + 1, len(anchors)), np.int32)
        starts = anchors
        for lengths in extensions:
            idx = np.minimum(np.searchsorted(shared, starts), len(shared) - 1)
            ends = (
                np.where(shared[idx] == starts, next_unshared[idx], starts)
                + self.anchor_words
                - 1
            )
            lengths[:] = np.minimum(
                ends - anchors - self.anchor_words, self.reach - self._max_edits
            )
            starts = ends + 1
        return extensions

    def _candidates(
        self,
        queries: np.ndarray,
        sources: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted candidate pairs of query and source row indices, including every pair that shares a passage."""
        counts = ends - starts
        small = np.flatnonzero(counts <= SMALL_CANDIDATE_COUNT)
        large = np.flatnonzero(counts > SMALL_CANDIDATE_COUNT)
        yield np.repeat(small, counts[small]), _concat_ranges(
            starts[small], counts[small]
        )
        if not len(large):
            return
        bucket_ends = np.zeros(len(sources), np.int64)
        np.maximum.at(bucket_ends, starts[large], ends[large])
        bucket_starts = np.flatnonzero(bucket_ends)
        sizes = bucket_ends[bucket_starts] - bucket_starts
        rows = _concat_ranges(bucket_starts, sizes)
        row_mask = (1 << len(sources).bit_length()) - 1
        index = self._word_keys(
            sources[rows], np.repeat(bucket_starts, sizes), self.reach
        )
        index &= ~row_mask
        index |= rows[:, None]
        index = _drop_consecutive_duplicates(index.ravel())
        index.sort()
        index = _drop_consecutive_duplicates(index)
        pending = []
        for offset in range(0, len(large), ASKERS_AT_ONCE):
            batch = large[offset : offset + ASKERS_AT_ONCE]
            keys = (
                self._word_keys(
                    queries[batch], starts[batch], self.reach - self._max_edits
                )
                & ~row_mask
            )
            entries, hits = _search_ranges(index, keys, keys | ends[batch, None])
            hits[hits > self._rarity_needed(hits)[:, None]] = 0
            hits[:, 1:][keys[:, 1:] == keys[:, :-1]] = 0
            use_full_scan = (hits.sum(axis=1) >= counts[batch]) | (
                self.anchor_words >= self.min_words
            )
            hits[use_full_scan], scan_idx = 0, batch[use_full_scan]
            query_idx = np.concatenate(
                [
                    np.repeat(batch, hits.sum(axis=1)),
                    np.repeat(scan_idx, counts[scan_idx]),
                ]
            )
            source_idx = [
                index[_concat_ranges(entries.ravel(), hits.ravel())] & row_mask,
                _concat_ranges(starts[scan_idx], counts[scan_idx]),
            ]
            pending.append(
                _drop_consecutive_duplicates(
                    np.sort(query_idx * len(sources) + np.concatenate(source_idx))
                )
            )
            if sum(map(len, pending)) >= CANDIDATES_AT_ONCE or batch[-1] == large[-1]:
                yield np.divmod(np.concatenate(pending), len(sources))
                pending = []

    def _word_keys(
        self, contexts: np.ndarray, bucket_ids: np.ndarray, length: int
    ) -> np.ndarray:
        """Hash the ``length`` words on each side of the anchor, nearest first, each with its side and bucket id."""
        keys = np.stack(
            [contexts[:, side][:, :length] for side in self._sides],
            axis=1,
            dtype=np.int64,
        ).view(np.uint64)
        keys |= (2 * bucket_ids[:, None] + np.arange(2)).astype(np.uint64)[
            :, :, None
        ] << 32
        keys *= np.uint64(HASH_BASE)
        return keys.view(np.int64).reshape(len(contexts), -1)

    def _rarity_needed(self, hits: np.ndarray) -> np.ndarray:
        """Return a frequency threshold per query such that words with more ``hits`` cannot form a passage alone.

        Any match must then contain one of the query's rarer words, so only those need to be looked up.
        """
        limits = np.zeros(len(hits), np.int64)
        pending = np.arange(len(hits))
        limit = 0
        while len(pending):
            limits[pending], is_frequent = limit, np.ascontiguousarray(
                (hits[pending] > limit).T
            )
            pending = pending[
                is_frequent.any(axis=0)
                & self._may_match_enough(np.split(is_frequent, 2))
            ]
            limit = 2 * limit + 1
        return limits

    def _may_share_passage(self, words: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Cheaply prefilter for :meth:`_share_passage`, matching each word against any source word within the band."""
        max_edits, matches = self._max_edits, []
        for side in self._sides:
            query_side = np.ascontiguousarray(
                words[:, side].T[: self.reach - max_edits]
            )
            source_side = np.pad(
                np.ascontiguousarray(source[:, side].T), ((max_edits, 0), (0, 0))
            )
            matches.append(np.zeros(query_side.shape, bool))
            for shift in range(2 * max_edits + 1):
                matches[-1] |= (
                    query_side == source_side[shift : shift + len(query_side)]
                )
        return self._may_match_enough(matches)

    def _may_match_enough(self, matches: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the columns that form a passage if only the unmatched words on each side cost an edit."""
        max_edits = self._max_edits
        dtype = np.min_scalar_type(2 * self.reach + self.anchor_words)
        edits = [_running_counts(~side, dtype) for side in matches]
        valid_ends = [
            side & (edit_counts[1:] <= max_edits)
            for side, edit_counts in zip(matches, edits)
        ]
        n_matched = sum(
            side.view(np.uint8).sum(axis=0, dtype=dtype) for side in valid_ends
        )
        is_viable = (
            n_matched + self.anchor_words
            >= self.min_words - self._edits[self.min_words]
        )
        for side, edit_counts in zip(valid_ends, edits):
            np.maximum(
                edit_counts[1:],
                (~side).view(np.uint8) * dtype.type(max_edits + 1),
                out=edit_counts[1:],
            )
        if is_viable.any():
            is_viable &= self._make_passage(edits)
        return is_viable

    def _share_passage(self, words: np.ndarray, source: np.ndarray) -> np.ndarray:
        return self._make_passage(self._side_edits(words, source))

    def _make_passage(self, side_edits: list[np.ndarray]) -> np.ndarray:
        left_scores, right_scores = map(self._worth, side_edits)
        for longer, shorter in pairwise(right_scores[::-1]):
            np.maximum(shorter, longer, out=shorter)
        min_right_lengths = np.maximum(
            self.min_words - self.anchor_words - np.arange(len(left_scores)), 0
        )
        return (left_scores + self.anchor_words + right_scores[min_right_lengths]).max(
            axis=0
        ) >= 0

    def _side_edits(self, words: np.ndarray, source: np.ndarray) -> list[np.ndarray]:
        query_sides, source_sides = (
            np.hstack([ctx[:, side].T for side in self._sides])
            for ctx in (words, source)
        )
        return np.hsplit(
            _prefix_edit_distances(query_sides, source_sides, self._max_edits), 2
        )

    def _worth(self, edits: np.ndarray) -> np.ndarray:
        """Score each prefix as its length minus its edit cost. Exceeding the edit limit also costs a context width."""
        dtype = type(self._edit_cost)
        scores = np.arange(len(edits), dtype=dtype)[:, None] - edits * self._edit_cost
        scores -= (edits > self._max_edits).view(np.uint8) * dtype(self.width)
        return scores


def _running_counts(flags: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return per-column prefix sums of ``flags``, starting at 0. Adding whole rows is faster than ``cumsum``."""
    counts = np.zeros((len(flags) + 1, flags.shape[1]), dtype)
    for previous, row, current in zip(counts, flags.view(np.uint8), counts[1:]):
        np.add(previous, row, out=current)
    return counts


def _prefix_edit_distances(
    words: np.ndarray, source: np.ndarray, max_edits: int
) -> np.ndarray:
    """Compute the banded edit distance for every prefix of each column, requiring alignments to end on a match.

    Prefixes with no such alignment within ``max_edits`` get a value greater than ``max_edits``.
    """
    length, active, sentinel = (
        len(words) - max_edits,
        np.arange(words.shape[1]),
        max_edits + 1,
    )
    dtype = np.min_scalar_type(length + 3 * sentinel).type
    words, source = np.ascontiguousarray(words), np.pad(
        np.ascontiguousarray(source), ((max_edits, 0), (0, 0))
    )
    distances, band = (
        np.full((rows, len(active)), sentinel, dtype)
        for rows in (length + 1, 2 * max_edits + 1)
    )
    distances[0], band[max_edits:] = 0, np.arange(sentinel)[:, None]
    for i in range(length):
        mismatches = (source[i : i + len(band)] != words[i]).view(np.uint8)
        distances[i + 1, active] = (band + mismatches * dtype(sentinel)).min(axis=0)
        previous_band, band = band, band + mismatches
        np.minimum(band[:-1], previous_band[1:] + 1, out=band[:-1])
        for gap in (1 << bit for bit in range(max_edits.bit_length())):
            np.minimum(band[gap:], band[:-gap] + gap, out=band[gap:])
        is_viable = band.min(axis=0) <= max_edits
        if not is_viable.any():
            break
        if 4 * np.count_nonzero(is_viable) < len(active):
            active, band, words, source = (
                arr.compress(is_viable, axis=-1)
                for arr in (active, band, words, source)
            )
    return distances


def _search_ranges(
    index: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value range's start offset and entry count in a sorted ``index``. Lookups are sorted for speed."""
    order = np.argsort(lows, axis=None)
    starts, ends = np.empty((2, lows.size), np.int64)
    starts[order], ends[order] = (
        np.searchsorted(index, bounds.ravel()[order]) for bounds in (lows, highs)
    )
    return starts.reshape(lows.shape), (ends - starts).reshape(lows.shape)


def _iter_query_batches(queries: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of indices into the sorted ``queries``, taking exponentially more entries per query each time."""
    starts = np.flatnonzero(np.diff(queries, prepend=-1))
    remaining = np.diff(starts, append=len(queries))
    size = 16
    while len(starts):
        yield _concat_ranges(starts, np.minimum(remaining, size))
        starts = starts[remaining > size] + size
        remaining = remaining[remaining > size] - size
        size = 4 * size


def _drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    """Return ``values`` with consecutive duplicates removed."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = prefix_sums(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
