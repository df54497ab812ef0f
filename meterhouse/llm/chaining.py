"""Collinear chaining of exact matches between two texts, and word-level alignment of the chains.

Chaining follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison" (2005), with L1 gap
costs. Alignments are extended at both ends with the greedy algorithm of Zhang et al. (2000). Edit distances across
gaps use the bit-vector algorithm of Myers (1999).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from math import ceil
from typing import NamedTuple

# Stop extending an alignment after this many consecutive edits that fail to reach the best score.
EXTENSION_PATIENCE = 4


class Match(NamedTuple):
    """An exact match of ``length`` words at word offset ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A word range in a text, the aligned range in its source, and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries. Ranks are 1-based."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._tree = [min_value] * (size + 1)

    def offer(self, rank: int, value: tuple) -> None:
        while rank < len(self._tree):
            self._tree[rank] = max(self._tree[rank], value)
            rank += rank & -rank

    def up_to(self, rank: int) -> tuple:
        prefix_max = self._tree[0]
        while rank:
            prefix_max = max(prefix_max, self._tree[rank])
            rank -= rank & -rank
        return prefix_max


def merge_matches(matches: Iterable[Match]) -> list[Match]:
    """Merge overlapping or adjacent matches on the same diagonal and return the result in text order."""
    merged: list[Match] = []
    for match in sorted(
        matches, key=lambda match: (match.start - match.source_start, match.start)
    ):
        last = merged[-1] if merged else None
        if (
            last
            and match.start <= last.end
            and match.start - last.start == match.source_start - last.source_start
        ):
            merged[-1] = Match(
                last.start, last.source_start, max(last.end, match.end) - last.start
            )
        else:
            merged.append(match)
    return sorted(merged)


def chain_scores(matches: Sequence[Match], gap_cost: float) -> list[tuple[float, int]]:
    """Return the score of the best chain ending at each match, and the index of that match's predecessor (or -1).

    ``matches`` must be sorted. A chain advances in both texts. Its score is the number of matched words minus
    ``gap_cost`` for each word skipped in either text.
    """
    source_ends = sorted(match.source_end for match in matches)
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    score_tree = MaxFenwickTree(len(matches), (float("-inf"), -1))
    scores: list[tuple[float, int]] = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            predecessor = matches[index]
            adjusted_score = scores[index][0] + gap_cost * (
                predecessor.end + predecessor.source_end
            )
            score_tree.offer(
                bisect_right(source_ends, predecessor.source_end),
                (adjusted_score, index),
            )
        adjusted_score, index = score_tree.up_to(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append((match.length + gain, index) if gain > 0 else (match.length, -1))
    return scores


def collinear_chains(
    matches: Iterable[Match], gap_cost: float, max_gap: int
) -> list[list[Match]]:
    """Assign each match to one chain, highest-scoring first, splitting chains at gaps over ``max_gap`` words."""
    matches = merge_matches(matches)
    scores = chain_scores(matches, gap_cost)
    unassigned, chains = set(range(len(matches))), []
    for index in sorted(unassigned, key=lambda index: -scores[index][0]):
        successor = None
        while index in unassigned:
            unassigned.remove(index)
            match = matches[index]
            if (
                not successor
                or max(
                    successor.start - match.end,
                    successor.source_start - match.source_end,
                )
                > max_gap
            ):
                chains.append([])
            chains[-1].append(match)
            successor, index = match, scores[index][1]
    return [chain[::-1] for chain in chains]


def compute_edit_cost(min_identity: float) -> float:
    """Return the penalty per edit, in words, rounded down to a binary fraction so that floating-point sums are exact."""
    return int(2**20 / (1 - min_identity) + 1e-3) / 2**20


def align_chain(
    chain: Sequence[Match], words: list, source: list, min_identity: float
) -> list[Alignment]:
    """Return the local alignments along ``chain`` in which at least ``min_identity`` of the ``words`` need no edit.

    Matches are verified first. Neighbouring alignments are merged across a gap if the result scores at least as high
    as each does alone. Each alignment is then extended at both ends, provided this does not lower its score.
    """
    edit_cost = compute_edit_cost(min_identity)

    def score(alignment: Alignment) -> float:
        return alignment.end - alignment.start - edit_cost * alignment.edits

    alignments: list[Alignment] = []
    for match in chain:
        if (
            words[match.start : match.end]
            != source[match.source_start : match.source_end]
        ):
            continue
        right = Alignment(
            match.start, match.end, match.source_start, match.source_end, 0
        )
        while alignments:
            left = alignments[-1]
            gap = edit_distance(
                words[left.end : right.start],
                source[left.source_end : right.source_start],
            )
            merged = left._replace(
                end=right.end,
                source_end=right.source_end,
                edits=left.edits + gap + right.edits,
            )
            if score(merged) < max(score(left), score(right)):
                break
            alignments.pop()
            right = merged
        alignments.append(right)
    return [
        _extend_alignment(alignment, words, source, edit_cost)
        for alignment in alignments
    ]


def edit_distance(first: Sequence, second: Sequence) -> int:
    """Return the Levenshtein distance: the minimum number of insertions, deletions and substitutions."""
    position_masks: dict = {}
    for position, item in enumerate(first):
        position_masks[item] = position_masks.get(item, 0) | 1 << position
    # Each column of the distance matrix is encoded as two bit vectors, marking its +1 and -1 vertical deltas.
    row_mask = (1 << len(first)) - 1
    vert_pos, vert_neg = row_mask, 0
    for item in second:
        match_mask = position_masks.get(item, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & row_mask
        vert_neg = horiz_pos & diag_zero & row_mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def aligned_source_length(words: Sequence, source: Sequence, edits: int) -> int:
    """Return the length of the ``source`` prefix that aligns to all of ``words``.

    Assumes an alignment exists that uses ``edits`` edits and ends in a matching word.
    """
    if not words:
        return 0
    wavefront = next(
        islice(
            _wavefronts(words, range(len(words)), source, range(len(source))),
            edits,
            None,
        )
    )
    diagonals = [
        diag
        for diag, offset in wavefront.items()
        if offset == len(words) and offset + diag > 0
    ]
    return len(words) + min(
        (diag for diag in diagonals if source[len(words) + diag - 1] == words[-1]),
        key=abs,
    )


def _extend_alignment(
    alignment: Alignment, words: list, source: list, edit_cost: float
) -> Alignment:
    def find_best_extension(
        places: range, source_places: range
    ) -> tuple[int, int, int]:
        wavefronts = _wavefronts(words, places, source, source_places)
        exact_length = next(wavefronts)[0]
        best_score = exact_length
        best = (exact_length, exact_length, 0)
        if not _edits_may_pay(
            words,
            places[exact_length:],
            source,
            source_places[exact_length:],
            edit_cost,
        ):
            return best
        for edits, wavefront in enumerate(wavefronts, 1):
            diag = max(wavefront, key=lambda diag: (wavefront[diag], -abs(diag)))
            if wavefront[diag] - edit_cost * edits >= best_score:
                best_score = wavefront[diag] - edit_cost * edits
                best = (wavefront[diag], wavefront[diag] + diag, edits)
            if edits >= best[2] + EXTENSION_PATIENCE:
                break
        return best

    start, end, source_start, source_end, edits = alignment
    bwd = find_best_extension(range(start - 1, -1, -1), range(source_start - 1, -1, -1))
    fwd = find_best_extension(range(end, len(words)), range(source_end, len(source)))
    return Alignment(
        start - bwd[0],
        end + fwd[0],
        source_start - bwd[1],
        source_end + fwd[1],
        edits + bwd[2] + fwd[2],
    )


def _edits_may_pay(
    words: list, places: range, source: list, source_places: range, edit_cost: float
) -> bool:
    """Check whether up to ``EXTENSION_PATIENCE`` edits could extend an alignment without lowering its score.

    This is an optimistic bound: any word that occurs nearby in the source is assumed to need no edit.
    """
    lookahead = ceil(EXTENSION_PATIENCE * edit_cost)
    nearby_words = {
        source[index] for index in source_places[: lookahead + EXTENSION_PATIENCE]
    }
    is_missing = [words[index] not in nearby_words for index in places[:lookahead]]
    min_lengths = (
        (edits, ceil(edits * edit_cost)) for edits in range(1, EXTENSION_PATIENCE + 1)
    )
    return any(
        length <= len(is_missing) and sum(is_missing[:length]) <= edits
        for edits, length in min_lengths
    )


def _wavefronts(
    words: Sequence, places: range, source: Sequence, source_places: range
) -> Iterator[dict[int, int]]:
    """Yield the wavefront for 0, 1, 2... edits, as a mapping of each diagonal to its furthest-reaching offset.

    ``places`` and ``source_places`` are the word indices to align. The offset is the number of text words aligned,
    and the diagonal is the number of source words consumed minus that offset.
    """
    start_offsets = {0: 0}
    while True:
        wavefront = {}
        for diag, offset in start_offsets.items():
            max_offset = min(len(places), len(source_places) - diag)
            offset = min(offset, max_offset)
            if offset >= max(0, -diag):
                while (
                    offset < max_offset
                    and words[places[offset]] == source[source_places[offset + diag]]
                ):
                    offset += 1
                wavefront[diag] = offset
        yield wavefront
        start_offsets = {}
        for diag, offset in wavefront.items():
            for next_diag, next_offset in (
                (diag - 1, offset + 1),
                (diag, offset + 1),
                (diag + 1, offset),
            ):
                start_offsets[next_diag] = max(
                    start_offsets.get(next_diag, 0), next_offset
                )
