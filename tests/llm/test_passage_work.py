"""Tests that passage search avoids redundant work and that its optimisations are exact, using synthetic texts."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import chaining, passages
from meterhouse.llm.chaining import Match, align_chain, merge_matches
from meterhouse.llm.surroundings import ContextMatcher
from tests.llm.test_passages import (
    MATCHES,
    run_passage_dedupe,
    levenshtein_distance,
    make_numbered_words,
    substitute_words,
)


def spy(monkeypatch, module, name):
    """Wrap a module function and return a list that records the arguments of each subsequent call."""
    calls, original = [], getattr(module, name)

    def wrapper(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(module, name, wrapper)
    return calls


def test_extra_passes_do_not_rescan_texts(spark, monkeypatch):
    passage = make_numbered_words("p", 404)
    call_counts = []
    partner_calls = spy(monkeypatch, passages, "_partners")
    scan_calls = spy(monkeypatch, passages, "map_texts")
    for pass_bytes in (1 << 20, 20_000):
        monkeypatch.setattr(passages, "MIN_PASS_BYTES", pass_bytes)
        results = run_passage_dedupe(
            spark,
            make_numbered_words("a", 150) + passage,
            substitute_words(passage, range(4, 404, 5)),
        )
        assert results[1].n_repeated_words == 404
        call_counts.append((len(partner_calls), len(scan_calls)))
        partner_calls.clear()
        scan_calls.clear()
    assert (
        call_counts[0][0] < call_counts[1][0] and call_counts[0][1] == call_counts[1][1]
    )


@pytest.mark.parametrize("most_hot", [0, 2, 1000])
def test_seed_matches_are_independent_of_hot_seed_limit(spark, monkeypatch, most_hot):
    for name, value in {
        "HOT_SAMPLE_STRIDE": 2,
        "HOT_OCCURRENCES": 8,
        "MAX_HOT_SEEDS": most_hot,
    }.items():
        monkeypatch.setattr(passages, name, value)
    rng = random.Random(0)
    rows = []
    first_seen = {}
    expected = []
    for doc_id in range(-50, 150):
        for position in range(6):
            seed = rng.choice([0, rng.randrange(20), rng.randrange(500)])
            extension_hash = rng.choice([None, 1, rng.randrange(1, 200)])
            rows.append((doc_id, position, seed, extension_hash))
            seed_source, extension_source = (
                first_seen.setdefault(key, (doc_id, position))
                for key in (seed, (seed, extension_hash))
            )
            if extension_hash and extension_source[0] < doc_id:
                expected.append(
                    (doc_id, [extension_source[0], position, extension_source[1], 40])
                )
            elif seed_source[0] < doc_id:
                expected.append((doc_id, [seed_source[0], position, seed_source[1], 8]))
    rng.shuffle(rows)
    matches_df = passages._find_seed_matches(
        spark.createDataFrame(rows, passages.SEEDS_SCHEMA),
        passages.PassageSearchConfig(),
    )
    assert sorted(matches_df.collect()) == sorted(expected)


@given(st.lists(st.integers(0, 3), min_size=20, max_size=60), st.integers(1, 20))
@settings(max_examples=200, deadline=None, database=None)
def test_sliding_argmin_returns_first_minimum(values, window_size):
    windows = np.lib.stride_tricks.sliding_window_view(values, window_size)
    assert (
        passages._sliding_argmin(np.array(values, np.uint64), window_size).tolist()
        == windows.argmin(axis=1).tolist()
    )


@given(
    st.lists(st.tuples(MATCHES.filter(len), MATCHES), min_size=1, max_size=3),
    st.integers(1, 100),
)
@settings(max_examples=200, deadline=None, database=None)
def test_batch_match_merging_equals_sequential_merging(documents, min_span):
    match_lists = [
        [
            [source, *match]
            for source, matches in enumerate(sources)
            for match in matches
        ]
        for sources in documents
    ]
    for sources, merged in zip(
        documents,
        passages._filter_chainable_matches(pa.array(match_lists), min_span),
        strict=True,
    ):
        merged_by_source = defaultdict(list)
        for source, *match in merged:
            merged_by_source[source].append(Match(*match))
        for source, matches in enumerate(sources):
            meets_min_span = (
                matches
                and max(match.end for match in matches) - min(matches).start >= min_span
            )
            assert sorted(merged_by_source[source]) == (
                merge_matches(matches) if meets_min_span else []
            )


def test_edit_distance_matches_levenshtein_for_long_gaps():
    rng = random.Random(0)
    for _ in range(100):
        first, second = (rng.choices(range(5), k=rng.randrange(100)) for _ in range(2))
        assert chaining.edit_distance(first, second) == levenshtein_distance(
            first, second
        )


@pytest.mark.parametrize("min_identity", [0.3, 0.7, 0.8, 0.95])
def test_extension_pruning_does_not_change_alignments(monkeypatch, min_identity):
    rng, pairs = random.Random(0), []
    for _ in range(1000):
        source = rng.choices(range(rng.choice([3, 500])), k=rng.randrange(1, 50))
        weights = [rng.choice([2, 8, 30]), 1, 1, 1]
        edited = [
            new_word
            for word in source[1:]
            for new_word in rng.choices([[word], [], [-1], [-1, word]], weights)[0]
        ]
        pairs.append((source[:1] + edited, source))
    alignments = [align_chain([Match(0, 0, 1)], *pair, min_identity) for pair in pairs]
    monkeypatch.setattr(chaining, "_edits_may_pay", lambda *_: True)
    assert alignments == [
        align_chain([Match(0, 0, 1)], *pair, min_identity) for pair in pairs
    ]


@pytest.mark.parametrize(
    "around",
    [ContextMatcher(40, 0.8), ContextMatcher(25, 0.7), ContextMatcher(150, 0.75)],
)
def test_uint8_passage_check_matches_brute_force_over_all_lengths(around):
    max_edits = around._max_edits
    edit_cost = chaining.compute_edit_cost(around.min_identity)
    rng = np.random.default_rng(0)
    lengths = np.arange(around.reach - max_edits + 1)
    edit_mask = rng.random((2, len(lengths), 100)) < np.linspace(0.1, 0.8, 100) * (
        lengths[:, None] > 0
    )
    left_edits, right_edits = np.minimum(edit_mask.cumsum(axis=1), max_edits + 1)
    n_words = (lengths[:, None] + lengths + around.anchor_words)[:, :, None]
    n_edits = left_edits[:, None] + right_edits
    is_valid = (n_words >= np.maximum(around.min_words, edit_cost * n_edits)) & (
        np.maximum(left_edits[:, None], right_edits) <= max_edits
    )
    expected = is_valid.any(axis=(0, 1)).tolist()
    assert (
        around._make_passage(
            [left_edits.astype(np.uint8), right_edits.astype(np.uint8)]
        ).tolist()
        == expected
    )
    assert 0 < sum(expected) < 100
