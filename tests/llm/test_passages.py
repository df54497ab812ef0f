"""Tests for repeated passage detection, match chaining and alignment."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import passages, queries
from meterhouse.llm.chaining import (
    Match,
    align_chain,
    chain_scores,
    collinear_chains,
    edit_distance,
    merge_matches,
)
from meterhouse.llm.passages import find_repeated_passages, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)

MATCHES = st.lists(
    st.builds(Match, st.integers(0, 150), st.integers(0, 150), st.integers(1, 12)),
    max_size=25,
)


def levenshtein_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def make_numbered_words(prefix, n_words):
    return [f"{prefix}{number}" for number in range(n_words)]


def run_passage_dedupe(spark, *texts):
    return collect_by_id(
        remove_repeated_passages(documents(spark, map(" ".join, texts)))
    )


def substitute_words(words, positions):
    return [
        f"{word}-edited" if i in positions else word for i, word in enumerate(words)
    ]


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
@settings(max_examples=500, deadline=None, database=None)
def test_wavefront_edit_distance_matches_levenshtein(left, right):
    assert edit_distance(left, right) == levenshtein_distance(left, right)


@given(MATCHES)
@settings(max_examples=300, deadline=None, database=None)
def test_fenwick_tree_chain_scores_match_brute_force(matches):
    merged, expected = merge_matches(matches), []
    for match in merged:
        gaps = [
            (match.start - other.end, match.source_start - other.source_end)
            for other in merged
        ]
        candidate_scores = [
            score - 0.25 * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= 0
        ]
        expected.append(match.length + max([0, *candidate_scores]))
    assert [score for score, _ in chain_scores(merged, 0.25)] == pytest.approx(expected)
    assert (
        sorted(
            match for chain in collinear_chains(matches, 0.25, 20) for match in chain
        )
        == merged
    )


def test_align_chain_rejects_match_with_different_words():
    assert (
        align_chain(
            [Match(0, 0, 8)],
            make_numbered_words("a", 8),
            make_numbered_words("b", 8),
            0.8,
        )
        == []
    )


def test_sample_dedupe_finds_all_50_word_repeats_without_false_alignments(
    spark, sample, sample_texts
):
    results = collect_by_id(queries.dedupe_passages(spark, sample))
    words = {
        doc_id: text.encode().lower().split() for doc_id, text in sample_texts.items()
    }
    first_doc_by_hash = {}
    repeat_starts = defaultdict(list)
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[doc_id][i : i + 50])), doc_id
                )
                < doc_id
            ):
                repeat_starts[doc_id].append(i)
    assert repeat_starts and set(results) == set(words)
    for doc_id, row in results.items():
        covered = {
            i
            for start, length, *_ in row.passages
            for i in range(start, start + length)
        }
        assert all(
            covered.issuperset(range(i + 10, i + 40)) for i in repeat_starts[doc_id]
        )
        assert row.text.encode().lower().split() == [
            word for i, word in enumerate(words[doc_id]) if i not in covered
        ]
        for (
            start,
            length,
            source_id,
            source_start,
            source_length,
            edits,
        ) in row.passages:
            span = words[doc_id][start : start + length]
            source_span = words[source_id][source_start : source_start + source_length]
            assert (
                source_id < doc_id
                and length >= 40
                and edit_distance(span, source_span) <= edits <= 0.2 * length
            )


def test_edited_passage_is_fully_aligned_and_removed(spark):
    passage = make_numbered_words("é", 160)
    edited = [*passage[:7], "x", *passage[8:40], "new", "words", *passage[40:70]]
    edited += [*passage[73:105], "y", *passage[106:135], *passage[136:]]
    results = run_passage_dedupe(
        spark,
        make_numbered_words("a", 90) + passage,
        ["Before", *edited, "After"],
        make_numbered_words("b", 99),
        passage[:39],
    )
    assert (
        results[1].passages == [(1, len(edited), 0, 90, 160, 8)]
        and results[1].text == "Before  After"
    )
    assert [results[doc_id].n_repeated_words for doc_id in range(4)] == [
        0,
        len(edited),
        0,
        0,
    ]


def test_detects_passage_with_evenly_spaced_edits(spark):
    cases = [(step, offset) for step in (5, 6, 8, 10) for offset in range(4)]
    texts = []
    for step, offset in cases:
        passage = make_numbered_words(f"p{step}-{offset}-", 9 * step - 1)
        texts += [
            passage,
            ["before"] * offset
            + substitute_words(passage, range(step - 1, len(passage), step)),
        ]
    results = run_passage_dedupe(spark, *texts)
    for case, (step, offset) in enumerate(cases):
        assert results[2 * case + 1].passages == [
            (offset, 9 * step - 1, 2 * case, 0, 9 * step - 1, 8)
        ]


def test_detects_all_passages_found_by_brute_force(spark):
    rng, texts = random.Random(0), []
    for case in range(400):
        passage = make_numbered_words(f"p{case}-", rng.choice([40, 45, 60, 80, 120]))
        edited = list(passage)
        edit_positions = rng.sample(
            range(1, len(passage) - 1),
            int(len(passage) * rng.choice([0.1, 0.15, 0.2, 0.25])),
        )
        for i in sorted(edit_positions, reverse=True):
            edited[i : i + 1] = rng.choice(
                [["other"], ["other"], [], ["extra", passage[i]]]
            )
        texts += [passage, edited]
    results = run_passage_dedupe(spark, *texts)
    expected = set()
    for doc_id in range(1, len(texts), 2):
        words = texts[doc_id]
        source_words = texts[doc_id - 1]
        if len(words) >= max(40, 5 * levenshtein_distance(words, source_words)):
            expected.add(doc_id)
        for start, length, source_id, source_start, source_length, edits in results[
            doc_id
        ].passages:
            distance = edit_distance(
                words[start : start + length],
                source_words[source_start : source_start + source_length],
            )
            assert (
                source_id == doc_id - 1
                and length >= 40
                and distance <= edits <= length / 5
            )
    assert len(expected) > 200 and len(
        {doc_id for doc_id in expected if results[doc_id].passages}
    ) == len(expected)


def test_detects_reordered_passages(spark):
    first = make_numbered_words("a", 60)
    second = make_numbered_words("b", 55)
    results = run_passage_dedupe(spark, [*first, *second], [*second, "between", *first])
    assert results[1].passages == [(0, 55, 0, 60, 55, 0), (56, 60, 0, 0, 60, 0)]


def test_detects_exact_repeat_despite_earlier_partial_matches(spark):
    passage = make_numbered_words("p", 50)
    fragments = [
        [
            *make_numbered_words(f"f{i}-", 30),
            *passage[i : i + 19],
            *make_numbered_words(f"g{i}-", 30),
        ]
        for i in range(32)
    ]
    results = run_passage_dedupe(
        spark, *fragments, ["one", *passage], ["two", *passage]
    )
    assert {
        doc_id: row.passages for doc_id, row in results.items() if row.passages
    } == {33: [(1, 50, 32, 1, 50, 0)]}


@pytest.mark.parametrize("copies, band_places", [(1, 4096), (150, 4096), (150, 100)])
def test_detects_edited_repeat_despite_earlier_partial_matches(
    spark, monkeypatch, copies, band_places
):
    monkeypatch.setattr(passages, "BAND_PLACES", band_places)
    passage = make_numbered_words("p", 60)
    spans = [
        passage[:35],
        passage[25:],
        *(passage[i : i + 12] for i in range(0, 52, 4) for _ in range(copies - 1)),
    ]
    fragments = [
        [
            *make_numbered_words(f"f{doc_id}-", 30),
            *span,
            *make_numbered_words(f"g{doc_id}-", 30),
        ]
        for doc_id, span in enumerate(spans)
    ]
    results = run_passage_dedupe(
        spark, *fragments, passage, substitute_words(passage, [30])
    )
    repeats = {
        doc_id: (row.passages, row.text)
        for doc_id, row in results.items()
        if row.passages
    }
    assert repeats == {len(spans) + 1: ([(0, 60, len(spans), 0, 60, 1)], "")}


def test_passage_shared_by_all_documents_yields_one_alignment_per_duplicate(spark):
    results = run_passage_dedupe(
        spark,
        *(
            [
                *make_numbered_words(f"d{doc_id}-", doc_id % 9),
                *make_numbered_words("p", 60),
            ]
            for doc_id in range(2000)
        ),
    )
    assert all(
        row.passages == [(doc_id % 9, 60, 0, 0, 60, 0)] * (doc_id > 0)
        for doc_id, row in results.items()
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 150_000)
    short_text = prose(1, 60)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text.upper(), "same " * 70, short_text]
    last_id = len(texts) - 1
    docs_df = documents(
        spark,
        [*texts, short_text, "", short_text],
        [*range(len(texts)), last_id, last_id, None],
    )
    results = collect_by_id(
        find_repeated_passages(with_conflicting_columns(docs_df, "passages", "seed"))
    )
    repeated_word_counts = {
        doc_id: row.n_repeated_words for doc_id, row in results.items() if row.passages
    }
    assert repeated_word_counts == {last_id - 2: 150_000, last_id - 1: 70}
    assert [results[doc_id].text for doc_id in (0, last_id, None)] == [
        None,
        short_text,
        short_text,
    ] and results[0].n_words == 0
    assert find_repeated_passages(documents(spark, [])).count() == 0
