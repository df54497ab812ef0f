"""Tests for the alignment, shuffle and disk costs of exhaustive passage search, using synthetic texts."""

import posixpath

import numpy as np
import pytest

from meterhouse.llm import passages, repeats
from meterhouse.llm.surroundings import FIRST_CODE, OUTSIDE, UNMATCHED, ContextMatcher
from meterhouse.sources.files import FileSystemClient
from meterhouse.sources.scratch import create_scratch_folder
from tests.llm.corpus import documents
from tests.llm.test_passages import (
    run_passage_dedupe,
    make_numbered_words,
    substitute_words,
)

CONTEXT_MATCHER = ContextMatcher(40, 0.8)


def find_first_partners(contexts, matcher=CONTEXT_MATCHER):
    indices = np.arange(len(contexts))
    return matcher.first_partners(
        contexts, indices, indices, 0 * indices, indices
    ).tolist()


@pytest.mark.parametrize(
    "block", [np.arange(24), np.zeros(34)], ids=["phrase", "one word"]
)
def test_frequent_block_avoids_all_pairs_alignment(monkeypatch, block):
    contexts = np.random.default_rng(0).integers(100, 1 << 32, (300, 188), np.uint32)
    contexts[:, 80 : 80 + len(block)] = FIRST_CODE + block
    contexts[250, 80:120] = contexts[170, 80:120]
    alignment_counts = []
    original_share_passage = ContextMatcher._share_passage

    def spy_share_passage(self, words, source):
        alignment_counts.append(len(words))
        return original_share_passage(self, words, source)

    monkeypatch.setattr(ContextMatcher, "_share_passage", spy_share_passage)
    assert find_first_partners(contexts) == [
        170 if i == 250 else -1 for i in range(300)
    ]
    assert sum(alignment_counts) < 10 * len(contexts)


@pytest.mark.parametrize(
    "around", [CONTEXT_MATCHER, ContextMatcher(20, 0.9), ContextMatcher(25, 0.7)]
)
@pytest.mark.parametrize("longest_run", [1, 12])
def test_indexed_search_matches_all_pairs_alignment(around, longest_run):
    rng, contexts, radius = np.random.default_rng(1), [], around.reach
    width = 2 * radius + around.anchor_words

    def generate_words():
        return np.repeat(
            FIRST_CODE + rng.zipf(1.1, width) % 9999,
            rng.integers(1, longest_run + 1, width),
        )[:width]

    base_contexts = [generate_words() for _ in range(25)]
    for _ in range(200):
        context = np.where(
            rng.random(width) < rng.choice([0.05, 0.15, 0.3]),
            generate_words(),
            rng.choice(base_contexts),
        )
        context[: rng.integers(radius + 1)] = context[
            width - rng.integers(radius + 1) :
        ] = OUTSIDE
        context[radius:-radius] = FIRST_CODE
        contexts.append(context)
    contexts = np.array(contexts, np.uint32)
    target_indices, source_indices = np.tril_indices(len(contexts), -1)
    is_match = around._share_passage(
        np.maximum(contexts[target_indices], UNMATCHED), contexts[source_indices]
    )
    expected = [
        min(source_indices[is_match & (target_indices == i)], default=-1)
        for i in range(len(contexts))
    ]
    assert (
        find_first_partners(contexts, around) == expected
        and 10 < expected.count(-1) < 190
    )


def test_intra_document_repeats_emit_anchors_only_if_shared_with_another_document(
    spark,
):
    n_repeats = 2 * repeats.MAX_UNRESOLVED
    docs_df = documents(
        spark, ["only this text says so " * 9, "echo " * (n_repeats + 3), "echo " * 4]
    )
    known_passages_df = spark.createDataFrame(
        [], f"doc_id long, {passages.PASSAGES_SCHEMA}"
    )
    anchors_df = passages._find_anchors(
        docs_df.select("doc_id", "text"), known_passages_df, CONTEXT_MATCHER
    ).select("doc_id", "word")
    assert sorted(anchors_df.collect()) == [
        *((1, position) for position in range(n_repeats)),
        (2, 0),
    ]


def test_contexts_larger_than_input_use_multiple_passes_without_losing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "MIN_PASS_BYTES", 1)
    partner_calls = []
    original_partners = passages._partners

    def spy_partners(contexts, matcher):
        partner_calls.append(contexts)
        return original_partners(contexts, matcher)

    monkeypatch.setattr(passages, "_partners", spy_partners)
    passage = make_numbered_words("a-rather-long-made-up-word-", 44)
    results = run_passage_dedupe(
        spark, passage, substitute_words(passage, range(4, 44, 5))
    )
    assert results[1].passages == [(0, 44, 0, 0, 44, 8)] and len(partner_calls) > 1
    scratch_root = posixpath.dirname(create_scratch_folder(spark, "probe"))
    folder_prefixes = {
        name.rpartition("-")[0]
        for name in FileSystemClient(spark, scratch_root).names(scratch_root)
    }
    assert "meterhouse-probe" in folder_prefixes and not folder_prefixes & {
        "meterhouse-seeds",
        "meterhouse-anchors",
    }
