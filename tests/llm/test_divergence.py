"""Tests for quality filtering by Jensen-Shannon distance from per-language reference distributions."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from meterhouse.llm import queries
from meterhouse.llm.divergence import fit_references, jensen_shannon, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    STOP_WORDS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


@pytest.fixture(scope="module")
def references(spark):
    rows = [(prose(seed, 300, lang), lang) for lang in STOP_WORDS for seed in range(12)]
    rows += [
        (prose(0, 300).upper(), "en"),
        (prose(1, 300), None),
        (None, "en"),
        (prose(2, 300).upper(), "rare"),
    ]
    return fit_references(table(spark, rows, "text string, lang string"))


def test_sample_matches_brute_force_metrics_and_quality_labels(
    spark, sample, sample_texts
):
    results = collect_by_id(queries.judge_quality(spark, sample))
    assert {
        doc_id: [row[name] for name in BASE_METRIC_COLUMNS]
        for doc_id, row in results.items()
    } == {doc_id: compute_base_metrics(text) for doc_id, text in sample_texts.items()}
    assert not any(row.kept and row.base_failed for row in results.values())
    labels = [
        row
        for row in queries.read_table(spark, sample, "labels").collect()
        if not results[row.doc_id].base_failed
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    results[row.doc_id].kept == quality
                    for row in labels
                    if row.quality == quality
                ]
            )
            >= 0.95
        )


def test_references_contain_common_words_for_languages_with_enough_documents(
    references,
):
    assert [reference.language for reference in references] == ["de", "en", "fr"]
    for reference in references:
        assert {word.decode() for word in reference.common_words[:5]} == set(
            STOP_WORDS[reference.language]
        )
        assert (
            sum(reference.word_shares) == pytest.approx(1) == sum(reference.char_shares)
        )


def test_word_and_char_histograms_detect_different_quality_issues(spark, references):
    clean_text = prose(50, 200, "fr")
    keywords = " ".join(
        word
        for word in clean_text.split()
        if word.lower().strip(".") not in STOP_WORDS["fr"]
    )
    texts = [clean_text, clean_text.upper(), clean_text.replace(" ", " | "), keywords]
    results = collect_by_id(evaluate_quality(documents(spark, texts), references))
    assert [results[doc_id].kept for doc_id in range(4)] == [True, False, False, False]
    assert results[0].reference == "fr" and not any(
        row.base_failed for row in results.values()
    )
    assert (
        results[1].word_distance == results[0].word_distance
        and results[3].char_distance < 0.1
    )


def test_skips_word_distance_for_short_text(spark, references):
    (row,) = evaluate_quality(documents(spark, [prose(3, 25)]), references).collect()
    assert row.kept and row.word_distance is None and row.char_distance is not None


def test_jensen_shannon_distance_matches_definition():
    counts = np.array([[6, 3, 1, 0]]) * 10**9
    reference_probs = np.array([0.25, 0.25, 0, 0.5])
    pairs = list(zip([0.6, 0.3, 0.1, 0], reference_probs))
    expected_divergence = sum(
        prob / 2 * math.log2(2 * prob / sum(pair))
        for pair in pairs
        for prob in pair
        if prob
    )
    assert jensen_shannon(counts, reference_probs)[0] == pytest.approx(
        math.sqrt(expected_divergence)
    )


def test_computes_metrics_for_every_edge_case_row(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 200_000),
        prose(2, 60),
        prose(2, 60),
        prose(4, 30) + "\n" + prose(4, 30),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, 1] * len(texts)), "n_words", "KEPT"
    )
    results = evaluate_quality(docs_df, references).collect()
    assert [[row[name] for name in BASE_METRIC_COLUMNS] for row in results] == [
        compute_base_metrics(text) for text in texts
    ]
    assert [row.kept for row in results] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        True,
        True,
        False,
    ]


def test_empty_table_yields_no_references_and_falls_back_to_base_rules(spark):
    assert (
        fit_references(documents(spark, []))
        == fit_references(documents(spark, EDGE_CASE_TEXTS))
        == []
    )
    assert evaluate_quality(documents(spark, []), []).count() == 0
    result_df = evaluate_quality(documents(spark, [prose(0, 99).upper(), ""]), [])
    assert [row.kept for row in result_df.collect()] == [True, False]
