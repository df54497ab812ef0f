"""Tests for toxicity scoring and the fuzzy lexicon. The insults are synthetic test data."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from meterhouse.llm import queries
from meterhouse.llm.frames import is_held_out
from meterhouse.llm.fuzzy_lexicon import FuzzyLexicon
from meterhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_passages import levenshtein_distance

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["dolt", "buffoon", "nincompoop", "halfwit"]
WORDS = st.text("abcé", max_size=6)


@given(
    st.dictionaries(WORDS.filter(bool), st.integers(0, 2), max_size=8),
    st.lists(WORDS, max_size=10),
)
@settings(max_examples=300, deadline=None, database=None)
def test_automaton_lookup_matches_brute_force(max_edits, words):
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        matches = [
            (edits, term)
            for term, limit in max_edits.items()
            if (edits := levenshtein_distance(word, term)) <= limit
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


def test_stem_matches_any_suffix_but_whole_word_takes_precedence():
    lexicon = FuzzyLexicon({"buffo-": 0, "buffoon": 1})
    matches = [
        lexicon.nearest(word)
        for word in ("buffo", "buffoonery", "buffoon", "bufoon", "buffer")
    ]
    assert matches == [
        (0, "buffo-"),
        (0, "buffo-"),
        (0, "buffoon"),
        (1, "buffoon"),
        None,
    ]


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    texts = [
        prose(seed, 80) + (" " + " ".join(rng.choices(INSULTS, k=3))) * (seed % 6 == 0)
        for seed in range(300)
    ]
    texts += [texts[0] + " innocent"] * 30
    labels = [
        (doc_id, int(doc_id % 6 == 0 or doc_id >= 300)) for doc_id in range(len(texts))
    ] + [(None, 1), (1, None), (0, 0)]
    return documents(spark, texts), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def score_texts(spark, model, *texts):
    return [
        row.score for row in score_toxicity(documents(spark, texts), model).collect()
    ]


def test_lexicon_learns_insults_and_ignores_benign_words_from_duplicated_text(model):
    assert {term for term in model.lexicon if not term.endswith("-")} == set(INSULTS)


def test_detects_misspelled_and_obfuscated_insults(spark, model):
    toxic_texts = [
        "you are a bufoon",
        "what a nincompup and h4lfw1t",
        "you d*lt",
        "YOU BUFFOONS",
    ]
    assert (
        min(score_texts(spark, model, *toxic_texts))
        > 0.5
        > max(score_texts(spark, model, "you are a good friend", prose(999, 90)))
    )


def test_quoted_insults_score_lower_than_unquoted_insults(spark, model):
    quoted_texts = [
        'She said "you are a buffoon" and left',
        "Il a dit « buffoon » hier",
        "> you buffoon\nBe civil here",
    ]
    targeted_score, untargeted_score, *quoted_scores = score_texts(
        spark, model, "you are a buffoon", "that is a buffoon", *quoted_texts
    )
    assert targeted_score > untargeted_score > 0.5 > max(quoted_scores)


def test_matches_quotation_marks_at_any_distance(spark):
    # These insults and quotations are synthetic test data.
    filler = "and so on " * 500
    quoted = [
        f"{opening}{filler}buffoon {filler}{closing}"
        for opening, closing in ('""', "“”", "„“", "«»")
    ]
    unquoted = [
        f'"{filler}" buffoon "fine"',
        '"" buffoon "fine"',
        f'"{filler}\nbuffoon"',
        "«" * 200_000 + " buffoon",
    ]
    results = collect_by_id(
        score_toxicity(
            documents(spark, quoted + unquoted), ToxicityModel({"buffoon": (1.0,)})
        )
    )
    assert [results[doc_id].hits[0].context for doc_id in sorted(results)] == [
        0.25
    ] * len(quoted) + [1.0] * len(unquoted)


def test_scores_all_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(5, 100_000) + " dolt halfwit buffoon" * 1000]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, 1] * len(texts)), "score", "hits"
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(set(scores[:-1])) == 1 and 0 < scores[0] < 0.5 < scores[-1] <= 1
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_model_without_training_examples_predicts_non_toxic(spark, training):
    model = fit_toxicity(*training, max_examples=0)
    assert not model.lexicon and max(score_texts(spark, model, None, "you dolt")) < 0.5


def test_sample_held_out_precision_and_recall_without_label_leakage(
    spark, data_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.1" / "documents.parquet"
    )
    labels_df = queries.read_table(spark, str(data_dir / "sf0.1"), "labels")
    corrupted_label = when(is_held_out(col("doc_id")), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", corrupted_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    results = collect_by_id(queries.score_toxicity(spark, str(tmp_path)))
    pairs = [
        (row.toxic, results[row.doc_id].predicted)
        for row in labels_df.collect()
        if results[row.doc_id].held_out
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) >= 0.9
        and true_positives / (true_positives + pairs.count((0, 1))) >= 0.97
    )
    assert min(row.score for row in results.values()) < 0.02
