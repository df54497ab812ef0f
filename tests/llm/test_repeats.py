"""Tests for the filters that prune most anchors before the passage search. All texts are synthetic."""

import random

import numpy as np

from meterhouse.llm import passages, repeats
from meterhouse.llm.surroundings import ContextMatcher
from tests.llm.corpus import documents

AROUND = ContextMatcher(40, 0.8)


def test_only_repeated_ngrams_become_anchors_and_isolated_anchors_are_pruned(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "BUCKET_TEXT_BYTES", 3000)
    texts = [[f"d{doc_id}-{i}" for i in range(100)] for doc_id in range(30)]
    for words in texts[10:]:
        words[8:12] = "a very common phrase".split()
    texts[7][52:] = texts[3][52:]
    docs_df = documents(spark, map(" ".join, texts)).select("doc_id", "text")
    anchors_df = passages._find_anchors(
        docs_df,
        spark.createDataFrame([], f"doc_id long, {passages.PASSAGES_SCHEMA}"),
        AROUND,
    )
    anchors_df = passages.store(anchors_df)
    duplicated = [(doc_id, pos) for doc_id in (3, 7) for pos in range(52, 97)]
    expected = [(doc_id, 8, doc_id > 10) for doc_id in range(10, 30)] + [
        (doc_id, pos, doc_id == 7) for doc_id, pos in duplicated
    ]
    assert sorted(anchors_df.select("doc_id", "word", "follows").collect()) == sorted(
        expected
    )
    candidates_df = passages._filter_candidate_anchors(anchors_df, AROUND).select(
        "doc_id", "word", "asks"
    )
    assert sorted(candidates_df.collect()) == [
        (doc_id, pos, doc_id == 7) for doc_id, pos in duplicated if pos % 4 == 0
    ]


def test_frequent_seed_does_not_skew_buckets():
    ids = np.arange(8000)
    occurrences = {
        "doc_id": ids,
        "word": ids * 0,
        "seed": np.full(len(ids), 5, np.uint64),
        "asks": ids > 0,
    }
    bucket_sizes = list(map(len, repeats._pack_into_buckets(occurrences, 8)["asks"]))
    assert sum(bucket_sizes) == 8000 and max(bucket_sizes) < 1150


def test_filter_never_drops_alignable_anchors():
    rng, n_aligned, n_dropped = random.Random(0), 0, 0
    for _ in range(150):
        source = list(range(rng.choice([40, 41, 45, 60, 90])))
        words, step = list(source), rng.choice([4, 5, 5, 6])
        random_positions = rng.sample(range(1, len(source) - 1), len(source) // step)
        for i in sorted(
            rng.choice(
                [random_positions, range(rng.randrange(1, step), len(source) - 1, step)]
            ),
            reverse=True,
        ):
            words[i : i + 1] = rng.choice([[-1], [-1], [-1], [], [-1, source[i]]])
        ngrams = [source[i : i + 4] for i in range(len(source) - 3)]
        anchors = np.array(
            [i for i in range(len(words)) if words[i : i + 4] in ngrams], np.int64
        )
        for i, is_candidate in list(
            zip(anchors.tolist(), AROUND.may_lie_in_passage(anchors, anchors))
        )[::3]:
            is_aligned = AROUND.align(words, i, source, words[i]) is not None
            assert is_candidate or not is_aligned
            n_aligned = n_aligned + is_aligned
            n_dropped = n_dropped + (not is_candidate)
    assert n_aligned > 100 and n_dropped > 0
