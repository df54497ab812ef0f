"""Tests for the word splitting, hashing, token encoding and DataFrame helpers shared by all text operators."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from meterhouse.llm.batches import SLICE_BYTES, with_text_metrics
from meterhouse.llm.frames import (
    SHUFFLE_CLEANUP_SETTING,
    deduplicate_by_doc_id,
    store,
    remove_spans,
)
from meterhouse.llm.tokens import Encoder, tokenizer_file
from meterhouse.llm.words import TokenizedBatch
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

FRAGMENTS = [
    *"ab1é ,.\n\t'\0\xa0 \x85　漢",
    "  ",
    "'s",
    "'ll",
    "abcdefgh",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=5
)


@given(TEXTS, st.integers(1, 4))
@settings(max_examples=300, deadline=None, database=None)
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    encoded = [text.encode() for text in texts]
    batch = TokenizedBatch(encoded)
    word_lists = [text.split() for text in encoded]
    assert batch.spelled().to_pylist() == [
        word for words in word_lists for word in words
    ]
    assert batch.counts.tolist() == list(map(len, word_lists))
    windows = [
        tuple(words[i : i + window_size])
        for words in word_lists
        for i in range(len(words) - window_size + 1)
    ]
    hashes = batch.window_hashes(window_size)[batch.room >= window_size].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_path):
    return Encoder(spark, tokenizer_path)


@given(texts=TEXTS)
@settings(max_examples=500, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    token_ids, offsets = encoder.encode([text.encode() for text in texts], 7)
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        [*encode(text), 7] for text in texts
    ]


def test_normalising_tokenizer_encodes_full_texts(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS[:9]]
    token_ids, offsets = Encoder(spark, path).encode(
        [text.encode() for text in texts], 0
    )
    expected = [
        [*encoding.ids, 0]
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_udf_receives_bounded_slices_and_evaluates_each_text_once(spark):
    docs_df = spark.range(12, numPartitions=1).selectExpr(
        "id", "repeat('a', 400000) as text"
    )
    metrics_df = with_text_metrics(
        docs_df,
        lambda texts: {"held": [sum(map(len, texts))] * len(texts)},
        "held long",
    )
    filtered_df = metrics_df.filter("held > 0")
    assert (
        max(row.held for row in filtered_df.select("held").collect())
        <= SLICE_BYTES + 400_000
    )
    assert (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_deduplicates_by_doc_id_and_keeps_all_null_id_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, ["a", "b", None, "b", "c", "d", "d"], [1, 1, 1, 1, 2, None, None]
        ),
        "count",
    )
    deduped_df = deduplicate_by_doc_id(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.text, row.doc_id) for row in deduped_df.collect()) == [
        ("b", 1),
        ("c", 2),
        ("d", None),
        ("d", None),
    ]


def test_remove_spans_uses_byte_offsets(spark):
    spans = expr(
        "array(struct(0L as start, 2L as end), struct(3L as start, 7L as end))"
    )
    assert spark.range(1).select(remove_spans(lit("é-🙂-z"), spans)).first()[0] == "--z"


def test_store_restores_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    assert store(spark.range(9).distinct()).count() == 9
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value
