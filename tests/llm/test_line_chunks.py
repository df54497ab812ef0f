"""Tests for line chunk deduplication."""

from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from meterhouse.llm import line_chunks, queries
from meterhouse.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)


def brute_force_dedupe(texts, chunking=ChunkingConfig()):
    def compute_rolling_hash(hashes):
        rotated = [
            (value << shift | value >> (64 - shift)) % 2**64
            for shift, value in enumerate(reversed(hashes))
        ]
        return reduce(int.__xor__, rotated) ^ 2**63

    seen = set()
    deduped_texts = {}
    radius = chunking.radius
    for doc_id, text in sorted(texts.items()):
        lines, retained_lines = (text or "").split("\n"), []
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        line_hashes = [xxh64_intdigest(lines[i].encode(), 42) for i in nonblank_indices]
        rolling_hashes = [
            compute_rolling_hash(line_hashes[max(i + 1 - chunking.window, 0) : i + 1])
            for i in range(len(nonblank_indices))
        ]
        offsets = [offset for offset in range(-radius, radius + 1) if offset]
        candidates = range(radius, len(nonblank_indices) - radius - 1)
        boundaries = [
            nonblank_indices[i + 1]
            for i in candidates
            if all(rolling_hashes[i] < rolling_hashes[i + offset] for offset in offsets)
        ]
        for chunk in (
            tuple(lines[start:end])
            for start, end in pairwise([0, *boundaries, len(lines)])
        ):
            if (
                chunk not in seen
                or sum(bool(line.encode().strip()) for line in chunk)
                < chunking.min_lines
            ):
                retained_lines += chunk
            seen.add(chunk)
        deduped_texts[doc_id] = None if text is None else "\n".join(retained_lines)
    return deduped_texts


def collect_texts_by_id(df):
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def test_sample_matches_brute_force_without_python_udfs(spark, sample, sample_texts):
    deduped_df = queries.dedupe_line_chunks(spark, sample)
    assert (
        collect_texts_by_id(deduped_df)
        == brute_force_dedupe(sample_texts)
        != sample_texts
    )
    assert "Python" not in deduped_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, radius=2, min_lines=3)]
)
def test_removes_duplicate_block_regardless_of_line_offset(spark, chunking):
    block = prose(0, 12 * 60)
    texts = dict(
        enumerate(
            f"{prose(offset, 12 * offset)}\n{block}\n{prose(-offset, 24)}"
            for offset in range(1, 9)
        )
    )
    results = collect_by_id(
        remove_repeated_chunks(documents(spark, texts.values()), chunking)
    )
    assert {doc_id: row.text for doc_id, row in results.items()} == brute_force_dedupe(
        texts, chunking
    )
    assert results[0].text == texts[0]
    assert all(
        40 <= results[doc_id].n_removed_lines <= 60
        and prose(doc_id + 1, 12) in results[doc_id].text
        for doc_id in range(1, 8)
    )


def test_fully_removes_duplicate_text_with_blank_lines_between_paragraphs(spark):
    separators = ["\n\n", "\n\n\n\n", "\n \t\n", "\r\n\r\n"]
    texts = [
        separator.join(prose(seed, 12 * 30).split("\n"))
        for seed, separator in enumerate(separators)
    ]
    texts += [f"\n\n\n{prose(9, 12)}\n\n{prose(10, 12)}\n\n\n"]
    results = collect_texts_by_id(remove_repeated_chunks(documents(spark, texts * 2)))
    assert results == dict(enumerate(texts + [""] * len(texts)))


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        line_chunks.F,
        "xxhash64",
        lambda col: lit(0) if isinstance(col, str) else original_xxhash64(col),
    )
    results = collect_texts_by_id(
        remove_repeated_chunks(documents(spark, ["a\nb", "a\nB", "a\nb"]))
    )
    assert results == {0: "a\nb", 1: "a\nB", 2: ""}


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 60_000, line_words=2)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                f"{long_text}\n{long_text}",
                "a\nb",
                "x\n" * 99,
            ]
        )
    )
    duplicate_id = len(texts) - 2
    docs_df = documents(
        spark,
        [*texts.values(), "a\nb", "a", "a\nb"],
        [*texts, duplicate_id, duplicate_id, None],
    )
    results = collect_by_id(
        remove_repeated_chunks(
            with_conflicting_columns(docs_df, "n_lines", "chunk", "removals")
        )
    )
    assert {doc_id: row.text for doc_id, row in results.items()} == brute_force_dedupe(
        texts
    ) | {None: "a\nb"}
    assert [
        (results[doc_id].n_lines, results[doc_id].removed_chunks)
        for doc_id in (0, 1, duplicate_id)
    ] == [(0, []), (1, []), (2, [])]
    assert results[0].chunk == "clash"
    assert remove_repeated_chunks(documents(spark, [])).count() == 0
