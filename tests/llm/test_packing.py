"""Tests for splitting documents into pieces and packing them into sequences."""

import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from meterhouse.llm import queries
from meterhouse.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def assert_within_limits(rows, limits):
    for sequence_rows in group_rows(rows, "sequence_id", "offset").values():
        lengths = [row.length for row in sequence_rows]
        assert [row.offset for row in sequence_rows] == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= limits.tokens and len(lengths) <= limits.documents
        assert (
            sum(length**2 for length in lengths) <= limits.attention * limits.tokens**2
        )


def test_sample_packing_is_lossless_and_near_optimal(
    spark, sample, sample_texts, encode
):
    rows = queries.pack_documents(spark, sample).collect()
    pieces_by_doc = group_rows(rows, "doc_id", "piece")
    for doc_id, text in sample_texts.items():
        token_ids = [*encode(text), 0]
        ends = sorted(range(len(token_ids), 0, -2048))
        expected = [
            (
                piece,
                start,
                end - start,
                zlib.crc32(struct.pack(f"<{end - start}I", *token_ids[start:end])),
            )
            for piece, (start, end) in enumerate(zip([0, *ends], ends))
        ]
        assert [
            (row.piece, row.start, row.length, row.ids_crc32)
            for row in pieces_by_doc[doc_id]
        ] == expected
    assert_within_limits(rows, SequenceLimits())
    assert (
        len({row.sequence_id for row in rows})
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


@pytest.mark.parametrize("rule", ["dot", "norm"])
def test_best_fit_selects_lowest_cost_sequence_within_limits(rule):
    limits = SequenceLimits(64, 4, 0.5, (1.0, 0.5, 0.25), rule)
    rng = random.Random(3)
    lengths = [rng.randint(1, 45) for _ in range(300)]
    residuals, expected = [], []
    for length in lengths:
        demand = np.array([length / 64, 1 / 4, length**2 / 2048])
        candidates = {
            i: capacity - demand
            for i, capacity in enumerate(residuals)
            if all(capacity >= demand)
        }
        if not candidates:
            candidates[len(residuals)] = 1 - demand
            residuals.append(None)
        costs = {
            i: sum(limits.weights * residual * (residual if rule == "norm" else demand))
            for i, residual in candidates.items()
        }
        expected.append(min(costs, key=costs.get))
        residuals[expected[-1]] = candidates[expected[-1]]
    assert best_fit(np.array(lengths), limits)[0].tolist() == expected


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, 0, min(2048, 1 + int(rng.lognormvariate(6, 1))))
        for doc_id in range(6000)
    ]
    pieces_df = table(spark, rows, "doc_id long, piece int, length long")
    packed_rows = sorted(pack_pieces(pieces_df, pool_size=1000).collect())
    assert packed_rows == sorted(
        pack_pieces(pieces_df.repartition(5), pool_size=1000).collect()
    )
    assert len({row.sequence_id >> 32 for row in packed_rows}) == 6
    assert (
        len({row.sequence_id for row in packed_rows})
        <= 1.005 * sum(row.length for row in packed_rows) / 2048
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer_path, encode
):
    limits = SequenceLimits(tokens=512, documents=3, attention=0.5)
    texts = [*EDGE_CASE_TEXTS, prose(0, 50_000)]
    docs_df = documents(
        spark, [*texts, "one", "a", "no id"], [*range(len(texts)), 4, 4, None]
    )
    pieces_df = tokenize_and_split(
        with_conflicting_columns(docs_df, "piece", "length"), tokenizer_path, 0, limits
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "offset"), limits)
    packed_rows = packed_df.collect()
    assert_within_limits(packed_rows, limits)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = {
        doc_id: [
            token
            for row in doc_rows
            for token in sequences[row.sequence_id][
                row.offset : row.offset + row.length
            ]
        ]
        for doc_id, doc_rows in group_rows(packed_rows, "doc_id", "piece").items()
    }
    assert tokens_by_doc == {
        doc_id: [*encode(text), 0]
        for doc_id, text in [*enumerate(texts), (None, "no id")]
    }
    assert (
        pack_pieces(tokenize_and_split(documents(spark, []), tokenizer_path, 0)).count()
        == 0
    )


def test_best_fit_rejects_oversized_piece():
    with pytest.raises(ValueError):
        best_fit(np.array([2049]), SequenceLimits())
