"""Tests for SimHash fingerprints, pigeonring search and near-duplicate grouping."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterhouse.llm import queries
from meterhouse.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def min_reachable_nodes(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_connected_components(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return min_reachable_nodes(fingerprints, edges)


def test_sample_groups_match_brute_force(spark, sample, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(fingerprints).items()
    )
    assert (
        sorted(map(tuple, queries.group_near_duplicates(spark, sample).collect()))
        == expected
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_probes_find_all_pairs_within_hamming_distance_at_every_corpus_size(distance):
    ring = Pigeonring(distance)
    bits = [1 << bit for bit in range(64)]
    differences = np.array(
        [
            sum(subset)
            for size in range(distance + 1)
            for subset in combinations(bits, size)
        ],
        np.uint64,
    )
    for key_length in {ring.key_length(10**power) for power in range(16)}:
        unmatched = differences
        for start, mask in ring.probes(key_length):
            candidates = np.flatnonzero(unmatched & np.uint64(mask) == 0)
            unmatched = np.delete(
                unmatched,
                candidates[
                    ring.close(unmatched[candidates], np.full(len(candidates), start))
                ],
            )
        assert not len(unmatched)


def test_chain_filter_prunes_before_full_distance_check():
    ring = Pigeonring(4)
    two_bits_in_third_segment = np.array([0b11 << 13], np.uint64)
    assert not len(ring.close(two_bits_in_third_segment, np.array([0])))
    assert len(ring.close(two_bits_in_third_segment, np.array([3])))


@pytest.mark.parametrize("tile_size", [1024, 16])
def test_dense_cluster_and_chain_preserve_connectivity_with_bounded_edge_count(
    spark, tile_size
):
    rng = random.Random(2)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(150):
        chain.append(flip_random_bits(chain[-1], 5 if step % 50 == 49 else 4))
    fingerprints = dict(
        enumerate(
            {
                *chain,
                *(flip_random_bits(centre, rng.randrange(1, 7)) for _ in range(500)),
            }
        )
    )
    signed_rows = [
        (node_id, value - (value >> 63 << 64))
        for node_id, value in fingerprints.items()
    ]
    nodes_df = table(spark, signed_rows, "node long, fingerprint long")
    edges = link_fingerprints(nodes_df, 4, tile_size).collect()
    assert min_reachable_nodes(fingerprints, edges) == find_connected_components(
        fingerprints
    )
    assert len(edges) < 100 * len(fingerprints)


def test_handles_edge_case_rows(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(0, 70_000),
                prose(0, 70_001),
                prose(1, 50),
                prose(1, 50).upper(),
            ],
            -3,
        )
    )
    docs_df = documents(
        spark, [*texts.values(), "one", "a", "one", "alone"], [*texts, 1, 1, None, None]
    )
    docs_df = with_conflicting_columns(docs_df, "fingerprint", "component_id", "node")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    results = near_duplicate_groups(docs_df).collect()
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id)
        for row in results
        if row.doc_id is not None
    } == {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in find_connected_components(fingerprints).items()
    }
    assert {row.component_id for row in results if row.doc_id is None} == {
        1,
        None,
    } and len(results) == len(texts) + 2

    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and deduped_df.filter("doc_id is null").count() == 2
    )
    assert set(collect_by_id(deduped_df.filter("doc_id is not null"))) == set(
        find_connected_components(fingerprints).values()
    )
    assert near_duplicate_groups(documents(spark, [])).count() == 0
