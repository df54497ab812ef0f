"""Tests for detecting and removing benchmark contamination."""

import re
from importlib import resources

import duckdb
import pyarrow as pa
import pytest

from meterhouse.llm import decontamination, queries
from meterhouse.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION, OTHER = prose(100, 30), prose(101, 20)
SHORT_ITEMS = [(3, "Two, words"), (4, None), (5, "?!"), (None, "straße"), (6, "same")]
BENCHMARK = [(9, QUESTION), (10, QUESTION), (9, OTHER), *SHORT_ITEMS]


def brute_force_contamination(text, items):
    def tokenize(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_sample_matches_reference_sql(spark, sample):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{sample}/{name}.parquet").create_view(name)
    expected = conn.sql(
        (resources.files("meterhouse.llm") / "sql/find_contamination.sql").read_text()
    ).fetchall()
    result_df = queries.find_contamination(spark, sample)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert any(row[-1] for row in expected)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2500])
def test_edge_cases_match_brute_force_regardless_of_broadcast_size(
    spark, broadcast_bytes
):
    words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION.upper().replace(" ", " -- "),
        " ".join(words[:12]),
        " ".join(words[12:]),
        *(
            prose(1, n_filler_words) + " " + " ".join(words[5:18])
            for n_filler_words in (247, 248)
        ),
        f"{prose(2, 150_000)} {QUESTION} {OTHER}",
        QUESTION,
        QUESTION,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, 7] * len(texts)), "n_hit", "hit_spans", "digest"
    )
    results = find_contamination(
        docs_df, table(spark, BENCHMARK, ITEMS_SCHEMA), broadcast_bytes=broadcast_bytes
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(row.text, BENCHMARK)


def test_hash_collision_is_not_a_hit():
    hash_index = decontamination._build_hash_index(
        pa.table({"item_id": ["1"], "phrase": [b"real words"]})
    )
    words = decontamination._normalise_words([b"some real words"])
    hits, item_ids = decontamination._verified_hits(words, hash_index)
    assert [(start, end, *item_ids[phrase]) for start, end, phrase in hits] == [
        (1, 3, "1")
    ]
    hash_index["windows"] = pa.table({"item_id": ["1"], "phrase": [b"other words"]})
    assert decontamination._verified_hits(words, hash_index)[0] == []


def test_drops_contaminated_documents_and_removes_hit_spans_from_the_rest(spark):
    prefix = prose(3, 400, "fr")
    suffix = prose(4, 400, "de")
    texts = [QUESTION, f"{prefix} {QUESTION} {suffix}", prefix, None]
    docs_df = with_conflicting_columns(documents(spark, texts), "contaminated", "row")
    benchmark_df = table(spark, BENCHMARK, ITEMS_SCHEMA)
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert {doc_id: row.text for doc_id, row in collect_by_id(clean_df).items()} == {
        1: f"{prefix} . {suffix}",
        2: prefix,
        3: None,
    }
    assert set(
        collect_by_id(
            decontaminate(docs_df, benchmark_df, ContaminationRule(min_percent=0))
        )
    ) == {2, 3}


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, BENCHMARK, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    (row,) = find_contamination(
        documents(spark, [QUESTION]), table(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        30,
        0,
        [],
        False,
    )


def test_handles_repeated_ngram_shared_by_many_items(spark):
    benchmark_df = spark.range(20_000).selectExpr(
        "id as item_id", "repeat('la ', 13) as text"
    )
    (row,) = find_contamination(
        documents(spark, ["la " * 50_000]), benchmark_df
    ).collect()
    assert (row.n_hit, len(row.hit_spans), len(row.item_ids)) == (50_000, 1, 20_000)
