"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from meterhouse.llm.frames import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

QUESTION = prose(100, 30)


@pytest.fixture
def corpus_folder(spark, tmp_path):
    table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_documents(spark, corpus_folder):
    single_line_text = prose(50, 3000, line_words=3000)
    texts = {doc_id: prose(doc_id, 120) for doc_id in range(20)} | {
        20: single_line_text,
        21: prose(21, 60_000),
    }
    texts |= {30 + i: text for i, text in enumerate(EDGE_CASE_TEXTS[:4])}
    texts |= {
        40: texts[3],
        50: single_line_text + " and",
        60: f"{prose(60, 100)} {QUESTION}",
    }
    input_df = documents(
        spark, [*texts.values(), texts[5], prose(70, 80)], [*texts, 5, None]
    )
    docs_df = input_df = with_conflicting_columns(
        input_df, "language", "n_lines", "row", "fingerprint", "n_hit", "piece"
    )
    remaining_ids = {*texts, None}
    removed_ids_by_stage = [{30, 31, 32, 33}, {40}, {50}, {60}, set()]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        docs_df = store(stage(spark, docs_df, corpus_folder))
        remaining_ids = remaining_ids - removed_ids
        results = docs_df.collect()
        assert {row.doc_id for row in results} == remaining_ids, name
        if removed_ids:
            assert docs_df.columns == input_df.columns
            assert all(
                row.text == texts[row.doc_id]
                for row in results
                if row.doc_id is not None
            )
            assert all(
                row.n_chars == len(row.text) and row.n_lines == row.n_hit == "clash"
                for row in results
            )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input_and_all_null_rows(spark, corpus_folder, stage):
    empty_df = documents(spark, [])
    assert stage(spark, empty_df, corpus_folder).count() == 0
    nulls_df = spark.createDataFrame([(None,) * 5] * 2, empty_df.schema)
    assert stage(spark, nulls_df, corpus_folder).count() == (
        0 if stage is corpus_pipeline.keep_known_languages else 2
    )


def test_pipeline_packs_sample_into_nearly_full_sequences(spark, data_dir):
    chunks = corpus_pipeline.run(spark, str(data_dir / "sf0.001")).collect()
    assert 150 < len({row.doc_id for row in chunks}) < 200
    assert all(len(row.token_ids) == 4 * row.length for row in chunks)
    assert sum(row.length for row in chunks) > 0.98 * 2048 * len(
        {row.sequence_id for row in chunks}
    )
