"""Tests for writing and reading token IDs in ORC files."""

import struct
import zlib
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from meterhouse.llm import queries
from meterhouse.llm.token_store import OrcLayout, read_token_store, write_token_store
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def test_sample_round_trip_matches_tokenizer_output(
    spark, sample, sample_texts, encode
):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        token_ids = [*encode(text), 2]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    assert sorted(map(tuple, queries.store_tokens(spark, sample).collect())) == expected


def test_writes_all_edge_case_rows_in_order(spark, location, tokenizer_path, encode):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), "twice", "twice", "no id"]
    doc_ids = [*range(0, -len(EDGE_CASE_TEXTS) - 1, -1), 2**62, 2**62, None]
    write_token_store(
        with_conflicting_columns(documents(spark, texts, doc_ids), "shard", "origin"),
        location,
        tokenizer_path,
        2,
    )
    results = read_token_store(spark, location).orderBy("start").collect()
    sorted_docs = [
        *reversed(list(zip(doc_ids, texts))[:-3]),
        *list(zip(doc_ids, texts))[-3:],
    ]
    assert [(row.doc_id, row.token_ids) for row in results] == [
        (doc_id, [*encode(text), 2]) for doc_id, text in sorted_docs
    ]
    assert [row.start for row in results] == [
        0,
        *(row.start + row.n_tokens for row in results[:-1]),
    ]


def test_empty_input_creates_empty_store_that_rejects_overwrite(
    spark, location, tokenizer_path
):
    write_token_store(documents(spark, []), location, tokenizer_path, 2)
    assert read_token_store(spark, location).count() == 0
    with pytest.raises(AnalysisException):
        write_token_store(documents(spark, ["a"]), location, tokenizer_path, 2)


def test_orc_scan_splits_by_stripe_and_prunes_with_indexes(
    spark, tmp_path, tokenizer_path
):
    location = str(tmp_path / "store")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs_df = session.range(0, 40_000, 2).selectExpr(
        "id as doc_id", "sha2(string(id), 256) as text"
    )
    write_token_store(
        docs_df,
        location,
        tokenizer_path,
        2,
        OrcLayout(stripe_bytes=1 << 16, bloom_false_positives=1e-4),
    )

    (orc_file,) = map(orc.ORCFile, Path(location, "tokens").glob("*.orc"))
    assert (
        orc_file.nstripes > 3
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )
    assert orc_file.read(["doc_id"])["doc_id"].to_pylist() == list(range(0, 40_000, 2))
    assert (
        read_token_store(session, location)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )

    def count_scanned_rows(doc_id):
        lookup_df = read_token_store(session, location, [doc_id])
        assert [row.doc_id for row in lookup_df.collect()] == [doc_id] * (
            doc_id % 2 == 0
        )
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert 0 < count_scanned_rows(20_002) <= 1000 and count_scanned_rows(20_003) == 0
