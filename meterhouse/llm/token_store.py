"""ORC storage for token ids, supporting parallel reads by stripe and predicate pushdown on ``doc_id``.

``<location>/tokens`` has one row per document, sorted by ascending ``doc_id`` within and across files. ORC stores
the token ids as one run-length encoded integer stream per stripe, with a row index and a Bloom filter on ``doc_id``.
``<location>/shards`` has one row per file, with the total token count of all preceding files.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from meterhouse.llm.batches import Columns, limit_arrow_batch_size, map_texts
from meterhouse.llm.tokens import TOKEN_ID, Encoder
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.sources.files import as_glob

TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, shard_tokens long, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Reads are split by stripe and pruned by row group (``index_stride`` rows, minimum 1000)."""

    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            # This format version supports run-length, delta and patched bit-packed integer encodings.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.index_stride, 10_000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_store(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each ``text`` without truncation, append ``eos_id``, and write a new store at ``location``.

    A null or empty text produces only the EOS token. Every row is written: null ids sort last, and rows with duplicate
    ids are ordered by a hash of their text. Other columns are ignored. Empty input produces an empty store. Texts are
    shuffled once, to range-partition them by id. The shards table is written last, so it marks the store as complete.
    """
    spark = documents.sparkSession
    encoder = Encoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[tuple]) -> Iterator[Columns]:
        tokens_written = 0
        for texts, doc_ids, shards in batches:
            ids, offsets = encoder.encode(texts, eos_id)
            yield {
                "doc_id": doc_ids,
                "shard": shards,
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int32)
                ),
            }
            tokens_written += len(ids)

    # The order of identical rows is irrelevant, so break ties by source partition id to spread them across shards.
    rows = documents.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), col("origin")]
    ordered = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded = map_texts(
        ordered,
        encode_shard,
        TOKENS_SCHEMA,
        "doc_id",
        spark_partition_id().alias("shard"),
    )
    encoded.write.options(**layout.writer_options()).orc(f"{location}/tokens")
    _shard_summary(_read(spark, location, "tokens", TOKENS_SCHEMA)).write.orc(
        f"{location}/shards"
    )


def read_token_store(
    spark: SparkSession, location: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, optionally filtered by ``doc_ids``.

    ``start`` is the document's global token offset. Files are split across tasks by stripe. The ``doc_ids`` filter is
    pushed down to the ORC statistics and Bloom filters, so most stripes and row groups are never decoded.
    """
    limit_arrow_batch_size(spark)
    tokens = _read(spark, location, "tokens", TOKENS_SCHEMA)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    shards = broadcast_if_small(_read(spark, location, "shards", SHARDS_SCHEMA))
    start = col("shard_start") + col("shard_offset")
    return tokens.join(shards, "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "token_ids"
    )


def ids_crc32(token_ids: Column) -> Column:
    """Compute the CRC-32 of an array of token ids, serialized as little-endian unsigned 32-bit integers."""

    def compute_checksums(lists: pa.Array) -> pa.Array:
        ids = lists.values.to_numpy().astype(TOKEN_ID)
        return pa.array(
            [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(lists.offsets.to_numpy())
            ],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "long")(token_ids)


def _shard_summary(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    # The unpartitioned window is safe here because there is only one row per file.
    return shards.withColumn(
        "shard_start",
        F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens"),
    )


def _read(spark: SparkSession, location: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(as_glob(f"{location}/{table}"))
