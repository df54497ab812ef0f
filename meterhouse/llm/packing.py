"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: token count, document count and intra-document attention cost, which is the sum of
the squared document lengths. See Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    pmod,
    sort_array,
    struct,
    substring_index,
    xxhash64,
)

from meterhouse.llm.batches import Columns, map_texts
from meterhouse.llm.frames import deduplicate_by_doc_id, store, temp_column_name
from meterhouse.llm.tokens import TOKEN_ID, Encoder
from meterhouse.llm.words import split_at_offsets, prefix_sums

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits and the heuristic for choosing among candidate sequences.

    ``attention`` is a fraction of the attention cost of one full-length piece. Each capacity is normalised to 1 and
    weighted by its entry in ``weights``. The ``norm`` rule minimises the weighted norm of the residual capacity after
    placement; ``dot`` minimises the weighted dot product of that residual and the piece's demand.
    """

    tokens: int = 2048
    documents: int = 128
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "dot"

    def __post_init__(self) -> None:
        if self.documents < 1 or not 0 < self.attention <= 1 or self.longest_piece < 1:
            raise ValueError(
                "a sequence must have room for at least one token of one document"
            )
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}")

    @property
    def attention_cost(self) -> int:
        return int(self.attention * self.tokens**2)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention_cost))


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split only documents too long for a single sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    A document's first piece holds the remainder; all others have the maximum length that ``limits`` allows.
    Null or empty text yields only the EOS token. Rows are deduplicated by id, keeping the greatest text, and each row
    with a null id is a separate document. Other columns are ignored.
    """
    encoder = Encoder(documents.sparkSession, tokenizer_path)
    max_length = limits.longest_piece

    def encode_batches(batches: Iterator[tuple]) -> Iterator[Columns]:
        for texts, doc_ids in batches:
            token_ids, doc_offsets = encoder.encode(texts, eos_id)
            n_pieces = -(-np.diff(doc_offsets) // max_length)
            doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
            piece_ids = np.arange(len(doc_indices)) - prefix_sums(n_pieces)[doc_indices]
            offsets = np.append(
                0,
                doc_offsets[doc_indices + 1]
                - max_length * (n_pieces[doc_indices] - 1 - piece_ids),
            )
            yield {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_ids,
                "start": offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(offsets),
                "token_ids": split_at_offsets(
                    token_ids.tobytes(), offsets * TOKEN_ID.itemsize
                ),
            }

    return map_texts(
        deduplicate_by_doc_id(documents.select("doc_id", "text")),
        encode_batches,
        PIECES_SCHEMA,
        "doc_id",
    )


def pack_pieces(
    pieces_df: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 8192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, replacing those columns if present.

    ``pieces_df`` requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, so omit the token ids when
    only the layout is needed. Pieces are hash-partitioned into pools of about ``pool_size``, each reflecting the
    corpus's length distribution, and each pool is packed by one task in descending length order. Ties go to the lower
    id and the earlier sequence. Empty input produces empty output.
    """
    pieces_df = store(pieces_df.drop("sequence_id", "offset"))
    n_pools = max(1, math.ceil(pieces_df.count() / pool_size))
    row_id_col = temp_column_name()
    metadata = pieces_df.metadataColumn("_metadata")
    keyed_df = pieces_df.withColumn(
        row_id_col, concat_ws("#", metadata["row_index"], metadata["file_name"])
    )
    hash_key = coalesce("doc_id", substring_index(row_id_col, "#", 1).cast("long"))

    def pack_pool(table: pa.Table) -> pa.Table:
        doc_ids, piece_ids, lengths = (
            table[name].fill_null(0).to_numpy()
            for name in ("doc_id", "piece", "length")
        )
        order = np.lexsort([piece_ids, doc_ids, -lengths])
        sequence_ids, offsets = best_fit(lengths[order], limits)
        sequence_ids += table["pool"][0].as_py() << 32
        return pa.table(
            {
                row_id_col: table[row_id_col].take(order),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    pool_id = pmod(xxhash64(hash_key, "piece"), lit(n_pools))
    grouped = keyed_df.select(
        "doc_id", "piece", "length", row_id_col, pool_id.alias("pool")
    ).groupBy("pool")
    # Only keys and lengths are sent to Python. Token ids are joined to the assignments afterwards, in the JVM.
    assignments_df = grouped.applyInArrow(
        pack_pool, f"{row_id_col} string, sequence_id long, offset long"
    )
    return keyed_df.join(assignments_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_pieces` output per sequence into ``n_tokens``, ``doc_ids``, ``offsets`` and ``token_ids``."""
    parts = col("parts")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
            "parts"
        ),
    )
    token_ids = aggregate(
        parts["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
        token_ids.alias("token_ids"),
    )


def best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order, opening a sequence only when none has capacity. Return sequence ids and offsets."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= limits.longest_piece:
        raise ValueError(f"a piece must have from 1 to {limits.longest_piece} tokens")
    capacity = np.array([limits.tokens, limits.documents, limits.attention_cost], float)
    scale = np.array(limits.weights) / capacity**2
    residuals = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for piece, demand in enumerate(
        np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    ):
        candidates = np.flatnonzero(
            (residuals[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            slack = residuals[:, candidates] - demand[:, None]
            sequence_id = candidates[
                np.argmin(
                    scale @ slack**2
                    if limits.rule == "norm"
                    else (scale * demand) @ slack
                )
            ]
        else:
            sequence_id, n_open = n_open, n_open + 1
        sequence_ids[piece], offsets[piece] = (
            sequence_id,
            limits.tokens - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand
    return sequence_ids, offsets
