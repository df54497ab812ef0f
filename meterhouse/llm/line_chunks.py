"""Deduplicate blocks of lines across a corpus using only Spark expressions.

Texts are split into chunks at local minima of a rolling hash over their line hashes, following Bjørner et
al., "Content-dependent chunking for differential compression, the local maximum approach" (2010). A boundary depends
only on nearby lines, so a shared block is split the same way wherever it appears. Blank lines do not affect boundaries
and belong to the preceding line's chunk, or to the first chunk at the start of a text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterhouse.llm.frames import (
    join_annotations,
    let,
    materialize_lookup,
    deduplicate_by_doc_id,
    store,
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking parameters.

    The rolling hash covers ``window`` lines, and a chunk ends where it is a strict minimum within ``radius`` lines.
    Chunks therefore have more than ``radius`` lines, and ``2 * radius + 1`` on average. Chunks with fewer than
    ``min_lines`` lines are never removed. All of these counts exclude blank lines.
    """

    window: int = 2
    radius: int = 1
    min_lines: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 64 or self.radius < 1:
            raise ValueError(
                "the window must have 1 to 64 lines, and the radius at least 1"
            )


def line_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return chunks eligible for removal: ``doc_id``, zero-based ``first_line``, ``n_lines`` and ``chunk`` text."""

    def split_into_chunks(lines: Column) -> Column:
        def build_chunk(start: Column, end: Column) -> Column:
            return struct(
                start.alias("first_line"),
                F.slice(lines, start + 1, end - start).alias("lines"),
            )

        def split_at(boundaries: Column) -> Column:
            return zip_with(
                array_prepend(boundaries, 0),
                array_append(boundaries, size(lines)),
                build_chunk,
            )

        return let(_chunk_boundaries(lines, config), split_at)

    chunks_df = documents.select(
        "doc_id", inline(let(_split_lines(), split_into_chunks))
    )
    return chunks_df.filter(
        size(F.filter("lines", _is_non_blank)) >= config.min_lines
    ).select(
        "doc_id",
        "first_line",
        size("lines").alias("n_lines"),
        array_join("lines", "\n").alias("chunk"),
    )


def repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return exact duplicates of earlier chunks: ``doc_id``, ``first_line``, ``n_lines`` and ``source_id``.

    Chunks are ordered by ``doc_id``, then by position in the document. Ids must be unique. Candidates are found by
    hash, and only their texts are materialized and compared. Counts and minimums are partially aggregated before each
    shuffle, so even a chunk that appears in every document causes no task skew.
    """
    chunks_df = line_chunks(documents.filter("doc_id is not null"), config).withColumn(
        "digest", xxhash64("chunk")
    )
    dup_digests_df = materialize_lookup(
        chunks_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates_df = store(chunks_df.join(dup_digests_df, "digest"))
    position = struct("doc_id", "first_line")
    originals_df = store(
        candidates_df.groupBy("digest", "chunk").agg(F.min(position).alias("original"))
    )
    duplicates_df = candidates_df.join(originals_df, ["digest", "chunk"]).filter(
        position != col("original")
    )
    return duplicates_df.select(
        "doc_id", "first_line", "n_lines", col("original.doc_id").alias("source_id")
    )


def remove_repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence in the corpus.

    Adds or replaces ``n_lines``, ``n_removed_lines`` and ``removed_chunks`` (first line, line count, source id).
    A text with all lines removed becomes empty. Null text stays null and has zero lines; empty text has one line.
    Rows are deduplicated by id, keeping the greatest text. Rows with a null id are not compared and keep their text.
    Empty input produces empty output.
    """
    documents = deduplicate_by_doc_id(documents)
    removal = struct(
        "first_line", "n_lines", col("source_id").cast("long").alias("source_id")
    )
    removals_df = (
        repeated_chunks(documents, config)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(removal)))
    )
    annotated_df, removals_col = join_annotations(
        documents, materialize_lookup(removals_df.toDF("doc_id", "removals"))
    )
    removed = coalesce(removals_col, array())
    text = col("text").cast("string")

    def concat_remaining(lines: Column) -> Column:
        starts = array_prepend(
            transform(removed, lambda chunk: chunk["first_line"] + chunk["n_lines"]), 0
        )
        ends = array_append(removed["first_line"], size(lines))
        remaining_slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(remaining_slices), "\n")

    output_cols = {
        "text": when(
            size(removed) > 0, let(_split_lines(), concat_remaining)
        ).otherwise(text),
        "n_lines": coalesce(array_size(_split_lines()), lit(0)).cast("long"),
        "n_removed_lines": aggregate(
            removed["n_lines"], lit(0).cast("long"), lambda acc, count: acc + count
        ),
        "removed_chunks": removed,
    }
    return annotated_df.withColumns(output_cols).drop(removals_col)


def _split_lines() -> Column:
    return split(col("text").cast("string"), "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _chunk_boundaries(lines: Column, config: ChunkingConfig) -> Column:
    """Return the starting line index of every chunk except the first."""
    neighbour_offsets = [
        offset for offset in range(-config.radius, config.radius + 1) if offset
    ]

    def split_after_minima(rolling_hashes: Column) -> Column:
        def boundary_if_minimum(value: Column, index: Column) -> Column:
            in_bounds = index.between(
                config.radius, size(rolling_hashes) - config.radius - 2
            )
            return when(
                in_bounds
                & (
                    value
                    < least(
                        *(get(rolling_hashes, index + k) for k in neighbour_offsets)
                    )
                ),
                index + 1,
            )

        return F.filter(
            transform(rolling_hashes, boundary_if_minimum),
            lambda boundary: boundary.isNotNull(),
        )

    def find_boundaries(non_blank_indices: Column) -> Column:
        hashes = transform(non_blank_indices, lambda index: xxhash64(lines[index]))
        boundaries = let(
            let(hashes, lambda values: _rolling_hashes(values, config.window)),
            split_after_minima,
        )
        return transform(boundaries, lambda boundary: non_blank_indices[boundary])

    line_indices = transform(
        lines, lambda line, index: when(_is_non_blank(line), index)
    )
    return let(F.filter(line_indices, lambda index: index.isNotNull()), find_boundaries)


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Return the cyclic polynomial hash at each line: the XOR of the last ``window`` hashes, each rotated by its lag."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        value = coalesce(get(hashes, index - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(value: Column, index: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(index, lag)),
            range(1, window),
            value,
        )

    return transform(hashes, hash_window)
