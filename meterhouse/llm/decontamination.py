"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
a word n-gram from a benchmark item; an item shorter than the window size forms a single window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from meterhouse.llm.batches import Columns, map_texts, with_text_metrics
from meterhouse.llm.frames import (
    materialize_lookup,
    store,
    temp_column_name,
    remove_spans,
)
from meterhouse.llm.words import ALPHANUMERIC_LOOKUP, TokenizedBatch
from meterhouse.operators.combining import union_all

SPANS_TYPE = "array<struct<start long, end long, first_word long, end_word long, item_ids array<string>>>"
# Per-window overhead in the hash index, excluding the phrase and item ID.
ENTRY_BYTES = 56
WINDOWS_PER_SLICE = 10_000


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching windows cover at least one word and at least ``min_percent`` of its words."""

    window_words: int = 13
    min_percent: int = 5


def benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return distinct pairs of ``item_id`` (cast to string) and ``phrase`` (a normalised window of that item)."""

    def generate_windows(slices: Iterator[tuple]) -> Iterator[Columns]:
        for texts, item_ids in slices:
            words = _normalise_words(texts)
            lengths = np.minimum(words.counts, window_words)[words.owners]
            starts = np.flatnonzero(words.room >= lengths)
            phrases = [
                words.phrase(start, length)
                for start, length in zip(starts, lengths[starts])
            ]
            yield {"item_id": item_ids.take(words.owners[starts]), "phrase": phrases}

    item_id = col("item_id").cast("string")
    return map_texts(
        benchmark_df, generate_windows, "item_id string, phrase binary", item_id
    ).distinct()


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Add or replace the ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated`` columns.

    A span is a run of words covered by matching windows, given as both UTF-8 byte offsets and word offsets.
    ``item_ids`` lists the matching benchmark items, sorted as strings. The windows are broadcast as a hash index to
    avoid shuffling the documents, and every hit is verified word by word. An index larger than ``broadcast_bytes`` is
    split into shards of about that size, which takes one scan per shard and gives the same result.

    Each row is evaluated on its text alone, so IDs may be null or duplicated. Null or empty text has no words and is
    never contaminated. Items with no words are ignored; items with a null ID still match but are omitted from
    ``item_ids``. Either input may be empty.
    """
    windows_df = store(benchmark_windows(benchmark_df, rule.window_words))
    entry_size = (
        octet_length("phrase") + coalesce(octet_length("item_id"), lit(0)) + ENTRY_BYTES
    )
    n_shards = math.ceil(
        (windows_df.agg(F.sum(entry_size)).first()[0] or 1) / broadcast_bytes
    )
    shard_id = pmod(xxhash64("item_id", "phrase"), lit(n_shards))
    first_shard_df, *other_shard_dfs = (
        windows_df.filter(shard_id == shard) for shard in range(n_shards)
    )

    hits_df = _with_hit_spans(documents_df, first_shard_df)
    if other_shard_dfs:
        hits_df = _merge_hit_spans(
            hits_df,
            [_spans_by_text(documents_df, shard_df) for shard_df in other_shard_dfs],
        )

    spans = col("hit_spans")
    n_hit = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    item_ids = sort_array(array_distinct(flatten(spans["item_ids"])))
    metrics_df = hits_df.withColumns({"n_hit": n_hit, "item_ids": item_ids})
    meets_threshold = 100 * col("n_hit") >= rule.min_percent * col("n_words")
    return metrics_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop contaminated documents and remove the hit spans from the ``text`` of the remaining ones.

    All columns are preserved. A ``min_percent`` of 0 only drops whole documents; a value over 100 only removes spans.
    """
    flagged_df = find_contamination(
        documents_df.select("text", struct("*").alias("row")), benchmark_df, rule
    )
    cleaned_row = col("row").withField(
        "text", remove_spans(col("text"), col("hit_spans"))
    )
    return (
        flagged_df.filter("not contaminated")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _normalise_words(texts: list[bytes]) -> TokenizedBatch:
    return TokenizedBatch([text.lower() for text in texts], ALPHANUMERIC_LOOKUP)


def _build_hash_index(windows: pa.Table) -> dict:
    """Build an index of windows sorted by hash, with a sparse bitmap prefilter that rejects most lookups early."""
    hashes, lengths = [np.empty(0, np.uint64)], set()
    for batch in windows.to_batches(WINDOWS_PER_SLICE):
        words = _normalise_words(batch["phrase"].to_pylist())
        hashes.append(np.empty(len(batch), np.uint64))
        for length in np.unique(words.counts).tolist():
            length_mask = words.counts == length
            hashes[-1][length_mask] = words.window_hashes(length)[
                words.bounds[:-1][length_mask]
            ]
            lengths.add(length)
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    slot_bits = len(hashes).bit_length() + 4
    bitmap = np.zeros(1 << slot_bits, bool)
    bitmap[hashes >> (64 - slot_bits)] = True
    return dict(
        lengths=lengths,
        shift=64 - slot_bits,
        taken=bitmap,
        hashes=hashes[order],
        windows=windows.take(order),
    )


def _verified_hits(
    words: TokenizedBatch, hash_index: dict
) -> tuple[list[tuple[int, int, bytes]], dict[bytes, list]]:
    """Return the sorted (start word, end word, phrase) hits for indexed windows, and the item IDs for each phrase.

    Lookups are cached by phrase, so a phrase shared by many items costs no more per occurrence than any other.
    """
    hits, item_ids_by_phrase = [], {}
    for length in hash_index["lengths"]:
        hashes = words.window_hashes(length)
        starts = np.flatnonzero(
            hash_index["taken"][hashes >> hash_index["shift"]] & (words.room >= length)
        )
        lows, highs = (
            np.searchsorted(hash_index["hashes"], hashes[starts], side)
            for side in ("left", "right")
        )
        for start, low, high in np.column_stack([starts, lows, highs])[
            lows < highs
        ].tolist():
            phrase = words.phrase(start, length)
            if phrase not in item_ids_by_phrase:
                entries = hash_index["windows"][low:high].to_pylist()
                item_ids_by_phrase[phrase] = [
                    entry["item_id"] for entry in entries if entry["phrase"] == phrase
                ]
            if item_ids_by_phrase[phrase]:
                hits.append((start, start + length, phrase))
    return sorted(hits), item_ids_by_phrase


def _find_hit_spans(texts: list[bytes], index_bc: Broadcast) -> Columns:
    words = _normalise_words(texts)
    hits, item_ids_by_phrase = _verified_hits(words, index_bc.value)
    merged_hits = []
    for start, end, phrase in hits:
        if merged_hits and start < merged_hits[-1][1]:
            merged_hits[-1][1] = max(merged_hits[-1][1], end)
            merged_hits[-1][2].add(phrase)
        else:
            merged_hits.append([start, end, {phrase}])
    spans = [[] for _ in texts]
    for start, end, phrases in merged_hits:
        text_index = words.owners[start]
        base_byte = words.text_starts[text_index]
        base_word = words.bounds[text_index]
        offsets = (
            words.starts[start] - base_byte,
            words.ends[end - 1] - base_byte,
            start - base_word,
            end - base_word,
        )
        spans[text_index].append(
            (
                *offsets,
                sorted(set().union(*map(item_ids_by_phrase.get, phrases)) - {None}),
            )
        )
    return {"n_words": words.counts, "hit_spans": spans}


def _with_hit_spans(df: DataFrame, windows_df: DataFrame) -> DataFrame:
    index_bc = df.sparkSession.sparkContext.broadcast(
        _build_hash_index(windows_df.toArrow())
    )
    return with_text_metrics(
        df,
        lambda texts: _find_hit_spans(texts, index_bc),
        f"n_words long, hit_spans {SPANS_TYPE}",
    )


def _spans_by_text(df: DataFrame, windows_df: DataFrame) -> DataFrame:
    hits_df = _with_hit_spans(df.select("text"), windows_df).filter(
        size("hit_spans") > 0
    )
    return store(
        hits_df.select(sha2("text", 256).alias("digest"), "hit_spans").distinct()
    )


def _merge_hit_spans(hits_df: DataFrame, span_dfs: list[DataFrame]) -> DataFrame:
    digest_col = temp_column_name()
    spans_col = temp_column_name()
    lookup_df = (
        union_all(span_dfs)
        .groupBy("digest")
        .agg(flatten(collect_list("hit_spans")))
        .toDF(digest_col, spans_col)
    )
    joined_df = hits_df.join(
        materialize_lookup(lookup_df), sha2("text", 256) == col(digest_col), "left"
    )
    all_spans = sort_array(concat("hit_spans", coalesce(spans_col, array())))
    return joined_df.withColumn(
        "hit_spans", aggregate(all_spans, array().cast(SPANS_TYPE), _add_span)
    ).drop(digest_col, spans_col)


def _add_span(spans: Column, span: Column) -> Column:
    """Append ``span`` to sorted, disjoint ``spans``, merging it with the last span if they overlap."""
    last = try_element_at(spans, lit(-1))
    merged = last.withField(
        "item_ids", sort_array(array_union(last["item_ids"], span["item_ids"]))
    )
    for end_field in ("end", "end_word"):
        merged = merged.withField(end_field, greatest(last[end_field], span[end_field]))
    updated_spans = array_append(F.slice(spans, 1, size(spans) - 1), merged)
    return when(span["first_word"] < last["end_word"], updated_spans).otherwise(
        array_append(spans, span)
    )
