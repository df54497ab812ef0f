"""Detect passages that are exact or near duplicates of text in an earlier document (one with a lower id).

1. Extract seeds from every document: the word k-mers with the minimum hash in some window (minimizers).
2. Join each shared seed to a single earlier occurrence: the first that continues with the same words for the minimum
   passage length, or else the first overall. A seed in a million documents therefore yields a million matches rather
   than all pairs, and an exact duplicate is never masked by earlier partial matches.
3. Chain the matches between each pair of documents, and align each chain against an excerpt of its source.

This finds exact copies and lightly edited passages cheaply. The remaining text is then searched exhaustively:

4. Split each text into anchors, short enough that every passage contains at least one unedited anchor.
5. Prune anchors surrounded by too many n-grams that appear in no earlier document, since these imply edits.
6. Use each remaining uncovered anchor as a query, and compare it with its occurrences in earlier documents (the
   candidates) until their contexts form a passage. Chain and align these matches as in step 3.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterhouse.llm.batches import (
    Columns,
    limit_arrow_batch_size,
    map_texts,
    with_text_metrics,
)
from meterhouse.llm.chaining import Match, align_chain, collinear_chains
from meterhouse.llm.frames import (
    join_annotations,
    materialize_lookup,
    deduplicate_by_doc_id,
    store,
    remove_spans,
)
from meterhouse.llm.repeats import Occurrences, find_repeated_occurrences
from meterhouse.llm.surroundings import FIRST_CODE, OUTSIDE, ContextMatcher
from meterhouse.llm.words import TokenizedBatch, split_at_offsets, prefix_sums, mix64
from meterhouse.operators.combining import union_all
from meterhouse.sources.scratch import short_lived_folder

SEEDS_SCHEMA = "doc_id long, word int, seed long, sequel long"
TRACED_SEEDS_SCHEMA = f"{SEEDS_SCHEMA}, earliest struct<doc_id long, word int>, alike struct<doc_id long, word int>"
CODES_SCHEMA = "doc_id long, codes binary"
ANCHOR_MATCHES_SCHEMA = "doc_id long, word int, source_id long, source_word int"
CHAINS_TYPE = (
    "array<struct<source_id long, first int, last int, matches array<array<int>>>>"
)
EXCERPTS_SCHEMA = "source_id long, first int, last int, excerpt binary"
PASSAGES_SCHEMA = """passages
    array<struct<first_word int, n_words int, source_id long, source_word int, source_words int, edits int>>"""
RESULTS_SCHEMA = f"n_words long, n_repeated_words long, repeated_spans array<struct<start long, end long>>, {PASSAGES_SCHEMA}"
# Excerpt boundaries are rounded to multiples of this many words, so chains to the same passage share an excerpt.
EXCERPT_GRID = 32
# Approximate occurrence count at which a seed becomes a hot key, and the maximum number of hot keys.
HOT_OCCURRENCES, MAX_HOT_SEEDS = 1024, 500_000
HOT_SAMPLE_STRIDE = 128
# A hot anchor's candidates and queries are each salted into bands of about this size. A tile pairs one band of each.
BAND_PLACES = 4096
# Approximate number of anchor contexts that a task materializes at a time.
POSITIONS_PER_BATCH = 8192
# Anchors that first occur in the same block of this many words form a family and are compared in the same task.
FAMILY_WORDS = 16
# Segment length in words; must be a multiple of 64. Anchors in the same family and segment share one excerpt.
SEGMENT_WORDS = 192
# Each pass shuffles roughly the corpus size in context bytes, or this many bytes if that is larger.
MIN_PASS_BYTES = 64 << 20


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds and tuning parameters for the duplicate passage search.

    A passage has at least ``min_words`` words, of which a fraction ``min_identity`` are unedited, including the first
    and last. Regardless of edit positions, the search finds any passage of up to ``2 * min_words`` words, or one that
    overlaps it; longer passages are found through any such subrange. Passage edges may be trimmed where the edit
    penalty outweighs the matching words.

    The fast first stage selects one seed from every ``seed_window`` consecutive k-mers of ``seed_words`` words.
    ``gap_cost`` is the penalty per word that a chain skips, and ``max_gap`` consecutive unmatched words end a chain.
    """

    min_words: int = 40
    min_identity: float = 0.8
    seed_words: int = 8
    seed_window: int = 11
    gap_cost: float = 0.05
    max_gap: int = 80

    def __post_init__(self) -> None:
        if not (
            0 < self.seed_words <= self.min_words
            and self.seed_window > 0
            and 0 < self.min_identity < 1
        ):
            raise ValueError(
                "seeds must fit into a passage, and the identity lie between 0 and 1"
            )

    @property
    def min_chain_words(self) -> int:
        """Minimum distance from the first seed of an exact passage to the end of its last seed."""
        return self.min_words - 2 * (self.seed_window - 1)


def find_repeated_passages(
    documents: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Add or replace the columns ``n_words``, ``n_repeated_words``, ``repeated_spans`` and ``passages``.

    ``passages`` holds the alignments with earlier documents as word offsets, and they may overlap. ``repeated_spans``
    is their union as UTF-8 byte offsets. Text is split on ASCII whitespace, with A-Z lowercased. The first document
    containing a passage is only reported as its source, and repeats within a document are ignored.

    Null or empty text has no words. Rows are deduplicated by id, keeping the maximum text. Rows with a null id are
    not compared and have no passages. Empty input produces empty output.
    """
    documents = deduplicate_by_doc_id(documents)
    texts = documents.where("doc_id is not null").select(
        col("doc_id").cast("long"), "text"
    )
    around = ContextMatcher(config.min_words, config.min_identity)
    text_bytes = _total_bytes(texts)
    seeded = materialize_lookup(_find_seeded_passages(texts, text_bytes, config))
    with short_lived_folder(texts.sparkSession, "anchors") as folder:
        anchors = store(
            _filter_candidate_anchors(
                store(_find_anchors(texts, seeded, around, text_bytes), folder), around
            )
        )
    anchor_matches = _find_anchor_matches(
        texts, text_bytes, _assign_tiles(_shared_anchors(anchors)), around
    )
    chains = _chains(anchor_matches, config, around.anchor_words, around.reach)

    def align_batch(
        batch: list[bytes], known_passages: list, evidence: list
    ) -> Columns:
        return _summarise_passages(
            batch,
            [
                _complete_passages(*doc, config, around)
                for doc in zip(batch, known_passages, evidence)
            ],
        )

    annotated, known_col = join_annotations(documents, seeded)
    annotated, evidence_col = join_annotations(
        annotated, materialize_lookup(_chains_with_excerpts(texts, store(chains)))
    )
    return with_text_metrics(
        annotated, align_batch, RESULTS_SCHEMA, known_col, evidence_col
    ).drop(known_col, evidence_col)


def remove_repeated_passages(
    documents: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Run :func:`find_repeated_passages` and remove the repeated spans from ``text``."""
    annotated = find_repeated_passages(documents, config)
    return annotated.withColumn(
        "text", remove_spans(col("text"), col("repeated_spans"))
    )


def _normalise_words(texts: list[bytes]) -> TokenizedBatch:
    return TokenizedBatch([text.lower() for text in texts])


def _find_seeded_passages(
    texts: DataFrame, text_bytes: int, config: PassageSearchConfig
) -> DataFrame:
    """Return the ``passages`` found from minimizer seeds, for each ``doc_id`` that has a seed chain."""

    def align_batch(batch: list[bytes], evidence: list[list[dict]]) -> Columns:
        alignments = [
            _align_chains(text.lower().split(), chains, config)
            for text, chains in zip(batch, evidence)
        ]
        return {"passages": list(map(_drop_nested_passages, alignments))}

    with short_lived_folder(texts.sparkSession, "seeds") as folder:
        matches = _find_seed_matches(
            store(_find_repeated_seeds(texts, text_bytes, config), folder), config
        )
        chains = store(
            _chains(matches, config, config.min_chain_words, config.min_words)
        )
    texts_with_chains = texts.join(_chains_with_excerpts(texts, chains), "doc_id")
    return with_text_metrics(
        texts_with_chains, align_batch, PASSAGES_SCHEMA, "evidence"
    ).select("doc_id", "passages")


def _find_repeated_seeds(
    texts: DataFrame, text_bytes: int, config: PassageSearchConfig
) -> DataFrame:
    """Return the position, hash and continuation hash (``sequel``) of each repeated seed.

    The continuation is the ``min_words`` words starting at the seed. Its hash is null if fewer words remain.
    """

    def extract_seeds(batch: list[bytes], doc_ids: pa.Array) -> Occurrences:
        words = _normalise_words(batch)
        kmers = words.window_hashes(config.seed_words)
        continuations = words.window_hashes(config.min_words)
        positions = _minimizers(words, kmers, config)
        # In a run of one repeated word, every k-mer ties for the minimum. One seed per window is sufficient.
        is_duplicate = np.zeros(len(positions), bool)
        dedup_keys = np.stack(
            [
                positions // config.seed_window,
                words.owners[positions],
                continuations[positions].view(np.int64),
            ]
        )
        is_duplicate[1:] = (dedup_keys[:, 1:] == dedup_keys[:, :-1]).all(axis=0)
        positions = positions[~is_duplicate]
        doc_indices = words.owners[positions]
        return {
            "doc_id": doc_ids.to_numpy()[doc_indices],
            "word": positions - words.bounds[doc_indices],
            "seed": kmers[positions],
            "asks": words.room[positions] >= config.min_words,
            "kmer": kmers[positions],
            "sequel": continuations[positions],
        }

    seeds = find_repeated_occurrences(
        texts, text_bytes, extract_seeds, "doc_id", carried=("kmer", "sequel")
    )
    return seeds.selectExpr(
        "doc_id", "word", "kmer as seed", "if(asks, sequel, null) as sequel"
    )


def _minimizers(
    words: TokenizedBatch, kmers: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """Return the minimizer positions in texts that are long enough to contain a passage."""
    has_full_window = words.room >= config.seed_words + config.seed_window - 1
    starts = np.flatnonzero(
        has_full_window & (words.counts[words.owners] >= config.min_words)
    )
    is_minimizer = np.zeros(len(words), bool)
    if len(starts):
        is_minimizer[starts + _sliding_argmin(kmers, config.seed_window)[starts]] = True
    return np.flatnonzero(is_minimizer)


def _sliding_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window. Each iteration merges two shorter windows."""
    offsets = np.zeros(len(values), np.min_scalar_type(window))
    width = 1
    while width < window:
        step = min(width, window - width)
        right_is_smaller = (values[step:] < values[:-step]).view(np.uint8)
        offsets = np.maximum(
            offsets[:-step], right_is_smaller * (offsets[step:] + step)
        )
        values = np.minimum(values[step:], values[:-step])
        width = width + step
    return offsets


def _find_seed_matches(seeds: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return a ``match`` (source id, word, source word, length) for each seed that occurs in an earlier document."""
    has_continuation_match = col("sequel").isNotNull() & (
        col("alike.doc_id") < col("doc_id")
    )
    source = when(has_continuation_match, col("alike")).otherwise(col("earliest"))
    length = when(has_continuation_match, config.min_words).otherwise(config.seed_words)
    match = array(source["doc_id"], "word", source["word"], length)
    return (
        _with_first_occurrences(seeds)
        .where("earliest.doc_id < doc_id")
        .select("doc_id", match.alias("match"))
    )


def _hot_keys(seeds: DataFrame, *key: str) -> DataFrame:
    """Estimate the most frequent values of ``key`` from a sample. This affects skew handling, never the results."""
    sample = seeds.where(pmod(xxhash64("doc_id", "word"), lit(HOT_SAMPLE_STRIDE)) == 0)
    frequent_keys = (
        sample.groupBy(*key)
        .count()
        .where(col("count") * HOT_SAMPLE_STRIDE >= HOT_OCCURRENCES)
    )
    return frequent_keys.orderBy(desc("count"), *key).limit(MAX_HOT_SEEDS).select(*key)


def _with_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Add each seed's first occurrence overall (``earliest``) and first with the same continuation (``alike``).

    For hot seeds and hot continuations, these are computed by partial aggregation into size-bounded broadcast tables.
    The single shuffle can then avoid skew by salting hot seeds by continuation, and hot continuations by document.
    """

    def build_hot_lookup(name: str, *key: str) -> DataFrame:
        hot_seeds = seeds.join(
            broadcast(store(_hot_keys(seeds, *key))), list(key), "left_semi"
        )
        return broadcast(
            store(
                hot_seeds.groupBy(*key).agg(F.min(struct("doc_id", "word")).alias(name))
            )
        )

    def join_hot_lookups(df: DataFrame) -> DataFrame:
        return df.join(first_by_seed, "seed", "left").join(
            first_by_continuation, ["seed", "sequel"], "left"
        )

    first_by_seed = build_hot_lookup("hot_earliest", "seed")
    first_by_continuation = build_hot_lookup("hot_alike", "seed", "sequel")
    salt = coalesce(when(isnull("hot_alike"), col("sequel")), "doc_id")
    partition_key = when(isnull("hot_earliest"), col("seed")).otherwise(
        xxhash64("seed", salt)
    )
    partitioned = (
        join_hot_lookups(seeds)
        .select(partition_key.alias("route"), *seeds.columns)
        .repartition("route")
    )
    annotated = partitioned.sortWithinPartitions("route").mapInArrow(
        _add_local_first_occurrences, TRACED_SEEDS_SCHEMA
    )
    return join_hot_lookups(annotated).withColumns(
        {name: coalesce(f"hot_{name}", name) for name in ("earliest", "alike")}
    )


def _add_local_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``earliest`` and ``alike`` to seeds, computed locally within each batch of complete ``route`` groups."""
    for table in _rebatch_by_route(batches):
        rows = table.drop_columns("route")
        doc_id, word, seed, continuation = (
            column.fill_null(0).to_numpy() for column in rows.columns
        )
        position_order = np.lexsort((word, doc_id))
        for name, key in {
            "earliest": seed,
            "alike": mix64(seed.view(np.uint64)).view(np.int64) + continuation,
        }.items():
            unique_keys, group_ids = np.unique(key, return_inverse=True)
            min_ranks = np.full(len(unique_keys), len(rows))
            np.minimum.at(min_ranks, group_ids[position_order], np.arange(len(rows)))
            first_rows = position_order[min_ranks[group_ids]]
            first_occurrences = pa.record_batch(
                {"doc_id": doc_id[first_rows], "word": word[first_rows]}
            )
            rows = rows.append_column(name, first_occurrences.to_struct_array())
        yield from rows.to_batches()


def _find_anchors(
    texts: DataFrame,
    known_passages: DataFrame,
    around: ContextMatcher,
    text_bytes: int | None = None,
) -> DataFrame:
    """Return each repeated n-gram of ``anchor_words`` words, hashed as ``seed``. ``asks`` flags uncovered anchors.

    An n-gram is skipped if its entire context is an exact copy, since the original already represents it.
    """
    anchor_words = around.anchor_words

    def extract_anchors(
        batch: list[bytes], doc_ids: pa.Array, passages: pa.Array
    ) -> Occurrences:
        words = _normalise_words(batch)
        is_covered = np.zeros(len(words), bool)
        is_eligible = words.room >= anchor_words
        for doc_passages, start, end in zip(
            passages.to_pylist(), words.bounds, words.bounds[1:]
        ):
            for passage in doc_passages or []:
                passage_start = start + passage["first_word"]
                passage_end = passage_start + passage["n_words"]
                is_covered[passage_start : passage_end - anchor_words + 1] = True
                if not passage["edits"]:
                    inner_end = max(
                        passage_end
                        - anchor_words
                        + 1
                        - around.reach * (passage_end < end),
                        0,
                    )
                    is_eligible[
                        passage_start
                        + around.reach * (passage_start > start) : inner_end
                    ] = False
        positions = np.flatnonzero(is_eligible)
        doc_indices = words.owners[positions]
        word = positions - words.bounds[doc_indices]
        return {
            "doc_id": doc_ids.to_numpy()[doc_indices],
            "word": word,
            "seed": words.window_hashes(anchor_words)[positions],
            "asks": (word % anchor_words == 0)
            & ~is_covered[positions]
            & (words.counts[doc_indices] >= around.min_words),
        }

    annotated = texts.join(known_passages, "doc_id", "left")
    return find_repeated_occurrences(
        annotated,
        text_bytes or _total_bytes(texts),
        extract_anchors,
        "doc_id",
        "passages",
    )


def _total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0


def _filter_candidate_anchors(anchors: DataFrame, around: ContextMatcher) -> DataFrame:
    """Keep query anchors near enough previously seen n-grams to form a passage, and all anchors sharing their seeds.

    Most anchors are isolated chance matches. This prunes them before any context is shuffled or compared.
    """

    def find_viable_queries(position_lists: pa.Array) -> pa.Array:
        words, is_query = np.divmod(position_lists.flatten().to_numpy(), 2)
        bounds = prefix_sums(position_lists.value_lengths().to_numpy())
        # Concatenate the documents with enough padding that no context spans two of them.
        doc_offsets = prefix_sums(words[bounds[1:] - 1] + 2 * around.reach)
        positions = words + np.repeat(doc_offsets[:-1], np.diff(bounds))
        query_rows = np.flatnonzero(is_query)
        query_rows = query_rows[
            around.may_lie_in_passage(positions[query_rows], positions)
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(query_rows, bounds), pa.array(words[query_rows], pa.int32())
        )

    flagged_positions = sort_array(
        collect_list(col("word").cast("long") * 2 + col("asks").cast("long"))
    )
    per_document = (
        anchors.where("follows").groupBy("doc_id").agg(flagged_positions.alias("marks"))
    )
    viable_word = explode(arrow_udf(find_viable_queries, "array<int>")("marks")).alias(
        "word"
    )
    query_positions = materialize_lookup(per_document.select("doc_id", viable_word))
    queries = anchors.where("asks and follows").join(
        query_positions, ["doc_id", "word"], "left_semi"
    )
    candidates = anchors.join(
        materialize_lookup(queries.select("seed").distinct()), "seed", "left_semi"
    ).drop("asks", "follows")
    return candidates.join(
        query_positions.withColumn("asks", lit(True)), ["doc_id", "word"], "left"
    ).fillna({"asks": False})


def _shared_anchors(anchors: DataFrame) -> DataFrame:
    """Return the queries that have earlier candidates, and those candidates, with their ``family`` and band counts."""
    hot_seeds = broadcast(store(_hot_keys(anchors, "seed")))
    aggregates = {
        "places": count("*"),
        "askers": count_if("asks"),
        "first": F.min(struct("doc_id", "word")),
        "last": F.max(when(col("asks"), col("doc_id"))),
    }
    rare_anchors = anchors.join(hot_seeds, "seed", "left_anti").withColumns(
        {
            name: expr.over(Window.partitionBy("seed"))
            for name, expr in aggregates.items()
        }
    )
    hot_anchors = store(anchors.join(hot_seeds, "seed", "left_semi"))
    hot_stats = materialize_lookup(
        hot_anchors.groupBy("seed").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    is_query = col("asks") & (col("doc_id") > col("first.doc_id"))
    shared = rare_anchors.unionByName(hot_anchors.join(hot_stats, "seed")).where(
        is_query | (col("doc_id") < col("last"))
    )
    return shared.select(
        "doc_id",
        "word",
        is_query.alias("asks"),
        F.hash("first.doc_id", floor(col("first.word") / FAMILY_WORDS)).alias("family"),
        ceil(col("places") / BAND_PLACES).alias("holder_bands"),
        ceil(col("askers") / BAND_PLACES).alias("asker_bands"),
    )


def _assign_tiles(anchors: DataFrame) -> DataFrame:
    """Assign each document's segments to ``tiles``, as candidates (``holds``), queries (``may_ask``) or both.

    Anchors in the same segment and family share a partition key (``route``) for each tile. Their contexts overlap, so
    they are shuffled as one row, with one bit per word in the ``places`` and ``asks`` bitmaps.
    """
    candidate_bands, query_bands, tile, word = map(
        col, ("holder_bands", "asker_bands", "tile", "word")
    )

    def build_bitmap(flag: Column) -> Column:
        lane = shiftright(word % SEGMENT_WORDS, 6)
        bit = call_function("shiftleft", flag.cast("long"), word % 64)
        return array(
            *(
                bit_or(when(lane == index, bit).otherwise(0))
                for index in range(SEGMENT_WORDS // 64)
            )
        )

    segment = floor(word / SEGMENT_WORDS).cast("int").alias("stretch")
    by_segment = anchors.repartition("doc_id").groupBy(
        "doc_id", segment, "family", candidate_bands, query_bands
    )
    segments = by_segment.agg(
        F.min(word).alias("first"),
        F.max(word).alias("last"),
        build_bitmap(lit(True)).alias("places"),
        build_bitmap(col("asks")).alias("asks"),
        bool_or("asks").alias("any_asks"),
    )
    tile_row, tile_column = (
        pmod(xxhash64("doc_id", "stretch"), bands)
        for bands in (candidate_bands, query_bands)
    )
    candidate_tiles = sequence(tile_row * query_bands, (tile_row + 1) * query_bands - 1)
    query_tiles = sequence(tile_column, candidate_bands * query_bands - 1, query_bands)
    tiles = when(col("any_asks"), array_union(candidate_tiles, query_tiles)).otherwise(
        candidate_tiles
    )
    assignment = struct(
        F.hash("family", "tile").alias("route"),
        (floor(tile / query_bands) == tile_row).alias("holds"),
        (tile % query_bands == tile_column).alias("may_ask"),
        *("tile", "first", "last", "places", "asks"),
    )
    return (
        segments.withColumn("tile", explode(tiles))
        .groupBy("doc_id")
        .agg(collect_list(assignment).alias("tiles"))
    )


def _find_anchor_matches(
    texts: DataFrame, text_bytes: int, tiles: DataFrame, around: ContextMatcher
) -> DataFrame:
    """Return each query anchor's ``match`` with the earliest occurrence that shares a passage with it, if any.

    The texts are encoded and joined to their tiles once. The tiles are then compared in as many passes as the total
    context size requires, and each pass releases its shuffle data before the next starts.
    """
    with short_lived_folder(texts.sparkSession, "codes") as folder:
        encoded = store(_encode_word_hashes(texts).join(tiles, "doc_id"), folder)
        n_segments = encoded.agg(F.sum(F.size("tiles.route"))).first()[0] or 0
        n_passes = n_segments * 4 * around.width // max(text_bytes, MIN_PASS_BYTES) + 1
        contexts_by_pass = (
            _segment_contexts(encoded, pass_index, n_passes, around)
            for pass_index in range(n_passes)
        )
        tile_matches = union_all(
            store(_partners(contexts, around)) for contexts in contexts_by_pass
        )
    match = array("source_id", "word", "source_word", lit(around.anchor_words))
    return (
        tile_matches.groupBy("doc_id", "word")
        .agg(F.min(match).alias("match"))
        .drop("word")
    )


def _encode_word_hashes(texts: DataFrame) -> DataFrame:
    """Encode each text as ``codes``, a four-byte hash per word."""

    def encode_batches(batches: Iterator[tuple]) -> Iterator[Columns]:
        for batch, doc_ids in batches:
            words = _normalise_words(batch)
            codes = np.maximum(words.hashes.astype(np.uint32), FIRST_CODE)
            yield {
                "doc_id": doc_ids,
                "codes": split_at_offsets(codes.tobytes(), 4 * words.bounds).cast(
                    "binary"
                ),
            }

    return map_texts(texts, encode_batches, CODES_SCHEMA, "doc_id")


def _segment_contexts(
    encoded: DataFrame, pass_index: int, n_passes: int, around: ContextMatcher
) -> DataFrame:
    """Return the segments in one pass's tiles, with ``codes`` sliced to the range that their contexts span."""
    pass_tiles = F.filter(
        "tiles", lambda tile: pmod(tile["route"], lit(n_passes)) == pass_index
    )
    start = greatest(col("first") - around.reach, lit(0))
    end = col("last") + around.anchor_words + around.reach
    excerpt = substring("codes", 4 * start + 1, 4 * (end - start))
    return (
        encoded.select("doc_id", "codes", inline(pass_tiles))
        .withColumn("codes", excerpt)
        .drop("last")
    )


def _partners(contexts: DataFrame, around: ContextMatcher) -> DataFrame:
    """Match each query anchor to the earliest candidate in its tile that shares a passage with it, if any."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = (
            chunk
            for segments in _rebatch_by_route(batches)
            for chunk in _iter_tile_anchors(segments, around)
        )
        for tile, doc_id, word, is_candidate, is_query, codes in unpacked:
            query_rows = np.flatnonzero(is_query)
            candidate_offsets = prefix_sums(is_candidate)
            tile_starts = _run_starts(tile)[query_rows]
            starts = candidate_offsets[tile_starts]
            ends = candidate_offsets[
                np.maximum(tile_starts, _run_starts(doc_id)[query_rows])
            ]
            matches = around.first_partners(
                codes, query_rows, np.flatnonzero(is_candidate), starts, ends
            )
            rows = query_rows[matches >= 0]
            source_rows = matches[matches >= 0]
            yield pa.record_batch(
                {
                    "doc_id": doc_id[rows],
                    "word": word[rows],
                    "source_id": doc_id[source_rows],
                    "source_word": word[source_rows],
                }
            )

    limit_arrow_batch_size(contexts.sparkSession)
    return (
        contexts.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(match_partition, ANCHOR_MATCHES_SCHEMA)
    )


def _rebatch_by_route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup ``batches`` into tables that never split a ``route`` group. The input must be sorted by ``route``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        routes = batch["route"].to_numpy()
        last_start = int(np.searchsorted(routes, routes[-1]))
        if last_start:
            yield pa.Table.from_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_tile_anchors(
    segments: pa.Table, around: ContextMatcher
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sorted anchors a few tiles at a time, as (tile, doc_id, word, is_candidate, is_query, context) arrays.

    The yielded tile key is a hash of the tile number and the anchor's words.
    """
    positions, is_query = (
        np.unpackbits(
            segments[name].combine_chunks().flatten().to_numpy().view(np.uint8),
            bitorder="little",
        )
        for name in ("places", "asks")
    )
    positions = np.flatnonzero(positions.view(bool))
    segment_indices, offsets = np.divmod(positions, SEGMENT_WORDS)
    tile, doc_id, first, is_candidate, can_query = (
        segments[name].to_numpy()[segment_indices]
        for name in ("tile", "doc_id", "first", "holds", "may_ask")
    )
    word = first - first % SEGMENT_WORDS + offsets.astype(np.int32)
    is_query = can_query & is_query[positions].view(bool)
    excerpts = segments["codes"].to_numpy()
    padding = np.full(around.reach, OUTSIDE, np.uint32).tobytes()
    codes = np.frombuffer(padding.join([b"", *excerpts, b""]), np.uint32)
    starts = prefix_sums([len(excerpt) // 4 + around.reach for excerpt in excerpts])[
        segment_indices
    ]
    starts += word - np.maximum(first - around.reach, 0)
    tile = tile.astype(np.uint64)
    for step in range(around.anchor_words):
        tile = mix64(tile) + codes[starts + around.reach + step]
    order = np.lexsort((word, doc_id, tile))
    contexts = np.lib.stride_tricks.sliding_window_view(codes, around.width)
    for start, end in pairwise(
        [*np.unique(_run_starts(tile[order])[::POSITIONS_PER_BATCH]), len(order)]
    ):
        rows = order[start:end]
        yield tile[rows], doc_id[rows], word[rows], is_candidate[rows], is_query[
            rows
        ], contexts[starts[rows]]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(
        np.where(values != np.roll(values, 1), np.arange(len(values)), 0)
    )


def _chains(
    matches: DataFrame, config: PassageSearchConfig, min_span: int, margin: int
) -> DataFrame:
    """Build chains spanning at least ``min_span`` words, with source bounds ``first`` and ``last`` padded by ``margin``."""
    arrow_type = to_arrow_type(DataType.fromDDL(CHAINS_TYPE))

    def build_chains(doc_matches: list[list[int]]) -> Iterator[tuple]:
        by_source = defaultdict(list)
        for source_id, *match in doc_matches:
            by_source[source_id].append(Match(*match))
        for source_id, source_matches in by_source.items():
            for chain in collinear_chains(
                source_matches, config.gap_cost, config.max_gap
            ):
                if chain[-1].end - chain[0].start >= min_span:
                    first = max(chain[0].source_start - margin, 0)
                    last = chain[-1].source_end + margin
                    yield source_id, first - first % EXCERPT_GRID, last + -last % EXCERPT_GRID, list(
                        map(list, chain)
                    )

    def chain_documents(match_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(build_chains(row))
                for row in _filter_chainable_matches(match_lists, min_span)
            ],
            arrow_type,
        )

    per_document = matches.groupBy("doc_id").agg(collect_list("match").alias("found"))
    return per_document.select(
        "doc_id", inline(arrow_udf(chain_documents, CHAINS_TYPE)("found"))
    )


def _filter_chainable_matches(
    match_lists: pa.Array, min_span: int
) -> list[list[list[int]]]:
    """Merge each document's matches along their diagonals, keeping sources whose matches span at least ``min_span`` words."""
    matches = match_lists.flatten().flatten().to_numpy().reshape(-1, 4)
    doc_indices = np.repeat(np.arange(len(match_lists)), match_lists.value_lengths())
    matches = matches[
        np.lexsort(
            (matches[:, 1], matches[:, 1] - matches[:, 2], matches[:, 0], doc_indices)
        )
    ]
    sources, starts, source_starts, lengths = matches.T
    is_new_source = (np.diff(doc_indices, prepend=-1) > 0) | (
        sources != np.roll(sources, 1)
    )
    ends = starts + lengths
    diagonals = starts - source_starts
    group_starts = np.flatnonzero(is_new_source)
    spans = np.maximum.reduceat(ends, group_starts) - np.minimum.reduceat(
        starts, group_starts
    )
    # Offset each diagonal far enough that matches on different diagonals never overlap.
    offsets = np.cumsum(is_new_source | (diagonals != np.roll(diagonals, 1))) << 32
    run_starts = np.flatnonzero(
        starts + offsets > np.append(0, np.maximum.accumulate(ends + offsets)[:-1])
    )
    lengths[run_starts] = np.maximum.reduceat(ends, run_starts) - starts[run_starts]
    run_starts = run_starts[spans[np.cumsum(is_new_source)[run_starts] - 1] >= min_span]
    merged = matches[run_starts].tolist()
    bounds = np.searchsorted(doc_indices[run_starts], np.arange(len(match_lists) + 1))
    return [merged[start:end] for start, end in pairwise(bounds.tolist())]


def _chains_with_excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Join chains to their source excerpts and collect them per document as ``evidence``."""
    with_excerpts = chains.join(
        store(_extract_excerpts(texts, chains)), ["source_id", "first", "last"]
    )
    # A document has at most one match per seed, so the list size is bounded by the document's length.
    evidence = collect_list(struct("source_id", "first", "matches", "excerpt"))
    return with_excerpts.groupBy("doc_id").agg(evidence.alias("evidence"))


def _extract_excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Extract the text of each distinct source range referenced by a chain."""

    def slice_excerpts(batches: Iterator[tuple]) -> Iterator[Columns]:
        for batch, doc_ids, word_ranges in batches:
            words = _normalise_words(batch)
            doc_indices = np.repeat(np.arange(len(batch)), word_ranges.value_lengths())
            first_words, last_words = (
                column.to_numpy() for column in word_ranges.flatten().flatten()
            )
            starts = words.starts[words.bounds[doc_indices] + first_words]
            ends = words.ends[
                words.bounds[doc_indices]
                + np.minimum(last_words, words.counts[doc_indices] - 1)
            ]
            excerpts = [words.data[start:end] for start, end in zip(starts, ends)]
            yield {
                "source_id": doc_ids.take(doc_indices),
                "first": first_words,
                "last": last_words,
                "excerpt": excerpts,
            }

    ranges = collect_set(struct("first", "last")).alias("wanted")
    ranges_by_source = materialize_lookup(
        chains.groupBy(col("source_id").alias("doc_id")).agg(ranges)
    )
    return map_texts(
        texts.join(ranges_by_source, "doc_id"),
        slice_excerpts,
        EXCERPTS_SCHEMA,
        "doc_id",
        "wanted",
    )


def _summarise_passages(texts: list[bytes], passages: list[list[tuple]]) -> Columns:
    words = _normalise_words(texts)
    repeated_counts, spans = [], []
    for doc_passages, word, byte in zip(passages, words.bounds, words.text_starts):
        ranges = _merge_ranges(
            [(first, first + length) for first, length, *_ in doc_passages]
        )
        repeated_counts.append(sum(end - first for first, end in ranges))
        spans.append(
            [
                (words.starts[word + first] - byte, words.ends[word + end - 1] - byte)
                for first, end in ranges
            ]
        )
    return {
        "n_words": words.counts,
        "n_repeated_words": repeated_counts,
        "repeated_spans": spans,
        "passages": passages,
    }


def _align_chains(
    words: list[bytes], chains: list[dict], config: PassageSearchConfig
) -> set[tuple]:
    passages = set()
    for chain in chains:
        excerpt_start, source = chain["first"], chain["excerpt"].split()
        matches = [
            Match(start, source_start - excerpt_start, length)
            for start, source_start, length in chain["matches"]
        ]
        for start, end, first, last, edits in align_chain(
            matches, words, source, config.min_identity
        ):
            if end - start >= config.min_words:
                passages.add(
                    (
                        start,
                        end - start,
                        chain["source_id"],
                        excerpt_start + first,
                        last - first,
                        edits,
                    )
                )
    return passages


def _complete_passages(
    text: bytes,
    known_passages: list[dict] | None,
    chains: list[dict] | None,
    config: PassageSearchConfig,
    around: ContextMatcher,
) -> list[tuple]:
    """Combine ``known_passages`` with alignments along anchor ``chains`` and around any anchors still uncovered."""
    passages = {tuple(passage.values()) for passage in known_passages or []}
    if not chains:
        return _drop_nested_passages(passages)
    words = text.lower().split()
    size = around.anchor_words
    passages |= _align_chains(words, chains, config)
    is_covered = np.zeros(len(words), bool)
    for first, length, *_ in passages:
        is_covered[first : first + length] = True
    for chain in sorted(chains, key=lambda chain: chain["matches"]):
        excerpt_start = chain["first"]
        source = chain["excerpt"].split()
        anchors = [
            (pos + step, src_pos + step)
            for pos, src_pos, length in chain["matches"]
            for step in range(0, length, size)
        ]
        for pos, src_pos in anchors:
            if not is_covered[pos : pos + size].all() and (
                alignment := around.align(words, pos, source, src_pos - excerpt_start)
            ):
                start, end, first, last, edits = alignment
                passages.add(
                    (
                        start,
                        end - start,
                        chain["source_id"],
                        excerpt_start + first,
                        last - first,
                        edits,
                    )
                )
                is_covered[start:end] = True
    return _drop_nested_passages(passages)


def _drop_nested_passages(passages: set[tuple]) -> list[tuple]:
    """Sort passages by position and drop those contained in another. For identical ranges, keep the earliest source."""
    outermost, max_end = [], 0
    for passage in sorted(
        passages, key=lambda passage: (passage[0], -passage[1], passage[2:])
    ):
        if passage[0] + passage[1] > max_end:
            outermost.append(passage)
            max_end = passage[0] + passage[1]
    return outermost


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``ranges``. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
