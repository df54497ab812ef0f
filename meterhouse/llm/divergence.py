"""Score text quality by comparing each document's histograms with per-language reference distributions.

Two histograms are compared: character classes and frequencies of the language's most common words. The metric is the
base-2 Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from meterhouse.llm.batches import Columns, map_texts, with_text_metrics
from meterhouse.llm.frames import store
from meterhouse.llm.words import (
    LETTER_LOOKUP,
    TokenizedBatch,
    lowercase_texts,
    prefix_sums,
    mix64,
)

METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    reference string, char_distance double, word_distance double"""
COUNTS_SCHEMA = "lang string, word binary, char_class int, per_mille int, n long"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MAX_LANGUAGES = 1000

CHAR_CLASSES = (
    "lower case",
    "upper case",
    "other letter",
    "digit",
    "space",
    "prose mark",
    "symbol",
    "control",
)
# Maps a Unicode category, or its first letter, to a class index. Punctuation outside PROSE_MARKS counts as a symbol.
CLASS_OF_CATEGORY = {
    "Ll": 0,
    "Lu": 1,
    "Lt": 1,
    "L": 2,
    "M": 2,
    "N": 3,
    "P": 6,
    "S": 6,
    "C": 7,
}
PROSE_MARKS = ".,;:'\"-()’“”„«»–—、。，"
# ASCII whitespace and UTF-8 continuation bytes.
UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them are in repeated n-grams. The character and word histograms are compared only if they cover at least
    ``min_chars`` characters and ``min_letter_words`` words respectively. Distances are corrected for sample-size bias
    before the thresholds are applied.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_chars: int = 80
    min_letter_words: int = 40
    max_char_distance: float = 0.19
    max_word_distance: float = 0.23


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions over ``CHAR_CLASSES`` and over ``common_words`` plus a final bin for all other words."""

    language: str
    char_shares: tuple[float, ...]
    common_words: tuple[bytes, ...]
    word_shares: tuple[float, ...]


def fit_references(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common_words: int = 16,
    min_documents: int = 5,
) -> list[LanguageReference]:
    """Fit a reference per ``lang`` from the documents that pass the base rules, given at least ``min_documents``.

    Each character class uses its median proportion across those documents, which is robust to outliers. Rows with a
    null ``lang`` are ignored. Word counts are pre-aggregated per batch and task before the shuffle.
    """
    char_counter = _CharClassCounter()

    def count_batches(batches: Iterator[tuple]) -> Iterator[Columns]:
        for texts, languages in batches:
            words = TokenizedBatch(texts)
            passing = np.flatnonzero(
                ~_fails_base_rules(words.counts, _count_repeated_words(words), rules)
            )
            yield from _count_by_language(
                [texts[index] for index in passing],
                languages.take(passing),
                char_counter,
            )

    partial_df = map_texts(
        documents.filter("lang is not null"),
        count_batches,
        COUNTS_SCHEMA,
        col("lang").cast("string"),
    )
    counts_df = store(
        partial_df.groupBy("lang", "word", "char_class", "per_mille").agg(
            F.sum("n").alias("n")
        )
    )
    char_shares = _median_shares(counts_df.filter("word is null"), min_documents)
    words_df = counts_df.filter(
        col("word").isNotNull() & col("lang").isin(list(char_shares))
    )
    word_totals = dict(words_df.groupBy("lang").sum("n").collect())
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    word_shares = defaultdict(dict)
    for row in (
        words_df.withColumn("rank", rank)
        .filter(col("rank") <= n_common_words)
        .collect()
    ):
        word_shares[row.lang][bytes(row.word)] = row.n / word_totals[row.lang]
    return [
        LanguageReference(
            lang,
            char_shares[lang],
            tuple(shares),
            (*shares.values(), max(1 - sum(shares.values()), 0)),
        )
        for lang, shares in sorted(word_shares.items())
    ]


def evaluate_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add or replace the quality metric columns and ``kept`` flag, computed on the full ``text`` without a shuffle.

    Words are split on ASCII whitespace. The base metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in
    repeated 8-grams) and ``base_failed``. ``reference`` is the best-matching language, and ``char_distance`` and
    ``word_distance`` are the distances from it. A distance is null, and counts as passing, if the text is too short
    or there are no references.

    Each row is scored on its text alone, so other columns may be null and duplicate rows are allowed. Null text is
    treated as empty and fails the base rules. Ties go to the first reference. Empty input produces empty output.
    """
    metrics_df = with_text_metrics(
        documents, _QualityScorer(tuple(references), rules), METRICS_SCHEMA
    )
    is_outlier = (col("char_distance") > rules.max_char_distance) | (
        col("word_distance") > rules.max_word_distance
    )
    return metrics_df.withColumn(
        "kept", ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    )


def jensen_shannon(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance of each ``counts`` row from ``expected``, corrected for sample-size bias."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    sample_sizes = np.maximum(counts.sum(axis=1), 1)
    observed = counts / sample_sizes[:, None]
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    bias = (np.count_nonzero(expected) - 1) / (8 * np.log(2) * sample_sizes)
    return np.sqrt(np.maximum(divergence - bias, 0))


class _CharClassCounter:
    """Counts characters by class, caching the Unicode lookup for each code point."""

    def count(self, texts: list[bytes]) -> np.ndarray:
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        for code_point in np.unique(code_points[self._known[code_points] < 0]).tolist():
            self._known[code_point] = self._class_of(chr(code_point))
        bins = (
            np.repeat(
                np.arange(len(texts)) * len(CHAR_CLASSES), list(map(len, decoded))
            )
            + self._known[code_points]
        )
        return np.bincount(bins, minlength=len(texts) * len(CHAR_CLASSES)).reshape(
            -1, len(CHAR_CLASSES)
        )

    @cached_property
    def _known(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, -1, np.int8)

    @staticmethod
    def _class_of(char: str) -> int:
        if char.isspace() or char in PROSE_MARKS:
            return CHAR_CLASSES.index("space" if char.isspace() else "prose mark")
        category = unicodedata.category(char)
        return CLASS_OF_CATEGORY.get(category, CLASS_OF_CATEGORY[category[0]])


class _QualityScorer:
    def __init__(
        self, references: tuple[LanguageReference, ...], rules: QualityRules
    ) -> None:
        self._references = references
        self._rules = rules
        self._classes = _CharClassCounter()
        self._vocabulary = sorted(
            {word for reference in references for word in reference.common_words}
        )

    def __call__(self, texts: list[bytes]) -> Columns:
        words = TokenizedBatch(texts)
        n_repeat_words = _count_repeated_words(words)
        return {
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, UNCOUNTED_BYTES)) for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": list(map(_count_duplicate_lines, texts)),
            "n_repeat_words": n_repeat_words,
            "base_failed": _fails_base_rules(words.counts, n_repeat_words, self._rules),
            **dict(
                zip(
                    ("reference", "char_distance", "word_distance"),
                    self._nearest(texts),
                )
            ),
        }

    def _nearest(self, texts: list[bytes]) -> tuple[Sequence, Sequence, Sequence]:
        if not self._references:
            return ([None] * len(texts),) * 3
        rules, char_counts, (vocab_counts, n_words) = (
            self._rules,
            self._classes.count(texts),
            self._word_counts(texts),
        )
        char_distances, word_distances = np.empty(
            (2, len(self._references), len(texts))
        )
        for index, reference in enumerate(self._references):
            common_counts = vocab_counts[
                :, np.searchsorted(self._vocabulary, reference.common_words)
            ]
            histogram = np.column_stack(
                [common_counts, n_words - common_counts.sum(axis=1)]
            )
            char_distances[index] = jensen_shannon(
                char_counts, np.array(reference.char_shares)
            )
            word_distances[index] = jensen_shannon(
                histogram, np.array(reference.word_shares)
            )
        nearest = np.argmin(
            char_distances / rules.max_char_distance
            + word_distances / rules.max_word_distance,
            axis=0,
        )
        row_indices = np.arange(len(texts))
        return (
            [
                self._references[index].language if word_count else None
                for index, word_count in zip(nearest, n_words)
            ],
            pa.array(
                char_distances[nearest, row_indices],
                mask=char_counts.sum(axis=1) < rules.min_chars,
            ),
            pa.array(
                word_distances[nearest, row_indices],
                mask=n_words < rules.min_letter_words,
            ),
        )

    def _word_counts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's vocabulary term counts and total word count, where a word is a run of letters."""
        words = TokenizedBatch(lowercase_texts(texts), LETTER_LOOKUP)
        n_bins = len(self._vocabulary) + 1
        bins = pc.index_in(
            words.spelled(), pa.array(self._vocabulary, pa.large_binary())
        ).fill_null(n_bins - 1)
        return (
            np.bincount(
                words.owners * n_bins + bins, minlength=len(texts) * n_bins
            ).reshape(-1, n_bins),
            words.counts,
        )


def _fails_base_rules(
    n_words: np.ndarray, n_repeat_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    """For each text, how many of its words lie in a window that occurs in it more than once."""
    ngram_starts = np.flatnonzero(words.room >= REPEAT_WINDOW)
    keys = words.window_hashes(REPEAT_WINDOW)[ngram_starts] + mix64(
        words.owners[ngram_starts].astype(np.uint64)
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    span_ends = np.zeros(len(words), np.int64)
    for span_starts in (
        ngram_starts[order[duplicates]],
        ngram_starts[order[duplicates + 1]],
    ):
        span_ends[span_starts] = span_starts + REPEAT_WINDOW
    return np.diff(
        prefix_sums(np.maximum.accumulate(span_ends) > np.arange(len(words)))[
            words.bounds
        ]
    )


def _count_by_language(
    texts: list[bytes], languages: pa.Array, char_counter: _CharClassCounter
) -> Iterator[Columns]:
    """Yield per-language word counts, then document counts by character class and per-mille proportion."""
    words = TokenizedBatch(lowercase_texts(texts), LETTER_LOOKUP)
    char_counts = char_counter.count(texts)
    doc_indices, char_classes = np.indices(char_counts.shape).reshape(2, -1)
    per_mille = (
        np.rint(
            1000 * char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
        )
        .astype(int)
        .ravel()
    )
    languages = languages.dictionary_encode()
    for group_cols in (
        {
            "lang": languages.take(words.owners),
            "word": words.spelled().cast(pa.binary()),
        },
        {
            "lang": languages.take(doc_indices),
            "char_class": char_classes,
            "per_mille": per_mille,
        },
    ):
        counts = (
            pa.table(group_cols)
            .group_by(list(group_cols), use_threads=False)
            .aggregate([([], "count_all")])
        )
        null_cols = dict.fromkeys(
            ("word", "char_class", "per_mille"), pa.nulls(len(counts))
        )
        yield null_cols | {
            name: column.combine_chunks()
            for name, column in zip([*group_cols, "n"], counts.columns)
        }


def _median_shares(
    counts_df: DataFrame, min_documents: int
) -> dict[str, tuple[float, ...]]:
    class_window = Window.partitionBy("lang", "char_class")
    running_total = F.sum("n").over(class_window.orderBy("per_mille"))
    totals_df = counts_df.withColumns(
        {"all": F.sum("n").over(class_window), "up_to": running_total}
    )
    medians_df = totals_df.filter(
        (col("all") >= min_documents)
        & expr("2 * up_to >= all and 2 * (up_to - n) < all")
    )
    max_rows = MAX_LANGUAGES * len(CHAR_CLASSES)
    rows = medians_df.select("lang", "char_class", "per_mille").take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")
    medians = defaultdict(list)
    for lang, _, per_mille in sorted(rows):
        medians[lang].append(per_mille)
    return {
        lang: tuple(value / sum(values) for value in values)
        for lang, values in medians.items()
        if any(values)
    }
