"""Toxicity scoring for documents, using a lexicon learned from labels and fuzzy matching to catch misspellings.

A *variant* is a lexicon term at a given edit distance, and has its own weight: a misspelled insult inherits much of
the exact term's weight, unless the labels show that such matches are benign. Each hit is scaled by its context, to
distinguish quoting an insult from using it. Logistic regression converts a document's hits into its score.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, filterfalse, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    str_to_map,
    struct,
    when,
    xxhash64,
)

from meterhouse.llm.batches import Columns, map_texts, with_text_metrics
from meterhouse.llm.frames import materialize_lookup, deduplicate_by_doc_id, store
from meterhouse.llm.fuzzy_lexicon import SUFFIX_WILDCARD, FuzzyLexicon
from meterhouse.llm.words import TokenizedBatch

HITS_SCHEMA = "n_words long, hits array<struct<term string, edits int, n int, forms int, context double>>"
WORD_PATTERN = re.compile(r"[^\W_]+(?:[*@$!][^\W_]+)*")
# Each match attempt stops at the next quote mark of its kind or at the end of the line, so the scan stays linear.
QUOTATION_PATTERN = re.compile(r'"[^"\n]*"|[“„«][^“”„«»\n]*[”“»]|^>.*', re.MULTILINE)
# Maps digits and symbols to the letters they are substituted for.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
STEM_LENGTHS = (5, 7)
# An example contributes one vote per distinct surface form of a stem or misspelling, up to this cap.
MAX_VOTES = 3
SHINGLE_WORDS = 5
MAX_CACHED_WORDS = 500_000

# Cue words for reported speech or word mentions, and for direct address, in English, French, German and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quote quoted quoting word term insult slur dit écrit traité mot terme insulte "
    "sagte schrieb nannte wort begriff beleidigung dijo escribió llamó palabra término insulto".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself tu toi vous espèce bist dich dir euch tú eres usted".split()
)

# The prior intercept and slopes, which dominate when labels are scarce, and the regularization strength towards them.
DEFAULT_COEFFICIENTS = (-3.0, 2.0, 3.0)
RIDGE_PENALTY = 0.1
# Pseudo-counts that smooth the precision of exact and fuzzy matches towards their prior means.
EXACT_PRIOR, FUZZY_PRIOR = 6, 2
DISCOUNT_PER_EDIT = 0.8


@dataclass(frozen=True)
class ContextRule:
    """Multipliers for a hit that is quoted, or has a reporting or addressing word within ``window`` words."""

    window: int = 5
    quoted: float = 0.25
    reported: float = 0.25
    addressed: float = 2.0
    reporting: frozenset[str] = REPORTING_WORDS
    addressing: frozenset[str] = ADDRESSING_WORDS

    def score(self, words: list[str], position: int, in_quotes: bool) -> float:
        nearby_words = words[
            max(position - self.window, 0) : position + self.window + 1
        ]
        discount = (self.quoted if in_quotes else 1) * (
            1 if self.reporting.isdisjoint(nearby_words) else self.reported
        )
        return (
            self.addressed
            if discount == 1 and not self.addressing.isdisjoint(nearby_words)
            else discount
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term weights from 0 to 1, indexed by edit distance, and the logistic regression intercept and slopes."""

    lexicon: Mapping[str, tuple[float, ...]]
    curve: tuple[float, ...] = DEFAULT_COEFFICIENTS
    context: ContextRule = ContextRule()


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns ``n_words``, ``hits`` and ``score`` (from 0 to 1), without a shuffle.

    ``hits`` lists each matched variant with its occurrence count, number of surface forms and summed context
    multipliers. Each row is scored independently on its full text, so ids may be null or duplicated. Null or empty
    text scores the same as any text without hits, and empty input gives empty output.
    """
    hits_df = _with_hits(
        documents,
        {term: len(weights) - 1 for term, weights in model.lexicon.items()},
        model.context,
    )
    entries = [
        f"{term}/{edits}={weight}"
        for term, row in model.lexicon.items()
        for edits, weight in enumerate(row)
    ]
    weights = str_to_map(lit(" ".join(entries)), lit(" "), lit("=")).cast(
        "map<string, double>"
    )

    def sum_contributions(index: int) -> Column:
        def add_hit(acc: Column, hit: Column) -> Column:
            weight = weights[concat_ws("/", hit["term"], hit["edits"])]
            return acc + _contributions(weight, hit["n"], hit["context"])[index]

        return aggregate("hits", lit(0.0), add_hit)

    features = _features(sum_contributions(0), sum_contributions(1), col("n_words"))
    log_odds = sum(coef * feature for coef, feature in zip(model.curve, features))
    return hits_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    min_evidence: float = 8.0,
    context: ContextRule = ContextRule(),
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Examples are sampled by id hash and deduplicated by text. A word or stem is added to the lexicon if most examples
    containing it are toxic and its log-likelihood ratio against the base rate is at least ``min_evidence``. Labels
    with nulls are ignored, and an id with conflicting labels is toxic. Without toxic examples the lexicon is empty.
    """
    examples = store(_sample_examples(documents, labels, max_examples))
    n_examples, n_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
    base_rate = (n_toxic + 1) / (n_examples + 2)

    scored_terms = _term_counts(examples).withColumn(
        "evidence", _log_likelihood_ratio(col("toxic"), col("clean"), base_rate)
    )
    top_terms = (
        scored_terms.filter(col("evidence") >= min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    max_edits = {row.term: _reach(row.term) for row in top_terms.collect()}

    example_hits = store(_with_hits(examples, max_edits, context).drop("text"))
    hits = example_hits.select("example", "toxic", "n_words", inline_outer("hits"))
    vote_counts = materialize_lookup(
        hits.groupBy("term", "edits").agg(array(*map(F.sum, _votes())).alias("seen"))
    )
    estimator = _TermWeightEstimator(vote_counts, base_rate, min_evidence)

    # Use leave-one-out weights, or target leakage would make the regression overconfident in the lexicon.
    weighted_hits = estimator.without_own_example(hits)
    totals = (
        coalesce(F.sum(part), lit(0.0))
        for part in _contributions(*map(col, ("weight", "n", "context")))
    )
    training_df = weighted_hits.groupBy("example", "toxic", "n_words").agg(
        array(*_features(*totals, col("n_words")))
    )
    return ToxicityModel(
        estimator.lexicon(max_edits),
        _fit_logistic_regression(
            [(row[-1], row.toxic) for row in training_df.collect()]
        ),
        context,
    )


class _HitFinder:
    """Finds lexicon variants in texts. Its automaton and its cache of non-matching words grow during a task."""

    def __init__(self, max_edits: Mapping[str, int], context: ContextRule) -> None:
        self._reach, self._context = max_edits, context
        self._harmless: set[str] = set()

    def __call__(self, texts: list[bytes]) -> Columns:
        lowercased = [text.decode(errors="replace").lower() for text in texts]
        words = [WORD_PATTERN.findall(text) for text in lowercased]
        variants = self._spellings(words)
        hits = [self._hits(*document, variants) for document in zip(lowercased, words)]
        return {"n_words": list(map(len, words)), "hits": hits}

    def _spellings(self, words: list[list[str]]) -> dict[str, tuple[int, str]]:
        if len(self._harmless) > MAX_CACHED_WORDS:
            self._harmless.clear()
        candidates = set(
            filterfalse(self._harmless.__contains__, chain.from_iterable(words))
        )
        variants = {
            word: match
            for word in candidates
            if (match := self._lexicon.nearest(_normalise_leetspeak(word)))
        }
        self._harmless |= candidates.difference(variants)
        return variants

    def _hits(
        self, text: str, words: list[str], variants: Mapping[str, tuple[int, str]]
    ) -> list[tuple]:
        if variants.keys().isdisjoint(words):
            return []
        quote_offsets = [
            offset
            for quotation in QUOTATION_PATTERN.finditer(text)
            for offset in quotation.span()
        ]
        word_starts = (
            [word.start() for word in WORD_PATTERN.finditer(text)]
            if quote_offsets
            else []
        )
        counts, context_sums = Counter(), Counter()
        for position, word in enumerate(words):
            if word in variants:
                in_quotes = (
                    bool(word_starts)
                    and bisect_right(quote_offsets, word_starts[position]) % 2 == 1
                )
                counts[variants[word]] += 1
                context_sums[variants[word]] += self._context.score(
                    words, position, in_quotes
                )
        form_counts = Counter(variants[word] for word in variants.keys() & words)
        return [
            (hit[1], hit[0], n, form_counts[hit], context_sums[hit])
            for hit, n in sorted(counts.items())
        ]

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self._reach)


@dataclass(frozen=True)
class _TermWeightEstimator:
    """Estimates each variant's weight from its toxic and clean vote counts in ``seen``."""

    seen: DataFrame
    base_rate: float
    min_evidence: float

    def lexicon(self, max_edits: Mapping[str, int]) -> dict[str, tuple[float, ...]]:
        variants = self.seen.filter("edits = 0").select(
            "term", explode(sequence(lit(0), lit(2))).alias("edits")
        )
        weights_df = self._with_counts(variants).select(
            "term", "edits", self._weight(col("exact"), col("seen"))
        )
        weights = {
            (term, edits): weight for term, edits, weight in weights_df.collect()
        }
        terms = sorted({term for term, _ in weights})
        return {
            term: tuple(weights[term, edits] for edits in range(max_edits[term] + 1))
            for term in terms
        }

    def without_own_example(self, hits: DataFrame) -> DataFrame:
        def subtract_own_votes(counts_col: str, condition: Column) -> Column:
            return array(
                *(
                    col(counts_col)[index] - votes * condition.cast("int")
                    for index, votes in enumerate(_votes())
                )
            )

        weight = self._weight(
            subtract_own_votes("exact", col("edits") == 0),
            subtract_own_votes("seen", lit(True)),
        )
        return self._with_counts(hits).withColumn("weight", weight)

    def _with_counts(self, variants: DataFrame) -> DataFrame:
        exact_counts = self.seen.filter("edits = 0").select(
            "term", col("seen").alias("exact")
        )
        joined = variants.join(exact_counts, "term", "left").join(
            self.seen, ["term", "edits"], "left"
        )
        return joined.withColumn("seen", coalesce("seen", array(lit(0), lit(0))))

    def _weight(self, exact_counts: Column, variant_counts: Column) -> Column:
        def estimate_precision(
            counts: Column, prior_mean: Column | float, pseudo_count: int
        ) -> Column:
            return (counts[0] + pseudo_count * prior_mean) / (
                counts[0] + counts[1] + pseudo_count
            )

        term_precision = estimate_precision(exact_counts, self.base_rate, EXACT_PRIOR)
        variant_prior = self.base_rate + (
            term_precision - self.base_rate
        ) * term_precision**2 * DISCOUNT_PER_EDIT ** col("edits")
        variant_precision = when(col("edits") == 0, term_precision).otherwise(
            estimate_precision(variant_counts, variant_prior, FUZZY_PRIOR)
        )
        lift = greatest(
            (variant_precision - self.base_rate) / (1 - self.base_rate), lit(0.0)
        )
        return when(
            _log_likelihood_ratio(exact_counts[0], exact_counts[1], self.base_rate)
            >= self.min_evidence,
            lift**2,
        ).otherwise(0.0)


def _with_hits(
    documents: DataFrame, max_edits: Mapping[str, int], context: ContextRule
) -> DataFrame:
    return with_text_metrics(documents, _HitFinder(max_edits, context), HITS_SCHEMA)


def _normalise_leetspeak(word: str) -> str:
    return word if word.isalpha() or word.isdigit() else word.translate(LEETSPEAK_TABLE)


def _reach(term: str) -> int:
    """Return the maximum edit distance at which a term still matches."""
    return (
        0
        if len(term) < 4 or term.endswith(SUFFIX_WILDCARD)
        else 1 if len(term) < 9 else 2
    )


def _contributions(
    weight: Column, n_hits: Column, context_sum: Column
) -> tuple[Column, Column]:
    """Return a variant's contributions to a document's weighted counts of distinct variants and of total hits."""
    return weight * context_sum / n_hits, weight * context_sum


def _features(
    distinct_weight: Column, total_weight: Column, n_words: Column
) -> list[Column]:
    return [lit(1.0), log1p(distinct_weight), sqrt(100 * total_weight / (n_words + 20))]


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labeled documents as ``example``, ``toxic`` and ``text``, deduplicated by minimum shingle hash."""

    def compute_minhashes(texts: list[bytes]) -> Columns:
        words = TokenizedBatch(texts)
        hashes = np.where(
            words.room >= SHINGLE_WORDS,
            words.window_hashes(SHINGLE_WORDS),
            words.hashes,
        ).view(np.int64)
        return {
            "example": [
                hashes[start:end].min(initial=2**63 - 1)
                for start, end in pairwise(words.bounds)
            ]
        }

    valid_labels = labels.filter("doc_id is not null and toxic in (0, 1)")
    ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    sample = deduplicate_by_doc_id(documents.select("doc_id", "text")).join(
        materialize_lookup(ordered_labels.limit(max_examples)), "doc_id"
    )
    hashed = with_text_metrics(sample, compute_minhashes, "example long")
    return (
        hashed.groupBy("example")
        .agg(F.max(struct("toxic", "text")).alias("one"))
        .select("example", "one.*")
    )


def _term_counts(examples: DataFrame) -> DataFrame:
    """Count the votes for each word and stem from ``toxic`` and ``clean`` examples."""

    def extract_terms(text: bytes) -> list[str]:
        words = set(
            map(
                _normalise_leetspeak,
                set(WORD_PATTERN.findall(text.decode(errors="replace").lower())),
            )
        )
        stems = Counter(
            word[:size] + SUFFIX_WILDCARD
            for size in STEM_LENGTHS
            for word in words
            if len(word) >= size
        )
        return [
            *words,
            *(
                stem
                for votes in range(MAX_VOTES)
                for stem, n_forms in stems.items()
                if n_forms > votes
            ),
        ]

    def count_terms(batches: Iterator[tuple]) -> Iterator[Columns]:
        for texts, labels in batches:
            counts = {True: Counter(), False: Counter()}
            for text, is_toxic in zip(texts, labels.to_pylist()):
                counts[is_toxic].update(extract_terms(text))
            for is_toxic, terms in counts.items():
                n = np.fromiter(terms.values(), np.int64)
                yield {
                    "term": list(terms),
                    "toxic": n * is_toxic,
                    "clean": n * (not is_toxic),
                }

    partial_counts = map_texts(
        examples, count_terms, "term string, toxic long, clean long", "toxic"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _votes() -> list[Column]:
    """Return the toxic and clean votes that one example contributes to a variant."""
    return [
        least("forms", lit(MAX_VOTES)) * in_class.cast("int")
        for in_class in (col("toxic"), ~col("toxic"))
    ]


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio of the counts against the base rate, or 0 unless they clearly skew toxic."""

    def log_ratio_term(count: Column, rate: float) -> Column:
        return when(
            count > 0, count * log(count / (n_toxic + n_clean) / rate)
        ).otherwise(0.0)

    skews_toxic = (n_toxic >= 1.5 * n_clean) & (
        n_toxic > base_rate * (n_toxic + n_clean)
    )
    return when(
        skews_toxic,
        log_ratio_term(n_toxic, base_rate) + log_ratio_term(n_clean, 1 - base_rate),
    ).otherwise(0.0)


def _fit_logistic_regression(
    examples: list[tuple[list[float], bool]], n_iterations: int = 50
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, with clipped steps and a ridge penalty towards the defaults."""
    prior_coefs = np.array(DEFAULT_COEFFICIENTS)
    features = np.array([vector for vector, _ in sorted(examples)]).reshape(
        -1, len(prior_coefs)
    )
    labels = np.array([label for _, label in sorted(examples)])
    coefs = prior_coefs.copy()
    for _ in range(n_iterations):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (probs - labels) + RIDGE_PENALTY * (coefs - prior_coefs)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features
            + RIDGE_PENALTY * np.eye(len(coefs)),
            gradient,
        )
        coefs -= step / max(1, np.linalg.norm(step))
    return tuple(coefs.round(6).tolist())
