"""Language identification by Bayesian fusion of text, markup and hostname signals.

The likelihood comes from the text's byte trigrams. High-confidence predictions act as votes, which are aggregated to
estimate the reliability of each declared language and a per-host prior, smoothed hierarchically towards the domain,
the domain suffix and the whole corpus. Group counts are leave-one-out: a row's own vote is excluded when scoring it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    lower,
    nullif,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterhouse.llm.batches import Columns, map_texts, with_text_metrics
from meterhouse.llm.frames import let, materialize_lookup, store, temp_column_name
from meterhouse.llm.web import address_suffix, registered_domain
from meterhouse.llm.words import LETTER_LOOKUP, lowercase_texts, prefix_sums

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16
# Smoothing: the fraction of a language's probability mass spread uniformly over all trigrams, seen or unseen.
UNSEEN_SHARE = 0.01
# Each letter appears in three trigrams, so log-likelihoods are divided by this to avoid triple counting.
OVERLAP = 3
NON_LETTER_TO_SPACE = bytes(
    byte if LETTER_LOOKUP[byte] else ord(" ") for byte in range(256)
)

# Country-code TLDs with a single dominant language.
SUFFIXES_OF_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability ratios per language and trigram bucket, relative to a uniform trigram distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def outcomes(self) -> tuple[str, ...]:
        """The class labels: ``languages`` followed by ``und``, the null hypothesis of uniformly random trigrams."""
        return *self.languages, UNDETERMINED


@dataclass(frozen=True)
class FusionConfig:
    """Weights and thresholds for combining language signals.

    A row votes if its text-only probability for a language is at least ``min_vote``. Each level of the hostname
    hierarchy contributes ``smoothing`` pseudo-counts to the level below. ``declared_odds`` and ``suffix_odds`` multiply
    the prior odds of the declared language and the country-code TLD's language before votes are counted. Predictions
    below ``min_confidence`` are reported as undetermined.
    """

    min_vote: float = 0.99
    smoothing: float = 10.0
    declared_odds: float = 20.0
    suffix_odds: float = 10.0
    min_confidence: float = 0.8


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model from ``text`` trigram counts per ``lang``. Rows with a null or undetermined ``lang`` are ignored."""

    def count_trigrams(batches: Iterator[tuple]) -> Iterator[Columns]:
        for texts, languages in batches:
            buckets, offsets = _trigrams(texts)
            encoded = languages.dictionary_encode()
            counts = np.bincount(
                np.repeat(encoded.indices.to_numpy() << BUCKET_BITS, np.diff(offsets))
                + buckets
            )
            lang_indices, seen_buckets = np.divmod(
                np.flatnonzero(counts), 2**BUCKET_BITS
            )
            yield {
                "lang": encoded.dictionary.take(lang_indices),
                "bucket": seen_buckets,
                "n": counts[counts > 0],
            }

    lang = col("lang").cast("string")
    labelled_df = documents.select("text", lang).filter(lang != UNDETERMINED)
    languages = [
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")
    partial_df = map_texts(
        labelled_df, count_trigrams, "lang string, bucket int, n long", "lang"
    ).filter("bucket > 0")
    totals = partial_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 2**BUCKET_BITS))
    row_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[row_indices.to_numpy(), totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log(
        (1 - UNSEEN_SHARE) * probs * 2**BUCKET_BITS + UNSEEN_SHARE
    ).astype(np.float32)
    log_ratios[:, 0] = 0
    return LanguageModel(tuple(languages), log_ratios)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    keys: Sequence[Column | str] = ("doc_id",),
    host: Column | None = None,
    declared: Column | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's ``keys``, predicted ``language``, posterior ``confidence`` and text-only ``text_language``.

    ``host`` is the row's hostname or other source, and ``declared`` is the language declared in its markup. Either
    is ignored if omitted or null. The language is ``und`` if the text is null, has no letters, matches none of the
    model's languages, or confidence is too low. Ties go to the first language. Duplicate rows each vote and get the
    same prediction. Empty input produces empty output. Texts are read once and never shuffled.
    """
    host, declared = (
        nullif(lower(lit(hint).cast("string")), lit("")) for hint in (host, declared)
    )
    hints = {
        "suffix": address_suffix(host),
        "domain": registered_domain(host),
        "host": host,
        "declared": declared,
    }
    df = documents.select(
        struct(*keys).alias("keys"),
        "text",
        *(hint.alias(name) for name, hint in hints.items()),
    )
    evidence_df = store(_with_text_evidence(df, model, fusion).drop("text"))

    votes_df = materialize_lookup(
        _count_votes(evidence_df, list(hints), len(model.outcomes))
    )
    totals = np.ones(len(model.outcomes)) + sum(
        np.array(row.votes) for row in votes_df.filter("level = 'all'").collect()
    )
    for level in hints:
        level_votes_df = (
            votes_df.filter(col("level") == level)
            .select("key", "votes")
            .toDF(level, f"{level}_votes")
        )
        evidence_df = evidence_df.join(level_votes_df, level, "left")

    log_prior = _log_prior(
        lit((totals / totals.sum()).tolist()), model.outcomes, fusion
    )
    fused_df = evidence_df.withColumn(
        "posterior", _softmax(zip_with("log_likelihood", log_prior, lambda a, b: a + b))
    )
    labels = lit(list(model.outcomes))
    confidence = array_max("posterior")

    def predict_language(scores_col: str, is_confident: Column) -> Column:
        return when(
            col("has_letters") & is_confident, labels[_argmax(col(scores_col))]
        ).otherwise(UNDETERMINED)

    return fused_df.select(
        "keys.*",
        predict_language("posterior", confidence >= fusion.min_confidence).alias(
            "language"
        ),
        when(col("has_letters"), confidence).otherwise(0.0).alias("confidence"),
        predict_language("log_likelihood", lit(True)).alias("text_language"),
    )


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    allowed: Sequence[str] | None = None,
    host: Column | None = None,
    declared: Column | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return, unchanged, the rows that :func:`identify_languages` labels with an ``allowed`` language (default: any)."""
    input_cols = [col("text"), *(hint for hint in (host, declared) if hint is not None)]
    join_key = struct("doc_id", *(xxhash64(column) for column in input_cols))
    key_col = temp_column_name()
    predictions_df = identify_languages(
        documents, model, [join_key.alias(key_col)], host, declared, fusion
    )
    rejected_df = predictions_df.filter(
        ~col("language").isin(list(model.languages if allowed is None else allowed))
    )
    return documents.join(
        materialize_lookup(rejected_df.select(key_col).distinct()),
        join_key == col(key_col),
        "left_anti",
    )


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte (0 for non-letters) and the text boundary offsets."""
    texts = lowercase_texts(texts)
    data = np.frombuffer(
        b" ".join([b"", *texts, b" "]).translate(NON_LETTER_TO_SPACE), np.uint8
    ).astype(np.uint32)
    buckets = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - BUCKET_BITS)
    return (buckets * (data[1:-1] != ord(" "))).astype(np.int64), prefix_sums(
        [len(text) + 1 for text in texts]
    )


def _with_text_evidence(
    df: DataFrame, model: LanguageModel, fusion: FusionConfig
) -> DataFrame:
    ratios_bc = df.sparkSession.sparkContext.broadcast(model.log_ratios)

    def compute_likelihoods(texts: list[bytes]) -> Columns:
        buckets, offsets = _trigrams(texts)
        scores = [
            np.add.reduceat(ratios.astype(float)[buckets], offsets[:-1]) / OVERLAP
            for ratios in ratios_bc.value
        ]
        return {
            "has_letters": np.maximum.reduceat(buckets, offsets[:-1]) > 0,
            "log_likelihood": np.column_stack([*scores, np.zeros(len(texts))]).tolist(),
        }

    scored_df = with_text_metrics(
        df, compute_likelihoods, "has_letters boolean, log_likelihood array<double>"
    )
    log_likelihood = col("log_likelihood")
    is_confident = col("has_letters") & (
        array_max(_softmax(log_likelihood)) >= fusion.min_vote
    )
    return scored_df.withColumn("vote", when(is_confident, _argmax(log_likelihood)))


def _count_votes(
    evidence_df: DataFrame, levels: list[str], n_outcomes: int
) -> DataFrame:
    """Count ``votes`` per outcome, grouped by ``level`` and ``key``. The ``all`` level covers the whole corpus."""
    confident_df = evidence_df.filter("vote is not null").withColumn("all", lit(""))
    unpivoted_df = confident_df.unpivot(
        "vote", [*levels, "all"], "level", "key"
    ).filter("key is not null")
    counts = array(*(count_if(col("vote") == outcome) for outcome in range(n_outcomes)))
    return unpivoted_df.groupBy("level", "key").agg(counts.alias("votes"))


def _log_prior(
    corpus_prior: Column, outcomes: Sequence[str], fusion: FusionConfig
) -> Column:
    """Return log(P(language | host) * P(language | declared) / P(language)), which is Bayes' rule up to a constant."""

    def reweight(conditions: list[Column], odds: float) -> Column:
        factors = array(
            *(when(condition, odds).otherwise(1.0) for condition in conditions)
        )
        return _normalise(
            zip_with(corpus_prior, factors, lambda prob, factor: prob * factor)
        )

    def smooth(level: str, parent_prior: Column) -> Column:
        def add_votes(prob: Column, outcome: Column) -> Column:
            other_votes = col(f"{level}_votes")[outcome] - outcome.eqNullSafe(
                col("vote")
            ).cast("int")
            return coalesce(other_votes, lit(0)) + fusion.smoothing * prob

        return _normalise(transform(parent_prior, add_votes))

    suffix_matches = [
        col("suffix").isin(list(SUFFIXES_OF_LANGUAGE.get(lang, ())))
        for lang in outcomes
    ]
    host_prior = smooth(
        "host",
        smooth(
            "domain", smooth("suffix", reweight(suffix_matches, fusion.suffix_odds))
        ),
    )
    markup_prior = smooth(
        "declared",
        reweight([col("declared") == lang for lang in outcomes], fusion.declared_odds),
    )
    lift = zip_with(
        markup_prior, corpus_prior, lambda conditional, marginal: conditional / marginal
    )
    return zip_with(host_prior, lift, lambda prob, factor: log(prob * factor))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total,
            lambda denominator: transform(values, lambda weight: weight / denominator),
        )

    return let(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    return _normalise(
        let(
            scores,
            lambda logits: transform(
                logits, lambda logit: exp(logit - array_max(logits))
            ),
        )
    )


def _argmax(scores: Column) -> Column:
    return (array_position(scores, array_max(scores)) - 1).cast("int")
