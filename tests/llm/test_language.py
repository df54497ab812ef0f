"""Tests for language identification, using synthetic pages and URLs."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterhouse.llm import queries, web
from meterhouse.llm.language import (
    FusionConfig,
    LanguageModel,
    fit_language_model,
    identify_languages,
    keep_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    STOP_WORDS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, host string, declared string"
# A word that is equally frequent in every language of the model.
AMBIGUOUS_TEXT = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    text_by_lang = {
        lang: prose(0, 9000, lang).encode()[:40_000].decode(errors="ignore")
        for lang in STOP_WORDS
    }
    rows = [
        (f"{text} {f'{AMBIGUOUS_TEXT} ' * 200}", lang)
        for lang, text in text_by_lang.items()
    ]
    rows += [("zzz", None), (None, "en"), ("zzz", "und")]
    return fit_language_model(table(spark, rows, "text string, lang string"))


def run_language_identification(spark, model, rows, **kwargs):
    hints = {"host": col("host"), "declared": col("declared")}
    return collect_by_id(
        identify_languages(
            table(spark, rows, DOCUMENTS_SCHEMA), model, **hints, **kwargs
        )
    )


def test_accuracy_on_held_out_sample_documents_and_pages(spark, sample):
    predictions = queries.identify_languages(spark, sample).collect()
    labels = {
        (row.doc_id, None): row.lang
        for row in queries.read_table(spark, sample, "documents").collect()
    }
    pages = queries.read_table(spark, sample, "pages").collect()
    labels |= {(None, row.page_id): row.url.split("/")[3] for row in pages}
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [
                row.language == labels[row.doc_id, row.page_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_hints_resolve_ambiguous_text_without_overriding_unambiguous_text(spark, model):
    host_by_lang = {
        "en": "www.first.example",
        "fr": "www.second.example",
        "de": "www.third.example",
    }
    host_prior_rows = [
        (prose(seed, 40, lang), host, None)
        for lang, host in host_by_lang.items()
        for seed in range(60)
    ]
    cases = [
        ("und", AMBIGUOUS_TEXT, None, None),
        ("fr", AMBIGUOUS_TEXT, "www.second.example", None),
        ("de", AMBIGUOUS_TEXT, "new.third.example", None),
        ("de", AMBIGUOUS_TEXT, "unseen.at", None),
        ("fr", AMBIGUOUS_TEXT, None, "FR"),
        ("en", prose(99, 40), "www.second.example", "de"),
        (
            "und",
            "совсем другой язык без единого знакомого слова",
            "www.first.example",
            "en",
        ),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*(case[1:] for case in cases), *host_prior_rows])
    ]
    predictions = run_language_identification(spark, model, rows)
    assert [predictions[doc_id].language for doc_id in range(len(cases))] == [
        case[0] for case in cases
    ]


def test_posterior_matches_leave_one_out_hierarchical_smoothing(spark):
    uniform_model = LanguageModel(("de", "en"), np.zeros((2, 1 << 16), np.float32))
    hosts = ["a.one.example"] * 3 + ["b.one.example"] * 2 + ["two.example", None]
    rows = [
        (doc_id, "x", host, "en" if doc_id < 2 else None)
        for doc_id, host in enumerate(hosts)
    ]
    predictions = run_language_identification(
        spark, uniform_model, rows, fusion=FusionConfig(min_vote=0, min_confidence=0)
    )

    def smooth(other_votes, prior):
        return (np.array([other_votes, 0, 0]) + 10 * prior / prior.sum()) / (
            other_votes + 10
        )

    global_prior = np.array([8, 1, 1]) / 10
    posterior = (
        smooth(2, smooth(4, smooth(5, global_prior)))
        * smooth(1, global_prior * [1, 20, 1])
        / global_prior
    )
    assert predictions[0].language == "de" and predictions[
        0
    ].confidence == pytest.approx(posterior[0] / posterior.sum())
    assert predictions[6].confidence == pytest.approx(0.8)


def test_edge_case_rows_are_dropped_or_kept_unchanged(spark, model):
    valid_texts = [
        prose(1, 200_000),
        prose(2, 30, "fr"),
        prose(2, 30, "fr"),
        prose(3, 30, "de"),
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS[:4], "12 345 !", *valid_texts], [None, 1, 1] * 3
    )
    docs_df = with_conflicting_columns(
        docs_df.withColumn("lang", lit(None).cast("string")),
        "language",
        "host",
        "keys",
        "vote",
    )
    filtered_df = keep_languages(docs_df, model, host=col("source"))
    assert filtered_df.columns == docs_df.columns and sorted(
        row.text for row in filtered_df.collect()
    ) == sorted(valid_texts)
    assert [
        row.text for row in keep_languages(docs_df, model, ["de"]).collect()
    ] == valid_texts[3:]


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    untrained_model = fit_language_model(documents(spark, []))
    assert [
        row.language
        for row in identify_languages(
            documents(spark, ["some text"]), untrained_model
        ).collect()
    ] == ["und"]


def test_html_and_url_parsing_tolerates_malformed_input(spark):
    page = """<HTML class=a Lang='de-AT'><script>x("</p>")</script><!-- no --><nav>menu</nav><p>Guten&nbsp;Tag<b"""
    urls = [
        "https://me:pw@Shop.Example.co.uk:8080/a?b",
        "http://example.org",
        "http://192.0.2.1/",
        "no address",
        None,
    ]
    pages = [
        page,
        '<meta http-equiv="Content-Language" content="fr">',
        "<html lang=''>",
        "1 < 2",
        None,
    ]
    host = web.host_name(col("url"))
    columns = [
        host,
        web.registered_domain(host),
        web.address_suffix(host),
        web.declared_language(col("html")),
    ]
    parsed_df = table(spark, zip(urls, pages), "url string, html string").select(
        *columns, web.visible_text(col("html"))
    )
    assert [(*row[:4], row[4] and row[4].split()) for row in parsed_df.collect()] == [
        ("shop.example.co.uk", "example.co.uk", "uk", "de", ["Guten", "Tag"]),
        ("example.org", "example.org", "org", "fr", []),
        ("192.0.2.1", None, None, None, []),
        (None, None, None, None, ["1", "<", "2"]),
        (None,) * 5,
    ]
