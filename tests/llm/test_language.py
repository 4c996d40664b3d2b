"""Tests for language identification. All pages and URLs defined here are synthetic."""

import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    make_df,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_rows, sample_dir
from voltfare.llm import jobs, language

EVIDENCE_SCHEMA = "key string, text string, declared string, address string"

# Appears once in each language's training text, so on its own it carries almost no signal.
SHARED_WORD = "taxi"
TRAINING_TEXTS = {
    lang: f"{SHARED_WORD} {generate_text(0, 900, lang)[:3000]}" for lang in SYLLABLES
}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang.upper(), text) for lang, text in TRAINING_TEXTS.items()
    ] * language.MIN_EXAMPLES
    edge_cases = [(None, "unlabelled"), ("en-GB", None), ("", "untagged")]
    return language.fit_text_model(
        make_df(spark, "lang string, text string", examples + edge_cases)
    )


def identify_by_key(spark, model, rows, **options):
    evidence_df = with_conflicting_columns(make_df(spark, EVIDENCE_SCHEMA, rows))
    results = collect_rows(
        language.predict_language(evidence_df, model, language.FusionConfig(**options))
    )
    assert len(results) == len(rows)
    return {row["key"]: row for row in results}


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, model
):
    def make_site_rows(lang, host, num_pages):
        return [
            (None, generate_text(n, 30, lang), lang, f"https://{host}/{n}")
            for n in range(num_pages)
        ]

    background = [
        *make_site_rows("en", "www.example.com", 300),
        *make_site_rows("fr", "fr.example.com", 60),
        *make_site_rows("de", "beispiel.de", 100),
        *make_site_rows("fr", "www.exemple.co.uk", 60),
        *make_site_rows("en", "www.example.co.uk", 200),
    ]
    cases = [
        ("markup", SHARED_WORD, "FR-ca", None),
        ("suffix", SHARED_WORD, None, "http://user@unseen.DE:80/en"),
        ("domain", SHARED_WORD, None, "unseen.exemple.co.uk"),
        ("host", SHARED_WORD, None, "https://fr.example.com"),
        ("sibling host", SHARED_WORD, None, "https://unseen.example.com"),
        ("clear text", generate_text(1, 60, "de"), "fr", "https://fr.example.com"),
    ]
    predictions = identify_by_key(spark, model, background + cases, wanted=["de"])
    assert [predictions[key]["language"] for key, *_ in cases] == [
        "fr",
        "de",
        "fr",
        "fr",
        "en",
        "de",
    ]
    assert [key for key, *_ in cases if predictions[key]["kept"]] == [
        "suffix",
        "clear text",
    ]


def test_confidence_matches_reference_posterior(spark, model):
    rng, tags = random.Random(9), [*SYLLABLES, None]
    hosts = ["a.one.de", "b.one.de", "www.two.de", "a.one.com", None]
    rows = [
        (
            generate_text(n, 1, rng.choice(tags[:-1])),
            rng.choice(tags),
            rng.choice(hosts),
        )
        for n in range(150)
    ]
    rows += [
        (SHARED_WORD, declared, host) for declared, host in product(["fr", None], hosts)
    ]
    predictions = identify_by_key(
        spark, model, [(str(n), *row) for n, row in enumerate(rows)]
    )
    url_parts = {
        host: (host.split(".")[2], host.partition(".")[2], host) for host in hosts[:-1]
    }
    reference_rows = [
        (text, declared, url_parts.get(host, ())) for text, declared, host in rows
    ]
    for i, posterior in enumerate(
        brute_force.language_posteriors(TRAINING_TEXTS, reference_rows)
    ):
        row = predictions[str(i)]
        assert row["language"] == max(posterior, key=posterior.get)
        assert row["confidence"] == pytest.approx(max(posterior.values()), abs=1e-6)


def test_rare_invalid_tags_do_not_drop_rows_or_become_languages(spark):
    invalid_tags = [
        "x" + "".join(letters) for letters in product(ascii_lowercase, "abcdefghij")
    ]
    tags = [*invalid_tags, *["en"] * 30, *["de"] * 9]
    rows = [
        (n, generate_text(n, 40, tag if tag in SYLLABLES else "en"), tag)
        for n, tag in enumerate(tags)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    default_model = language.fit_text_model(docs)
    assert default_model.languages == ("de", "en", "und")
    assert language.filter_by_language(docs, default_model).count() == len(rows)
    capped_model = language.fit_text_model(docs, min_examples=1, max_languages=3)
    assert capped_model.languages == ("de", "en", "xaa", "und")


def test_row_is_excluded_from_its_own_url_prior(spark, model):
    rows = [
        ("alone", "ing", None, "https://lonely.example"),
        ("nowhere", "ing", None, None),
    ]
    predictions = identify_by_key(spark, model, rows)
    assert predictions["alone"]["confidence"] == pytest.approx(
        predictions["nowhere"]["confidence"]
    )


def test_texts_without_a_known_language_are_undetermined(spark, model):
    texts = [
        None,
        "",
        "12 + 3.5 = ?",
        "Это текст на совсем другом языке",
        generate_text(5, 50_000),
    ]
    predictions = identify_by_key(
        spark, model, [(str(n), text, "en", "://") for n, text in enumerate(texts)]
    )
    actual = [
        (predictions[key]["language"], predictions[key]["kept"])
        for key in sorted(predictions)
    ]
    assert actual == [("und", False)] * 4 + [("en", True)]
    assert identify_by_key(spark, model, []) == {}


def test_tie_resolves_to_first_language_and_is_not_kept(spark):
    examples_df = make_df(
        spark, "lang string, text string", [("b", "same"), ("a", "same")]
    )
    tied_model = language.fit_text_model(examples_df, min_examples=1)
    (row,) = identify_by_key(spark, tied_model, [("tie", "same", None, None)]).values()
    assert (row["language"], row["kept"]) == ("a", False)


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None] * 18)
    )
    unlabelled_df = docs.withColumn("lang", F.lit(None).cast("string"))
    filtered_df = language.filter_by_language(
        unlabelled_df, language.fit_text_model(unlabelled_df)
    )
    assert filtered_df.columns == docs.columns
    assert sorted(collect_column(filtered_df, "text")) == sorted(
        EDGE_CASE_TEXTS[3:] * 2
    )


@pytest.mark.parametrize(
    ("html", "declared", "words"),
    [
        (
            '<html\nLANG="de-AT"><script>"</p>"</script><nav>x</nav>Tag&nbsp;<!--x-->',
            "de",
            "Tag",
        ),
        (
            "<meta content=fr http-equiv=Content-Language><p lang=en>a < b<style>open",
            "fr",
            "a < b",
        ),
        ("<html data-lang=x>", None, ""),
        (
            "<nav-menu>Home</nav-menu><p>The whole article</p>",
            None,
            "Home The whole article",
        ),
        (
            "<nav/><styled>a</styled><NAV id=a><b>x</b></nav> 1 < 2 > 0<footer>",
            None,
            "a 1 < 2 > 0",
        ),
        ("<p>d&eacute;j&agrave; &lt;b&gt; R&D;</p>", None, "déjà <b> R&D;"),
        pytest.param(
            f"&#1076;&#x430; &#{'9' * 5000};", None, "да", id="numeric entities"
        ),
        pytest.param(
            "<nav><i>x</i>" * 30_000, None, "x " * 30_000, id="unclosed navigation"
        ),
    ],
)
def test_extracts_declared_language_and_visible_text_from_html(
    spark, html, declared, words
):
    html_col = F.lit(html)
    extracted_df = spark.range(1).select(
        language.extract_declared_language(html_col),
        language.extract_visible_text(html_col),
    )
    tag, text = extracted_df.first()
    assert (tag, text.split()) == (declared, words.split())


def test_accuracy_on_held_out_documents_and_all_pages(spark):
    rows = collect_rows(jobs.identify_languages(spark, sample_dir("sf0.01")))
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents", "sf0.01")}
    urls = {row["page_id"]: row["url"] for row in sample_rows("pages", "sf0.01")}
    assert len(rows) == len(labels) + len(urls)
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] is not None]
    is_correct = [
        row["kept"] and row["language"] == labels[row["doc_id"]] for row in held_out
    ]
    assert np.mean(is_correct) > 0.98
    pages = [row for row in rows if row["page_id"] is not None]
    assert (
        np.mean([f"/{row['language']}/" in urls[row["page_id"]] for row in pages])
        > 0.97
    )
