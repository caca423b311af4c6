"""Tests for language identification. The two language samples, the hosts and the pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from sievehouse.llm import queries
from sievehouse.llm.screening.language import (
    extract_document_features,
    identify_languages,
    filter_by_language,
    extract_page_features,
)
from sievehouse.llm.screening.language_model import (
    MAX_LANGUAGES,
    LanguageModel,
    fit_language_model,
)
from tests.builders import create_df
from tests.comparison import assert_rows
from tests.llm.corpora import fetch_sql_rows, make_dirty_corpus

_ENGLISH = "the thing with that"
_GERMAN = "und nicht auch sich"
_EITHER = "hotel"
_EVIDENCE_SCHEMA = "text string, host string, declared string"
_DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        ("en", f"{_ENGLISH} {_EITHER}"),
        ("de", f"{_GERMAN} {_EITHER}"),
        (None, "unlabelled"),
        ("fr", None),
    ]
    return fit_language_model(create_df(spark, rows, "lang string, text string"))


@pytest.mark.usefixtures("no_broadcasts")
def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    background_rows = [
        (None, _GERMAN, "a.one.example", None),
        (None, _ENGLISH, "b.two.example", None),
    ] * 40
    cases = {
        "host": (_EITHER, "a.one.example", None, "de"),
        "other host": (_EITHER, "B.Two.example", None, "en"),
        "domain": (_EITHER, "new.one.example", None, "de"),
        "other domain": (_EITHER, "new.two.example", None, "en"),
        "suffix": (_EITHER, "example.de", None, "de"),
        "other suffix": (_EITHER, "example.co.uk", None, "en"),
        "tag": (_EITHER, None, "DE", "de"),
        "other tag": (_EITHER, None, "en", "en"),
        "clear text": (f"{_ENGLISH} " * 60_000, "a.one.example", "xx", "en"),
        "no evidence": (_EITHER, None, None, None),
        "unknown script": ("привет " * 5, "a.one.example", None, None),
        "no words": ("12 + 34", "a.one.example", "de", None),
        "empty": ("", None, None, None),
        "null": (None, None, None, None),
    }
    rows = [*background_rows, *((name, *case[:3]) for name, case in cases.items())]
    predictions_df = identify_languages(
        create_df(spark, rows, f"name string, {_EVIDENCE_SCHEMA}"), model, ["name"]
    )
    actual_df = predictions_df.filter("name IS NOT NULL").select(
        "name", F.when(F.col("accepted"), F.col("language"))
    )
    assert_rows(actual_df, [(name, case[3]) for name, case in cases.items()])


def test_overrides_language_tag_contradicted_by_corpus(spark, model):
    rows = [
        *[(0, _GERMAN, None, "en"), (0, _ENGLISH, None, None)] * 100,
        (1, _EITHER, None, "en"),
    ]
    predictions_df = identify_languages(
        create_df(spark, rows, f"id int, {_EVIDENCE_SCHEMA}"), model, ["id"]
    )
    assert predictions_df.filter("id = 1").first().language == "de"


def test_extracts_page_features(spark):
    html = '<HTML data-lang=x LANG="de-AT"><script>a<b</script><nav>Home</nav><!-- ad --><p>Wort&nbsp;eins<style>p{}'
    rows = [
        (1, "HTTPS://user@Www.Example.org:8080/a?b=//c", html),
        (2, "no address", '<meta content="fr" http-equiv="Content-Language">mot'),
        (3, None, None),
    ]
    features_df = extract_page_features(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    assert_rows(
        features_df.withColumn("text", F.trim("text")),
        [
            (1, "Wort eins", "www.example.org", "de"),
            (2, "mot", "", "fr"),
            (3, None, None, None),
        ],
    )


def test_preserves_text_in_custom_elements_and_unclosed_boilerplate_tags(spark):
    pages = {
        "<nav-bar>eins</nav-bar><style-box>zwei</style-box>": "eins zwei",
        "<nav>eins<footer class=x>zwei<ASIDE>drei": "eins zwei drei",
        "<nav>eins<nav>Home</nav>zwei": "eins zwei",
        "<aside>ad<aside>ad</aside>ad</aside>eins": "eins",
        "<NAV\nid=x><nav-bar>Home</nav-bar></nav >eins": "eins",
        '<script src="a.js"/>eins<nav/>zwei<script>code</script x>drei<script>code': "eins zwei drei",
        f"<nav>{'<a>Home</a>' * 20_000}</nav>{'<nav>' * 20_000}eins": "eins",
    }
    rows = [(page_id, None, html) for page_id, html in enumerate(pages)]
    features_df = extract_page_features(
        create_df(spark, rows, "page_id long, url string, html string")
    ).orderBy("page_id")
    assert [" ".join(row.text.split()) for row in features_df.collect()] == list(
        pages.values()
    )


@pytest.mark.parametrize(("languages", "kept_ids"), [(None, [1, 2]), (["de"], [2])])
def test_filter_drops_rejected_documents_and_preserves_columns(
    spark, model, languages, kept_ids
):
    rows = [
        (1, _ENGLISH, None, None),
        (2, _GERMAN, "en", "s"),
        (3, None, "en", "s"),
        (4, "?!", "en", "s"),
    ]
    corpus = make_dirty_corpus(create_df(spark, rows, _DOCUMENT_SCHEMA))
    filtered_df = filter_by_language(corpus, model, languages)
    assert (
        filtered_df.columns == corpus.columns
        and sorted(row.doc_id for row in filtered_df.collect()) == kept_ids
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, _ENGLISH, None, None)]], ids=["no rows", "no labels"]
)
def test_language_is_undetermined_without_training_labels(spark, rows):
    corpus = create_df(spark, rows, _DOCUMENT_SCHEMA)
    predictions_df = identify_languages(
        extract_document_features(corpus), fit_language_model(corpus), ["doc_id"]
    )
    assert_rows(
        predictions_df.select("language", "accepted"), [("und", False)] * len(rows)
    )


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "string(id) AS lang", "'word' AS text"
            )
        )


def test_held_out_accuracy_from_a_small_sample(spark, sample_dir):
    corpus = queries.read_corpus_table(spark, sample_dir, "documents")
    is_held_out = F.xxhash64("text") > 0
    fitted_model = fit_language_model(
        corpus.filter(~is_held_out), texts_per_language=20
    )
    predictions_df = identify_languages(
        extract_document_features(corpus.filter(is_held_out)), fitted_model, ["doc_id"]
    )
    assert (
        predictions_df.join(corpus, "doc_id")
        .selectExpr("avg(int(accepted AND language = lang))")
        .first()[0]
        > 0.99
    )


def test_strict_model_rejects_unseen_language(spark, sample_dir):
    corpus = queries.read_corpus_table(spark, sample_dir, "documents")
    is_held_out = F.xxhash64("text") > 0
    fitted_model = fit_language_model(
        corpus.filter(~is_held_out).filter("lang != 'de'"), strictness=0.5
    )
    predictions_df = identify_languages(
        extract_document_features(corpus.filter(is_held_out)), fitted_model, ["doc_id"]
    )
    acceptance_rates = dict(
        predictions_df.join(corpus, "doc_id")
        .groupBy("lang")
        .agg(F.expr("avg(int(accepted))"))
        .collect()
    )
    assert acceptance_rates.pop("de") < 0.05 and min(acceptance_rates.values()) > 0.97


def test_query_covers_documents_and_pages(spark, sample_dir):
    sql = """
        SELECT doc_id, NULL, lang FROM documents
        UNION ALL SELECT NULL, page_id, regexp_extract(html, 'lang="(..)"', 1) FROM pages
    """
    expected = fetch_sql_rows(sql, sample_dir)
    actual = queries.corpus_languages(spark, sample_dir).collect()
    assert len(actual) == len(expected)
    for column in ("language", "text_language"):
        assert len(
            {(row.doc_id, row.page_id, row[column]) for row in actual} & set(expected)
        ) > 0.98 * len(expected)


def test_accepts_all_null_columns_of_any_type(spark):
    corpus = create_df(
        spark, [(1, None, None, None)], "doc_id long, text int, lang int, source int"
    )
    assert filter_by_language(corpus, fit_language_model(corpus)).isEmpty()


def test_handles_batch_with_no_words(spark, model):
    corpus = create_df(
        spark, [(1, "", "en", "s"), (2, "?!", "en", "s")], _DOCUMENT_SCHEMA
    ).coalesce(1)
    assert (
        filter_by_language(corpus, model).isEmpty()
        and filter_by_language(corpus, fit_language_model(corpus)).isEmpty()
    )
