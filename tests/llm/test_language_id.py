"""Tests for language identification. All pages defined here are synthetic."""

import pyarrow as pa
import pytest

from tabulark.llm.language_id import identify_languages
from tabulark.llm.language_profiles import log_likelihoods, train_language_profiles
from tabulark.llm.queries import language_id
from tabulark.sources.tables import read_table
from tests.support import assert_rows_equal, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
TEXTS = {
    "de": "Der Hund schläft unter dem Tisch und die Katze nicht. " * 9,
    "en": "The dog is sleeping under the table while the cat is not. " * 9,
    "fr": "Le chien dort sous la table mais le chat ne dort pas. " * 9,
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*TEXTS.items(), (None, "ignored"), ("it", None), ("EN-gb", TEXTS["en"])]
    return train_language_profiles(make_df(spark, "lang string, text string", *rows))


def test_profiles_classify_held_out_documents(spark, data_dir, table):
    profiles = train_language_profiles(
        read_table(spark, data_dir, "documents").where("doc_id % 2 = 0")
    )
    held_out_pdf = table("documents").query("doc_id % 2 == 1")
    predicted_indices = log_likelihoods(
        pa.array(held_out_pdf.text), profiles.log_probabilities
    ).argmax(axis=1)
    assert (
        [profiles.languages[i] for i in predicted_indices] == held_out_pdf.lang
    ).mean() > 0.96


def test_predicted_language_matches_url_path(spark, data_dir, table):
    result_pdf = language_id(spark, data_dir).toPandas()
    assert (
        len(result_pdf) == len(table("pages"))
        and (result_pdf.url.str.split("/").str[3] == result_pdf.language).mean() > 0.96
    )


def test_falls_back_to_context_only_when_text_is_inconclusive(spark, profiles):
    background_pages = [
        ("https://news.one.com/a", "de"),
        ("http://en.one.com", "en"),
        ("http://www.two.co.uk:80", "fr"),
    ] * 20
    background_pages += [(f"https://site{i}.com", "en") for i in range(40)]
    cases = [
        ("https://NEWS.one.com/b", "", "de"),
        ("https://user@en.one.com/b", "<p>2024", "en"),
        ("https://new.two.co.uk", None, "fr"),
        ("https://unseen.de", "", "de"),
        ("https://unseen.org", "<html class=x lang='FR-ca'>", "fr"),
        (
            "https://unseen.net",
            '<meta content="de" http-equiv="Content-Language">',
            "de",
        ),
        ("https://news.one.com/c", f'<html lang="en">{TEXTS["fr"] * 2000}', "fr"),
        (None, None, "en"),
        ("no address", "", "en"),
    ]
    rows = [(None, url, TEXTS[language]) for url, language in background_pages] + [
        (i, *case[:2]) for i, case in enumerate(cases)
    ]
    result_pdf = identify_languages(
        make_df(spark, f"{PAGE_SCHEMA}, host int", *((*row, 0) for row in rows)),
        profiles,
    ).toPandas()
    assert profiles.languages == ("de", "en", "fr") and len(result_pdf) == len(rows)
    assert result_pdf.confidence.between(1 / 3, 1).all()
    assert result_pdf.dropna(subset="page_id").sort_values(
        "page_id"
    ).language.tolist() == [case[2] for case in cases]


def test_defaults_to_first_language_without_evidence_and_null_without_profiles(
    spark, profiles
):
    pages_df = make_df(spark, PAGE_SCHEMA, (1, None, None))
    output_columns = ["text_language", "language", "confidence"]
    assert_rows_equal(
        identify_languages(pages_df, profiles).select(output_columns),
        [(None, "de", 1 / 3)],
    )
    empty_profiles = train_language_profiles(make_df(spark, "lang string, text string"))
    assert_rows_equal(
        identify_languages(pages_df, empty_profiles).select(output_columns),
        [(None, None, None)],
    )
