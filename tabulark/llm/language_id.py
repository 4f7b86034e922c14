"""Naive Bayes language identification for web pages, based on their text, HTML markup and URL.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | host)

The last two factors are estimated from the corpus itself, using each page's text-only probabilities as soft votes.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import constant_array
from tabulark.llm.html_extraction import main_text
from tabulark.llm.language_profiles import (
    LanguageProfiles,
    language_code,
    log_likelihoods,
)
from tabulark.llm.tasks import make_record_batch, map_slices
from tabulark.sources.storage import stage

# Pseudo-count, in pages, of the prior that each URL level (suffix, domain, host) inherits from its parent.
PRIOR_STRENGTH = 5.0
# Prior weights for a page's declared language being correct, and for a country's sites using its main language.
DECLARATION_TRUST = 0.8
SUFFIX_TRUST = 0.6

# Country-code TLDs in which each language is dominant.
SUFFIXES_OF_LANGUAGE = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)
_EVIDENCE_SCHEMA = pa.schema(
    {"page_id": pa.int64()}
    | dict.fromkeys(("url", "host", "declared_language"), pa.string())
    | {"has_text": pa.bool_(), "by_text": pa.list_(pa.float64())}
)


def _add_scaled(left: Column, right: Column, factor: Column | float = 1.0) -> Column:
    return F.zip_with(left, right, lambda x, y: x + factor * y)


def _normalise(values: Column) -> Column:
    def divide_by_sum(arr: Column) -> Column:
        return F.aggregate(
            arr,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(arr, lambda x: x / total),
        )

    # Wrap `values` in a single-element array so that it is evaluated once despite being used twice.
    return F.transform(F.array(values), divide_by_sum)[0]


def _most_likely_language(probs: Column, languages: Sequence[str]) -> Column:
    return F.get(
        constant_array(languages),
        (F.array_position(probs, F.array_max(probs)) - 1).cast("int"),
    )


def _sum_votes(votes_df: DataFrame, n_languages: int, *keys: str) -> DataFrame:
    return votes_df.groupBy(*keys).agg(
        F.array(*(F.sum(F.col("votes")[i]) for i in range(n_languages))).alias("votes")
    )


def _score_page_text(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Replace each page's HTML with language probabilities computed from its main text alone."""
    log_probs_bc = pages.sparkSession.sparkContext.broadcast(profiles.log_probabilities)
    has_letters = re.compile(r"[^\W\d_]").search

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            main_texts = (main_text(html or "") for html in batch["html"].to_pylist())
            texts = [text if has_letters(text) else "" for text in main_texts]
            scores = log_likelihoods(
                pa.array(texts, pa.large_string()), log_probs_bc.value
            )
            probs = np.exp(scores - scores.max(axis=1, keepdims=True))
            probs /= probs.sum(axis=1, keepdims=True)
            yield make_record_batch(
                _EVIDENCE_SCHEMA,
                *batch.drop_columns("html").columns,
                list(map(bool, texts)),
                probs.tolist(),
            )

    return stage(map_slices(pages, score_batches, _EVIDENCE_SCHEMA))


def _compute_corpus_statistics(
    votes_df: DataFrame, languages: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus-wide language prior and the matrix of P(declared language | true language).

    Rows are declared languages and columns are true languages. Row 0 covers pages that declare no known language and
    is uninformative.
    """
    n = len(languages)
    votes = np.zeros((n + 1, n))
    for declared_idx, vote_totals in _sum_votes(votes_df, n, "declared").collect():
        votes[declared_idx] = vote_totals
    language_counts = votes.sum(axis=0) + 1
    declared_counts = votes[1:] + PRIOR_STRENGTH * (
        DECLARATION_TRUST * np.eye(n) + (1 - DECLARATION_TRUST) / n
    )
    return language_counts / language_counts.sum(), np.vstack(
        [np.ones(n), declared_counts / declared_counts.sum(axis=0)]
    )


def _compute_host_priors(
    votes_df: DataFrame, languages: Sequence[str], corpus_prior: np.ndarray
) -> DataFrame:
    """Return each host's vote totals, smoothed with `PRIOR_STRENGTH` pseudo-counts from its domain and suffix.

    Each level excludes the pages of the level below it to avoid double counting.
    """
    n = len(languages)
    level_columns = {
        "domain": F.regexp_extract("host", _DOMAIN, 1),
        "suffix": F.substring_index("host", ".", -1),
    }
    hosts_df = stage(
        _sum_votes(votes_df.filter("host IS NOT NULL"), n, "host").withColumns(
            level_columns
        )
    )
    domains_df = stage(_sum_votes(hosts_df, n, "suffix", "domain"))
    suffixes_df = stage(_sum_votes(domains_df, n, "suffix"))
    prior = constant_array(corpus_prior.tolist(), "double")
    for i, language in enumerate(languages):
        if language in SUFFIXES_OF_LANGUAGE:
            suffix_prior = (1 - SUFFIX_TRUST) * corpus_prior + SUFFIX_TRUST * np.eye(n)[
                i
            ]
            matches_suffix = F.col("suffix").isin(
                SUFFIXES_OF_LANGUAGE[language].split()
            )
            prior = F.when(
                matches_suffix, constant_array(suffix_prior.tolist(), "double")
            ).otherwise(prior)
    for parent_col, child_col in (
        ("suffix_votes", "domain_votes"),
        ("domain_votes", "votes"),
    ):
        prior = _normalise(
            _add_scaled(
                _add_scaled(F.col(parent_col), F.col(child_col), -1.0),
                prior,
                PRIOR_STRENGTH,
            )
        )
    return stage(
        hosts_df.join(
            domains_df.withColumnRenamed("votes", "domain_votes"), ["suffix", "domain"]
        )
        .join(suffixes_df.withColumnRenamed("votes", "suffix_votes"), "suffix")
        .select(
            "host",
            _add_scaled(F.col("votes"), prior, PRIOR_STRENGTH).alias("host_votes"),
        )
    )


def identify_languages(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Identify the language of each page in a DataFrame with `page_id`, `url` and `html` columns.

    Returns `page_id`, `url`, `host`, `declared_language`, `text_language` (from the main text alone), `language` (from
    all signals) and its posterior probability, `confidence`. Long text dominates the other signals. When the text is
    short or missing, the prediction relies on other pages with the same host, domain and suffix, and on the declared
    language, weighted by how reliable declarations are in this corpus.

    Votes are pre-aggregated before the shuffle. Both sides of each join are materialised so that adaptive query
    execution can split skewed hosts and suffixes.

    A null `html` or `url` only removes that signal. Ties are broken alphabetically, duplicate rows are kept and each
    contributes a vote, and other columns are ignored. If `profiles` has no languages, the last three columns are null.
    """
    languages = profiles.languages
    declarations = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    )
    parsed_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host"),
        language_code(F.coalesce(*declarations)).alias("declared_language"),
        "html",
    )
    if not languages:
        null_exprs = (
            "string(NULL) AS text_language",
            "string(NULL) AS language",
            "double(NULL) AS confidence",
        )
        return parsed_df.drop("html").selectExpr("*", *null_exprs)
    votes_df = _score_page_text(parsed_df, profiles).withColumns(
        {
            "votes": F.transform(
                "by_text", lambda prob: prob * F.col("has_text").cast("double")
            ),
            "declared": F.coalesce(
                F.array_position(constant_array(languages), F.col("declared_language")),
                F.lit(0),
            ),
        }
    )
    corpus_prior, declaration_probs = _compute_corpus_statistics(votes_df, languages)
    prior = F.coalesce(
        _add_scaled(F.col("host_votes"), F.col("votes"), -1.0),
        constant_array(corpus_prior.tolist(), "double"),
    )
    declaration_likelihood = F.get(
        constant_array(declaration_probs.tolist(), "array<double>"),
        F.col("declared").cast("int"),
    )
    joint = F.zip_with(
        F.zip_with("by_text", declaration_likelihood, lambda a, b: a * b),
        prior,
        lambda a, b: a * b,
    )
    with_priors_df = votes_df.join(
        _compute_host_priors(votes_df, languages, corpus_prior), "host", "left"
    )
    return with_priors_df.withColumn("chances", _normalise(joint)).select(
        *("page_id", "url", "host", "declared_language"),
        F.when(
            F.col("has_text"), _most_likely_language(F.col("by_text"), languages)
        ).alias("text_language"),
        _most_likely_language(F.col("chances"), languages).alias("language"),
        F.array_max("chances").alias("confidence"),
    )
