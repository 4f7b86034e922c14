"""Tests for the quality classifier and quality rules. All texts defined here are synthetic."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulark.llm.factorisation import FactorisationMachine, SparseRows, fit
from tabulark.llm.quality_classifier import score_quality, train_quality_model
from tabulark.llm.quality_rules import (
    REPETITIVE,
    TOO_SHORT,
    Rule,
    apply_rules,
    drop_rejected,
    estimate_rules,
)
from tabulark.llm.queries import quality_classifier
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, make_df

WORDS = [first + second + "ly" for first in "abcdefgh" for second in "aeiouyst"]
CLEAN_TEXT = " ".join(WORDS) + "."
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 3))
    values = rng.normal(size=9)
    log_odds, _ = FactorisationMachine(weights, factors).forward(
        SparseRows(np.arange(9), values, np.array([0, 0, 9]))
    )
    pairwise_sum = sum(
        factors[i] @ factors[j] * values[i] * values[j]
        for i, j in combinations(range(9), 2)
    )
    assert log_odds == pytest.approx([0, weights @ values + pairwise_sum])


def test_factorisation_machine_learns_xor():
    bits = np.random.default_rng(0).integers(2, size=(400, 2))
    features = SparseRows(
        (bits + [0, 2]).ravel(), np.ones(800, np.float32), np.arange(0, 801, 2)
    )
    xor_labels = bits[:, 0] != bits[:, 1]
    assert (
        (
            fit(features, xor_labels * 1.0, 4, rank=4, epochs=1, seed=0).probabilities(
                features
            )
            > 0.5
        )
        == xor_labels
    ).all()


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir, table):
    scored_pdf = quality_classifier(spark, data_dir).toPandas()
    assert (
        sorted(scored_pdf.doc_id) == sorted(table("documents").doc_id)
        and scored_pdf.score.between(0, 1).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(table("labels"))
    assert (
        held_out_pdf.quality.nunique() == 2
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.97
    )


def test_learns_word_metadata_interactions_and_scores_edge_case_rows(spark):
    rows = [
        (i, ["alpha", "beta"][i % 2], ["wiki", None][i // 2 % 2], "clash")
        for i in range(80)
    ]
    labels = [(i, i % 2 ^ i // 2 % 2) for i in range(80)] + [
        (0, None),
        (1, 1),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    schema = "doc_id int, text string, site string, score string"
    docs_df = make_df(spark, schema, *rows, rows[0])
    labels_df = make_df(spark, "doc_id int, quality int", *labels)
    model = train_quality_model(docs_df, labels_df, metadata=["site"], max_rows=60)
    edge_case_rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    scores = [
        score
        for (score,) in collect_rows(
            score_quality(make_df(spark, schema, *rows[:4], *edge_case_rows), model)[
                ["score"]
            ]
        )
    ]
    assert [round(score) for score in scores[:4]] == [0, 1, 1, 0]
    assert scores[4] == scores[5] and all(0 <= score <= 1 for score in scores)
    untrained_model = train_quality_model(docs_df, labels_df, max_bytes=0)
    assert_rows_equal(
        score_quality(docs_df, untrained_model).select("score").distinct(), [(0.5,)]
    )


def test_metrics_match_hand_computed_values(spark):
    cases = [
        (None, 0, 0, 0, 0, 0),
        (" \n \n\t", 0, 0, 0, 0, 0),
        ("é📚 #< &", 2, 6, 3, 0, 0),
        ("a a a", 3, 3, 0, 0, 0),
        ("a a a a", 4, 4, 0, 0, 4),
        ("a b c x\na b c y A b c", 11, 11, 0, 0, 6),
        ("ab c d a bc d", 6, 8, 0, 0, 0),
        ("x\n\ny\nx\n\nx\r\nz\ny", 6, 6, 0, 2, 0),
        ("a b " * 100_000, 200_000, 200_000, 0, 0, 200_000),
    ]
    docs_df = make_df(
        spark,
        "text string, n_words string, kept int",
        *((case[0], "clash", 1) for case in cases * 2),
    )
    result_df = apply_rules(docs_df, report=BASE_METRICS, sample_rows=2)
    assert_rows_equal(
        result_df.select("text", *BASE_METRICS, "kept"),
        [(*case, False) for case in cases * 2],
    )


def test_each_rule_rejects_violating_text(spark):
    expected_reasons = {
        CLEAN_TEXT: None,
        " ".join(WORDS[:50]): None,
        " ".join(WORDS[:49]): "too_short",
        f"{CLEAN_TEXT} {CLEAN_TEXT}": "repetitive",
        "# ".join(WORDS): "symbols",
        f"{CLEAN_TEXT}\nmenu\nmenu\nmenu\nmenu": "duplicate_lines",
        "abcdefghijkl ".join(WORDS): "word_length",
        CLEAN_TEXT.upper(): "shouting",
        "123456 ".join(WORDS): "few_letters",
    }
    docs_df = make_df(spark, "text string", *zip(expected_reasons))
    assert_rows_equal(
        apply_rules(docs_df),
        [(text, reason, reason is None) for text, reason in expected_reasons.items()],
    )
    assert_rows_equal(
        drop_rejected(docs_df),
        [(text,) for text, reason in expected_reasons.items() if reason is None],
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    cheap_rule = Rule("cheap", ("n_symbols",), lambda n_symbols: n_symbols > 0)
    docs_df = spark.range(40).select(
        F.concat("id", F.lit("# " + f"{CLEAN_TEXT} " * 300)).alias("text")
    )
    estimates = estimate_rules(docs_df, [TOO_SHORT, REPETITIVE, cheap_rule])
    assert [estimate.rule for estimate in estimates] == [
        cheap_rule,
        REPETITIVE,
        TOO_SHORT,
    ]
    assert estimates[0].rejection_rate > 0.95 > 0.05 > estimates[2].rejection_rate


def test_rules_short_circuit_on_first_rejection_without_shuffle_or_python_udfs(spark):
    failing_rule = Rule(
        "failing",
        ("n_words",),
        lambda n_words: F.raise_error(n_words.cast("string")).cast("boolean"),
    )
    result_df = apply_rules(
        spark.range(5).selectExpr("string(id) AS text"),
        [TOO_SHORT, failing_rule],
        sample_rows=0,
    )
    assert_rows_equal(result_df.select("rejected_by"), [("too_short",)] * 5)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
