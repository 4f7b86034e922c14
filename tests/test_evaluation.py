from operator import gt

import pytest

from tabulark.operators.evaluation import (
    accuracy,
    confusion_matrix,
    per_class_metrics,
    rule_threshold_sweep,
)
from tabulark.operators.labelling import Rule
from tests.support import NAN, assert_rows_equal, make_df


@pytest.fixture
def log(spark):
    rows = [
        ("m", "a", "a"),
        ("m", "a", "c"),
        ("m", "", "a"),
        ("m", None, "z"),
        ("M", "a", None),
    ]
    return make_df(spark, "model string, `true.label` string, guess string", *rows)


def test_accuracy_skips_rows_with_null_label_or_prediction(log):
    assert_rows_equal(
        accuracy(log, "true.label", "guess", ["model"]),
        [("m", 3, 1, 1, 33.33), ("M", 0, 1, 0, None)],
    )
    assert_rows_equal(accuracy(log.limit(0), "true.label", "guess"), [(0, 0, 0, None)])


def test_confusion_matrix_includes_all_class_pairs(log):
    classes = list(enumerate(["", "a", "c"]))
    seen = {("a", "a"), ("a", "c"), ("", "a")}
    expected = [
        ("m", label, pred, i, j, int((label, pred) in seen))
        for i, label in classes
        for j, pred in classes
    ]
    assert_rows_equal(confusion_matrix(log, "true.label", "guess", ["model"]), expected)


def test_confusion_matrix_sorts_classes_numerically_and_keeps_null_group(spark):
    df = make_df(spark, "model string, label int, guess int", (None, 10, 2))
    cells = [(2, 2, 0, 0, 0), (2, 10, 0, 1, 0), (10, 2, 1, 0, 1), (10, 10, 1, 1, 0)]
    assert_rows_equal(confusion_matrix(df, "label", "guess"), cells)
    assert_rows_equal(
        confusion_matrix(df, "label", "guess", ["model"]),
        [(None, *cell) for cell in cells],
    )


def test_per_class_metrics_with_zero_support_or_no_predictions(spark):
    df = make_df(
        spark,
        "label string, guess string",
        ("a", "a"),
        ("a", "c"),
        ("a", "B"),
        ("d", "a"),
    )
    assert_rows_equal(
        per_class_metrics(df, "label", "guess"),
        [
            ("a", 3, 2, 1, 0.5, 1 / 3, 0.4, "B"),
            ("B", 0, 1, 0, 0.0, None, 0.0, None),
            ("c", 0, 1, 0, 0.0, None, 0.0, None),
            ("d", 1, 0, 0, None, 0.0, 0.0, "a"),
        ],
    )


def test_threshold_sweep_counts_all_labelled_rows_at_each_threshold(spark):
    df = make_df(
        spark,
        "x double, y int",
        (2.0, 1),
        (2.0, 0),
        (NAN, 1),
        (0.0, 0),
        (0.0, 0),
        (2.0, None),
        (2.0, 7),
    )
    assert_rows_equal(
        rule_threshold_sweep(df, [Rule("x", gt, 1, points=60)], "y"),
        [(0, 2, 3, 0, 0, 40.0), (60, 1, 1, 1, 2, 60.0)],
    )
