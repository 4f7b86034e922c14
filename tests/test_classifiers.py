"""Tests for training, saving and scoring classifiers on small synthetic datasets with a known signal."""

from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tabulark.errors import InvalidRequestError, UnreadableSourceError
from tabulark.ml import assessment
from tabulark.ml.classifier import (
    PROBABILITIES_COL,
    feature_importance,
    load_model,
    save_model,
)
from tabulark.ml.estimators import (
    get_estimator,
    gradient_boosting,
    logistic_regression,
    random_forest,
)
from tabulark.ml.features import TrainingSet, build_feature_table
from tabulark.ml.holdout import make_holdout_split
from tabulark.ml.studies import rank_features
from tabulark.ml.task import Task, validate_task
from tabulark.operators.sampling import ROW_ID_COL
from tests.support import (
    INF,
    NAN,
    Optimum,
    assert_rows_equal,
    from_pandas,
    collect_rows,
    make_df,
)

FEATURES = ("a.b", "features", "flat")
SMALL_MODELS = {
    "forest": partial(random_forest, num_trees=10, max_depth=5),
    "logistic": logistic_regression,
    "boosting": partial(gradient_boosting, num_rounds=3),
}


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    signal = rng.uniform(0, 3, 400)
    noisy_signal = np.clip(signal + rng.normal(0, 0.1, 400), 0, 2.9)
    columns = {"a.b": signal, "features": rng.integers(1990, 2020, 400), "flat": 1.0}
    return pd.DataFrame(
        {
            **columns,
            "label": np.array([2, 10, 30])[noisy_signal.astype(int)],
            "yes": noisy_signal > 1.5,
        }
    )


@pytest.mark.parametrize(
    ("target", "features", "test_size", "reason"),
    [
        ("", ["x"], 0.2, "no_columns"),
        ("y", [], 0.2, "no_columns"),
        ("Y", ["x"], 0.2, "unknown_column"),
        ("y", ["x", None], 0.2, "unknown_column"),
        ("y", ["x", "y"], 0.2, "bad_feature"),
        ("y", ["word"], 0.2, "bad_feature"),
        ("y", ["unbounded"], 20, "bad_feature"),
        ("tags", ["x"], 20, "bad_test_size"),
        ("tags", ["x"], 0.2, "bad_target"),
        ("half", ["x"], 0.2, "bad_target"),
        ("unbounded", ["x"], 0.2, "bad_target"),
        ("word", ["x"], 0.2, "bad_class_count"),
        ("x", ["y"], 0.2, "bad_class_count"),
    ],
)
def test_validate_task_reports_first_failed_check(
    spark, target, features, test_size, reason
):
    infinity_expr = "IF(id = 0, double('Infinity'), 1) AS unbounded"
    df = spark.range(101).selectExpr(
        "id AS x",
        "id % 2 AS y",
        "'w' word",
        "array(1) tags",
        "id / 2 half",
        infinity_expr,
    )
    with pytest.raises(InvalidRequestError) as exc_info:
        validate_task(df, Task(target, features), test_size)
    assert exc_info.value.reason == reason


def test_validate_task_ignores_rows_with_missing_values(spark):
    df = spark.range(102).selectExpr(
        "CASE id WHEN 100 THEN 0.5D WHEN 101 THEN double('NaN') ELSE id END AS y",
        "CASE id WHEN 100 THEN NULL WHEN 101 THEN double('Infinity') ELSE 1 END AS x",
    )
    stats = validate_task(df, Task("y", ["x", "x"]))
    assert (stats.n_rows, stats.n_classes) == (100, 100)


@pytest.mark.parametrize(
    ("data_type", "ascending", "names"),
    [
        ("int", [1, 2, 10], ["1", "2", "10"]),
        ("boolean", [False, True], ["false", "true"]),
        ("string", ["", "B", "a", "a ", "é\"'\\"], ["", "B", "a", "a ", "é\"'\\"]),
        ("double", [-1.0, 1e10], ["-1.0", "1.0E10"]),
        ("decimal(4,1)", [Decimal(9), Decimal(10)], ["9.0", "10.0"]),
    ],
)
def test_class_indices_follow_sort_order_of_target_type(
    spark, data_type, ascending, names
):
    df = make_df(
        spark,
        f"y {data_type}, x int",
        *((value, 7) for value in ascending[::-1]),
        (None, 7),
    )
    assert_rows_equal(
        build_feature_table(df, Task("y", ["x"])),
        [(name, index, 7.0) for index, name in enumerate(names)],
    )


def test_train_and_test_sets_are_disjoint(spark, planted):
    df = from_pandas(spark, pd.concat([planted, planted.assign(flat=NAN)]))
    for cap in (None, 100):
        split = make_holdout_split(df, Task("label", FEATURES), 0.3, cap)
        train, test = (
            set(collect_rows(split_df.select(ROW_ID_COL)))
            for split_df in (split.train, split.test)
        )
        assert (len(train), len(test), split.total_rows) == (
            split.train_size,
            split.test_size_count,
            400,
        )
        assert not train & test and abs(len(train | test) - (cap or 400)) <= (
            50 if cap else 0
        )


@pytest.mark.parametrize("target", ["label", "yes"])
@pytest.mark.parametrize("model", SMALL_MODELS)
def test_model_learns_signal_and_predictions_match_after_reload(
    spark, tmp_path, planted, model, target
):
    split = make_holdout_split(from_pandas(spark, planted), Task(target, FEATURES))
    classifier = SMALL_MODELS[model](split.training_set())
    assert assessment.compute_accuracy_pct(classifier, split.test) > 85

    save_model(spark, classifier, str(tmp_path))
    reloaded = load_model(spark, str(tmp_path))
    probabilities = [
        collect_rows(clf.with_probabilities(split.test)[[PROBABILITIES_COL]])
        for clf in (classifier, reloaded)
    ]
    assert sorted(probabilities[0]) == sorted(probabilities[1])
    assert np.sum(probabilities[0], axis=2) == pytest.approx(1)

    unseen_df = make_df(
        spark,
        "flat int, features int, `a.b` double",
        (1, 2000, 99.0),
        (1, None, 0.0),
        (1, 2000, NAN),
    )
    assert_rows_equal(
        reloaded.predict(unseen_df)[["prediction"]],
        [(planted[target].max().item(),), (None,), (None,)],
    )

    ranking = collect_rows(feature_importance(spark, reloaded))
    assert [name for name, _, _ in ranking] == (
        [] if model == "logistic" else ["flat", "features", "a.b"]
    )
    assert not ranking or (
        ranking[0][1],
        sum(importance for _, importance, _ in ranking),
    ) == (0, pytest.approx(1))


def test_random_forest_has_requested_tree_count_and_is_independent_of_partitioning(
    spark, planted
):
    input_df = from_pandas(spark, planted)
    task = Task("label", FEATURES)
    first, second = (
        SMALL_MODELS["forest"](TrainingSet.of_table(df, task))
        for df in (input_df, input_df.repartition(5))
    )
    assert sum(member.getNumTrees for member in first.members) == 10
    assert first.importances() == second.importances()


@pytest.mark.parametrize("model", SMALL_MODELS)
def test_unseen_class_counts_as_misclassified(spark, model):
    df = make_df(
        spark, "y string, x double", ("b", 1.0), ("b", 2.0), ("a", 3.0), ("c", INF)
    )
    classifier = SMALL_MODELS[model](
        TrainingSet.of_rows(df.where("y = 'b'"), Task("y", ["x"]))
    )
    assert assessment.compute_accuracy_pct(classifier, df) == 50


@pytest.mark.parametrize(
    ("target", "multinomial"), [("yes", False), ("yes", True), ("label", True)]
)
def test_logistic_regression_converges_to_optimum(spark, planted, target, multinomial):
    data = TrainingSet.of_table(from_pandas(spark, planted), Task(target, FEATURES))
    actual = assessment.logistic_coefficients(
        logistic_regression(data, multinomial=multinomial), data
    ).toPandas()
    optimum = Optimum.of(planted[list(FEATURES)], planted[target], multinomial)
    assert actual.objective[0] == pytest.approx(optimum.objective, rel=1e-7)
    weights = optimum.weights if multinomial else optimum.weights[1:]
    assert list(actual.coefficient[actual.term != "intercept"]) == pytest.approx(
        weights.ravel(), abs=1e-3
    )


def test_log_loss_of_confident_misclassification_equals_margin(spark, planted):
    classifier = logistic_regression(
        TrainingSet.of_table(from_pandas(spark, planted), Task("yes", ["a.b"]))
    )
    misclassified_df = make_df(spark, "yes boolean, `a.b` int", (True, -20))
    (metrics,) = assessment.compute_error_metrics(
        classifier, misclassified_df, positive=True
    ).collect()
    assert metrics.log_loss == pytest.approx(
        20 * classifier.weights[0, 0] - classifier.intercepts[0]
    )


def test_boosting_curve_matches_model_trained_with_fewer_rounds(spark, planted):
    split = make_holdout_split(from_pandas(spark, planted), Task("yes", FEATURES))
    data = split.training_set().arranged()
    curve = assessment.boosting_round_curve(
        gradient_boosting(data, num_rounds=5), split
    ).collect()
    assert sorted(point.round_no for point in curve) == [1, 2, 3, 4, 5]
    (point,), model = (
        point for point in curve if point.round_no == 3
    ), gradient_boosting(data, num_rounds=3)
    train, test = (
        assessment.compute_error_metrics(model, df, [], True).first()
        for df in (split.train, split.test)
    )
    assert (point.train_loss, point.test_loss) == pytest.approx(
        (train.log_loss, test.log_loss)
    )
    assert point.test_accuracy == assessment.compute_accuracy_pct(model, split.test)


def test_feature_importance_is_zero_when_complete_rows_have_one_class(spark):
    df = make_df(spark, "y int, b double, a double", (0, 1.0, None), (1, 2.0, 3.0))
    assert_rows_equal(
        rank_features(df, Task("y", ["b", "a"])), [("a", 1, 0.0, 1), ("b", 1, 0.0, 2)]
    )


def test_calibration_bins_match_pandas(spark, planted):
    df = from_pandas(spark, planted)
    classifier = logistic_regression(TrainingSet.of_table(df, Task("yes", ["a.b"])))
    probabilities = 1 / (
        1
        + np.exp(-planted["a.b"] * classifier.weights[0, 0] - classifier.intercepts[0])
    )
    expected = []
    for bin_index, rows in planted.groupby((probabilities * 4).astype(int)):
        predicted_positive = probabilities >= bin_index / 4
        rates = (
            predicted_positive[planted.yes].mean(),
            predicted_positive[~planted.yes].mean(),
        )
        expected.append(
            (
                bin_index / 4,
                len(rows),
                int(rows.yes.sum()),
                probabilities[rows.index].mean(),
                *rates,
            )
        )
    assert_rows_equal(
        assessment.compute_calibration_bins(classifier, df, bands=4, positive=True),
        expected,
    )


def test_unknown_estimator_and_missing_model_raise(spark, tmp_path):
    with pytest.raises(InvalidRequestError):
        get_estimator("svm")
    with pytest.raises(UnreadableSourceError):
        load_model(spark, str(tmp_path))
