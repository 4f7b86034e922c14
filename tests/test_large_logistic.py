"""Tests for logistic regression on large training sets, using small data with the row threshold patched to zero."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel

from tabulark.ml import assessment, features, newton, task
from tabulark.ml.classifier import PROBABILITIES_COL, load_model, save_model
from tabulark.ml.estimators import logistic_regression
from tabulark.ml.features import TrainingSet
from tabulark.ml.linear import LinearModel
from tabulark.ml.task import Task
from tabulark.plans.training_queue import run_training_requests
from tests.support import NAN, Optimum, assert_rows_equal, from_pandas, make_df

FEATURES = ["a.b", "m", "total", "flat"]
FAMILIES = [("yes", False), ("yes", True), ("label", True)]


@pytest.fixture(autouse=True)
def every_set_is_large(monkeypatch):
    monkeypatch.setattr(features, "MAX_MLLIB_TREE_ROWS", 0)


@pytest.fixture(scope="module")
def planted():
    rng = np.random.default_rng(7)
    signal = rng.uniform(0, 3, 600)
    label = np.clip(signal + rng.normal(0, 0.3, 600), 0, 2.9).astype(int)
    columns = {
        "a.b": signal,
        "m": 40 * signal + rng.normal(0, 20, 600),
        "total": rng.integers(0, 30, 600),
    }
    return pd.DataFrame(
        columns | {"flat": 0.1, "label": label, "yes": label == 2, "id": range(600)}
    )


def chances(classifier, df) -> np.ndarray:
    return np.array(
        [
            row[PROBABILITIES_COL]
            for row in classifier.with_probabilities(df).orderBy("id").collect()
        ]
    )


def make_queue_df(spark, *targets):
    schema = "request_id bigint, dataset string, target_col string, feature_cols array<string>, model_type string"
    rows = [
        (request_id, "t", target, FEATURES, "logistic_regression", 0.1)
        for request_id, target in enumerate(targets)
    ]
    return make_df(spark, f"{schema}, test_size double", *rows)


@pytest.mark.parametrize(("target", "multinomial"), FAMILIES)
def test_converges_to_optimum_with_multiple_partitions(
    uncoalesced, planted, target, multinomial
):
    data = TrainingSet.of_rows(
        from_pandas(uncoalesced, planted).repartition(4, "label"),
        Task(target, FEATURES),
    )
    classifier = logistic_regression(data, multinomial=multinomial)
    optimum = Optimum.of(planted[FEATURES], planted[target], multinomial)
    assert (
        isinstance(classifier.members[0], LinearModel)
        and not classifier.weights[:, -1].any()
    )
    objective = assessment.logistic_coefficients(classifier, data).first().objective
    assert objective == pytest.approx(optimum.objective, rel=1e-11)
    np.testing.assert_allclose(
        classifier.weights, optimum.weights[0 if multinomial else 1 :], atol=1e-6
    )


@pytest.mark.parametrize("target", ["yes", "label"])
def test_reloaded_model_probabilities_match_mllib(
    spark, tmp_path, planted, monkeypatch, target
):
    df = from_pandas(spark, planted).coalesce(2)
    data = TrainingSet.of_rows(df, Task(target, FEATURES))
    save_model(spark, fitted := logistic_regression(data), str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    monkeypatch.setattr(newton, "MAX_COEFFICIENTS", len(FEATURES))
    mllib_classifier = logistic_regression(data)
    assert isinstance(mllib_classifier.members[0], LogisticRegressionModel)
    np.testing.assert_array_equal(chances(loaded, df), chances(fitted, df))
    np.testing.assert_allclose(
        chances(loaded, df), chances(mllib_classifier, df), atol=1e-3
    )
    rows = [
        (row_id, value, 0.0, 1, 0.1)
        for row_id, value in enumerate([None, NAN, -1e6, 1e6])
    ]
    edge_case_df = loaded.predict(
        make_df(spark, "id int, `a.b` double, m double, total int, flat double", *rows)
    )
    expected = [None, None, planted[target].min(), planted[target].max()]
    assert [row.prediction for row in edge_case_df.orderBy("id").collect()] == expected


def test_large_feature_offset_does_not_lose_precision(spark, planted):
    data = TrainingSet.of_rows(
        from_pandas(spark, planted).coalesce(2), Task("yes", FEATURES)
    )
    shifted = replace(
        data, rows=data.rows.withColumn("total", data.rows.total + 10**12)
    )
    np.testing.assert_allclose(
        logistic_regression(shifted).weights,
        logistic_regression(data).weights,
        atol=1e-8,
    )


def test_converges_to_optimum_with_perfectly_separating_feature(spark, planted):
    separable_pdf = planted.assign(total=planted.yes * (planted.total + 1))
    data = TrainingSet.of_rows(
        from_pandas(spark, separable_pdf).coalesce(2), Task("yes", FEATURES)
    )
    classifier = logistic_regression(data)
    residuals = separable_pdf.yes.to_numpy() - chances(classifier, data.rows)[:, 1]
    np.testing.assert_allclose(
        residuals @ separable_pdf[FEATURES].to_numpy(), classifier.weights[0], atol=1e-8
    )
    assert residuals.sum() == pytest.approx(0, abs=1e-8)


def test_newton_step_is_halved_on_overshoot():
    def objective_terms(point):
        loss = np.hypot(1, point - 5)
        return loss[0], (point - 5) / loss, np.diag(loss**-3)

    assert newton._minimize(objective_terms, np.eye(1), 100) == pytest.approx([5])


def test_queued_regressions_make_bounded_number_of_full_passes(
    spark, tmp_path, planted, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)
    block_terms = newton._block_terms
    monkeypatch.setattr(
        newton,
        "_block_terms",
        lambda block, **kwargs: rows_scanned.add(len(block[1]))
        or block_terms(block, **kwargs),
    )
    reports = run_training_requests(
        make_queue_df(spark, "label"), {"t": from_pandas(spark, planted)}, str(tmp_path)
    )
    passes, remainder = divmod(rows_scanned.value, reports.first().train_size)
    assert 1 < passes <= 12 and not remainder


def test_queued_regressions_do_not_reinspect_table_or_use_mllib(
    spark, tmp_path, planted, monkeypatch
):
    monkeypatch.setattr(
        task, "inspect_tasks", lambda *_: pytest.fail("the table was inspected again")
    )
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("MLlib was given a large set")
    )
    reports = run_training_requests(
        make_queue_df(spark, "yes", "label"),
        {"t": from_pandas(spark, planted)},
        str(tmp_path),
    )
    assert_rows_equal(
        reports.selectExpr("train_size", "test_size_count", "accuracy > 70"),
        [(540, 60, True)] * 2,
    )
    assert load_model(
        spark, str(tmp_path / "runs" / "request_id=1" / "model")
    ).weights.shape == (3, 4)
