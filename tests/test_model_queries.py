"""Test the lending model queries: logistic models against the exact optimum, tree models by holdout accuracy."""

import math
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tabulark.queries import files, streams, studies, training
from tabulark.queries.lending import (
    GENRE_TASK,
    LOAN_LIMIT_TASK,
    OVERDUE_TASK,
    RENEWAL_TASK,
)
from tabulark.session import map_jobs
from tests.support import Optimum, half_up_percent

FEATURES = list(OVERDUE_TASK.features)


@pytest.fixture(scope="module")
def loans(table) -> pd.DataFrame:
    return (
        table("loans").dropna(subset=OVERDUE_TASK.columns).astype({"is_overdue": int})
    )


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Return a function that collects a query's result as a pandas DataFrame.

    Boosting queries run concurrently because they spend most of their time waiting on many small jobs.
    """
    boosting_queries = [
        training.train_gradient_boosting,
        training.loan_limit_boosting,
        training.train_request_batch,
        studies.model_comparison,
        studies.feature_importance,
        studies.boosting_round_curve,
    ]

    def run_query(query) -> pd.DataFrame:
        return query(spark, data_dir).toPandas()

    get_boosting_results = cache(
        lambda: dict(
            zip(
                boosting_queries,
                map_jobs(spark, run_query, boosting_queries),
                strict=True,
            )
        )
    )
    return lambda query: (
        get_boosting_results()[query] if query in boosting_queries else run_query(query)
    )


def assert_accuracy(
    accuracy_pct: float, n_test: int, min_pct: float, max_pct: float = 92
):
    assert min_pct - 200 / math.sqrt(n_test) <= accuracy_pct <= max_pct


def assert_held_out_accuracy(
    pdf: pd.DataFrame, label_col: str, prediction_col: str, min_pct: float
):
    test = pdf[pdf.split == "test"]
    assert len(test) == math.ceil(len(pdf) / 5) and set(pdf[prediction_col]) <= set(
        pdf[label_col][pdf.split == "train"]
    )
    assert_accuracy(
        100 * (test[label_col] == test[prediction_col]).mean(), len(test), min_pct
    )


def with_reference_predictions(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
    """Add probability, log loss and correctness columns to `test`, using the exact logistic fit on `train`."""
    p_overdue = Optimum.of(train[FEATURES], train.is_overdue).probabilities(
        test[FEATURES]
    )[:, 1]
    p_true_label = np.where(test.is_overdue == 1, p_overdue, 1 - p_overdue)
    return test.assign(
        chance=p_overdue, loss=-np.log(p_true_label), right=p_true_label > 0.5
    )


@pytest.mark.parametrize(
    ("query", "name", "least"),
    [
        (training.train_logistic_regression, "logistic regression", 73),
        (training.train_random_forest, "random forest", 80),
        (training.train_gradient_boosting, "gradient boosting", 80),
    ],
)
def test_training_reports_confusion_matrix(result_of, loans, query, name, least):
    confusion = result_of(query)
    n_test = math.ceil(len(loans) / 5)
    accuracy_pct = half_up_percent(
        confusion.n[confusion.true_label == confusion.predicted_label].sum(), n_test
    )
    expected = [
        name,
        len(loans),
        len(loans) - n_test,
        n_test,
        name != "logistic regression",
        accuracy_pct,
    ]
    assert (
        confusion.iloc[:, 3:].to_numpy().tolist() == [expected] * 4
        and confusion.n.sum() == n_test
    )
    assert_accuracy(accuracy_pct, n_test, least, least + 5 + 200 / math.sqrt(n_test))


def test_csv_to_model_trains_on_numeric_columns(spark, data_dir, table):
    (report,), lines = files.csv_to_model(spark, data_dir).collect(), table("loan_csv")
    assert (
        report.loaded_rows
        == ((lines.line_no > 1) & (lines.line_text.str.strip() != "")).sum()
    )
    assert report.feature_list.split(",") == [
        name for name in FEATURES if name != "year_published"
    ]
    assert (
        report.total_rows - report.train_size
        == report.test_size_count
        == math.ceil(report.total_rows / 5)
    )
    assert_accuracy(report.accuracy, report.test_size_count, 80)


@pytest.mark.parametrize(
    ("query", "task", "prediction"),
    [
        (training.genre_forest, GENRE_TASK, "predicted_genre"),
        (training.loan_limit_boosting, LOAN_LIMIT_TASK, "predicted_days"),
    ],
)
def test_book_predictions_use_original_target_values(
    result_of, table, query, task, prediction
):
    result = result_of(query)
    assert sorted(result.book_id) == sorted(
        table("books").dropna(subset=task.columns).book_id
    )
    assert set(result[prediction]) == set(result[task.target])
    assert_held_out_accuracy(result, task.target, prediction, 78)


def test_all_three_models_predict_every_loan(result_of, loans):
    result = result_of(studies.model_comparison)
    assert sorted(result.loan_id) == sorted(loans.loan_id)
    for prediction_col, min_pct in {
        "forest_label": 80,
        "logistic_label": 73,
        "boosting_label": 80,
    }.items():
        assert_held_out_accuracy(result, "is_overdue", prediction_col, min_pct)


def test_loan_coefficients_match_reference_optimum(spark, data_dir, loans):
    result = training.logistic_coefficients(spark, data_dir).toPandas()
    optimum = Optimum.of(loans[FEATURES], loans.is_overdue)
    assert list(result.term) == [*FEATURES, "intercept"] and set(result.n_rows) == {
        len(loans)
    }
    assert result.objective[0] == pytest.approx(optimum.objective, rel=1e-9)
    assert list(result.coefficient) == pytest.approx(
        [*optimum.weights[1], optimum.intercepts[1]], abs=1e-4
    )


def test_genre_coefficients_minimize_objective(spark, data_dir, table):
    result = training.genre_logistic(spark, data_dir).toPandas()
    books = table("books").dropna(subset=GENRE_TASK.columns)
    terms = result.pivot(index="genre", columns="term", values="coefficient")
    features = books[list(GENRE_TASK.features)]
    model = Optimum(
        terms[list(GENRE_TASK.features)].to_numpy(),
        terms.intercept.to_numpy(),
        result.objective[0],
    )
    loss = -np.log(
        model.probabilities(features)[pd.get_dummies(books.genre).to_numpy()]
    ).sum()
    assert model.objective == pytest.approx(
        loss + (model.weights**2).sum() / 2, rel=1e-9
    )
    assert model.objective == pytest.approx(
        Optimum.of(features, books.genre, multinomial=True).objective, rel=1e-6
    )
    assert terms.intercept.sum() == pytest.approx(0, abs=1e-8)


def test_cross_validation_returns_out_of_fold_predictions(spark, data_dir, loans):
    result = (
        studies.cross_validation(spark, data_dir)
        .toPandas()
        .merge(loans.drop_duplicates("loan_id"))
    )
    fold_sizes = result.fold.value_counts()
    assert (
        len(result) == len(loans)
        and len(fold_sizes) == 5
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    assert ((result.p_overdue > 0.5) == result.predicted_label).all()
    for fold, held_out in result.groupby("fold"):
        assert (
            with_reference_predictions(result[result.fold != fold], held_out).chance
            - held_out.p_overdue
        ).abs().max() < 1e-5


def test_errors_by_reader_match_reference_model(spark, data_dir, loans):
    scored = with_reference_predictions(
        loans[loans.received_at < "2024-01-01"],
        loans[loans.received_at >= "2024-01-01"],
    )
    expected = scored.groupby("reader_id", dropna=False).agg(
        {
            "loan_id": "count",
            "is_overdue": "sum",
            "chance": "sum",
            "loss": "mean",
            "right": "sum",
        }
    )
    result = (
        studies.errors_by_reader(spark, data_dir).toPandas().sort_values("reader_id")
    )
    np.testing.assert_allclose(
        result.to_numpy(), expected.reset_index().to_numpy(float), rtol=1e-5
    )


def test_periodic_retrain_matches_reference_fit_on_prior_quarters(
    spark, data_dir, loans
):
    result = (
        training.periodic_retrain(spark, data_dir).toPandas().set_index("quarter_start")
    )
    quarters = list(loans.groupby(loans.received_at.dt.to_period("Q").dt.start_time))[
        1:
    ]
    assert len(result) == len(quarters)
    for start, test in quarters:
        train = loans[loans.received_at < start]
        scored = with_reference_predictions(train, test)
        expected = [
            len(train),
            len(test),
            scored.chance.mean(),
            scored.loss.mean(),
            scored.right.sum(),
        ]
        assert list(result.loc[start.date()]) == pytest.approx(expected, rel=1e-6)


def test_stream_scoring_matches_reference_probabilities(spark, data_dir, table, loans):
    result = (
        streams.stream_scoring(spark, data_dir)
        .toPandas()
        .merge(table("open_loans"), "outer", validate="1:1")
    )
    expected = Optimum.of(loans[FEATURES], loans.is_overdue).probabilities(
        result[FEATURES]
    )[:, 1]
    np.testing.assert_allclose(result.p_overdue, expected, atol=1e-5)
    np.testing.assert_array_equal(result.predicted_label, result.p_overdue.round())


def test_sample_cap_curve_splits_and_trains_for_each_cap(spark, data_dir, loans):
    rows = studies.sample_cap_curve(spark, data_dir).collect()
    assert [row.cap for row in rows] == [2000, 20_000, 200_000, 0]
    for row in rows:
        is_sampled = 0 < row.cap < len(loans)
        assert (
            abs(row.sampled_rows - row.cap) <= 5 * math.sqrt(row.cap)
            if is_sampled
            else row.sampled_rows == len(loans)
        )
        assert (
            row.sampled_rows - row.train_size
            == row.test_size_count
            == math.ceil(row.sampled_rows / 5)
        )
        assert_accuracy(row.accuracy, row.test_size_count, 72)


def test_label_noise_lowers_train_accuracy_but_barely_affects_test_accuracy(
    spark, data_dir
):
    rows = studies.label_noise_study(spark, data_dir).collect()
    assert [row.noise_pct for row in rows] == [0, 10, 20, 30]
    for row in rows:
        assert row.n_flipped == row.noise_pct * row.train_size // 100
        assert_accuracy(row.test_accuracy, row.test_size_count, 72)
        expected = row.noise_pct + (1 - row.noise_pct / 50) * row.test_accuracy
        assert abs(row.train_accuracy - expected) <= 200 / math.sqrt(
            row.test_size_count
        )


def test_holdout_overdue_rate_increases_with_predicted_probability(
    spark, data_dir, loans
):
    bins = (
        studies.probability_calibration(spark, data_dir)
        .toPandas()
        .sort_values("min_probability")
    )
    assert bins.n.sum() == math.ceil(len(loans) / 5)
    assert (bins.n_positive / bins.n).corr(bins.mean_probability) > 0.95
    assert (bins.true_positive_rate >= bins.false_positive_rate).all()


def test_both_tree_models_rank_label_rule_features_highest(result_of):
    by_model = (
        result_of(studies.feature_importance)
        .sort_values("rank_no")
        .groupby("model_name")
    )
    assert set(by_model.groups) == {"random forest", "gradient boosting"}
    for _, ranking in by_model:
        assert (
            list(ranking.rank_no) == list(range(1, 8))
            and ranking.importance.is_monotonic_increasing
        )
        assert ranking.importance.sum() == pytest.approx(1)
        assert {"reader_prev_overdue", "distance_km"} <= set(ranking.feature.tail(3))
        assert {"year_published", "copies_available"} <= set(ranking.feature.head(3))


def test_wide_feature_ranking_finds_informative_questions(spark, data_dir, table):
    ranking = (
        studies.wide_feature_ranking(spark, data_dir).toPandas().set_index("feature")
    )
    assert len(ranking) == 120 and set(ranking.n_rows) == {
        len(table("reader_surveys").dropna(subset=RENEWAL_TASK.columns))
    }
    assert (
        ranking.importance["q001"] == 0
        and ranking.rank_no[["q012", "q047", "q105"]].min() > 115
    )


def test_reloaded_forest_scores_open_loans_with_complete_features(
    spark, data_dir, table
):
    result = (
        training.saved_model_scoring(spark, data_dir)
        .toPandas()
        .merge(table("open_loans"), "outer", validate="1:1")
    )
    assert result.scored.equals(
        result[FEATURES].notna().all(axis=1)
    ) and result.scored.equals(result.predicted_label.notna())
    risk_score = (result.reader_prev_overdue > 3).astype(int) + (result.distance_km > 5)
    assert (
        result.predicted_label[risk_score == 2].mean() >= 0.85
        and result.predicted_label[risk_score == 0].mean() <= 0.15
    )


def test_train_accuracy_increases_with_forest_depth(spark, data_dir):
    result = (
        studies.forest_depth_search(spark, data_dir).toPandas().set_index("max_depth")
    )
    assert (
        list(result.index) == [2, 5, 10, 15]
        and result.train_accuracy.is_monotonic_increasing
    )
    assert list(result.index[result.is_best]) == [result.test_accuracy.idxmax()]
    for row in result.itertuples():
        assert_accuracy(
            row.test_accuracy, row.test_size_count, 70 if row.Index == 2 else 80
        )


def test_train_loss_decreases_over_boosting_rounds(result_of):
    curve = result_of(studies.boosting_round_curve).set_index("round_no").sort_index()
    assert list(curve.index) == list(range(1, 101))
    assert curve.train_loss.diff().max() <= 0.0001 and curve.train_loss[100] < min(
        curve.train_loss[1], 0.5
    )
    assert_accuracy(curve.test_accuracy[100], curve.test_size_count[100], 80)


def test_feature_elimination_drops_least_important_feature_each_round(
    spark, data_dir, loans
):
    remaining = set(FEATURES)
    for round_no, round_pdf in (
        studies.feature_elimination(spark, data_dir).toPandas().groupby("round_no")
    ):
        assert set(
            round_pdf.feature
        ) == remaining and round_pdf.importance.sum() == pytest.approx(1)
        assert list(round_pdf.index[round_pdf.dropped]) == [
            round_pdf.importance.idxmin()
        ]
        remaining -= set(round_pdf.feature[round_pdf.dropped])
        if round_no <= 2:
            assert_accuracy(round_pdf.accuracy.iloc[0], len(loans) // 5, 78)
    assert len(remaining) == 3 and {"reader_prev_overdue", "distance_km"} <= remaining


def test_valid_requests_report_counts_and_beat_majority_baseline(
    spark, data_dir, result_of, table
):
    validation = training.train_request_check(spark, data_dir).toPandas()
    valid_requests = validation[validation.status == "ok"].merge(
        table("train_requests")
    )
    reports = result_of(training.train_request_batch)
    assert (
        len(validation) == 24
        and len(valid_requests)
        == len(reports)
        == len(valid_requests.merge(reports))
        > 0
    )
    for row in valid_requests.merge(reports).itertuples():
        class_counts = (
            table(row.dataset)
            .dropna(subset=[row.target_col, *row.feature_cols])[row.target_col]
            .value_counts()
        )
        assert (row.total_rows, row.n_classes) == (
            class_counts.sum(),
            len(class_counts),
        )
        assert (
            row.accuracy
            >= 100 * class_counts.max() / class_counts.sum()
            + 10
            - 250 / math.sqrt(row.test_size_count)
        )


def test_trains_fully_grown_forests_on_uploads_with_target(spark, data_dir):
    runs = training.train_uploaded_files(spark, data_dir).toPandas()
    assert (runs.test_size_count == np.ceil(runs.total_rows / 5)).all() and len(
        runs
    ) >= 2
    assert (runs.train_size + runs.test_size_count == runs.total_rows).all()
    large_runs = runs[runs.train_size >= 500]
    assert len(large_runs) and (large_runs.train_accuracy > 95).all()
    assert (
        (large_runs.test_accuracy - 81).abs()
        <= 8 + 200 / np.sqrt(large_runs.test_size_count)
    ).all()
