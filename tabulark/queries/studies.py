"""Queries that compare, tune and explain the classifiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.frames import union_all
from tabulark.functions.quarters import is_before
from tabulark.ml import assessment, classifier, studies
from tabulark.ml.estimators import (
    binned_once,
    gradient_boosting,
    logistic_regression,
    random_forest,
)
from tabulark.ml.features import TrainingSet
from tabulark.ml.holdout import UsableRows, make_holdout_split
from tabulark.plans.training import cross_validate, tune_forest_depth
from tabulark.queries.lending import OVERDUE_TASK, RENEWAL_TASK, read_labelled_loans
from tabulark.session import map_jobs
from tabulark.sources.storage import get_output_dir
from tabulark.sources.tables import read_table


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three models on the same split and return their predictions for every usable loan."""
    split = make_holdout_split(
        read_table(spark, data_dir, "loans"), OVERDUE_TASK, keep=["loan_id"]
    )
    trainers = {
        "forest_label": random_forest,
        "logistic_label": logistic_regression,
        "boosting_label": gradient_boosting,
    }
    with binned_once(split.training_set()) as training_set:
        models = map_jobs(spark, lambda fit: fit(training_set), trainers.values())
    return assessment.holdout_predictions(
        split, dict(zip(trainers, models, strict=True))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loan features by importance in the random forest and gradient boosting models."""
    with binned_once(
        make_holdout_split(
            read_table(spark, data_dir, "loans"), OVERDUE_TASK
        ).training_set()
    ) as training_set:
        models = map_jobs(
            spark, lambda fit: fit(training_set), [random_forest, gradient_boosting]
        )
    return union_all(
        classifier.feature_importance(spark, model).select(
            F.lit(model.name).alias("model_name"), "*"
        )
        for model in models
    )


def wide_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all survey questions by random forest feature importance for predicting renewal."""
    return studies.rank_features(
        read_table(spark, data_dir, "reader_surveys"), RENEWAL_TASK
    )


def sample_cap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy when training on 2,000, 20,000, 200,000 or all loans."""
    usable_rows = UsableRows.of_table(
        read_table(spark, data_dir, "loans"), OVERDUE_TASK
    )
    return studies.sample_cap_curve(usable_rows, [2000, 20_000, 200_000, 0])


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the out-of-fold overdue probability for every usable loan."""
    output_dir = get_output_dir(spark, data_dir, "cross_validation")
    predictions = cross_validate(
        read_labelled_loans(spark, data_dir), OVERDUE_TASK, output_dir, keep=["loan_id"]
    )
    return predictions.withColumnsRenamed(
        {"probability": "p_overdue", "prediction": "predicted_label"}
    )


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest accuracy on loans at depths 2, 5, 10 and 15, and save the best model."""
    output_dir = get_output_dir(spark, data_dir, "forest_depth_search")
    return tune_forest_depth(
        read_table(spark, data_dir, "loans"), OVERDUE_TASK, [2, 5, 10, 15], output_dir
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy on loans after each boosting round."""
    split = make_holdout_split(read_labelled_loans(spark, data_dir), OVERDUE_TASK)
    return assessment.boosting_round_curve(
        gradient_boosting(split.training_set()), split
    )


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four rounds of recursive feature elimination on loans using random forest feature importance."""
    return studies.feature_elimination(
        make_holdout_split(read_table(spark, data_dir, "loans"), OVERDUE_TASK),
        eliminations=4,
    )


def label_noise_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy on loans with up to 30% label noise in the training set."""
    return studies.label_noise_study(
        make_holdout_split(read_labelled_loans(spark, data_dir), OVERDUE_TASK),
        [0, 10, 20, 30],
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate overdue probability calibration and performance at each decision threshold on held-out loans."""
    split = make_holdout_split(read_labelled_loans(spark, data_dir), OVERDUE_TASK)
    return assessment.compute_calibration_bins(
        logistic_regression(split.training_set()), split.test
    )


def errors_by_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on loans received before 2024 and compute error metrics per reader on later loans."""
    loans = OVERDUE_TASK.usable_rows(
        read_labelled_loans(spark, data_dir), keep=["reader_id", "received_at"]
    )
    is_before_cutoff = is_before(loans, "received_at", date(2024, 1, 1))
    model = logistic_regression(
        TrainingSet.of_table(loans.filter(is_before_cutoff), OVERDUE_TASK)
    )
    error_metrics = assessment.compute_error_metrics(
        model, loans.filter(~is_before_cutoff), by=["reader_id"]
    )
    return error_metrics.withColumnsRenamed(
        {"n_positive": "n_overdue", "expected_positive": "expected_overdue"}
    )
