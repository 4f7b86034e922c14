"""Training jobs that fit a model on a table and save it with its evaluation results."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.frames import create_local_df
from tabulark.functions.draws import DEFAULT_SEED
from tabulark.functions.percent import percent
from tabulark.ml.assessment import PREDICTION, materialize_predictions
from tabulark.ml.classifier import (
    Classifier,
    feature_importance,
    load_model,
    save_model,
)
from tabulark.ml.estimators import DEFAULT_MODEL, get_estimator
from tabulark.ml.holdout import HoldoutSplit, UsableRows, make_holdout_split
from tabulark.ml.studies import forest_depth_search, out_of_fold_predictions
from tabulark.ml.task import Task, TaskStats
from tabulark.operators.evaluation import accuracy, confusion_matrix
from tabulark.operators.projection import project
from tabulark.operators.sampling import DEFAULT_TEST_SIZE
from tabulark.session import run_jobs
from tabulark.sources.storage import write_table

REPORT_SCHEMA = (
    "model_name string, total_rows bigint, train_size bigint, test_size_count bigint, has_importance boolean, "
    "train_time double, n_correct bigint, accuracy double"
)


@dataclass(frozen=True)
class TrainingRun:
    """A fitted classifier with its one-row `report`, `confusion` matrix, feature `importance` and holdout `split`."""

    classifier: Classifier
    report: DataFrame
    confusion: DataFrame
    importance: DataFrame
    split: HoldoutSplit


def train_report(
    df: DataFrame,
    task: Task,
    output: str,
    model_type: str = DEFAULT_MODEL,
    test_size: float = DEFAULT_TEST_SIZE,
    max_rows: int | None = None,
    seed: int = DEFAULT_SEED,
    max_depth: int | None = None,
    facts: TaskStats | None = None,
) -> TrainingRun:
    """Drop incomplete rows, split, fit and evaluate. Rows are sampled only if `max_rows` is set.

    Overwrites `model`, `confusion_matrix`, `feature_importance` and `report` under `output`.
    In the report, `total_rows` is the usable row count before sampling and `train_time` is the fit time in seconds.
    `max_depth` (at most 30) overrides the default depth of the random forest (10) or gradient-boosted trees (3).
    Pass precomputed task statistics for `df` as `facts` to avoid an extra scan.
    """
    spark = df.sparkSession
    fit = get_estimator(model_type, max_depth)
    split = make_holdout_split(df, task, test_size, max_rows, seed=seed, facts=facts)
    training_set = split.training_set()
    start_time = time.perf_counter()
    classifier = fit(training_set, seed)
    train_time = round(time.perf_counter() - start_time, 2)

    def evaluate() -> tuple[DataFrame, DataFrame]:
        confusion_counts = confusion_matrix(
            materialize_predictions(classifier, split.test), task.target, PREDICTION
        )
        confusion = write_table(
            confusion_counts.repartition(1), f"{output}/confusion_matrix"
        )
        n_correct = F.sum(F.expr("IF(true_label = predicted_label, n, 0)"))
        report = confusion.coalesce(1).agg(
            F.lit(classifier.name).alias("model_name"),
            F.lit(split.total_rows).cast("bigint").alias("total_rows"),
            F.lit(split.train_size).cast("bigint").alias("train_size"),
            F.sum("n").alias("test_size_count"),
            F.lit(bool(classifier.importances())).alias("has_importance"),
            F.lit(train_time).alias("train_time"),
            n_correct.alias("n_correct"),
            percent(n_correct, F.sum("n")).alias("accuracy"),
        )
        return write_table(report, f"{output}/report"), confusion

    (report, confusion), importance, _ = run_jobs(
        spark,
        evaluate,
        lambda: write_table(
            feature_importance(spark, classifier), f"{output}/feature_importance"
        ),
        lambda: save_model(spark, classifier, f"{output}/model"),
    )
    return TrainingRun(classifier, report, confusion, importance, split)


def cross_validate(
    df: DataFrame,
    task: Task,
    output: str,
    folds: int = 5,
    keep: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate logistic regression on a binary (0/1) target, and return the out-of-fold predictions.

    Writes `predictions` and `fold_accuracy` (per-fold and mean accuracy) under `output`.
    """
    usable_rows = UsableRows.of_table(df, task, keep=keep)
    predictions = write_table(
        out_of_fold_predictions(usable_rows, folds, seed=seed), f"{output}/predictions"
    )
    scores = (
        accuracy(predictions, task.target, "prediction", by=["fold"])
        .select("fold", "n", "accuracy")
        .collect()
    )
    mean_accuracy = sum(row.accuracy for row in scores) / len(scores)
    rows = [(*row, mean_accuracy) for row in sorted(scores)]
    schema = "fold int, n bigint, accuracy double, mean_accuracy double"
    write_table(
        create_local_df(df.sparkSession, rows, schema), f"{output}/fold_accuracy"
    )
    return predictions


def tune_forest_depth(
    df: DataFrame,
    task: Task,
    depths: Sequence[int],
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate each max depth on one holdout split, save the best forest to `output/model`, and return all results."""
    search = forest_depth_search(make_holdout_split(df, task, seed=seed), depths, seed)
    save_model(df.sparkSession, search.best, f"{output}/model")
    return search.results


def score_table(
    df: DataFrame, model_path: str, output_path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Score every row of `df` with the saved model, write the predictions to `output_path`, and return them.

    The output has the `keep` columns (all by default), `scored` (false if any feature is missing) and
    `predicted_label`.
    """
    predictions = load_model(df.sparkSession, model_path).predict(df, "predicted_label")
    scored_df = predictions.withColumn("scored", F.col("predicted_label").isNotNull())
    return write_table(
        project(scored_df, [*(keep or df.columns), "scored", "predicted_label"]),
        output_path,
    )
