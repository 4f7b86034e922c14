"""Model experiments. The data is prepared once for all fits, and independent fits run concurrently."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.frames import create_local_df, union_all
from tabulark.functions.draws import DEFAULT_SEED
from tabulark.ml.assessment import (
    PREDICTION,
    materialize_predictions,
    compute_accuracy_pct,
)
from tabulark.ml.classifier import PROBABILITIES_COL, Classifier, rank_importances
from tabulark.ml.estimators import binned_once, logistic_regression, random_forest
from tabulark.ml.features import TrainingSet
from tabulark.ml.holdout import HoldoutSplit, UsableRows
from tabulark.ml.task import Task, inspect_tasks
from tabulark.operators.evaluation import accuracy
from tabulark.operators.labelling import flip_label_where
from tabulark.operators.sampling import (
    ROW_ID_COL,
    SampleFraction,
    exact_sample_predicates,
    assign_folds,
)
from tabulark.session import map_jobs


def _compute_train_test_accuracy(
    classifier: Classifier, split: HoldoutSplit
) -> tuple[float, float]:
    """Compute training and test accuracy in a single scan."""
    scored_df = materialize_predictions(
        classifier,
        split.rows.withColumn("__is_test", split.is_test),
        keep=["__is_test"],
    )
    accuracy_df = accuracy(
        scored_df, split.task.target, PREDICTION, by=["__is_test"]
    ).select("__is_test", "accuracy")
    accuracy_by_is_test = dict(accuracy_df.collect())
    return accuracy_by_is_test[False], accuracy_by_is_test[True]


def sample_cap_curve(
    usable: UsableRows, caps: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute logistic regression holdout accuracy on about `cap` sampled rows per cap. A cap of 0 uses all rows."""
    sample_sizes = {cap: min(cap or usable.n_rows, usable.n_rows) for cap in caps}
    distinct_sizes = sorted(set(sample_sizes.values()), reverse=True)

    def run_trial(size: int) -> tuple:
        split = usable.split(cap=size, seed=seed)
        test_accuracy = compute_accuracy_pct(
            logistic_regression(split.training_set()), split.test
        )
        return (
            split.train_size + split.test_size_count,
            split.train_size,
            split.test_size_count,
            test_accuracy,
        )

    spark = usable.rows.sparkSession
    results_by_size = dict(
        zip(distinct_sizes, map_jobs(spark, run_trial, distinct_sizes), strict=True)
    )
    return create_local_df(
        spark,
        [
            (cap, usable.n_rows, *results_by_size[size])
            for cap, size in sample_sizes.items()
        ],
        "cap int, total_rows bigint, sampled_rows bigint, train_size bigint, test_size_count bigint, accuracy double",
    )


def out_of_fold_predictions(
    usable: UsableRows, folds: int = 5, positive=1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score each row with a logistic regression fitted on all other folds.

    Returns the passthrough columns, the target, `fold`, the `probability` of the `positive` class and the `prediction`.
    """
    fold = assign_folds(usable.rows, folds, seed)

    def predict_fold(fold_id: int) -> DataFrame:
        classifier = logistic_regression(
            TrainingSet.of_rows(usable.rows.filter(fold != fold_id), usable.task)
        )
        return classifier.with_probabilities(
            usable.rows.filter(fold == fold_id)
        ).withColumns(
            {
                "fold": F.lit(fold_id),
                "probability": classifier.probability_of(F.lit(positive)),
                "prediction": classifier.likeliest_class(),
            }
        )

    predictions_df = union_all(
        map_jobs(usable.rows.sparkSession, predict_fold, range(1, folds + 1))
    )
    return predictions_df.drop(ROW_ID_COL, PROBABILITIES_COL, *usable.task.features)


@dataclass(frozen=True)
class DepthSearch:
    """Result of a depth search: one row of `results` per maximum depth, and the best-performing forest."""

    results: DataFrame
    best: Classifier


def forest_depth_search(
    split: HoldoutSplit, depths: Sequence[int], seed: int = DEFAULT_SEED
) -> DepthSearch:
    """Fit a random forest per maximum depth and select the best by test accuracy, breaking ties by smallest depth."""
    spark, data, depths = (
        split.rows.sparkSession,
        split.training_set().arranged(),
        sorted(set(depths)),
    )

    def run_trial(depth: int) -> tuple[Classifier, float, float]:
        forest = random_forest(data, max_depth=depth, seed=seed)
        return forest, *_compute_train_test_accuracy(forest, split)

    forests, train_accuracies, test_accuracies = zip(
        *map_jobs(spark, run_trial, depths), strict=True
    )
    best_index = test_accuracies.index(max(test_accuracies))
    results_df = create_local_df(
        spark,
        [
            (
                depth,
                split.train_size,
                split.test_size_count,
                train_accuracies[i],
                test_accuracies[i],
                i == best_index,
            )
            for i, depth in enumerate(depths)
        ],
        "max_depth int, train_size bigint, test_size_count bigint, "
        "train_accuracy double, test_accuracy double, is_best boolean",
    )
    return DepthSearch(results_df, forests[best_index])


def rank_features(df: DataFrame, task: Task, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the `importance` and `rank_no` of each `feature` in a random forest fitted on all `n_rows` usable rows.

    With many features, there may be few or no complete rows. If they contain fewer than two classes, no model is
    fitted and every importance is 0.
    """
    usable_df = task.usable_rows(df)
    (stats,) = inspect_tasks(df, [task])
    importances = dict.fromkeys(task.features, 0.0)
    if stats.n_classes > 1 or not stats.target_is_discrete:
        stats.check()
        importances = random_forest(
            TrainingSet.of_rows(usable_df, task), seed=seed
        ).importances()
    ranking_df = rank_importances(df.sparkSession, importances)
    return ranking_df.select(
        "feature",
        F.lit(stats.n_rows).cast("bigint").alias("n_rows"),
        "importance",
        "rank_no",
    )


def feature_elimination(
    split: HoldoutSplit, eliminations: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run recursive feature elimination, refitting a random forest on the same rows each round.

    Each round drops the least important feature, breaking ties by the name that sorts first.
    Returns one row per `round_no` and `feature` with its `importance`, a `dropped` flag and the test `accuracy`.
    """
    remaining, results = list(split.task.features), []
    with binned_once(split.training_set(), seed=seed) as data:
        for round_no in range(1, min(eliminations, len(remaining)) + 1):
            forest = random_forest(
                replace(data, task=Task(split.task.target, remaining)), seed=seed
            )
            importances, test_accuracy = forest.importances(), compute_accuracy_pct(
                forest, split.test
            )
            to_drop = min(sorted(remaining), key=importances.get)
            results += [
                (round_no, name, importances[name], name == to_drop, test_accuracy)
                for name in remaining
            ]
            remaining.remove(to_drop)
    schema = "round_no int, feature string, importance double, dropped boolean, accuracy double"
    return create_local_df(split.rows.sparkSession, results, schema)


def label_noise_study(
    split: HoldoutSplit, noise_pcts: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure logistic regression accuracy with exactly `noise_pct` percent of the 0/1 training labels flipped.

    `train_accuracy` is measured against the noisy labels and `test_accuracy` against the original test labels.
    """
    spark = split.rows.sparkSession
    target = split.task.target
    fractions = [SampleFraction("flip", Fraction(pct, 100)) for pct in noise_pcts]
    should_flip = exact_sample_predicates(split.train, fractions, seed)

    def run_trial(i: int) -> tuple:
        noisy_split = replace(
            split,
            rows=split.rows.withColumn(
                target, flip_label_where(~split.is_test & should_flip[i], target)
            ),
        )
        accuracies = _compute_train_test_accuracy(
            logistic_regression(noisy_split.training_set()), noisy_split
        )
        return (
            noise_pcts[i],
            split.train_size,
            split.test_size_count,
            fractions[i].size(split.train_size),
            *accuracies,
        )

    return create_local_df(
        spark,
        map_jobs(spark, run_trial, range(len(fractions))),
        "noise_pct int, train_size bigint, test_size_count bigint, n_flipped bigint, "
        "train_accuracy double, test_accuracy double",
    )
