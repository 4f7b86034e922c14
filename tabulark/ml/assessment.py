"""Diagnostics for fitted classifiers: predictions, error metrics, coefficients and learning curves."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.frames import create_local_df
from tabulark.functions.columns import column, quoted
from tabulark.functions.percent import percent
from tabulark.ml.classifier import BoostedClassifier, Classifier, LogisticClassifier
from tabulark.ml.ensemble import Ensemble
from tabulark.ml.features import TrainingSet, feature_struct, feature_vector
from tabulark.ml.holdout import HoldoutSplit
from tabulark.ml.trees import TreeBatch, to_feature_matrix, sum_leaf_values
from tabulark.operators.evaluation import accuracy
from tabulark.operators.projection import project
from tabulark.operators.sampling import ROW_ID_COL, split_name
from tabulark.sources.storage import glob_escape, stage, new_work_dir

PREDICTION = "__prediction"


def materialize_predictions(
    classifier: Classifier, df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Score valid rows and materialize the `keep` columns, the target and `PREDICTION` for later aggregation.

    Every stage of a plan ships the plan's models, and serializing a deep forest can take longer than scoring with it.
    """
    return stage(
        project(
            classifier.predict(df, PREDICTION),
            [*keep, classifier.task.target, PREDICTION],
        )
    )


def compute_accuracy_pct(classifier: Classifier, df: DataFrame) -> float | None:
    """Return the classifier's accuracy on valid rows as a percentage rounded to 2 decimals."""
    (totals,) = accuracy(
        materialize_predictions(classifier, df), classifier.task.target, PREDICTION
    ).collect()
    return totals.accuracy


def holdout_predictions(
    split: HoldoutSplit, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Return each row's passthrough columns, target and `split`, plus one prediction column per classifier."""
    df = split.rows.withColumn("split", split_name(split.is_test))
    for output_col, classifier in classifiers.items():
        df = classifier.predict(df, output_col)
    return df.drop(ROW_ID_COL, *split.task.features)


def compute_error_metrics(
    classifier: Classifier, df: DataFrame, by: Sequence[str] = (), positive=1
) -> DataFrame:
    """Evaluate predicted probabilities on valid rows, overall or grouped by `by`, with map-side aggregation.

    Returns `n`, `n_positive` (rows of the `positive` class), `expected_positive` (the sum of that class's
    probabilities), the mean `log_loss` and `n_correct`.
    """
    target = column(classifier.task.target)
    return (
        classifier.with_probabilities(df)
        .groupBy(*map(quoted, by))
        .agg(
            F.count("*").alias("n"),
            F.count_if(target == positive).alias("n_positive"),
            F.sum(classifier.probability_of(F.lit(positive))).alias(
                "expected_positive"
            ),
            F.avg(classifier.log_loss()).alias("log_loss"),
            F.count_if(classifier.likeliest_class() == target).alias("n_correct"),
        )
    )


def compute_calibration_bins(
    classifier: Classifier, df: DataFrame, bands: int = 20, positive=1
) -> DataFrame:
    """Group valid rows into `bands` equal-width bins by their predicted probability of the `positive` class.

    Compare a bin's `n_positive` / `n` with its `mean_probability` to check calibration. `true_positive_rate` and
    `false_positive_rate` give the ROC point when the bin's lower bound, `min_probability`, is the decision threshold.
    """
    scored_df = classifier.with_probabilities(df).select(
        classifier.probability_of(F.lit(positive)).alias("chance"),
        (column(classifier.task.target) == positive).alias("is_positive"),
    )
    bins_df = scored_df.groupBy(
        F.expr(
            f"least(floor(chance * {bands}), {bands - 1}) / {bands} AS min_probability"
        )
    ).agg(
        F.count("*").alias("n"),
        F.count_if("is_positive").alias("n_positive"),
        F.avg("chance").alias("mean_probability"),
    )
    # Unpartitioned windows are safe here because there is only one row per bin.
    rate_exprs = [
        f"try_divide(sum({count}) OVER (ORDER BY min_probability DESC), sum({count}) OVER ()) AS {name}_positive_rate"
        for name, count in (("true", "n_positive"), ("false", "n - n_positive"))
    ]
    return bins_df.selectExpr("*", *rate_exprs)


def logistic_coefficients(
    classifier: LogisticClassifier, data: TrainingSet
) -> DataFrame:
    """Return the `coefficient` for each `class_label` and `term`, with `n_rows` and the `objective` on `data`.

    A binomial model reports only its second class. The objective is the total log loss plus an L2 penalty of half the
    sum of squared weights.
    """
    weights = classifier.weights
    intercepts = classifier.intercepts
    ((loss,),) = (
        classifier.with_probabilities(data.rows)
        .agg(F.sum(classifier.log_loss()))
        .collect()
    )
    objective = loss + float(np.square(weights).sum()) / 2
    terms = [*classifier.task.features, "intercept"]
    coefficients = np.column_stack([weights, intercepts]).tolist()
    rows = [
        (label, term, coefficient, data.n_rows, objective)
        for label, class_coefficients in zip(
            classifier.classes.names[-len(coefficients) :], coefficients, strict=True
        )
        for term, coefficient in zip(terms, class_coefficients, strict=True)
    ]
    schema = "class_label string, term string, coefficient double, n_rows bigint, objective double"
    return create_local_df(data.rows.sparkSession, rows, schema)


def boosting_round_curve(
    classifier: BoostedClassifier, split: HoldoutSplit
) -> DataFrame:
    """Compute a binary boosted model's train and test log loss and test accuracy per `round_no`, in a single scan.

    The cumulative sum of a row's leaf values gives its margin after every boosting round.
    """
    if len(classifier.members) != 1:
        raise InvalidRequestError(
            "bad_class_count", "the curve is defined for two classes"
        )
    (model,) = classifier.members
    tree_ids = np.arange(model.getNumTrees)
    flag_cols = (
        (classifier.classes.index_of(column(split.task.target)) == 1).alias("positive"),
        split.is_test.alias("is_test"),
    )
    df, get_contributions = (
        _ensemble_tree_contributions
        if isinstance(model, Ensemble)
        else _mllib_tree_contributions
    )(model, split, flag_cols)

    def sum_metrics_by_round(batches):
        totals = np.zeros((3, len(tree_ids)))
        for batch in batches:
            is_positive, is_test = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("positive", "is_test")
            )
            signs = np.where(is_positive, -2.0, 2.0)
            margins = np.zeros(len(batch))
            test_idx = np.flatnonzero(is_test)
            for tree_id, contribution in enumerate(get_contributions(batch["inputs"])):
                margins += contribution
                neg_log_odds = signs * margins
                loss = np.maximum(neg_log_odds, 0) + np.log1p(
                    np.exp(-np.abs(neg_log_odds))
                )
                is_correct = (margins[test_idx] > 0) == is_positive[test_idx]
                totals[:, tree_id] += (
                    (loss * ~is_test).sum(),
                    loss[test_idx].sum(),
                    is_correct.sum(),
                )
        yield pa.record_batch(
            [tree_ids + 1, *totals],
            names=["round_no", "train_loss", "test_loss", "right"],
        )

    return (
        df.mapInArrow(
            sum_metrics_by_round,
            "round_no bigint, train_loss double, test_loss double, right double",
        )
        .groupBy(F.col("round_no").cast("int").alias("round_no"))
        .agg(
            F.lit(split.train_size).cast("bigint").alias("train_size"),
            F.lit(split.test_size_count).cast("bigint").alias("test_size_count"),
            (F.sum("train_loss") / split.train_size).alias("train_loss"),
            (F.sum("test_loss") / split.test_size_count).alias("test_loss"),
            percent(F.sum("right"), F.lit(split.test_size_count)).alias(
                "test_accuracy"
            ),
        )
    )


def _ensemble_tree_contributions(
    model: Ensemble, split: HoldoutSplit, facts: Sequence[Column]
) -> tuple[DataFrame, Callable]:
    """Return a DataFrame with features as `inputs`, and a function mapping them to per-tree margin updates."""
    broadcast_trees = model.shared(split.rows.sparkSession)

    def get_contributions(features: pa.Array) -> Iterator[np.ndarray]:
        feature_matrix = to_feature_matrix(features.flatten())
        return (
            sum_leaf_values(TreeBatch(*fields), feature_matrix)[0]
            for fields in broadcast_trees.value
        )

    return (
        split.rows.select(feature_struct(split.task.features).alias("inputs"), *facts),
        get_contributions,
    )


def _mllib_tree_contributions(
    model: Model, split: HoldoutSplit, facts: Sequence[Column]
) -> tuple[DataFrame, Callable]:
    """Return a DataFrame with leaf indices as `inputs`, and a function mapping them to per-tree margin updates."""
    values = (
        _leaf_values(split.rows.sparkSession, model)
        * np.array(model.treeWeights)[:, None]
    )

    def get_contributions(leaves: pa.Array) -> np.ndarray:
        return np.take_along_axis(
            values,
            leaves.flatten().to_numpy().reshape(-1, len(values)).T.astype(np.intp),
            axis=1,
        )

    df = model.transform(
        split.rows.select(feature_vector(split.task.features), *facts),
        {model.leafCol: "leaves"},
    )
    return (
        df.select(
            vector_to_array("leaves", "float32").alias("inputs"), "positive", "is_test"
        ),
        get_contributions,
    )


def _leaf_values(spark: SparkSession, model: Model) -> np.ndarray:
    """Return each tree's leaf predictions from left to right. PySpark only exposes them in a saved model's nodes."""
    model_dir = new_work_dir(spark, "trees")
    model.write().save(model_dir)
    nodes_df = spark.read.parquet(f"{glob_escape(model_dir)}/data").toDF("tree", "node")
    leaves = (
        nodes_df.where("node.leftChild < 0")
        .select("tree", "node.id", "node.prediction")
        .toArrow()
        .to_pandas()
    )
    leaves["place"] = leaves.sort_values("id").groupby("tree").cumcount()
    return (
        leaves.pivot(index="tree", columns="place", values="prediction")
        .fillna(0)
        .to_numpy()
    )
