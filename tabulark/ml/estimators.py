"""Estimators for the three model types. Each fits all rows, using MLlib for small sets and row blocks for large."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from threading import BoundedSemaphore

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.functions.draws import DEFAULT_SEED
from tabulark.ml import boosting, newton
from tabulark.ml.classifier import (
    MEMBER_OUTPUT_COL,
    BoostedClassifier,
    Classifier,
    ForestClassifier,
    LogisticClassifier,
)
from tabulark.ml.features import LABEL_COL, FEATURES_COL, BinnedRows, TrainingSet
from tabulark.ml.growing import binned_blocks, grow_forest
from tabulark.session import map_jobs

DEFAULT_MODEL = ForestClassifier.model_type
DEFAULT_TREES = 100
DEFAULT_BINS = 128
# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# Process-wide limit, because each running fit caches its own copy of the training rows.
MAX_CONCURRENT_FITS = 4

_INPUT_COL_PARAMS = {"featuresCol": FEATURES_COL, "labelCol": LABEL_COL}
_FIT_SEMAPHORE = BoundedSemaphore(MAX_CONCURRENT_FITS)


def _fit(
    estimator: Estimator, train_df: DataFrame, output_probabilities: bool = False
) -> Model:
    """Fit a model with a single output column: raw predictions, or probabilities if `output_probabilities` is set."""
    raw_col, probability_col = (
        ("", MEMBER_OUTPUT_COL) if output_probabilities else (MEMBER_OUTPUT_COL, "")
    )
    with _FIT_SEMAPHORE:
        return (
            estimator.setRawPredictionCol(raw_col)
            .setProbabilityCol(probability_col)
            .setPredictionCol("")
            .fit(train_df)
        )


@contextmanager
def binned_once(
    data: TrainingSet, max_bins: int = DEFAULT_BINS, seed: int = DEFAULT_SEED
) -> Iterator[TrainingSet]:
    """Bin and cache a large training set for reuse by tree models on any feature subset. Small sets pass through."""
    if not data.is_large:
        yield data
        return
    with binned_blocks(data, max_bins, seed) as (blocks, edges):
        yield replace(data, binned=BinnedRows(blocks, edges, data.task.features, seed))


def random_forest(
    data: TrainingSet,
    num_trees: int = DEFAULT_TREES,
    max_depth: int = 10,
    max_bins: int = DEFAULT_BINS,
    seed: int = DEFAULT_SEED,
) -> ForestClassifier:
    """Fit bootstrapped Gini trees, using sqrt(n_features) candidate features per split and `max_bins` quantile bins."""
    if data.is_large:
        with _FIT_SEMAPHORE:
            return ForestClassifier(
                data.task,
                data.classes,
                [grow_forest(data, num_trees, max_depth, max_bins, seed)],
            )
    estimator = RandomForestClassifier(
        **_INPUT_COL_PARAMS,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        cacheNodeIds=True,
        seed=seed,
    )
    return ForestClassifier(
        data.task, data.classes, [_fit(estimator, data.arranged().vectors())]
    )


def logistic_regression(
    data: TrainingSet, max_iter: int = 1000, multinomial: bool = False
) -> LogisticClassifier:
    """Fit logistic regression on unscaled features, minimising total log loss + 0.5 * ||w||^2 (intercept unpenalised).

    Binary targets use a single weight vector unless `multinomial` is set. Large training sets with few coefficients
    use Newton's method. All others use MLlib, which averages the loss, so its L2 penalty is divided by the row count.
    """
    multinomial = multinomial or len(data.classes) > 2
    if newton.is_applicable(data, multinomial):
        with _FIT_SEMAPHORE:
            return LogisticClassifier(
                data.task, data.classes, [newton.fit(data, max_iter, multinomial)]
            )
    estimator = LogisticRegression(
        **_INPUT_COL_PARAMS,
        family="multinomial" if multinomial else "binomial",
        maxIter=max_iter,
        regParam=1 / data.n_rows,
        elasticNetParam=0.0,
        standardization=False,
        tol=1e-7,
    )
    return LogisticClassifier(
        data.task, data.classes, [_fit(estimator, data.vectors(), multinomial)]
    )


def gradient_boosting(
    data: TrainingSet,
    num_rounds: int = 100,
    max_depth: int = 3,
    learning_rate: float = 0.1,
    max_bins: int = DEFAULT_BINS,
    seed: int = DEFAULT_SEED,
) -> BoostedClassifier:
    """Fit gradient-boosted trees on log loss. For multiclass targets, fit one-vs-rest models concurrently."""
    positive_labels = range(len(data.classes)) if len(data.classes) > 2 else [1]
    if data.is_large:
        with binned_blocks(data, max_bins, seed) as (blocks, edges):

            def fit_on_blocks(positive_label: int):
                with _FIT_SEMAPHORE:
                    return boosting.fit_boosted_trees(
                        blocks,
                        edges,
                        positive_label,
                        num_rounds,
                        max_depth,
                        learning_rate,
                    )

            return BoostedClassifier(
                data.task,
                data.classes,
                map_jobs(data.rows.sparkSession, fit_on_blocks, positive_labels),
            )
    train_df = data.arranged(min(len(positive_labels), MAX_CONCURRENT_FITS)).vectors()

    def fit_with_mllib(positive_label: int):
        estimator = GBTClassifier(
            **_INPUT_COL_PARAMS,
            maxIter=num_rounds,
            maxDepth=max_depth,
            stepSize=learning_rate,
            maxBins=max_bins,
            seed=seed,
        )
        return _fit(
            estimator,
            train_df.withColumn(
                LABEL_COL, (F.col(LABEL_COL) == positive_label).cast("double")
            ),
        )

    return BoostedClassifier(
        data.task,
        data.classes,
        map_jobs(train_df.sparkSession, fit_with_mllib, positive_labels),
    )


_TREE_ESTIMATORS = {
    ForestClassifier.model_type: random_forest,
    BoostedClassifier.model_type: gradient_boosting,
}
MODEL_TYPES = (
    ForestClassifier.model_type,
    LogisticClassifier.model_type,
    BoostedClassifier.model_type,
)


def get_estimator(
    model_type: str, max_depth: int | None = None
) -> Callable[[TrainingSet, int], Classifier]:
    """Return a `(data, seed)` function that fits one of `MODEL_TYPES`. Only tree models accept `max_depth`."""
    if model_type not in MODEL_TYPES:
        raise InvalidRequestError(
            "bad_model", f"the model must be one of {MODEL_TYPES}, not {model_type!r}"
        )
    if max_depth is not None and not (
        model_type in _TREE_ESTIMATORS and 1 <= max_depth <= MAX_TREE_DEPTH
    ):
        raise InvalidRequestError(
            "bad_depth",
            f"only tree models have a depth limit, from 1 to {MAX_TREE_DEPTH}",
        )
    if model_type not in _TREE_ESTIMATORS:
        return lambda data, seed: logistic_regression(data)
    depth_kwargs = {} if max_depth is None else {"max_depth": max_depth}
    return lambda data, seed: _TREE_ESTIMATORS[model_type](
        data, seed=seed, **depth_kwargs
    )
