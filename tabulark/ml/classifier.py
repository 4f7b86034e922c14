"""Fitted classifiers that predict original target values and are persisted with their feature and class metadata."""

import json
import sys
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.errors import UnreadableSourceError
from tabulark.frames import create_local_df
from tabulark.functions.columns import (
    column,
    complete_sql,
    quoted,
    require_numeric,
    sql_array,
)
from tabulark.ml.ensemble import Ensemble
from tabulark.ml.features import SORT_FEATURES, TargetClasses, feature_vector
from tabulark.ml.linear import LinearModel
from tabulark.ml.task import Task
from tabulark.session import map_jobs
from tabulark.sources.storage import Journal, read_text, write_text

PROBABILITIES_COL = "__probabilities"
MEMBER_OUTPUT_COL = "__member_output"
METADATA_FILE = "classifier.json"


@dataclass(frozen=True)
class Classifier(ABC):
    """Base class that combines the outputs of one or more models (`members`) into class probabilities.

    An MLlib member writes a single vector column, `MEMBER_OUTPUT_COL`; an `Ensemble` or `LinearModel` returns an array.
    """

    model_type: ClassVar[str]
    member_class: ClassVar[type]

    task: Task
    classes: TargetClasses
    members: Sequence[Model | Ensemble | LinearModel]

    @property
    def name(self) -> str:
        return model_name(self.model_type)

    @abstractmethod
    def _combine(self, output_cols: Sequence[str]) -> Column:
        """Combine the members' array output columns into an array of class probabilities."""

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances, or an empty dict if the model has none."""
        return {}

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add class probabilities as `PROBABILITIES_COL`, null if any feature is missing. Supports streaming input."""
        require_numeric(df, self.task.features, reason="bad_feature")
        output_cols = [f"{MEMBER_OUTPUT_COL}_{i}" for i in range(len(self.members))]
        scored_df = df.select("*", feature_vector(self.task.features))
        for member, output_col in zip(self.members, output_cols, strict=True):
            if isinstance(member, Ensemble | LinearModel):
                scored_df = scored_df.withColumn(
                    output_col, member.outputs(df.sparkSession, self.task.features)
                )
            else:
                scored_df = (
                    member.transform(scored_df)
                    .withColumn(output_col, vector_to_array(MEMBER_OUTPUT_COL))
                    .drop(MEMBER_OUTPUT_COL)
                )
        probabilities = F.when(
            F.expr(complete_sql(df, self.task.features)), self._combine(output_cols)
        )
        return scored_df.select(
            *map(quoted, df.columns), probabilities.alias(PROBABILITIES_COL)
        )

    def likeliest_class(self) -> Column:
        """Return the most probable class from `PROBABILITIES_COL`, breaking ties by lowest class index."""
        index = F.array_position(PROBABILITIES_COL, F.array_max(PROBABILITIES_COL)) - 1
        return self.classes.value_at(index.cast("int"))

    def probability_of(self, value: Column) -> Column:
        """Look up the probability of class `value` in `PROBABILITIES_COL`."""
        return F.get(PROBABILITIES_COL, self.classes.index_of(value))

    def log_loss(self) -> Column:
        """Return the per-row log loss, clipped to stay finite. Requires usable rows with `PROBABILITIES_COL`."""
        return -F.log(
            F.greatest(
                self.probability_of(column(self.task.target)), F.lit(sys.float_info.min)
            )
        )

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column in the target's data type, null if any feature is missing."""
        return (
            self.with_probabilities(df)
            .withColumn(output, self.likeliest_class())
            .drop(PROBABILITIES_COL)
        )


class TreeClassifier(Classifier):
    """A classifier whose members are tree ensembles."""

    def importances(self) -> dict[str, float]:
        weighted_sum = sum(
            member.featureImportances.toArray() * member.getNumTrees
            for member in self.members
        )
        normalised = (
            weighted_sum / weighted_sum.sum() if weighted_sum.any() else weighted_sum
        )
        return dict(zip(self.task.features, normalised.tolist(), strict=True))


class ForestClassifier(TreeClassifier):
    """Random forest classifier. Each member outputs the summed votes of its trees."""

    model_type = "random_forest"
    member_class = RandomForestClassificationModel

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add class probabilities, first sorting batch input within partitions by the most important features.

        An MLlib forest does not fit in the CPU cache. Sorting makes adjacent rows visit the same nodes, which halves
        scoring time. An `Ensemble` evaluates one tree at a time, so it skips the sort.
        """
        require_numeric(df, self.task.features, reason="bad_feature")
        if not df.isStreaming and not isinstance(self.members[0], Ensemble):
            top_features = sorted(
                self.task.features, key=self.importances().get, reverse=True
            )[:SORT_FEATURES]
            df = df.sortWithinPartitions(*map(quoted, top_features))
        return super().with_probabilities(df)

    def _combine(self, output_cols: Sequence[str]) -> Column:
        n_trees = sum(member.getNumTrees for member in self.members)
        vote_exprs = (
            " + ".join(f"{col}[{index}]" for col in output_cols)
            for index in range(len(self.classes))
        )
        return sql_array(f"({expr}) / {n_trees}" for expr in vote_exprs)


class BoostedClassifier(TreeClassifier):
    """Gradient-boosted trees, with a single member for binary targets or one per class (one-vs-rest) for multiclass.

    Each member outputs `[-margin, margin]`, where the margin is half the log-odds of its positive class.
    """

    model_type = "gradient_boosting"
    member_class = GBTClassificationModel

    def _combine(self, output_cols: Sequence[str]) -> Column:
        if len(output_cols) == 1:
            return sql_array(
                _sigmoid_sql(f"2 * {output_cols[0]}[{index}]")
                for index in range(len(self.classes))
            )
        probability_exprs = [_sigmoid_sql(f"2 * {col}[1]") for col in output_cols]
        return F.expr(
            f"aggregate(array({', '.join(probability_exprs)}), 0D, (total, p) -> total + p, "
            f"total -> transform(array({', '.join(probability_exprs)}), p -> p / total))"
        )


class LogisticClassifier(Classifier):
    """Logistic regression classifier. A binomial member outputs the log-odds of both classes.

    A multinomial member outputs probabilities (MLlib) or per-class margins (`LinearModel`).
    """

    model_type = "logistic_regression"
    member_class = LogisticRegressionModel

    @property
    def weights(self) -> np.ndarray:
        """Coefficients on the original feature scale: one row per class, or one row for the second class's log-odds."""
        return self.members[0].coefficientMatrix.toArray()

    @property
    def intercepts(self) -> np.ndarray:
        """The intercept for each row of `weights`."""
        return self.members[0].interceptVector.toArray()

    def _combine(self, output_cols: Sequence[str]) -> Column:
        if self.members[0].getFamily() == "multinomial":
            return (
                F.expr(_softmax_sql(output_cols[0]))
                if isinstance(self.members[0], LinearModel)
                else F.col(output_cols[0])
            )
        # Compute both probabilities directly: 1 - p would round a tiny probability to 0, making its log loss infinite.
        return sql_array(
            _sigmoid_sql(f"{output_cols[0]}[{index}]")
            for index in range(len(self.classes))
        )


_CLASSIFIERS_BY_TYPE = {
    cls.model_type: cls
    for cls in (ForestClassifier, BoostedClassifier, LogisticClassifier)
}


def _sigmoid_sql(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"


def _softmax_sql(margins: str) -> str:
    return (
        f"aggregate({margins}, {margins}[0], (most, m) -> greatest(most, m), "
        f"most -> aggregate({margins}, 0D, (total, m) -> total + exp(m - most), "
        f"total -> transform({margins}, m -> exp(m - most) / total)))"
    )


def model_name(model_type: str) -> str:
    """Return the display name used for a model type in reports."""
    return model_type.replace("_", " ")


def feature_importance(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return `feature`, `importance` and `rank_no`, ascending by importance then name; empty for logistic models."""
    return rank_importances(spark, classifier.importances())


def rank_importances(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Rank the given importances, using the same schema and ordering as `feature_importance`."""
    sorted_importances = sorted(
        (importance, name) for name, importance in importances.items()
    )
    rows = [
        (name, importance, rank)
        for rank, (importance, name) in enumerate(sorted_importances, start=1)
    ]
    return create_local_df(
        spark, rows, "feature string, importance double, rank_no int"
    )


def save_model(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Save `classifier` as a new version at `path`. The previous version stays current until the write completes."""
    metadata = {
        "model_type": classifier.model_type,
        "task": asdict(classifier.task),
        "classes": asdict(classifier.classes),
        "members": len(classifier.members),
        "groves": isinstance(classifier.members[0], Ensemble),
        "linear": isinstance(classifier.members[0], LinearModel),
    }
    with Journal(spark, path).append() as version_path:

        def save_member(index: int) -> None:
            if metadata["groves"] or metadata["linear"]:
                classifier.members[index].save(spark, f"{version_path}/member-{index}")
            else:
                classifier.members[index].write().save(f"{version_path}/member-{index}")

        map_jobs(spark, save_member, range(len(classifier.members)))
        write_text(
            spark, f"{version_path}/{METADATA_FILE}", json.dumps(metadata, indent=2)
        )


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load the latest version of the classifier saved at `path`."""
    versions = Journal(spark, path).entries()
    if not versions:
        raise UnreadableSourceError(f"no model is saved at {path}")
    metadata = json.loads(read_text(spark, f"{versions[-1]}/{METADATA_FILE}"))
    classifier_cls = _CLASSIFIERS_BY_TYPE[metadata["model_type"]]
    if metadata.get("groves"):
        load_member = partial(
            Ensemble.load, spark, boosted=classifier_cls is BoostedClassifier
        )
    else:
        load_member = (
            partial(LinearModel.load, spark)
            if metadata.get("linear")
            else classifier_cls.member_class.load
        )
    members = map_jobs(
        spark,
        load_member,
        [f"{versions[-1]}/member-{i}" for i in range(metadata["members"])],
    )
    classes = TargetClasses(
        tuple(metadata["classes"]["names"]), metadata["classes"]["data_type"]
    )
    return classifier_cls(Task(**metadata["task"]), classes, members)
