"""Convert DataFrame rows to feature vectors and label indexes for MLlib training."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.errors import InvalidRequestError
from tabulark.functions.columns import column, constant_array, quoted, sql_array
from tabulark.ml.task import Task, validate_task
from tabulark.operators.sampling import ROW_ID_COL, with_row_id
from tabulark.operators.targets import MAX_CLASSES
from tabulark.sources.storage import checkpoint

FEATURES_COL = "__features"
LABEL_COL = "__label"
SORT_FEATURES = 4
# MLlib's tree estimators store an object per row plus values per (row, tree). Larger sets use block-based training.
MAX_MLLIB_TREE_ROWS = 100_000

_MAX_PARTITION_BYTES = 32 * 2**20
_MAX_ROWS_PER_PARTITION = 500_000
_SINGLE_TASK_MAX_ROWS = 600


@dataclass(frozen=True)
class TargetClasses:
    """Class labels stored as strings, sorted ascending in the target's original `data_type` (e.g. 7 before 14)."""

    names: tuple[str, ...]
    data_type: str

    def __len__(self) -> int:
        return len(self.names)

    def _values(self) -> Column:
        return constant_array(self.names).cast(f"array<{self.data_type}>")

    def index_of(self, value: Column) -> Column:
        """Return the zero-based class index of `value`, or -1 if it is not a known class."""
        return (F.array_position(self._values(), value.cast(self.data_type)) - 1).cast(
            "int"
        )

    def value_at(self, index: Column) -> Column:
        """Return the class value at `index`, in the target's data type."""
        return F.get(self._values(), index)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the `FEATURES_COL` vector. Nulls become NaN, so callers must drop or mask incomplete rows."""
    values = sql_array(
        f"coalesce(double({quoted(name)}), double('NaN'))" for name in features
    )
    return array_to_vector(values).alias(
        FEATURES_COL, metadata={"ml_attr": {"num_attrs": len(features)}}
    )


def feature_struct(features: Sequence[str]) -> Column:
    """Assemble the features into a struct of doubles."""
    return F.struct(
        *(
            F.expr(f"double({quoted(name)}) AS feature_{i}")
            for i, name in enumerate(features)
        )
    )


@dataclass(frozen=True)
class BinnedRows:
    """Cached `blocks` of a large training set, with the per-feature bin `edges` sampled using `seed`."""

    blocks: RDD
    edges: np.ndarray
    features: Sequence[str]
    seed: int

    def serves(self, features: Sequence[str], max_bins: int, seed: int) -> bool:
        return set(features) <= set(self.features) and (max_bins, seed) == (
            self.edges.shape[1],
            self.seed,
        )


@dataclass(frozen=True)
class TrainingSet:
    """Usable training rows, with their observed classes and a class separation score for each feature."""

    task: Task
    rows: DataFrame
    classes: TargetClasses
    n_rows: int
    separation: Mapping[str, float]
    _arranged: DataFrame | None = None
    binned: BinnedRows | None = None

    @classmethod
    def of_rows(cls, rows: DataFrame, task: Task) -> "TrainingSet":
        """Build a training set from a DataFrame already filtered to usable rows."""
        target = column(task.target)
        feature_exprs = [f"double({quoted(name)})" for name in task.features]
        moments = sql_array(
            f"array(avg({expr}), var_pop({expr}))" for expr in feature_exprs
        )
        class_stats = (
            rows.groupBy(target)
            .agg(target.cast("string"), F.count("*"), moments)
            .limit(MAX_CLASSES + 1)
            .collect()
        )
        if not 0 < len(class_stats) <= MAX_CLASSES:
            raise InvalidRequestError(
                "bad_class_count",
                f"the training rows must hold 1 to {MAX_CLASSES} classes",
            )
        _, names, counts, class_moments = zip(*sorted(class_stats), strict=True)
        classes = TargetClasses(names, rows.schema[task.target].dataType.simpleString())
        separation = _between_class_variance_ratio(
            np.array(counts), *np.array(class_moments).transpose(2, 0, 1)
        )
        return cls(
            task,
            rows,
            classes,
            sum(counts),
            dict(zip(task.features, separation.tolist(), strict=True)),
        )

    @classmethod
    def of_table(
        cls, df: DataFrame, task: Task, keep: Sequence[str] = ()
    ) -> "TrainingSet":
        """Validate the task against `df` and build a training set from all usable rows."""
        validate_task(df, task)
        return cls.of_rows(task.usable_rows(df, keep), task)

    @property
    def is_large(self) -> bool:
        """Whether the set is large enough to use block-based training instead of MLlib."""
        return self.n_rows > MAX_MLLIB_TREE_ROWS

    def vectors(self) -> DataFrame:
        """Return `FEATURES_COL` and `LABEL_COL` for every row."""
        return self._as_vectors(self.rows) if self._arranged is None else self._arranged

    def arranged(self, concurrent_fits: int = 1) -> "TrainingSet":
        """Return a copy that is repartitioned, sorted and checkpointed for `concurrent_fits` parallel tree fits.

        Partitioning and row order depend only on the data, so a given seed always produces the same trees. Sorting
        by the most discriminative features sends adjacent rows down the same tree path, which roughly halves the
        time per pass. Large or already checkpointed sets are returned unchanged.
        """
        if self._arranged is not None or self.is_large:
            return self
        df = self.rows if ROW_ID_COL in self.rows.columns else with_row_id(self.rows)
        top_features = sorted(
            self.task.features, key=self.separation.get, reverse=True
        )[:SORT_FEATURES]
        sort_cols = [*map(quoted, top_features), ROW_ID_COL]
        sorted_df = df.repartition(
            self._partitions(concurrent_fits), ROW_ID_COL
        ).sortWithinPartitions(*sort_cols)
        return replace(self, _arranged=checkpoint(self._as_vectors(sorted_df)))

    def _as_vectors(self, rows: DataFrame) -> DataFrame:
        # Setting the class count in the column metadata saves MLlib a pass over the data.
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.classes), 2)}
        }
        label = (
            self.classes.index_of(column(self.task.target))
            .cast("double")
            .alias(LABEL_COL, metadata=metadata)
        )
        return rows.select(feature_vector(self.task.features), label)

    def _partitions(self, concurrent_fits: int) -> int:
        # Each task sends statistics for every open node, a fixed overhead that dominates on small partitions. The task
        # count across all fits therefore doubles only per 8x increase in rows, until partitions reach their size limit.
        n_tasks = 2 ** math.ceil(
            math.log(max(self.n_rows / _SINGLE_TASK_MAX_ROWS, 1), 8)
        )
        max_partition_rows = min(
            _MAX_ROWS_PER_PARTITION, _MAX_PARTITION_BYTES / (8 * len(self.task.columns))
        )
        return max(
            2, n_tasks // concurrent_fits, math.ceil(self.n_rows / max_partition_rows)
        )


def _between_class_variance_ratio(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Compute each feature's ratio of between-class to total variance, given one row of moments per class."""
    with np.errstate(invalid="ignore", over="ignore"):
        ss_between = counts @ (means - np.average(means, axis=0, weights=counts)) ** 2
        return np.nan_to_num(ss_between / (ss_between + counts @ variances)).round(6)


def build_feature_table(
    df: DataFrame, task: Task, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the usable rows with the `keep` columns, `class_label`, `label_index` and the features cast to double."""
    data = TrainingSet.of_table(df, task, keep)
    return data.rows.select(
        *map(column, keep),
        column(task.target).cast("string").alias("class_label"),
        data.classes.index_of(column(task.target)).alias("label_index"),
        *(column(name).cast("double").alias(name) for name in task.features),
    )
