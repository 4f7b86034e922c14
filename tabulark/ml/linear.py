"""Linear model fitted on row blocks, used as a component of a classifier."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, SparkSession

from tabulark.frames import create_local_df
from tabulark.functions.columns import quoted, sql_array
from tabulark.sources.storage import glob_escape

_SAVED_MODEL_SCHEMA = "number int, weights array<double>, intercept double"


class LinearModel:
    """Per-class weights and intercepts with MLlib-style accessors. Binomial models store only the second class."""

    def __init__(self, weights: np.ndarray, intercepts: np.ndarray):
        self._weights = weights
        self._intercepts = intercepts

    @property
    def coefficientMatrix(self) -> DenseMatrix:
        return DenseMatrix(*self._weights.shape, self._weights.ravel(order="F"))

    @property
    def interceptVector(self) -> DenseVector:
        return DenseVector(self._intercepts)

    def getFamily(self) -> str:
        return "multinomial" if len(self._weights) > 1 else "binomial"

    def _rows(self) -> list[tuple[list[float], float]]:
        return list(zip(self._weights.tolist(), self._intercepts.tolist(), strict=True))

    def outputs(self, spark: SparkSession, features: Sequence[str]) -> Column:
        """Return an array column of per-class margins, or the log-odds of both classes for a binomial model."""

        def margin_sql(weights: list[float], intercept: float) -> str:
            terms = (
                f"double({quoted(name)}) * {weight!r}D"
                for name, weight in zip(features, weights, strict=True)
            )
            return f"({' + '.join(terms)} + {intercept!r}D)"

        margins = [margin_sql(*row) for row in self._rows()]
        return sql_array(
            margins if len(margins) > 1 else [f"-{margins[0]}", margins[0]]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights and intercepts as a new Parquet table."""
        create_local_df(
            spark,
            [(index, *row) for index, row in enumerate(self._rows())],
            _SAVED_MODEL_SCHEMA,
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the model saved at `path`."""
        _, weights, intercepts = zip(
            *sorted(spark.read.parquet(glob_escape(path)).collect()), strict=True
        )
        return cls(np.array(weights), np.array(intercepts))
