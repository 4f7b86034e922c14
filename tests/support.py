"""Shared test helpers: DataFrame builders, assertions and reference implementations."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tabulark.frames import create_local_df

NAN, INF = math.nan, math.inf


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a Spark DataFrame or Arrow table as tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring row order and floating-point rounding errors."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else collect_rows(expected),
        key=_sort_key,
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            pytest.fail(f"found {actual_row}, expected {expected_row}")


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame from literal rows."""
    return create_local_df(spark, rows, schema)


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark without turning NaN values into nulls."""
    return spark.createDataFrame(
        pa.table({name: pa.array(pdf[name], from_pandas=False) for name in pdf})
    )


def half_up_percent(count: int, total: int) -> float:
    """Return `count` as a percentage of `total`, rounded half up to 2 decimals using exact arithmetic."""
    return math.floor(Fraction(10_000 * int(count), int(total)) + Fraction(1, 2)) / 100


def assert_proportion(mask: pd.Series, expected: float) -> None:
    """Assert that the proportion of true values is within five standard errors of `expected`."""
    assert abs(mask.mean() - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / len(mask)
    )


@dataclass(frozen=True)
class Optimum:
    """Reference solution for L2-regularised logistic regression.

    Uses Newton's method to find the exact minimum of the summed log loss plus half the sum of squared weights.
    """

    weights: np.ndarray
    intercepts: np.ndarray
    objective: float

    @classmethod
    def of(
        cls, features: pd.DataFrame, labels: pd.Series, multinomial: bool = False
    ) -> "Optimum":
        feature_means = features.to_numpy(float).mean(axis=0)
        design = np.column_stack(
            [features.to_numpy(float) - feature_means, np.ones(len(features))]
        )
        one_hot = pd.get_dummies(labels).to_numpy(float)
        n_classes = one_hot.shape[1]
        n_terms = design.shape[1]
        penalty_mask = np.tile(np.arange(n_terms) < n_terms - 1, n_classes).astype(
            float
        )
        # In the binomial model, the first class is the reference, so its coefficients are fixed at zero.
        trainable = slice(0 if multinomial else n_terms, None)

        def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
            probs = _softmax(design @ params.reshape(n_classes, n_terms).T)
            return (
                -np.log((probs * one_hot).sum(axis=1) + 1e-300).sum()
                + (penalty_mask * params**2).sum() / 2,
                probs,
            )

        params = np.zeros(n_classes * n_terms)
        for _ in range(30):
            objective, probs = evaluate(params)
            gradient = ((probs - one_hot).T @ design).ravel() + penalty_mask * params
            weighted_design = (probs[:, :, None] * design[:, None, :]).reshape(
                len(design), -1
            )
            block_diagonal = np.tile(weighted_design.T @ design, n_classes) * np.kron(
                np.eye(n_classes), np.ones((n_terms, n_terms))
            )
            hessian = (
                block_diagonal
                - weighted_design.T @ weighted_design
                + np.diag(penalty_mask)
            )
            step = np.zeros_like(params)
            step[trainable] = np.linalg.lstsq(
                hessian[trainable, trainable], gradient[trainable], rcond=1e-13
            )[0]
            params = min(
                (params - step / 2**n_halvings for n_halvings in range(8)),
                key=lambda candidate: evaluate(candidate)[0],
            )
        solution = params.reshape(n_classes, n_terms)
        return cls(
            solution[:, :-1],
            solution[:, -1] - solution[:, :-1] @ feature_means,
            evaluate(params)[0],
        )

    def probabilities(self, features: pd.DataFrame) -> np.ndarray:
        return _softmax(features.to_numpy(float) @ self.weights.T + self.intercepts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
