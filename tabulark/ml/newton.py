"""Logistic regression for large training sets, using Newton's method over cached blocks of all rows.

In each pass, every partition sums the log loss, gradient and Hessian of its rows; only those sums reach the driver.
Using the Hessian lets the fit converge in a few passes regardless of feature scaling or correlation.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Row
from pyspark.sql import functions as F

from tabulark.functions.columns import column
from tabulark.ml.features import TrainingSet
from tabulark.ml.growing import BLOCK_STORAGE
from tabulark.ml.linear import LinearModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Hessian grows quadratically with the number of coefficients, so it is only worth computing up to this limit.
MAX_COEFFICIENTS = 128

_MAX_BLOCK_ROWS = 2**14
# Partial results from up to this many partitions are merged without a shuffle.
_MAX_COLLECT_PARTITIONS = 256
# Stop after the step whose expected decrease is at most this fraction of the objective.
_TOLERANCE = 1e-10
# Backtracking line search: halve a step until it achieves this fraction of its expected decrease (Armijo condition).
_MIN_IMPROVEMENT = 1e-4
# Clip margins to avoid slow underflow. Probabilities beyond this margin are too small to affect any sum.
_MAX_MARGIN = 200.0

Block = tuple[list[np.ndarray], np.ndarray]
LossTerms = tuple[float, np.ndarray, np.ndarray]


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast `values` to float32 if no precision is lost."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BLOCK_ROWS):
            rows = batch.column(0).slice(start, _MAX_BLOCK_ROWS)
            *features, labels = rows.flatten().to_numpy().reshape(len(rows), -1).T
            columns = [_downcast_if_lossless(values).tobytes() for values in features]
            yield pa.record_batch(
                [[columns], [labels.astype(np.uint8).tobytes()]],
                names=["columns", "labels"],
            )


def _deserialize_block(row: Row) -> Block:
    labels = np.frombuffer(row.labels, np.uint8)
    return [
        np.frombuffer(values, f"f{len(values) // len(labels)}")
        for values in row.columns
    ], labels


@contextmanager
def _cached_feature_blocks(data: TrainingSet) -> Iterator[RDD]:
    """Yield all training rows as cached blocks of exact feature values and class indexes, unpersisting on exit."""
    label = data.classes.index_of(column(data.task.target))
    # A single array column transfers to Python faster than one column per value.
    values = F.array(
        *(value.cast("double") for value in (*map(column, data.task.features), label))
    )
    blocks_df = data.rows.select(values.alias("values")).mapInArrow(
        _serialize_blocks, "columns array<binary>, labels binary"
    )
    blocks = blocks_df.rdd.map(_deserialize_block).persist(BLOCK_STORAGE)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _merge_partial_results(partial_results: RDD, *merges: np.ufunc) -> tuple:
    """Reduce the per-block tuples to one, combining each field with the corresponding function in `merges`."""
    return partial_results.treeReduce(
        lambda left, right: tuple(
            merge(a, b) for merge, a, b in zip(merges, left, right, strict=True)
        ),
        depth=1 if partial_results.getNumPartitions() <= _MAX_COLLECT_PARTITIONS else 2,
    )


def _compute_scaling(blocks: RDD, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-feature scale factors and shifts that center values near 0, avoiding overflow and cancellation."""

    def compute_block_stats(block: Block) -> tuple[np.ndarray, ...]:
        values = np.array(block[0], np.float64)
        middle = len(block[1]) // 2
        return (
            values.min(axis=1),
            values.max(axis=1),
            np.partition(values, middle)[:, middle] / n_rows * len(block[1]),
        )

    mins, maxs, centers = _merge_partial_results(
        blocks.map(compute_block_stats), np.minimum, np.maximum, np.add
    )
    # Scaling by a power of two adds no rounding error. Constant features get factor 0, as their optimal weight is 0.
    factors = np.ldexp(1.0, -np.frexp(np.maximum(maxs / 2 - mins / 2, 1))[1]) * (
        mins < maxs
    )
    return factors, centers.clip(mins, maxs) * factors


def _binomial_loss_terms(
    margins: np.ndarray, design: np.ndarray, labels: np.ndarray
) -> LossTerms:
    signs = 1 - 2.0 * labels
    wrong_class_margins = signs * margins[0]
    odds = np.exp(-np.minimum(np.abs(wrong_class_margins), _MAX_MARGIN))
    max_probs = 1 / (1 + odds)
    residuals = signs * max_probs * np.maximum(odds, wrong_class_margins > 0)
    loss = np.maximum(wrong_class_margins, 0).sum() + np.log1p(odds).sum()
    return (
        loss,
        design @ residuals,
        (design * (odds * max_probs * max_probs)) @ design.T,
    )


def _multinomial_loss_terms(
    margins: np.ndarray, design: np.ndarray, labels: np.ndarray
) -> LossTerms:
    classes = np.arange(len(margins))
    rows = np.arange(len(labels))
    margins = margins - margins.max(axis=0)
    probs = np.exp(np.maximum(margins, -_MAX_MARGIN))
    totals = probs.sum(axis=0)
    probs /= totals
    weighted = (probs[:, None] * design).reshape(-1, len(rows))
    hessian = -(weighted @ weighted.T).reshape(
        len(classes), len(design), len(classes), len(design)
    )
    # Compute p * (1 - p) from the other classes' probabilities to avoid cancellation when p is close to 1.
    hessian[classes, :, classes] = 0
    hessian[classes, :, classes] = -hessian.sum(axis=2)
    probs[labels, rows] -= 1
    loss = np.log(totals).sum() - margins[labels, rows].sum()
    return loss, (probs @ design.T).ravel(), hessian.reshape(len(weighted), -1)


def _block_terms(
    block: Block, coefficients: np.ndarray, factors: np.ndarray, shifts: np.ndarray
) -> LossTerms:
    """Return a block's total log loss, and its gradient and Hessian with respect to the scaled-feature coefficients."""
    columns, labels = block
    design = np.empty((len(columns) + 1, len(labels)))
    design[-1] = 1
    for scaled, values, factor, shift in zip(
        design[:-1], columns, factors, shifts, strict=True
    ):
        np.multiply(values, factor, out=scaled, dtype=np.float64)
        scaled -= shift
    return (_multinomial_loss_terms if len(coefficients) > 1 else _binomial_loss_terms)(
        coefficients @ design, design, labels
    )


def _minimize(
    objective_fn: Callable[[np.ndarray], LossTerms], basis: np.ndarray, max_iter: int
) -> np.ndarray:
    """Return the minimizer of a convex objective within the subspace spanned by the rows of `basis`."""

    def compute_newton_step(point: np.ndarray) -> tuple[float, np.ndarray, float]:
        objective, gradient, hessian = objective_fn(point)
        gradient = basis @ gradient
        hessian = basis @ hessian @ basis.T
        scales = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        step = (
            -np.linalg.lstsq(
                hessian / scales / scales[:, None], gradient / scales, rcond=None
            )[0]
            / scales
        )
        return objective, step @ basis, -gradient @ step

    point = np.zeros(basis.shape[1])
    objective, step, expected_decrease = compute_newton_step(point)
    for _ in range(max_iter):
        if expected_decrease <= _TOLERANCE * objective:
            return point + step
        candidate = compute_newton_step(point + step)
        if candidate[0] <= objective - _MIN_IMPROVEMENT * expected_decrease:
            point, (objective, step, expected_decrease) = point + step, candidate
        else:
            step, expected_decrease = step / 2, expected_decrease / 2
    return point


def is_applicable(data: TrainingSet, multinomial: bool) -> bool:
    """Return whether `data` is large, has at least two classes, and needs at most `MAX_COEFFICIENTS` coefficients."""
    n_coefficients = (len(data.task.features) + 1) * (
        len(data.classes) if multinomial else 1
    )
    return (
        data.is_large and len(data.classes) > 1 and n_coefficients <= MAX_COEFFICIENTS
    )


def fit(data: TrainingSet, max_iter: int, multinomial: bool) -> LinearModel:
    """Fit a model on all rows of `data`, minimizing total log loss plus an L2 penalty of half the squared weights."""
    n_outputs = len(data.classes) if multinomial else 1
    n_terms = len(data.task.features) + 1
    # Softmax is shift-invariant, so constrain each term's coefficients to sum to 0 across classes.
    contrasts = (
        np.linalg.svd(np.ones((1, n_outputs)))[2][1:]
        if multinomial
        else np.ones((1, 1))
    )
    with _cached_feature_blocks(data) as blocks:
        factors, shifts = _compute_scaling(blocks, data.n_rows)
        penalties = np.tile(np.append(factors**2, 0), n_outputs)

        def evaluate_objective(point: np.ndarray) -> LossTerms:
            loss_fn = partial(
                _block_terms,
                coefficients=point.reshape(n_outputs, -1),
                factors=factors,
                shifts=shifts,
            )
            loss, gradient, hessian = _merge_partial_results(
                blocks.map(loss_fn), np.add, np.add, np.add
            )
            return (
                loss + penalties @ point**2 / 2,
                gradient + penalties * point,
                hessian + np.diag(penalties),
            )

        basis = np.kron(contrasts, np.eye(n_terms)[np.append(factors > 0, True)])
        solution = _minimize(evaluate_objective, basis, max_iter).reshape(n_outputs, -1)
    return LinearModel(
        solution[:, :-1] * factors, solution[:, -1] - solution[:, :-1] @ shifts
    )
