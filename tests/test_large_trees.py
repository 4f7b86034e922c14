"""Tests for the large-dataset tree learners, with the size threshold lowered so that small datasets use them."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tabulark.ml import (
    assessment,
    boosting,
    features,
    growing,
    row_sets,
    scoring,
    trees,
)
from tabulark.ml.classifier import PROBABILITIES_COL, load_model, save_model
from tabulark.ml.estimators import gradient_boosting, random_forest
from tabulark.ml.features import TrainingSet
from tabulark.ml.holdout import make_holdout_split
from tabulark.ml.studies import feature_elimination, forest_depth_search
from tabulark.ml.task import Task
from tabulark.operators.sampling import ROW_ID_COL
from tabulark.plans.training_queue import run_training_requests
from tests.support import NAN, assert_rows_equal, from_pandas, collect_rows, make_df

FEATURES = ["a.b", "noise", "flat"]


@pytest.fixture(autouse=True)
def every_set_is_large(monkeypatch):
    monkeypatch.setattr(features, "MAX_MLLIB_TREE_ROWS", 0)
    monkeypatch.setattr(growing, "BLOCK_ROWS", 200)
    for estimator_cls in (RandomForestClassifier, GBTClassifier):
        monkeypatch.setattr(
            estimator_cls, "fit", lambda *_: pytest.fail("MLlib was given a large set")
        )


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    signal = rng.uniform(0, 3, 600)
    label = np.clip(signal + rng.normal(0, 0.2, 600), 0, 2.9).astype(int)
    columns = {
        "a.b": signal,
        "noise": rng.integers(0, 30, 600),
        "flat": 1.0,
        "label": label,
        "yes": label == 1,
    }
    return from_pandas(spark, pd.DataFrame(columns))


@pytest.fixture(scope="module")
def split(planted):
    return make_holdout_split(planted, Task("label", FEATURES))


def chances(classifier, df) -> np.ndarray:
    return np.array(
        [
            probs
            for _, probs in sorted(
                collect_rows(
                    classifier.with_probabilities(df)[ROW_ID_COL, PROBABILITIES_COL]
                )
            )
        ]
    )


def test_splits_minimize_gini_impurity_on_bootstrap_sample():
    rng = np.random.default_rng(8)
    settings = trees.TreeSettings(3, 3, 3, 4, 16, seed=1)
    bins = rng.integers(0, 16, (3, 300), np.uint8)
    ids = rng.integers(-(2**63), 2**63, 300)
    labels = (bins[0] // 8 + rng.integers(0, 2, 300)).astype(np.uint8)
    (ensemble,) = (
        grower.grove()
        for grower in trees.forest_of_group(bins, labels, ids, 2, settings)
    )

    def impurity(weights: np.ndarray) -> float:
        return weights.sum() - np.square(np.bincount(labels, weights)).sum() / max(
            weights.sum(), 1
        )

    pending = [
        (tree, trees.bootstrap(ids, key), 0)
        for tree, key in enumerate(trees.generate_tree_keys(2, seed=1))
    ]
    assert all(
        250 < weights.sum() < 350 and 80 < (weights == 0).sum() < 140
        for _, weights, _ in pending
    )
    for node, weights, depth in pending:
        candidate_splits = (
            (column > threshold, column <= threshold)
            for column in bins
            for threshold in range(16)
        )
        min_impurity = min(
            impurity(weights * above) + impurity(weights * below)
            for above, below in candidate_splits
        )
        if ensemble.left[node] == node:
            assert depth == 4 or min_impurity == pytest.approx(impurity(weights))
            assert ensemble.value[:, node] == pytest.approx(
                np.bincount(labels, weights, 3) / weights.sum()
            )
        else:
            above = bins[ensemble.feature[node]] > ensemble.threshold[node]
            assert impurity(weights * above) + impurity(
                weights * ~above
            ) == pytest.approx(min_impurity)
            pending += [
                (ensemble.left[node] + side, weights * (above == side), depth + 1)
                for side in (0, 1)
            ]


def test_distributed_forest_matches_local_forest(split, monkeypatch):
    monkeypatch.setattr(growing, "COLLECTED_CELLS", 20_000)
    monkeypatch.setattr(growing, "CELLS_PER_RANGE", 2000)
    forest = random_forest(split.training_set(), num_trees=4, max_depth=7)
    train_pdf = split.train.toPandas().sort_values(ROW_ID_COL)
    columns = train_pdf[FEATURES].to_numpy().T.copy()
    settings = trees.forest_settings(3, 3, 7, 128, 42)
    edges = trees.bin_edges(columns, 128)
    labels = train_pdf.label.to_numpy()
    ids = train_pdf[ROW_ID_COL].to_numpy()
    growers = trees.forest_of_group(
        trees.binned(columns, edges), labels, ids, 4, settings
    )
    votes = sum(
        trees.sum_leaf_values(grower.grove(edges), columns) for grower in growers
    )
    assert chances(forest, split.train) == pytest.approx(votes.T / 4)
    assert assessment.compute_accuracy_pct(forest, split.test) > 80


@pytest.mark.parametrize(
    ("n_features", "n_classes", "max_bins"), [(4, 2, 128), (2, 5, 100), (21, 2, 8)]
)
def test_forest_with_histogram_subtraction_matches_full_histograms(
    spark, n_features, n_classes, max_bins, monkeypatch
):
    rng = np.random.default_rng(9)
    feature_cols = [f"x{i}" for i in range(n_features)]
    pdf = pd.DataFrame(rng.integers(0, 200, (901, n_features)), columns=feature_cols)
    split = make_holdout_split(
        from_pandas(spark, pdf.assign(y=rng.integers(0, n_classes, 901))),
        Task("y", feature_cols),
    )
    grow_level = growing.grow_level
    subtraction_depths = []

    def spy_grow_level(blocks, growers, settings, histogram_fn):
        levels = [
            growing._plan_histogram_level(grower, settings)
            for grower in growers.values()
        ]
        subtraction_depths.extend({level.depth for level in levels if level.halved})
        grow_level(blocks, growers, settings, histogram_fn)

    monkeypatch.setattr(growing, "COLLECTED_CELLS", 50_000)
    monkeypatch.setattr(growing, "grow_level", spy_grow_level)
    forest = random_forest(
        split.training_set(), num_trees=3, max_depth=12, max_bins=max_bins
    )
    assert subtraction_depths == ([] if n_features > 20 else list(range(10)))
    train_pdf = split.train.toPandas().sort_values(ROW_ID_COL)
    columns = train_pdf[feature_cols].to_numpy(float).T.copy()
    settings = trees.forest_settings(n_features, n_classes, 12, max_bins, 42)
    edges = trees.bin_edges(columns, max_bins)
    labels = train_pdf.y.to_numpy()
    ids = train_pdf[ROW_ID_COL].to_numpy()
    growers = trees.forest_of_group(
        trees.binned(columns, edges), labels, ids, 3, settings
    )
    votes = sum(
        trees.sum_leaf_values(grower.grove(edges), columns) for grower in growers
    )
    assert chances(forest, split.train) == pytest.approx(votes.T / 3)


def test_block_boosting_matches_mllib(planted, monkeypatch):
    training_set = make_holdout_split(planted, Task("yes", FEATURES)).training_set()
    fit = partial(gradient_boosting, training_set, num_rounds=7, max_depth=2)
    block_model = fit()
    monkeypatch.undo()
    mllib_model = fit()
    assert chances(block_model, training_set.rows) == pytest.approx(
        chances(mllib_model, training_set.rows), abs=1e-6
    )
    assert block_model.importances() == pytest.approx(
        mllib_model.importances(), abs=1e-6
    )


def test_boosting_processes_only_rows_of_smaller_child(monkeypatch):
    settings = trees.TreeSettings(1, 1, 0, 3, 8, seed=0)
    bins = np.arange(8, dtype=np.uint8).repeat(10)[None]
    block = bins, np.where(bins[0] > 5, 1, -1).astype(np.int8), np.zeros(80, np.float32)
    grower = trees.TreeGrower(trees.generate_tree_keys(1, 0), settings)
    processed_counts = []
    grower.start(
        *boosting._compute_level_histogram([block], 0, grower.level, (), settings)
    )
    half_level = trees.halved(grower.level, grower.siblings, settings)
    monkeypatch.setattr(
        boosting,
        "_advanced",
        lambda rows, _: processed_counts.append(len(rows[1])) or rows,
    )
    cells, totals = boosting._compute_level_histogram(
        [block], 0, half_level, (), settings
    )
    assert (
        processed_counts == [20]
        and cells.tolist() == [12, 13, 14, 15]
        and totals[::2].tolist() == [10, 10]
    )
    larger_child_block = tuple(values[..., :60] for values in block)
    assert [
        len(array)
        for array in boosting._compute_level_histogram(
            [larger_child_block], 0, half_level, (), settings
        )
    ] == [0, 0]


def test_holdout_predictions_cover_all_rows_for_both_tree_models(split):
    training_set = split.training_set()
    models = {
        "forest": random_forest(training_set, 10, 3),
        "boosting": gradient_boosting(training_set, 1, 2),
    }
    predictions = assessment.holdout_predictions(split, models).toPandas()
    assert predictions.split.value_counts().to_dict() == {"train": 480, "test": 120}
    assert all((predictions[name] == predictions.label).mean() > 0.8 for name in models)


def test_feature_elimination_refits_on_remaining_features(split):
    rounds = feature_elimination(split, 2)
    assert_rows_equal(
        rounds.where("dropped")["round_no", "feature"], [(1, "flat"), (2, "noise")]
    )
    assert_rows_equal(
        rounds.groupBy("round_no").sum("importance"), [(1, 1.0), (2, 1.0)]
    )


def test_feature_elimination_bins_once_and_matches_standalone_forest(
    spark, split, monkeypatch
):
    expected = random_forest(
        TrainingSet.of_rows(split.train, Task("label", ["a.b", "noise"]))
    ).importances()
    bin_edges_calls = []
    n_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(
        growing,
        "bin_edges",
        lambda *args: bin_edges_calls.append(args) or trees.bin_edges(*args),
    )
    rounds = feature_elimination(
        replace(split, task=Task("label", ["a.b", "flat", "noise"])), 2
    )
    assert (
        len(bin_edges_calls) == 1
        and spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_before
    )
    assert (
        dict(collect_rows(rounds.where("round_no = 2")["feature", "importance"]))
        == expected
    )


def test_depth_search_limits_cells_per_pass_and_unpersists_blocks(split, monkeypatch):
    grow_level, passes = growing.grow_level, []

    def spy_grow_level(blocks, growers, settings, histogram_fn):
        passes.append(
            (
                blocks,
                [
                    grower.level.n_open * settings.cells_per_node
                    for grower in growers.values()
                ],
            )
        )
        grow_level(blocks, growers, settings, histogram_fn)

    monkeypatch.setattr(growing, "CELLS_PER_PASS", 100_000)
    monkeypatch.setattr(growing, "grow_level", spy_grow_level)
    assert_rows_equal(
        forest_depth_search(split, [1, 3]).results[["max_depth"]], [(1,), (3,)]
    )
    assert all(
        sum(cells) <= 100_000 and not blocks.is_cached for blocks, cells in passes
    )


def test_unused_feature_has_zero_importance_in_both_tree_models(split):
    training_set = split.training_set()
    for model in (
        random_forest(training_set, 10, 2),
        gradient_boosting(training_set, 1, 2),
    ):
        importances = model.importances()
        assert (
            importances["flat"] == 0
            and importances["a.b"] > 0.7
            and sum(importances.values()) == pytest.approx(1)
        )


def test_large_forest_predictions_match_after_save_and_load(
    spark, tmp_path, planted, split
):
    forest = random_forest(
        TrainingSet.of_table(planted, split.task), num_trees=10, max_depth=6
    )
    save_model(spark, forest, str(tmp_path))
    reloaded = load_model(spark, str(tmp_path))
    np.testing.assert_array_equal(
        chances(reloaded, split.rows), chances(forest, split.rows)
    )
    assert reloaded.importances() == forest.importances()
    unseen_df = make_df(
        spark,
        "flat int, noise int, `a.b` double",
        (1, 5, 99.0),
        (1, None, 0.0),
        (1, 5, NAN),
    )
    assert_rows_equal(
        reloaded.predict(unseen_df)[["prediction"]], [(2,), (None,), (None,)]
    )


@pytest.mark.parametrize("max_sets", [scoring.MAX_SETS, 5])
def test_scorer_evaluates_each_split_once_and_matches_per_tree_sums(
    max_sets, monkeypatch
):
    rng = np.random.default_rng(10)
    evaluated_masks = []
    columns = rng.normal(size=(3, 700))
    labels = rng.integers(0, 3, 700)
    ids = rng.integers(0, 2**63, 700)
    edges = trees.bin_edges(columns, 16)
    grow = partial(trees.forest_of_group, trees.binned(columns, edges), labels, ids, 1)
    ensembles = [
        next(grow(trees.forest_settings(3, 3, depth, 16, depth))).grove(edges)
        for depth in (12, 8, 3, 0)
    ]
    columns[:, :18] = np.hstack([edges, np.full((3, 2), [NAN, -np.inf])])
    batches = [
        pa.StructArray.from_arrays(list(chunk), names=list("abc"))
        for chunk in np.array_split(columns, 9, axis=1)
    ]
    monkeypatch.setattr(scoring, "MAX_SETS", max_sets)
    monkeypatch.setattr(scoring, "_VALUES_AT_ONCE", 3000)
    monkeypatch.setattr(
        scoring,
        "packed",
        lambda mask: evaluated_masks.append(mask) or row_sets.packed(mask),
    )
    first, rest = scoring.Scorer(ensembles).of_batches(batches)
    expected = sum(
        trees.sum_leaf_values(ensemble, columns).astype(float) for ensemble in ensembles
    )
    np.testing.assert_array_equal(np.hstack([first, rest]), expected)
    assert (
        0 < len(evaluated_masks) <= 2 * edges.size
        if max_sets > edges.size
        else not evaluated_masks
    )


def test_queued_request_on_large_table_produces_model_and_report(
    spark, tmp_path, planted
):
    schema = "request_id bigint, dataset string, target_col string, feature_cols array<string>, model_type string"
    requests = make_df(
        spark, f"{schema}, test_size double", (1, "t", "yes", ["a.b"], None, 0.1)
    )
    (report,) = run_training_requests(requests, {"t": planted}, str(tmp_path)).collect()
    assert (report.train_size, report.test_size_count) == (
        540,
        60,
    ) and report.accuracy > 75
    assert (
        load_model(spark, str(tmp_path / "runs" / "request_id=1" / "model"))
        .members[0]
        .getNumTrees
        == 100
    )


def test_queued_forest_bootstraps_at_most_half_of_rows_below_root_level(
    spark, tmp_path, planted, monkeypatch
):
    n_bootstrapped = spark.sparkContext.accumulator(0)
    bootstrap = trees.bootstrap
    monkeypatch.setattr(
        growing,
        "bootstrap",
        lambda ids, key: n_bootstrapped.add(len(ids)) or bootstrap(ids, key),
    )
    schema = "request_id bigint, dataset string, target_col string, feature_cols array<string>, model_type string"
    requests = make_df(
        spark, f"{schema}, test_size double", (1, "t", "yes", FEATURES, None, 0.1)
    )
    (report,) = run_training_requests(requests, {"t": planted}, str(tmp_path)).collect()
    assert (
        report.accuracy > 75
        and 1 < n_bootstrapped.value / (100 * report.train_size) <= 1 + 9 / 2
    )


def test_boosting_curve_on_large_dataset_matches_model_with_fewer_rounds(planted):
    split = make_holdout_split(planted, Task("yes", FEATURES))
    three_round_model, two_round_model = (
        gradient_boosting(split.training_set(), rounds, 2) for rounds in (3, 2)
    )
    point = (
        assessment.boosting_round_curve(three_round_model, split)
        .where("round_no = 2")
        .first()
    )
    train, test = (
        assessment.compute_error_metrics(two_round_model, df, [], True).first()
        for df in (split.train, split.test)
    )
    assert (point.train_loss, point.test_loss) == pytest.approx(
        (train.log_loss, test.log_loss)
    )
    assert point.test_accuracy == assessment.compute_accuracy_pct(
        two_round_model, split.test
    )
