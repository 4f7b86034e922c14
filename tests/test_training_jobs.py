"""Test training job outputs and recovery after an interruption."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tabulark.ml import features
from tabulark.ml.classifier import load_model
from tabulark.ml.task import Task
from tabulark.plans import retraining, training_queue, upload_training
from tabulark.plans.training import (
    cross_validate,
    score_table,
    train_report,
    tune_forest_depth,
)
from tabulark.plans.upload_training import train_uploads
from tests.support import (
    NAN,
    Optimum,
    assert_rows_equal,
    from_pandas,
    half_up_percent,
    make_df,
)

TASK = Task("y", ["x", "noise"])


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng = np.random.default_rng(6)
    y = rng.integers(0, 2, 360)
    return pd.DataFrame(
        {
            "at": pd.date_range("2023-01-01", periods=360, unit="us"),
            "x": rng.normal(3 * y, 1),
            "noise": np.where(np.arange(360) % 40 == 0, NAN, rng.random(360)),
            "y": y,
        }
    )


def test_training_run_overwrites_all_previous_outputs(spark, tmp_path, frame):
    df = from_pandas(spark, frame)
    train_report(df, TASK, str(tmp_path))
    assert list(pd.read_parquet(tmp_path / "feature_importance").feature) == [
        "noise",
        "x",
    ]
    assert load_model(spark, str(tmp_path / "model")).name == "random forest"

    train_report(df, TASK, str(tmp_path), "logistic_regression", test_size=0.3)
    (report,), cm = pd.read_parquet(tmp_path / "report").itertuples(), pd.read_parquet(
        tmp_path / "confusion_matrix"
    )
    assert (
        report[1:6] == ("logistic regression", 351, 245, 106, False)
        and report.train_time > 0
    )
    assert report.accuracy == half_up_percent(
        cm.n[cm.true_label == cm.predicted_label].sum(), cm.n.sum()
    )
    assert pd.read_parquet(tmp_path / "feature_importance").empty
    assert load_model(spark, str(tmp_path / "model")).name == "logistic regression"

    scored = score_table(
        df, str(tmp_path / "model"), str(tmp_path / "scored")
    ).toPandas()
    assert len(scored) == 360 and scored.scored.equals(scored.noise.notna())


def test_cross_validation_writes_per_fold_and_mean_accuracy(spark, tmp_path, frame):
    predictions = cross_validate(
        from_pandas(spark, frame), TASK, str(tmp_path), folds=3
    ).toPandas()
    expected = [
        half_up_percent((fold.y == fold.prediction).sum(), len(fold))
        for _, fold in predictions.groupby("fold")
    ]
    metrics = pd.read_parquet(tmp_path / "fold_accuracy")
    assert list(metrics.accuracy) == expected and metrics.mean_accuracy[
        0
    ] == pytest.approx(np.mean(expected))


def test_depth_tuning_saves_shallowest_forest_on_tie(spark, tmp_path):
    df = spark.range(200).selectExpr("id % 2 AS y", "id % 2 AS x", "id % 2 AS noise")
    results = tune_forest_depth(df, TASK, [3, 1], str(tmp_path))
    assert_rows_equal(
        results, [(1, 160, 40, 100.0, 100.0, True), (3, 160, 40, 100.0, 100.0, False)]
    )
    assert load_model(spark, str(tmp_path / "model")).members[0].getMaxDepth() == 1


def test_retraining_resumes_from_first_unfinished_quarter(
    spark, tmp_path, frame, monkeypatch
):
    original_save_model = retraining.save_model
    attempts = []

    def fail_on_second_save(*args):
        attempts.append(args)
        if len(attempts) == 2:
            raise InterruptedError
        original_save_model(*args)

    monkeypatch.setattr(retraining, "save_model", fail_on_second_save)
    with pytest.raises(InterruptedError):
        retraining.retrain_quarterly(
            from_pandas(spark, frame), TASK, "at", str(tmp_path)
        )
    reports = retraining.retrain_quarterly(
        from_pandas(spark, frame), TASK, "at", str(tmp_path)
    )
    assert len(attempts) == 4
    assert_rows_equal(
        reports[["quarter_start"]], [(date(2023, month, 1),) for month in (4, 7, 10)]
    )
    train_pdf = frame[frame["at"] < "2023-10-01"].dropna()
    optimum = Optimum.of(train_pdf[["x", "noise"]], train_pdf.y)
    assert load_model(spark, str(tmp_path / "model")).weights[0] == pytest.approx(
        optimum.weights[1], abs=1e-4
    )


def test_retraining_is_skipped_until_both_classes_are_present(spark, tmp_path, frame):
    late_positives = frame[(frame.y == 0) | (frame["at"] >= "2023-10-01")]
    assert_rows_equal(
        retraining.retrain_quarterly(
            from_pandas(spark, late_positives), TASK, "at", str(tmp_path)
        ),
        [],
    )


def test_queue_records_rejections_and_trains_only_pending_requests(
    spark, tmp_path, frame
):
    requests = make_df(
        spark,
        "request_id bigint, dataset string, target_col string, feature_cols array<string>, "
        "model_type string, test_size double",
        (1, "t", "y", ["x", "x"], "logistic_regression", None),
        (2, "t", "x", ["noise"], None, 0.2),
        (3, None, None, None, None, None),
        (4, "t", "y", ["x", "noise"], "logistic_regression", 0.1),
        (5, "t", "y", ["x"], "Gradient Boosting", 0.3),
    )
    datasets = {"t": from_pandas(spark, frame)}
    nulls = (None,) * 5
    assert_rows_equal(
        training_queue.check_training_requests(requests, datasets),
        [
            (1, "ok", "logistic regression", 2, 360, 288, 72),
            (2, "bad_target", *nulls),
            (3, "no_dataset", *nulls),
            (4, "ok", "logistic regression", 2, 351, 315, 36),
            (5, "ok", "random forest", 2, 360, 252, 108),
        ],
    )
    assert_rows_equal(
        training_queue.run_training_requests(
            requests.limit(0), datasets, str(tmp_path)
        ),
        [],
    )
    training_queue.run_training_requests(
        requests.where("request_id < 4"), datasets, str(tmp_path)
    )
    first_run_files = sorted((tmp_path / "runs" / "request_id=1").rglob("*"))
    reports = training_queue.run_training_requests(
        requests.where("request_id < 5"), datasets, str(tmp_path)
    )
    assert sorted((tmp_path / "runs" / "request_id=1").rglob("*")) == first_run_files
    assert_rows_equal(
        reports.select("request_id", "test_size_count"), [(1, 72), (4, 36)]
    )
    assert list(
        pd.read_parquet(tmp_path / "refused").sort_values("request_id").status
    ) == ["bad_target", "no_dataset"]


def test_each_upload_is_trained_or_rejected_with_reason(spark, tmp_path):
    # The files are synthetic test data.
    rows = "".join(f"\n{n},{'0' * (n % 2)}{n // 10},note,{n % 4}.5" for n in range(30))
    contents = {
        None: f"\na,target,text,A{rows}\n,0.5,x,1\n1,NaN,x,1\n1,2",
        "no_header": " ",
        "no_target": "a,Target\n1,0\n2,1",
        "repeated_target": "a,target,TARGET\n1,0,0\n2,1,1",
        "no_features": "a,target\nx,0\ny,1",
        "bad_feature": "a,target\n1e999,0\n2,1",
        "bad_target": "a,target\n1,0.5\n2,1",
        "bad_class_count": "a,target\n1,true\n2,TRUE",
    }
    lines = [
        (i, *line)
        for i, content in enumerate(contents.values())
        for line in enumerate(content.split("\n"), 1)
    ]
    report = train_uploads(
        make_df(spark, "upload_id bigint, line_no bigint, line_text string", *lines),
        str(tmp_path),
    )
    assert_rows_equal(report.drop("test_accuracy"), [(0, 2, 3, 30, 24, 6, 100.0)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "refused")), list(enumerate(contents))[1:]
    )
    model = load_model(spark, str(tmp_path / "runs" / "upload_id=0" / "model"))
    (forest,) = model.members
    assert model.task.features == ("a0", "A3")
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getMaxBins()) == (
        100,
        30,
        128,
    )


def test_batched_upload_training_handles_reserved_column_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upload_training, "FILES_PER_WAVE", 1)
    contents = ["__row_id,__copies,target\n1,1,0\n2,2,1", "a,target\n1,0\n2,1"]
    lines = [
        (i, *line)
        for i, content in enumerate(contents)
        for line in enumerate(content.split("\n"), 1)
    ]
    report = train_uploads(
        make_df(spark, "upload_id bigint, line_no bigint, line_text string", *lines),
        str(tmp_path),
    )
    assert_rows_equal(
        report, [(0, 2, 2, 2, 1, 1, 100.0, 0.0), (1, 1, 2, 2, 1, 1, 100.0, 0.0)]
    )
    assert load_model(
        spark, str(tmp_path / "runs" / "upload_id=0" / "model")
    ).task.features == ("_c0", "_c1")


def make_lines_df(spark, contents: list[str]):
    lines = [
        (i, *line)
        for i, content in enumerate(contents)
        for line in enumerate(content.split("\n"), 1)
    ]
    return make_df(spark, "upload_id bigint, line_no bigint, line_text string", *lines)


def test_small_uploads_skip_dedicated_jobs_and_overwrite_previous_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        upload_training,
        "train_report",
        lambda *_, **__: pytest.fail("a small file got its own jobs"),
    )
    # The files are synthetic test data.
    classes = [
        ("7", "14"),
        ("false", "true"),
        ("B", "a"),
        ("2.0", "10.0"),
        ("9", "1" + "0" * 24),
        ("5", "3000000000"),
    ]
    contents = [
        "x,target" + "".join(f"\n{n % 2},{pair[n % 2]}" for n in range(40))
        for pair in classes
    ]
    train_uploads(make_lines_df(spark, ["earlier,target\n1,0\n2,1"]), str(tmp_path))
    report = train_uploads(make_lines_df(spark, contents), str(tmp_path))
    assert_rows_equal(
        report, [(i, 1, 2, 40, 32, 8, 100.0, 100.0) for i in range(len(classes))]
    )
    for i, pair in enumerate(classes):
        run_dir = tmp_path / "runs" / f"upload_id={i}"
        model = load_model(spark, str(run_dir / "model"))
        assert (model.task.features, model.classes.names) == (("x",), pair)
        assert list(pd.read_parquet(run_dir / "report").total_rows) == [40]


def test_single_task_and_distributed_training_outputs_match(
    spark, tmp_path, monkeypatch
):
    # Synthetic file with duplicate rows and both positive and negative zeros.
    rows = (
        f"\n{n * 7 % 11},{('-0.0', '0.0', '1.5')[n % 3]},{(7, 14, 100)[n * n % 5 % 3]}"
        for n in range(200)
    )
    lines = make_lines_df(spark, ["a,b,target" + "".join(rows)])
    run_dir = tmp_path / "runs" / "upload_id=0"

    def train_and_collect_outputs() -> list:
        summary = train_uploads(lines, str(tmp_path), max_depth=3)
        dfs = [
            spark.read.parquet(str(run_dir / name))
            for name in ("confusion_matrix", "feature_importance", "report")
        ]
        return [
            (df.dtypes, sorted(df.drop("train_time").collect()))
            for df in (summary, *dfs)
        ]

    single_task_outputs = train_and_collect_outputs()
    monkeypatch.setattr(upload_training, "MAX_GROUP_VALUES", 0)
    monkeypatch.setattr(features, "MAX_MLLIB_TREE_ROWS", 0)
    assert train_and_collect_outputs() == single_task_outputs
