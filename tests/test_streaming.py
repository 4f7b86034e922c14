"""Test streaming jobs on incremental input, restarting and replaying the last micro-batch after each append."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tabulark.ml.classifier import save_model
from tabulark.ml.estimators import random_forest
from tabulark.ml.features import TrainingSet
from tabulark.ml.task import Task
from tabulark.operators.correlation import correlation_matrix
from tabulark.sources.tables import stream_table
from tabulark.streaming.charts import publish_correlation, publish_histograms
from tabulark.streaming.ingest import ingest_stream
from tabulark.streaming.jobs import (
    large_state_session,
    publish,
    published,
    small_state_session,
)
from tabulark.streaming.predictions import publish_daily_accuracy, score_stream
from tabulark.streaming.profile import publish_daily_missing, live_profile
from tests.support import INF, NAN, assert_rows_equal, make_df

EARLY = datetime(2020, 1, 1, 23, 59)
LATE = datetime(2024, 6, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the source table and runs a job until all input is processed."""
    output_dir = tmp_path / "output"

    def append_and_run(
        start_job, schema: str, *rows: tuple, session=small_state_session
    ):
        # Delete the last commit file to simulate a failure after the micro-batch wrote its output.
        for commit_file in sorted(
            (output_dir / "checkpoint" / "commits").glob("[0-9]*")
        )[-1:]:
            commit_file.unlink()
            commit_file.with_name(f".{commit_file.name}.crc").unlink()
        make_df(spark, schema, *rows).write.mode("append").parquet(
            str(tmp_path / "rows.parquet")
        )
        return start_job(
            stream_table(session(spark), str(tmp_path), "rows"), str(output_dir)
        ).result(spark)

    return append_and_run


def test_lines_are_ingested_exactly_once(deliver):
    def start_job(lines, output_dir):
        return ingest_stream(lines, StructType.fromDDL("a int, b string"), output_dir)

    # The malformed lines are synthetic test data.
    schema = "file_id bigint, line_no bigint, line_text string"
    deliver(start_job, schema, (1, 2, "5,x"), (1, 3, "5"))
    ingested = deliver(
        start_job, schema, (1, 1, "a,b"), (1, 4, "5,x"), (1, 5, "y,x"), (1, 6, "")
    )
    assert_rows_equal(ingested.typed, [(1, 2, 5, "x"), (1, 4, 5, "x")])
    assert_rows_equal(
        ingested.quarantine, [(1, 3, "5", "bad_shape"), (1, 5, "y,x", "bad_value")]
    )


def test_live_profile_updates_after_each_batch(deliver):
    schema = "x double, word string"
    nulls = (None,) * 4
    assert_rows_equal(
        deliver(live_profile, schema),
        [(name, 0, 0, 0.0, "ok", *nulls) for name in ("x", "word")],
    )
    assert_rows_equal(
        deliver(live_profile, schema, (1.0, ""), (NAN, None)),
        [
            ("x", 2, 1, 50.0, "high", 1.0, None, 1.0, 1.0),
            ("word", 2, 1, 50.0, "high", *nulls),
        ],
    )
    assert_rows_equal(
        deliver(live_profile, schema, (3.0, "7"), (INF, "8")),
        [
            ("x", 4, 1, 25.0, "high", 2.0, 2**0.5, 1.0, 3.0),
            ("word", 4, 1, 25.0, "high", *nulls),
        ],
    )


def test_late_rows_update_stats_for_their_event_date(deliver):
    def start_job(stream, output_dir):
        return publish_daily_missing(stream, ["x"], "at", output_dir)

    deliver(
        start_job, "at timestamp_ntz, x double", (EARLY, 1.0), (LATE, 1.0), (None, NAN)
    )
    assert_rows_equal(
        deliver(start_job, "at timestamp_ntz, x double", (EARLY, NAN)),
        [
            (date(2020, 1, 1), "x", 2, 1, 50.0, "high"),
            (date(2024, 6, 1), "x", 1, 0, 0.0, "ok"),
        ],
    )


def test_histogram_edges_persist_after_restart_with_new_baseline(spark, deliver):
    def make_job(baseline):
        return lambda stream, output_dir: publish_histograms(
            stream, baseline.toDF("x"), ["x"], output_dir
        )

    deliver(make_job(spark.range(51)), "x double", (-INF,), (0.0,), (50.0,), (NAN,))
    bins = deliver(
        make_job(spark.range(1000)),
        "x double",
        (0.5,),
        (7.0,),
        (50.5,),
        (INF,),
        (None,),
    )
    assert bins.count() == 52
    assert_rows_equal(
        bins.filter("n > 0").select("bin", "n"),
        [(-1, 1), (0, 2), (7, 1), (49, 1), (50, 2)],
    )


def test_streaming_correlation_matches_batch(spark, deliver):
    def start_job(stream, output_dir):
        return publish_correlation(stream, None, output_dir)

    schema = "a double, b int, flat double, unbounded double"
    rows = [
        (1.0, 2, 0.1, 1.0),
        (2.0, 1, 0.1, 3.0),
        (3.0, 7, 0.1, INF),
        (NAN, 9, 5.0, 1.0),
        (3.0, 7, 0.1, 2.0),
    ]
    for start, end in [(0, 0), (0, 2), (2, 5)]:
        assert_rows_equal(
            deliver(start_job, schema, *rows[start:end]),
            correlation_matrix(make_df(spark, schema, *rows[:end])),
        )


def test_each_row_is_scored_exactly_once(spark, tmp_path, deliver):
    data = TrainingSet.of_table(
        spark.range(100).selectExpr("id AS x", "int(id > 50) AS y"), Task("y", ["x"])
    )
    save_model(spark, random_forest(data, num_trees=2), str(tmp_path / "model"))

    def start_job(stream, output_dir):
        return score_stream(stream, str(tmp_path / "model"), ["id"], output_dir)

    deliver(start_job, "id int, x double", (1, 0.0), (2, NAN))
    assert_rows_equal(
        deliver(start_job, "id int, x double", (3, 500.0)),
        [(1, 0.0, 0), (2, None, None), (3, 1.0, 1)],
    )


def test_predictions_are_deduplicated_regardless_of_lateness(deliver):
    def start_job(stream, output_dir):
        return publish_daily_accuracy(
            stream, "label", "guess", "at", ["id"], ["model"], output_dir
        )

    schema = "id int, model string, label string, guess string, at timestamp_ntz"
    row = (1, "m", "a", "a", EARLY)
    deliver(
        start_job,
        schema,
        row,
        row,
        (2, "m", "", "", LATE),
        (3, "m", None, "a", LATE),
        session=large_state_session,
    )
    assert_rows_equal(
        deliver(
            start_job,
            schema,
            row,
            (4, "m", "a", "A", EARLY),
            (5, "m", "a", "a", None),
            session=large_state_session,
        ),
        [("m", date(2020, 1, 1), 2, 1, 50.0), ("m", date(2024, 6, 1), 1, 1, 100.0)],
    )


def test_failed_batch_write_leaves_published_table_intact(spark, tmp_path, deliver):
    def make_job(expr: str):
        return lambda stream, path: publish(
            stream.groupBy("x").count(), path, None, lambda df: df.selectExpr("x", expr)
        )

    deliver(make_job("count"), "x int", (1,), (2,))
    with pytest.raises(StreamingQueryException):
        deliver(
            make_job(
                "IF(x = 3, raise_error('a failure made up for the test'), count) AS count"
            ),
            "x int",
            (3,),
        )
    assert_rows_equal(published(spark, str(tmp_path / "output")), [(1, 1), (2, 1)])
