from types import SimpleNamespace

import pytest

from tabulark.queries.files import upload_intake
from tabulark.queries.streams import stream_profile
from tabulark.queries.training import periodic_retrain
from tabulark.session import child_session, map_jobs
from tabulark.sources import storage
from tests.support import assert_rows_equal


def test_write_table_overwrites_previous_output(spark, tmp_path):
    path = str(tmp_path / "a [1] {b}")
    storage.write_table(spark.range(5), path)
    assert_rows_equal(storage.write_table(spark.range(1), path), [(0,)])


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            storage.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_table_does_not_overwrite_its_input(spark, tmp_path):
    df = storage.write_table(spark.range(2), str(tmp_path / "a b"))
    with pytest.raises(FileExistsError):
        storage.write_table(df.filter("id > 0"), str(tmp_path / "a b"))
    assert df.count() == 2


def test_journal_ignores_uncommitted_entries(spark, tmp_path):
    journal = storage.Journal(spark, str(tmp_path / "journal"))

    def append(text: str, interrupted: bool = False):
        with journal.append() as entry:
            storage.write_text(spark, f"{entry}/value", text)
            if interrupted:
                raise InterruptedError

    append("first")
    with pytest.raises(InterruptedError):
        append("lost", interrupted=True)
    append("второй")
    assert [
        storage.read_text(spark, f"{entry}/value") for entry in journal.entries()
    ] == ["first", "второй"]


def test_stage_writes_to_shared_dir(spark):
    shared_dir = spark.conf.get(storage.CHECKPOINT_DIR_KEY)
    assert all(
        shared_dir in path for path in storage.stage(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_shared_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_dir(session)


def test_child_session_inherits_config_without_modifying_parent(spark):
    parent = child_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    child = child_session(parent, {"spark.sql.shuffle.partitions": "3"})
    assert child.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert parent.conf.get("spark.sql.shuffle.partitions") == "8"


def test_map_jobs_preserves_order_and_propagates_errors(spark):
    assert map_jobs(spark, lambda n: spark.range(n).count(), [30, 2, 1]) == [30, 2, 1]
    with pytest.raises(ZeroDivisionError):
        map_jobs(spark, lambda n: 1 / n, [1, 0])


@pytest.mark.parametrize("query", [upload_intake, periodic_retrain, stream_profile])
def test_rerun_resumes_from_configured_output_dir(spark, data_root, tmp_path, query):
    session = child_session(spark, {storage.OUTPUT_DIR_KEY: str(tmp_path)})
    first_result = query(session, str(data_root / "sf0.001")).toArrow()
    part_files = set(tmp_path.rglob("part-*"))
    assert_rows_equal(query(session, f"{data_root}/sf0.001/"), first_result)
    assert part_files and set(tmp_path.rglob("part-*")) == part_files


def test_data_dirs_get_separate_output_dirs(spark, tmp_path):
    session = child_session(spark, {storage.OUTPUT_DIR_KEY: str(tmp_path)})
    assert storage.get_output_dir(
        session, "/a/tables", "job"
    ) != storage.get_output_dir(session, "/b/tables", "job")
    assert storage.get_output_dir(spark, "/a/tables", "job") != storage.get_output_dir(
        spark, "/a/tables", "job"
    )
