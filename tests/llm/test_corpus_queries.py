"""Tests for the built-in corpus jobs and pipeline, covering full tables, empty tables and task failures."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from tabulark.llm import queries, queries_sql
from tabulark.llm.packing import pack_sequences
from tabulark.llm.warc import read_warc, write_warc
from tabulark.session import map_jobs
from tabulark.sources.storage import stage
from tabulark.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, make_df

JOBS = (
    *(
        queries.embedding_dedup,
        queries.html_extraction,
        queries.jaccard_join,
        queries.warc_roundtrip,
    ),
    *(
        queries.token_files,
        queries.quality_classifier,
        queries.bpe_roundtrip,
        queries.sequence_packing,
    ),
    *(queries.language_id, queries.quality_rules, corpus_pipeline.run),
)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_join, queries_sql.JACCARD_JOIN),
        (queries.quality_rules, queries_sql.QUALITY_RULES),
    ],
    ids=["jaccard_join", "quality_rules"],
)
def test_query_matches_reference_sql(spark, data_dir, run_sql, query, sql):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


def test_token_digests_match_reference_tokenizer(spark, data_dir, table, ids_of):
    expected_digests = []
    expected_index = []
    offset = 0
    for doc in table("documents").sort_values("doc_id").itertuples():
        ids = ids_of(doc.text)
        hashes = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), doc.text.encode())
        )
        expected_digests.append((doc.doc_id, len(ids), *hashes))
        expected_index.append(
            (doc.doc_id, offset, len(ids) + 1, zlib.crc32(packed([*ids, 2])))
        )
        offset += len(ids) + 1
    assert_rows_equal(queries.bpe_roundtrip(spark, data_dir), expected_digests)
    assert_rows_equal(queries.token_files(spark, data_dir), expected_index)


def test_all_jobs_handle_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert map_jobs(spark, lambda job: job(spark, str(tmp_path)).collect(), JOBS) == [
        []
    ] * len(JOBS)


def test_pipeline_stages_filter_deduplicate_and_pack(
    spark, data_dir, table, run_sql, tmp_path, ids_of
):
    original = read_table(spark, data_dir, "documents")
    edge_cases = make_df(
        spark,
        original.schema,
        *(
            (-i or None, text, None, None, None)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
    )
    docs = (
        original.union(edge_cases)
        .union(original.where("doc_id < 9"))
        .selectExpr("*", "lang AS score", "0 AS kept")
    )
    schema, results = docs.dtypes, []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = stage(apply_stage(spark, docs, data_dir))
        results.append(docs.toPandas())
    scored, filtered, unique, segments = results
    labelled = table("labels").merge(table("documents"))
    high_quality = labelled[
        (labelled.quality == 1) & (labelled.text.str.split().str.len() >= 50)
    ]
    assert labelled.doc_id[labelled.quality == 0].isin(scored.doc_id).mean() < 0.05
    assert (
        high_quality.doc_id.isin(filtered.doc_id).mean() > 0.99
        and filtered.text.str.split().str.len().min() >= 50
    )
    filtered.drop_duplicates().to_parquet(tmp_path / "documents.parquet")
    assert sorted(unique.doc_id) == sorted(
        set(run_sql(tmp_path, queries_sql.JACCARD_JOIN)["component_id"].to_pylist())
    )
    lengths = pd.Series([len(ids_of(text)) + 1 for text in unique.text], unique.doc_id)
    assert segments.groupby("doc_id").length.sum().to_dict() == lengths.to_dict()
    assert segments.length.sum() > 0.97 * 2048 * segments.sequence_id.nunique()


def test_task_retries_do_not_change_output(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 20)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            yield batch.slice(20)

    docs = spark.range(100, numPartitions=2).selectExpr(
        "id AS doc_id", "repeat(id % 9 || ' words. ', 150) AS text"
    )
    flaky_docs = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert_rows_equal(pack_sequences(flaky_docs, 1), pack_sequences(docs, 1))
    write_warc(
        flaky_docs.selectExpr("doc_id AS page_id", "'' AS url", "text AS html"),
        str(tmp_path / "warc"),
    )
    assert_rows_equal(
        read_warc(spark, str(tmp_path / "warc")).select("page_id"),
        docs.select("doc_id"),
    )
