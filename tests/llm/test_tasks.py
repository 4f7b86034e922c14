"""Tests for the memory that Python workers retain between tasks."""

import pyarrow as pa
from pyspark.sql import functions as F

from tabulark.llm import tasks, tokenizing

ID_SCHEMA = pa.schema({"id": pa.int64()})


def test_every_task_releases_memory(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(tasks, "release_memory", lambda: release_count.add(1))
    df = spark.range(10, numPartitions=2)
    assert len(tasks.map_slices(df, lambda batches: batches, ID_SCHEMA).collect()) == 10
    assert (
        len(
            tasks.with_computed_columns(
                df, [F.col("id")], lambda ids: [ids], ID_SCHEMA
            ).collect()
        )
        == 10
    )
    assert release_count.value == 4


def test_word_cache_grows_without_reallocation():
    encoder = tokenizing.library_encoder(tokenizing.read_tokenizer())
    buffer_addresses = set()
    for text in ("one two", "three four one", "one two"):
        encoder.encode(pa.array([text]))
        buffer_addresses.add(encoder._pieces.buffers()[2].address)
    assert len(buffer_addresses) == 1
    assert encoder._pieces.to_pylist() == [
        b"",
        b"one",
        b" two",
        b"three",
        b" four",
        b" one",
    ]
