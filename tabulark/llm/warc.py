"""Read and write WARC web archives as DataFrames with one row per payload chunk of each record."""

import io
import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.shards import resolve_new_folder, write_manifest
from tabulark.llm.tasks import SLICE_BYTES, make_record_batch, map_slices
from tabulark.llm.warc_records import (
    Chunk,
    read_chunks,
    build_response_headers,
    sha1_hex,
    write_records,
)
from tabulark.sources.storage import stage
from tabulark.sources.task_files import create_file, open_file

CHUNK_BYTES = 2**16
REVISIT_BYTES = 1000

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_ROW_BYTES = 512
_MANIFEST_SCHEMA = pa.schema({"file": pa.string(), "n_records": pa.int64()})
# Chunk table columns that are copied from the record's header fields.
_COLUMN_TO_WARC_FIELD = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
}
_CHUNKS_SCHEMA = pa.schema(
    dict.fromkeys(("file", *_COLUMN_TO_WARC_FIELD, "declared_sha1"), pa.string())
    | {"chunk_no": pa.int64(), "is_last": pa.bool_(), "bytes_so_far": pa.int64()}
    | {"sha1_so_far": pa.string(), "head": pa.binary(), "data": pa.binary()}
)


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _build_page_headers(record: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if record["is_revisit"] else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(record["url"]),
        "Page-ID": record["page_id"],
    }
    if record["is_revisit"]:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record["original_id"],
            "WARC-Refers-To-Target-URI": _target_uri(record["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    return build_response_headers(fields, record["payload_bytes"], record["sha1"])


def _build_records(pages: DataFrame) -> DataFrame:
    """Return each page with its binary `payload`, its SHA-256 as `content`, and a name-based UUID as `record_id`."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    record_id = F.regexp_replace(
        record_hash,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    return df.withColumn("content", F.sha2("payload", 256)).withColumn(
        "record_id", record_id
    )


def _chunk_payloads(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split payloads into chunk rows before they leave the JVM. Only the last chunk needs a valid `sha1_so_far`."""
    is_revisit = F.coalesce(F.col("original_id") != F.col("record_id"), F.lit(False))
    annotated_df = records.withColumns(
        {
            "is_revisit": is_revisit,
            "payload_bytes": F.length("payload"),
            "sha1": F.sha1("payload"),
        }
    )
    stored_bytes = F.when(F.col("is_revisit"), 0).otherwise(F.col("payload_bytes"))
    starts = F.posexplode(
        F.sequence(F.lit(0), F.greatest(stored_bytes - 1, F.lit(0)), F.lit(chunk_bytes))
    )
    size = F.least(stored_bytes - F.col("start"), F.lit(chunk_bytes))
    columns = {
        "is_last": F.col("start") + size == stored_bytes,
        "bytes_so_far": F.col("start") + size,
        "sha1_so_far": F.when(F.col("is_revisit"), F.sha1(F.lit(b""))).otherwise(
            F.col("sha1")
        ),
        "data": F.substring("payload", F.col("start") + 1, size),
    }
    return (
        annotated_df.select("*", starts.alias("chunk_no", "start"))
        .withColumns(columns)
        .drop("payload", "content")
    )


def _write_partitions(
    chunks: DataFrame, output_dir: str, get_headers: Callable[[dict], bytes]
) -> DataFrame:
    """Write one file per non-empty partition. Each record's chunks must be contiguous and in order."""

    def to_chunk(row: dict) -> Chunk:
        row["head"] = None if row["chunk_no"] else get_headers(row)
        return Chunk(*map(row.get, Chunk._fields))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            file_name = f"records-{TaskContext.get().partitionId():06d}.warc.gz"
            with create_file(output_dir, file_name) as stream:
                rows = (
                    row
                    for batch in chain([first_batch], batches)
                    for row in batch.to_pylist()
                )
                n_records = write_records(stream, map(to_chunk, rows))
            yield make_record_batch(_MANIFEST_SCHEMA, [file_name], [n_records])

    return write_manifest(
        map_slices(chunks, write_partition, _MANIFEST_SCHEMA), output_dir
    )


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = REVISIT_BYTES,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to gzipped WARC files in the new directory `path`.

    Returns the manifest, with columns `file` and `n_records`. Identical payloads of at least `revisit_bytes` are
    deduplicated: the page with the largest ID becomes a response record and the others become revisit records. The
    ID is stored in the `Page-ID` header. Each task streams its chunks to one file; only digests are grouped, with
    partial aggregation before the shuffle.

    Null `html` becomes an empty payload, a missing URL becomes `about:blank`, and a null ID sorts before any other.
    Ties go to the larger record ID. Rows duplicated across all three columns produce identical records. Empty input
    produces a directory without archives. Other columns are ignored.
    """
    output_dir = resolve_new_folder(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _build_records(pages)
    originals = stage(
        records.filter(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id", "url")).alias("latest"),
            F.count("*").alias("n_pages"),
        )
        .filter("n_pages > 1")
        .selectExpr(
            "content", "latest.record_id AS original_id", "latest.url AS original_url"
        )
    )
    chunks = _chunk_payloads(records.join(originals, "content", "left"), chunk_bytes)
    return _write_partitions(
        chunks, output_dir, lambda record: _build_page_headers(record, date)
    )


def write_chunks(chunks: DataFrame, path: str) -> DataFrame:
    """Write records from `read_warc`, byte for byte, to the new directory `path` and return the manifest.

    Records are deduplicated by ID. Raises an error if a record is missing a chunk or fails digest validation.
    """
    deduplicated_df = chunks.select("record_id", *Chunk._fields).dropDuplicates(
        ["record_id", "chunk_no"]
    )
    sorted_df = deduplicated_df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    return _write_partitions(
        sorted_df,
        resolve_new_folder(chunks.sparkSession, path),
        lambda row: row["head"],
    )


def _read_chunk_batches(file_path: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    with io.BufferedReader(open_file(file_path), CHUNK_BYTES) as stream:
        for fields, chunk in read_chunks(stream, chunk_bytes):
            declared_sha1 = sha1_hex(fields.get("warc-payload-digest"))
            rows.append(
                (
                    file_path,
                    *map(fields.get, _COLUMN_TO_WARC_FIELD.values()),
                    declared_sha1,
                    *chunk,
                )
            )
            batch_bytes += len(chunk.data) + _ROW_BYTES
            if batch_bytes >= SLICE_BYTES:
                yield make_record_batch(_CHUNKS_SCHEMA, *zip(*rows, strict=True))
                rows, batch_bytes = [], 0
    if rows:
        yield make_record_batch(_CHUNKS_SCHEMA, *zip(*rows, strict=True))


def read_warc(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in a directory or glob into one row per `record_id` and `chunk_no`.

    Each row holds at most `chunk_bytes` of payload in `data`, so memory use is bounded regardless of record size.
    `bytes_so_far` and `sha1_so_far` are cumulative, so they cover the whole payload when `is_last` is true. A record
    with no payload has one empty chunk. `file`, `record_type`, `target_uri`, `date`, `refers_to_record`, `page_id`
    and `declared_sha1` hold record metadata, and chunk 0 has the WARC and HTTP headers in `head`. A truncated archive
    raises an error.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path in batch["path"].to_pylist():
                yield from _read_chunk_batches(file_path, chunk_bytes)

    chunks = map_slices(
        reader.load(path).select("path"), read_partition, _CHUNKS_SCHEMA
    )
    return chunks.withColumn("page_id", F.col("page_id").try_cast("long"))


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Summarize a chunk table as one row per record, without reassembling payloads.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `record_id`, `target_uri` and
    `intact` (whether the digest matches the declared one). A revisit takes its size and digest from the referenced
    record, with that record's page ID as `refers_to`; all three are null if the referenced record is not in the table.
    """
    renames = {"bytes_so_far": "payload_bytes", "sha1_so_far": "payload_digest"}
    records = stage(
        chunks.filter("is_last")
        .drop("head", "data", "file", "date")
        .withColumnsRenamed(renames)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    agg_exprs = F.max("page_id").alias("refers_to"), *(
        F.max(name).alias(name) for name in renames.values()
    )
    originals = stage(
        non_revisits.groupBy(F.col("record_id").alias("refers_to_record")).agg(
            *agg_exprs
        )
    )
    revisits = (
        records.filter(is_revisit)
        .drop(*renames.values())
        .join(originals, "refers_to_record", "left")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True).select(
        *(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "record_id",
            "target_uri",
        ),
        (F.col("payload_digest") == F.col("declared_sha1")).alias("intact"),
    )
