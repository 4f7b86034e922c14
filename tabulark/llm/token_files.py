"""Read and write a corpus as binary token files, encoding the most frequent token ids in a single byte.

Directory layout:

- `ranks.bin`: all token ids as little-endian uint32, most frequent first. Shards store each id's rank in this list.
- `shard-NNNNNN.tok`: the magic bytes `TOKRANK1`, then blocks. Each block has a header of three 64-bit counts (documents,
  control bytes, data bytes), one index entry per document, all control bytes, then all data bytes (see `varint`).
- `manifest`: a Parquet table listing the shards.
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulark.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_items,
    lengths_to_offsets,
)
from tabulark.llm.shards import (
    partition_into_shards,
    resolve_new_folder,
    read_manifest,
    compute_shard_bounds,
    repartition_files,
    write_manifest,
)
from tabulark.llm.tasks import WorkerSingleton, make_record_batch, map_slices
from tabulark.llm.tokenizing import TOKEN_ID, library_encoder, read_tokenizer
from tabulark.llm.varint import decode_rows, encode_rows
from tabulark.sources.storage import qualify_path, stage
from tabulark.sources.task_files import create_file, open_file

SHARD_TOKENS = 2**23

_MAGIC = b"TOKRANK1"
_RANKS_FILE = "ranks.bin"
_BLOCK_HEADER = "<3Q"
_INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("data_bytes", "<u4"), ("has_id", "?")]
)

_TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
)
_COUNTS_SCHEMA = pa.schema({"token_id": pa.int64(), "n": pa.int64()})
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "control": pa.binary(),
        "data": pa.binary(),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenise `text`, append `end_id`, and write the token ids to a new directory `path` in ascending `doc_id` order.

    Returns the manifest: `shard`, `file`, `n_docs` and `n_tokens`. Token ids are ranked by corpus frequency, with ties
    broken by id. Texts are tokenised once, without truncation, and only the encoded data is shuffled.

    Null text is treated as empty. All rows are written, including duplicates; null `doc_id` values sort first, and
    ties are broken by content hash. Empty input produces a directory with no shards. Columns other than `doc_id` and
    `text` are ignored.
    """
    spark = docs.sparkSession
    output_dir = resolve_new_folder(spark, path)
    tokenizer_json = read_tokenizer(tokenizer_path)
    vocab_size = (
        max(end_id or 0, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)
    encoder = WorkerSingleton(spark, library_encoder, tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = encoder.get().encode(batch["text"], end_id)
            yield make_record_batch(
                _TOKENIZED_SCHEMA,
                batch["doc_id"],
                np.diff(offsets),
                to_binary_array(ids.astype(id_dtype), offsets),
            )

    tokenized_df = stage(
        map_slices(docs.select("doc_id", "text"), tokenize, _TOKENIZED_SCHEMA),
        compression="zstd",
    )
    rank_to_id = _ids_by_frequency(tokenized_df, vocab_size, id_dtype)
    with create_file(output_dir, _RANKS_FILE) as stream:
        stream.write(rank_to_id.tobytes())
    id_to_rank = spark.sparkContext.broadcast(np.argsort(rank_to_id).astype(TOKEN_ID))

    def encode_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flatten_items(batch["ids"], id_dtype)
            encoded = encode_rows(id_to_rank.value.take(ids), offsets)
            streams = to_binary_array(
                encoded.control, encoded.control_offsets
            ), to_binary_array(encoded.data, encoded.data_offsets)
            yield make_record_batch(
                _ENCODED_SCHEMA, batch["doc_id"], batch["n_tokens"], *streams
            )

    bounds = compute_shard_bounds(tokenized_df, F.col("n_tokens"), shard_tokens)
    sharded_df = partition_into_shards(
        map_slices(tokenized_df, encode_ranks, _ENCODED_SCHEMA),
        bounds,
        F.xxhash64("control", "data"),
    )
    return write_manifest(
        map_slices(
            sharded_df,
            lambda batches: _write_shard(batches, output_dir),
            _MANIFEST_SCHEMA,
        ),
        output_dir,
    )


def _ids_by_frequency(
    tokenized_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                flatten_items(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield make_record_batch(
            _COUNTS_SCHEMA, np.flatnonzero(counts), counts[counts > 0]
        )

    token_counts = (
        map_slices(tokenized_df.select("ids"), count_tokens, _COUNTS_SCHEMA)
        .groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[token_counts["token_id"].to_numpy()] = token_counts["n"].to_numpy()
    return np.argsort(-totals, kind="stable").astype(TOKEN_ID)


def _write_shard(
    batches: Iterator[pa.RecordBatch], output_dir: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = first_batch["shard"][0].as_py()
    filename = f"shard-{shard:06d}.tok"
    n_docs = 0
    n_tokens = 0
    with create_file(output_dir, filename) as stream:
        stream.write(_MAGIC)
        for block in chain([first_batch], batches):
            (control, _), (data, data_offsets) = flatten_bytes(
                block["control"]
            ), flatten_bytes(block["data"])
            index = np.empty(len(block), _INDEX_ENTRY)
            index["doc_id"] = block["doc_id"].fill_null(0).to_numpy()
            index["has_id"] = block["doc_id"].is_valid().to_numpy(False)
            index["n_tokens"], index["data_bytes"] = block[
                "n_tokens"
            ].to_numpy(), np.diff(data_offsets)
            stream.write(
                struct.pack(_BLOCK_HEADER, len(index), len(control), len(data))
            )
            for section in (index, control, data):
                stream.write(section.tobytes())
            n_docs += len(index)
            n_tokens += int(index["n_tokens"].sum())
    yield make_record_batch(_MANIFEST_SCHEMA, [shard], [filename], [n_docs], [n_tokens])


def read_shard(
    directory: str, filename: str, start: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents block by block, without a Spark session. `directory` must be fully qualified."""
    with open_file(f"{directory}/{_RANKS_FILE}") as stream:
        rank_to_id = np.frombuffer(stream.read(), TOKEN_ID)
    with open_file(f"{directory}/{filename}") as stream:
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise ValueError(f"{filename} is not a shard of token ids")
        while header := stream.read(struct.calcsize(_BLOCK_HEADER)):
            n_docs, n_control, n_data = struct.unpack(_BLOCK_HEADER, header)
            index = np.frombuffer(
                stream.read(n_docs * _INDEX_ENTRY.itemsize), _INDEX_ENTRY, n_docs
            )
            control, data = (
                np.frombuffer(stream.read(size), np.uint8, size)
                for size in (n_control, n_data)
            )
            lengths = index["n_tokens"].astype(np.int64)
            ids, offsets = rank_to_id.take(
                decode_rows(control, data, lengths)
            ), lengths_to_offsets(lengths)
            doc_ids = pa.array(index["doc_id"].copy(), mask=~index["has_id"])
            yield make_record_batch(
                _DOCUMENTS_SCHEMA,
                doc_ids,
                start + offsets[:-1],
                lengths,
                to_binary_array(ids, offsets),
            )
            start += int(offsets[-1])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of token files into a DataFrame of `doc_id`, `start`, `n_tokens` and `token_ids`.

    `start` is the document's global token offset. `token_ids` are packed as little-endian unsigned 32-bit integers.
    """
    directory = qualify_path(spark, path)
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    files_df = read_manifest(spark, directory).select("file", start.alias("start"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(directory, shard["file"], shard["start"])

    return map_slices(repartition_files(files_df), read_partition, _DOCUMENTS_SCHEMA)
