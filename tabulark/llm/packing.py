"""Order-preserving packing of documents into training sequences, using minimum-cost cut points."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulark.errors import InvalidRequestError
from tabulark.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tabulark.llm.shards import partition_into_shards, compute_shard_bounds
from tabulark.llm.tasks import (
    WorkerSingleton,
    make_record_batch,
    map_slices,
    iter_slices,
)
from tabulark.llm.tokenizing import PieceEncoder, library_encoder, read_tokenizer

SHARD_BYTES = 2**24
STRETCH_TOKENS = 2**21

_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"token_ids": pa.binary()}
)


class CutPenalties(NamedTuple):
    """Penalties for cutting inside a document, measured in padding tokens. Cuts between documents have no penalty."""

    between_sentences: int = 16
    inside_sentence: int = 128


DEFAULT_PENALTIES = CutPenalties()


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return cuts from the first position to the last, at most `window` apart, that minimise padding plus penalties.

    Total padding is the number of sequences times `window`, minus the token count, which is constant. The cost of a
    cut is therefore `window` plus its penalty plus the minimum cost of any cut in the preceding window. A monotonic
    deque tracks this sliding-window minimum.
    """
    predecessors = [0] * len(positions)
    min_queue = deque([(0, positions[0], 0)])
    for cut_idx in range(1, len(positions)):
        position = positions[cut_idx]
        while min_queue[0][1] < position - window:
            min_queue.popleft()
        cost, _, predecessors[cut_idx] = min_queue[0]
        cost += window + penalties[cut_idx]
        while min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, position, cut_idx))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut_idx] for cut_idx in reversed(path)]


def _build_token_flags(tokenizer_json: str, end_id: int) -> np.ndarray:
    """Return three flags per token ID: always ends a sentence, ends one before whitespace, starts with whitespace."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
    texts = [
        tokenizer.decode([token_id], skip_special_tokens=False)
        for token_id in range(n_ids)
    ]
    patterns = map(re.compile, (r"[\n。！？।]\Z", r"""[.!?…]["'”’»)\]]*\Z""", r"\A\s"))
    return np.array(
        [[bool(pattern.search(text)) for text in texts] for pattern in patterns]
    )


def _find_candidate_cuts(
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    token_flags: np.ndarray,
    window: int,
    penalties: CutPenalties,
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and the penalty for each."""
    always_ends, may_end, starts_with_space = token_flags
    ends_sentence = always_ends.take(ids[:-1]) | may_end.take(
        ids[:-1]
    ) & starts_with_space.take(ids[1:])
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[np.flatnonzero(ends_sentence) + 1] = penalties.between_sentences
    penalty[doc_offsets] = 0
    boundaries = np.flatnonzero(penalty >= 0)
    lengths = np.diff(boundaries)
    is_long = lengths > min(window, penalties.inside_sentence)
    penalty[concat_ranges(boundaries[:-1][is_long] + 1, lengths[is_long] - 1)] = (
        penalties.inside_sentence
    )
    positions = np.flatnonzero(penalty >= 0)
    return positions.tolist(), penalty[positions].tolist()


def _iter_document_groups(
    batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, end_id: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Yield doc IDs and token IDs for consecutive whole documents, flushing each group at `STRETCH_TOKENS` tokens."""
    doc_ids, tokens, n_tokens = [], [], 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"], end_id)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
        ):
            doc_ids.append(doc_id)
            tokens.append(doc_tokens)
            n_tokens += len(doc_tokens)
            if n_tokens >= STRETCH_TOKENS:
                yield doc_ids, tokens
                doc_ids, tokens, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, tokens


def pack_sequences(
    docs: DataFrame,
    end_id: int,
    window: int = 2048,
    tokenizer_path: str | None = None,
    penalties: CutPenalties = DEFAULT_PENALTIES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenise `text`, append `end_id`, and pack documents in `doc_id` order into sequences of up to `window` tokens.

    Returns one row per document segment in a sequence: `doc_id`, `start` within the document, `length`, `doc_tokens`,
    `sequence_id`, `offset` within the sequence, and `token_ids`, packed as little-endian unsigned 32-bit integers.
    Every token belongs to exactly one segment. Sequence IDs increase in document order, with gaps between shards.

    Sequences end at document or sentence boundaries. A sentence may be split only if it is longer than `window` or
    `penalties.inside_sentence`. Cuts are optimal within each group of about two million tokens; each group ends at a
    document boundary, which adds at most one sequence. The result is independent of input partitioning and row order.

    Null text is treated as empty and yields only `end_id`. All rows are packed, including duplicates. Null `doc_id`
    values sort first, and ties are broken by a hash of the text. Other columns are ignored.
    """
    if window < 1 or min(penalties) < 0:
        raise InvalidRequestError(
            "bad_packing",
            "a sequence must hold at least one token, and no penalty may be negative",
        )
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    encoder = WorkerSingleton(spark, library_encoder, tokenizer_json)
    token_flags_bc = spark.sparkContext.broadcast(
        _build_token_flags(tokenizer_json, end_id)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() << 40
        for doc_ids, tokens in _iter_document_groups(batches, encoder.get(), end_id):
            ids, doc_offsets = np.concatenate(tokens), lengths_to_offsets(
                np.array([len(doc_tokens) for doc_tokens in tokens])
            )
            cuts = np.array(
                find_optimal_cuts(
                    *_find_candidate_cuts(
                        ids, doc_offsets, token_flags_bc.value, window, penalties
                    ),
                    window
                )
            )
            segment_offsets = np.union1d(cuts, doc_offsets)
            starts = segment_offsets[:-1]
            doc_idx, sequence_idx = (
                np.searchsorted(bounds, starts, "right") - 1
                for bounds in (doc_offsets, cuts)
            )
            segments = make_record_batch(
                _PIECES_SCHEMA,
                pa.array(doc_ids, pa.int64()).take(doc_idx),
                starts - doc_offsets[doc_idx],
                np.diff(segment_offsets),
                np.diff(doc_offsets)[doc_idx],
                base_sequence_id + sequence_idx,
                starts - cuts[sequence_idx],
                to_binary_array(ids, segment_offsets),
            )
            yield from iter_slices(segments)
            base_sequence_id += len(cuts) - 1

    texts_df = docs.select("doc_id", "text")
    shard_bounds = compute_shard_bounds(texts_df, F.octet_length("text"), shard_bytes)
    return map_slices(
        partition_into_shards(texts_df, shard_bounds, F.xxhash64("text")),
        pack_partition,
        _PIECES_SCHEMA,
    )
