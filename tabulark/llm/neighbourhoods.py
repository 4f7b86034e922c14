"""Prefix-filter blocking: partition documents into neighbourhoods so that no Jaccard match spans two of them.

Unrelated texts are all at distance 1 from each other and from every pivot, so pivots alone cannot separate them.
However, two sets with similarity t share at least a fraction t of each set. With shingles in a global order, rarest
first, their first common shingle must therefore fall within the first 1 - t of both sets (the prefix).

Shingles that occur in exactly the same documents have the same signature (the `kind` column). Documents are connected
if their prefixes share a signature, and each connected component is a neighbourhood. Most prefixes contain only
shingles unique to their document, so most documents have no neighbours. A phrase shared by chance connects two texts
only if it is in both prefixes. Such phrases become more common as the corpus grows, and a looser condition would merge
unrelated groups into a single neighbourhood that no pivot can split.

Shingles are counted across the whole corpus as 32-bit fingerprints, shuffled in compressed blocks. Fingerprint
collisions can only make a neighbourhood larger.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    mix64,
)
from tabulark.llm.components import connected_components
from tabulark.llm.tasks import make_record_batch, map_slices, apply_to_group
from tabulark.llm.words import Hashes, shingle_sets
from tabulark.sources.storage import stage

BUCKET_SHINGLES = 2**20
MAX_HOT_SHINGLES = 2**18
HOT_IN_SLICE = 4
HOT_IN_CORPUS = 256

FREQUENT_SHINGLES_SCHEMA = pa.schema(
    {"fingerprint": pa.int64(), "holders": pa.int64(), "owner": pa.int64()}
)

# A prime modulus spreads IDs across buckets regardless of their stride.
_ID_MODULUS = 2**31 - 1
_COUNT_SENTINEL = 2**48
_ENTRY_DTYPES = (np.int64, np.uint32)
_COUNT_DTYPES = (np.int64, np.int64, np.uint32, np.uint32)
_PACKED_BUCKETS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "columns": pa.list_(pa.binary())}
)
_PREFIX_SIGNATURES_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "version", "copies"), pa.int64())
    | {"typicality": pa.float64(), "kinds": pa.list_(pa.int64())}
)


def _pack_buckets(
    buckets: np.ndarray, doc_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket, containing that bucket's compressed values for each column.

    With more buckets, IDs repeat less often within a block. Delta-encoding the IDs and splitting all values into byte
    planes, least significant first, keeps entries small regardless of the bucket count.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bounds = run_offsets(buckets[order])
    doc_ids = doc_ids[order]
    deltas = np.diff(doc_ids, prepend=0)
    deltas[bounds[:-1]] = doc_ids[bounds[:-1]]
    sorted_columns = deltas, *(column[order] for column in columns)
    planes = [
        values.view(np.uint8).reshape(-1, values.itemsize).T
        for values in sorted_columns
    ]
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        [compress(plane[:, start:end].tobytes()) for plane in planes]
        for start, end in pairwise(bounds)
    ]
    return make_record_batch(
        _PACKED_BUCKETS_SCHEMA, buckets[order[bounds[:-1]]], payloads
    )


def _unpack_buckets(packed: pa.Table, dtypes: Sequence[type]) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    rows = packed["columns"].to_pylist()
    columns = []
    for i, dtype in enumerate(map(np.dtype, dtypes)):
        planes = [
            np.frombuffer(decompress(row[i]), np.uint8).reshape(dtype.itemsize, -1)
            for row in rows
        ]
        merged_planes = np.concatenate(
            [np.empty((dtype.itemsize, 0), np.uint8), *planes], axis=1
        )
        columns.append(np.stack(list(merged_planes), axis=1).ravel().view(dtype))
    lengths = np.array([plane.shape[1] for plane in planes], np.int64)
    cumulative_deltas = lengths_to_offsets(columns[0])
    return [
        cumulative_deltas[1:]
        - np.repeat(cumulative_deltas[lengths_to_offsets(lengths)[:-1]], lengths),
        *columns[1:],
    ]


def _pack_buffered_slices(
    slices: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[pa.RecordBatch]:
    """Buffer several slices before packing them, so that fewer, larger rows are shuffled."""
    buffer = []
    for arrays in slices:
        buffer.append(arrays)
        if sum(len(buckets) for buckets, *_ in buffer) >= BUCKET_SHINGLES:
            yield _pack_buckets(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer = []
    if buffer:
        yield _pack_buckets(*map(np.concatenate, zip(*buffer, strict=True)))


def _build_inverted_index(
    doc_ids: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct fingerprints with their document frequencies, minimum doc IDs and concatenated posting lists."""
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << np.uint64(32)
        | np.arange(len(doc_ids), dtype=np.uint64)
    )
    fingerprints = (sorted_keys >> np.uint64(32)).astype(np.uint32)
    doc_ids = doc_ids[sorted_keys.astype(np.uint32)]
    runs = run_offsets(fingerprints)
    return (
        fingerprints[runs[:-1]],
        np.diff(runs),
        np.minimum.reduceat(doc_ids, runs[:-1]),
        doc_ids,
    )


def _sum_by_keys(counts: np.ndarray, *keys: np.ndarray) -> list[np.ndarray]:
    """Group by `keys` and sum `counts`, returning the key columns in ascending order followed by the sums."""
    order = np.lexsort(keys[::-1])
    runs = run_offsets(*(key[order] for key in keys))
    return [*(key[order[runs[:-1]]] for key in keys), row_sums(counts[order], runs)]


def find_frequent_shingles(doc_ids: np.ndarray, sets: Hashes) -> pa.RecordBatch:
    """Return the shingles that occur in at least `HOT_IN_SLICE` documents of one slice.

    These counts are later summed across slices to detect hot shingles.
    """
    fingerprints, doc_freqs, min_doc_ids, _ = _build_inverted_index(
        doc_ids[offsets_to_row_indices(sets.offsets)], sets.values.astype(np.uint32)
    )
    return make_record_batch(
        FREQUENT_SHINGLES_SCHEMA,
        *(
            values[doc_freqs >= HOT_IN_SLICE]
            for values in (fingerprints, doc_freqs, min_doc_ids)
        )
    )


def _find_hot_shingles(frequent_shingles: DataFrame) -> pd.DataFrame:
    """Return up to `MAX_HOT_SHINGLES` fingerprints frequent enough to cause skew if sent to a single bucket."""
    totals_df = frequent_shingles.groupBy("fingerprint").agg(
        F.sum("holders").alias("holders"), F.min("owner").alias("owner")
    )
    hot_df = totals_df.where(F.col("holders") >= HOT_IN_CORPUS).orderBy(
        F.desc("holders"), "fingerprint"
    )
    hot_pdf = hot_df.limit(MAX_HOT_SHINGLES).toArrow().to_pandas()
    return hot_pdf.astype({"fingerprint": np.uint32}).set_index("fingerprint")


def _count_shared_shingles(
    entries: pa.Table, hot: pd.DataFrame, n_buckets: int
) -> pa.Table:
    """Count each document's shared shingles in one bucket, grouped by document frequency and signature.

    A signature is a hash of the shingle's posting list. No bucket sees the full posting list of a hot shingle, so its
    minimum doc ID is hashed instead.
    """
    fingerprints, local_counts, _, doc_ids = _build_inverted_index(
        *_unpack_buckets(entries, _ENTRY_DTYPES)
    )
    doc_freqs, hot_idx = local_counts.copy(), hot.index.get_indexer(fingerprints)
    doc_freqs[hot_idx >= 0] = (
        hot["holders"].to_numpy()[hot_idx[hot_idx >= 0]] + _COUNT_SENTINEL
    )
    is_shared = doc_freqs > 1
    doc_ids = doc_ids[np.repeat(is_shared, local_counts)]
    doc_freqs, local_counts, hot_idx = (
        doc_freqs[is_shared],
        local_counts[is_shared],
        hot_idx[is_shared],
    )
    signatures = row_sums(mix64(doc_ids), lengths_to_offsets(local_counts))
    signatures[hot_idx >= 0] = mix64(hot["owner"].to_numpy()[hot_idx[hot_idx >= 0]])
    keys = (
        np.repeat(values, local_counts)
        for values in (doc_freqs, signatures.astype(np.uint32))
    )
    shared_counts = _sum_by_keys(np.ones(len(doc_ids), np.uint32), doc_ids, *keys)
    return pa.table(
        _pack_buckets(shared_counts[0] % _ID_MODULUS % n_buckets, *shared_counts)
    )


def _compute_prefix_signatures(
    tallies: pa.Table, sets: pa.Table, percent: int
) -> pa.Table:
    """Return the prefix signatures of each set that has enough shared shingles to reach the similarity threshold."""
    doc_ids, doc_freqs, signatures, counts = _unpack_buckets(tallies, _COUNT_DTYPES)
    set_idx = pd.Index(sets["doc_id"].to_numpy()).get_indexer(doc_ids)
    set_idx, doc_freqs, signatures, counts = _sum_by_keys(
        *(values[set_idx >= 0] for values in (counts, set_idx, doc_freqs, signatures))
    )
    sizes = sets["n_shingles"].to_numpy()
    cumulative_counts = lengths_to_offsets(counts.astype(np.int64))
    remaining_counts = (
        cumulative_counts[np.searchsorted(set_idx, set_idx, "right")]
        - cumulative_counts[:-1]
    )
    in_prefix = 100 * remaining_counts >= percent * sizes[set_idx]
    typicality = (
        np.bincount(set_idx, counts * np.log(doc_freqs % _COUNT_SENTINEL), len(sets))
        / sizes
    )
    signatures = (mix64(doc_freqs[in_prefix]) + signatures[in_prefix]).view(np.int64)
    runs = run_offsets(set_idx[in_prefix])
    candidate_idx = set_idx[in_prefix][runs[:-1]]
    passthrough_columns = (
        sets[name].to_numpy()[candidate_idx] for name in ("doc_id", "version", "copies")
    )
    return pa.table(
        make_record_batch(
            _PREFIX_SIGNATURES_SCHEMA,
            *passthrough_columns,
            typicality[candidate_idx],
            pa.LargeListArray.from_arrays(runs, signatures)
        )
    )


def find_neighbourhoods(
    docs: DataFrame,
    sets: DataFrame,
    frequent_shingles: DataFrame,
    shingle_words: int,
    percent: int,
) -> DataFrame:
    """Assign shingle sets to neighbourhoods, dropping sets that have no neighbours.

    `sets` has one representative document per distinct set, `docs` provides their `doc_id` and `text`, and
    `frequent_shingles` is the output of `find_frequent_shingles`.

    Returns `doc_id`, `version`, `copies`, `typicality` and the neighbourhood ID as `region`. A set's typicality
    increases with the document frequency of its shingles.
    """
    hot_bc = docs.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(frequent_shingles)
    )
    n_entries = sets.agg(F.sum(F.col("n_shingles") * F.col("n_rows"))).first()[0] or 1
    n_buckets = math.ceil(n_entries / BUCKET_SHINGLES)

    def assign_buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Bucket shingles by hash, except hot shingles, which are bucketed by document ID to avoid skew."""
        values, offsets = shingle_sets(batch["text"], shingle_words)
        doc_ids = batch["doc_id"].to_numpy()[offsets_to_row_indices(offsets)]
        fingerprints = values.astype(np.uint32)
        keys = (values >> np.uint64(32)).astype(np.uint32)
        is_hot = hot_bc.value.index.get_indexer(fingerprints) >= 0
        keys[is_hot] = doc_ids[is_hot] % _ID_MODULUS
        return keys % np.uint32(n_buckets), doc_ids, fingerprints

    shared_counts_df = (
        map_slices(
            docs.select("doc_id", "text"),
            lambda batches: _pack_buffered_slices(map(assign_buckets, batches)),
            _PACKED_BUCKETS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: apply_to_group(
                _count_shared_shingles, rows, hot_bc.value, n_buckets
            ),
            from_arrow_schema(_PACKED_BUCKETS_SCHEMA),
        )
    )
    bucketed_sets_df = sets.drop("digest").withColumn(
        "bucket", F.pmod("doc_id", F.lit(_ID_MODULUS)) % n_buckets
    )
    prefixes_df = stage(
        shared_counts_df.groupBy("bucket")
        .cogroup(bucketed_sets_df.groupBy("bucket"))
        .applyInArrow(
            lambda counts, bucket_sets: apply_to_group(
                _compute_prefix_signatures, counts, bucket_sets, percent
            ),
            from_arrow_schema(_PREFIX_SIGNATURES_SCHEMA),
        )
    )
    signatures_df = prefixes_df.select("doc_id", F.explode("kinds").alias("kind"))
    id_ranges_df = signatures_df.groupBy("kind").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    min_ids_df = stage(id_ranges_df.where("first < last").drop("last"))
    components_df = connected_components(
        signatures_df.join(min_ids_df, "kind"), "doc_id", "first"
    )
    roots_df = (
        components_df.select("component_id")
        .distinct()
        .select(F.col("component_id").alias("node"), "component_id")
    )
    return prefixes_df.drop("kinds").join(
        components_df.union(roots_df).toDF("doc_id", "region"), "doc_id"
    )
