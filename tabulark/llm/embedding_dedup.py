"""Exact near-duplicate detection for embeddings, using tiled int8 dot products with a per-vector error bound.

Let u and v be unit vectors, and u' and v' their quantised forms, with quantisation errors e and f. Then

    u.v - u'.v' = (u - u').v + u'.(v - v') <= e + (1 + e) f,

so a pair can be safely pruned if its quantised dot product is below the threshold by more than this bound.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulark.errors import InvalidRequestError
from tabulark.frames import get_parallelism
from tabulark.llm.arrays import to_binary_array, flatten_bytes
from tabulark.llm.components import connected_components, union_components
from tabulark.llm.tasks import make_record_batch, map_slices
from tabulark.sources.storage import stage

BLOCK_VECTORS = 2**16
BLOCK_COMPONENTS = 2**22
# Sized so that a tile of dot products fits in a single core's cache.
TILE_ROWS = 256
TILE_COLUMNS = 1024

# Allows for rounding error in the bound itself, which is partly computed in single precision.
_TOLERANCE = 1e-5
_BLOCK_PAIR_KEYS = ("dimensions", "low", "high")
_VECTOR_KEY_FIELDS = {
    "vec_id": pa.int64(),
    "dimensions": pa.int32(),
    "block": pa.int64(),
}
_QUANTISED_SCHEMA = pa.schema(
    _VECTOR_KEY_FIELDS
    | {"codes": pa.binary(), "scale": pa.float64(), "error": pa.float64()}
)
_CANDIDATES_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "low": pa.int64(), "high": pa.int64()}
)
_LINKS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "linked_to": pa.int64(), "n_links": pa.int64()}
)


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as `scales` times int8 `codes`, with the L2 norm of each residual in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


class Tile(NamedTuple):
    """Vector indices and a mask of their candidate pairs. Every row and column has at least one candidate."""

    rows: np.ndarray
    columns: np.ndarray
    mask: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise each row and quantise it to 255 levels with a per-row scale. Rows must be non-zero."""
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(normalised).max(axis=1) / 127
    codes = np.rint(normalised / scales[:, None])
    return QuantisedVectors(
        codes.astype(np.int8),
        scales,
        np.linalg.norm(normalised - codes * scales[:, None], axis=1),
    )


def find_candidate_pairs(
    vectors: QuantisedVectors, n_low: int, threshold: float
) -> Iterator[Tile]:
    """Yield tiles of candidate pairs whose cosine similarity may reach `threshold`.

    The first `n_low` vectors are compared with the remaining ones. If none remain, they are self-joined, with each
    pair considered once.
    """
    codes, scales, errors = vectors
    # Dot products of int8 values are integers, so BLAS computes them exactly as long as they fit in the mantissa.
    dtype = np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
    codes, column_scales, is_self_join = (
        codes.astype(dtype),
        scales.astype(dtype),
        n_low == len(codes),
    )
    for row_start in range(0, n_low, TILE_ROWS):
        row_slice = slice(row_start, min(row_start + TILE_ROWS, n_low))
        cutoffs = threshold - _TOLERANCE - errors[row_slice]
        for col_start in range(
            row_start if is_self_join else n_low, len(codes), TILE_COLUMNS
        ):
            col_slice = slice(col_start, col_start + TILE_COLUMNS)
            products = codes[row_slice] @ codes[col_slice].T
            products *= column_scales[col_slice]
            if col_start == row_start:
                products[np.tril_indices(len(products))] = -np.inf
            is_candidate = (
                products.max(axis=1) * scales[row_slice]
                + (1 + errors[row_slice]) * errors[col_slice].max()
                >= cutoffs
            )
            if is_candidate.any():
                rows = row_start + np.flatnonzero(is_candidate)
                bounds = (
                    products[is_candidate] * scales[rows, None]
                    + (1 + errors[rows, None]) * errors[col_slice]
                )
                mask = bounds >= cutoffs[is_candidate, None]
                row_mask = mask.any(axis=1)
                col_mask = mask.any(axis=0)
                yield Tile(
                    rows[row_mask],
                    col_start + np.flatnonzero(col_mask),
                    mask[row_mask][:, col_mask],
                )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    values = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _verify_tile(
    vectors: np.ndarray, squared_norms: np.ndarray, tile: Tile, threshold: float
) -> np.ndarray:
    """Return the mask of candidate pairs that reach `threshold` in full precision. Dense tiles use BLAS."""
    rows, columns, mask = tile
    if mask.sum() > 4 * len(columns):
        products = vectors[rows] @ vectors[columns].T
    else:
        products, (row_idx, col_idx) = np.zeros(mask.shape), np.nonzero(mask)
        products[row_idx, col_idx] = np.einsum(
            "ij,ij->i", vectors[rows[row_idx]], vectors[columns[col_idx]]
        )
    return mask & (
        products / np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
        >= threshold
    )


def _quantise_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimensions in batch["dimensions"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
            codes, scales, errors = quantise(_to_scaled_matrix(rows["embedding"]))
            packed_codes = to_binary_array(
                codes.ravel(), np.arange(len(rows) + 1) * dimensions
            )
            yield make_record_batch(
                _QUANTISED_SCHEMA,
                *(rows[name] for name in _VECTOR_KEY_FIELDS),
                packed_codes,
                scales,
                errors
            )


def _sort_block_pair(block_pair: pa.Table) -> tuple[pa.Table, int]:
    """Return the vectors sorted by block and id, and the size of the lower block (0 if either block is empty)."""
    n_low, n_high = (
        pc.sum(pc.equal(block_pair["block"], block_pair[side])).as_py()
        for side in ("low", "high")
    )
    return block_pair.sort_by([("block", "ascending"), ("vec_id", "ascending")]), (
        n_low if n_high else 0
    )


def _screen_block_pair(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the vectors that belong to at least one candidate pair within the block pair."""
    block_pair, n_low = _sort_block_pair(block_pair)
    codes = (
        flatten_bytes(block_pair["codes"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(block_pair), -1)
    )
    quantised = QuantisedVectors(
        codes, block_pair["scale"].to_numpy(), block_pair["error"].to_numpy()
    )
    is_candidate = np.zeros(len(block_pair), bool)
    for tile in find_candidate_pairs(quantised, n_low, threshold):
        is_candidate[tile.rows] = is_candidate[tile.columns] = True
    return (
        block_pair.select(_CANDIDATES_SCHEMA.names)
        .filter(is_candidate)
        .cast(_CANDIDATES_SCHEMA)
    )


def _verify_block_pair(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Verify a block pair's candidates in full precision and return one row per linked vector.

    Each row holds the smallest id in the vector's local connected component and its link count, which includes the
    exact duplicates of its neighbours.
    """
    block_pair, n_low = _sort_block_pair(block_pair)
    ids = block_pair["vec_id"].to_numpy()
    copies = block_pair["copies"].to_numpy()
    vectors = _to_scaled_matrix(block_pair["embedding"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    labels = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for tile in find_candidate_pairs(quantise(vectors), n_low, threshold):
        is_linked = _verify_tile(vectors, squared_norms, tile, threshold)
        row_ranks = ranks[tile.rows]
        col_ranks = ranks[tile.columns]
        n_links[row_ranks] += is_linked @ copies[tile.columns]
        n_links[col_ranks] += copies[tile.rows] @ is_linked
        row_idx, col_idx = np.nonzero(
            is_linked & (labels[row_ranks, None] != labels[col_ranks])
        )
        union_components(labels, row_ranks[row_idx], col_ranks[col_idx])
    return pa.table(
        make_record_batch(
            _LINKS_SCHEMA, sorted_ids, sorted_ids[labels], n_links
        ).filter(n_links > 0)
    )


def _choose_block_count(vectors_df: DataFrame, block_vectors: int) -> int:
    """Return the smallest block count at which blocks fit in a task and every core gets a block pair.

    Codes are shuffled once per block, so fewer blocks mean a smaller shuffle.
    """
    n_vectors, n_elements = vectors_df.agg(F.count("*"), F.sum("dimensions")).first()
    blocks_for_parallelism = min(
        math.sqrt(2 * get_parallelism(vectors_df)), n_vectors / TILE_COLUMNS
    )
    return math.ceil(
        max(
            1,
            blocks_for_parallelism,
            n_vectors / block_vectors,
            (n_elements or 0) / BLOCK_COMPONENTS,
        )
    )


def _links(distinct_df: DataFrame, threshold: float, block_vectors: int) -> DataFrame:
    """Partition the valid, distinct vectors into blocks and return the `_verify_block_pair` results for every pair."""
    vectors_df = distinct_df.select(
        "vec_id", "copies", "embedding", F.size("embedding").alias("dimensions")
    )
    n_blocks = _choose_block_count(vectors_df, block_vectors)
    partitioned_df = vectors_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    )
    candidates_df = (
        map_slices(partitioned_df, _quantise_rows, _QUANTISED_SCHEMA)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy(*_BLOCK_PAIR_KEYS)
        .applyInArrow(
            lambda block_pair: _screen_block_pair(block_pair, threshold),
            from_arrow_schema(_CANDIDATES_SCHEMA),
        )
    )
    return stage(
        candidates_df.join(partitioned_df, "vec_id")
        .groupBy(*_BLOCK_PAIR_KEYS)
        .applyInArrow(
            lambda block_pair: _verify_block_pair(block_pair, threshold),
            from_arrow_schema(_LINKS_SCHEMA),
        )
    )


def find_embedding_duplicates(
    vectors_df: DataFrame, threshold: float = 0.95, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Link all `embedding` values whose double-precision cosine similarity is at least `threshold`.

    Returns one row per `vec_id` with its number of links to other vectors (`n_links`), the smallest id in its
    connected component (`component_id`), and whether it has that smallest id (`kept`).

    Exact duplicates are identified by a 128-bit hash, counted before the shuffle and then treated as one vector.
    Vectors are hash-partitioned into blocks by id, so near-duplicate clusters are spread evenly. Every block pair is
    screened using int8 codes, and only the candidates are verified in full precision. Tasks emit one row per vector
    rather than per pair. The search is exact, so the number of dot products is quadratic in the number of distinct
    vectors.

    Vectors that are null, empty, all zero or contain a null or non-finite element are invalid and never linked.
    Vectors of different dimensions are never linked to each other. Rows that share an id are deduplicated to their
    greatest valid vector. Rows with a null id are kept, with no links and a null component. Empty input produces empty
    output. Other columns are ignored.
    """
    if block_vectors < 1 or not -1 <= threshold <= 1:
        raise InvalidRequestError(
            "bad_similarity",
            "a block needs at least one vector, and the cosine must be from -1 to 1",
        )
    input_df = vectors_df.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_embedding = F.when(
        is_finite & F.exists("embedding", lambda value: value != 0), F.col("embedding")
    )
    hashed_df = stage(
        input_df.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max(valid_embedding).alias("embedding"))
        .withColumn(
            "digest",
            F.array(*(F.xxhash64(F.lit(seed), "embedding") for seed in range(2))),
        )
    )
    distinct_df = stage(
        hashed_df.where("embedding IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("embedding"),
        )
    )
    links_df = _links(distinct_df, threshold, block_vectors)
    components_df = connected_components(
        links_df, "vec_id", "linked_to"
    ).withColumnRenamed("node", "vec_id")
    digest_components_df = stage(
        distinct_df.selectExpr(
            "vec_id", "digest", "copies - 1 AS n_links", "vec_id AS component_id"
        )
        .unionByName(links_df.drop("linked_to"), allowMissingColumns=True)
        .unionByName(components_df, allowMissingColumns=True)
        .groupBy("vec_id")
        .agg(F.max("digest"), F.sum("n_links"), F.min("component_id"))
        .drop("vec_id")
        .toDF("digest", "n_links", "component_id")
    )
    return (
        hashed_df.join(digest_components_df, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .unionByName(
            input_df.where("vec_id IS NULL").selectExpr(
                "vec_id", "0L AS n_links", "vec_id AS component_id"
            )
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
