import numpy as np
import pytest

from tabulark.errors import InvalidRequestError
from tabulark.llm.embedding_dedup import (
    find_embedding_duplicates,
    find_candidate_pairs,
    quantise,
)
from tests.llm.support import find_connected_components
from tests.support import INF, NAN, assert_rows_equal, make_df


def make_clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate clusters with cosine similarities around 0.95. A third of the rows are duplicates of one vector."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_t(2, (12, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    samples = centroids[rng.integers(12, size=400)] + rng.normal(
        0, 0.24 / dimensions**0.5, (400, dimensions)
    )
    return rng.permutation(np.vstack([samples, np.tile(samples[0], (200, 1))]))


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_candidate_pairs_have_full_recall_and_bounded_error(dimensions):
    vectors = make_clustered_vectors(dimensions)
    quantised = quantise(vectors)
    is_candidate = np.zeros((600, 600), bool)
    for rows, columns, mask in find_candidate_pairs(quantised, 600, 0.95):
        is_candidate[np.ix_(rows, columns)] = mask
    assert (
        is_candidate[np.triu(compute_cosine_similarities(vectors) >= 0.95, 1)].all()
        and not np.tril(is_candidate).any()
    )
    assert (
        compute_cosine_similarities(vectors)[is_candidate].min()
        > 0.95 - 5 * quantised.errors.max()
    )


@pytest.mark.parametrize("n_low", [300, 2400])
def test_tiles_cover_each_pair_in_large_blocks_exactly_once(n_low):
    pair_counts = np.zeros((2400, 2400), int)
    expected = np.triu(np.ones((2400, 2400), int), 1)
    for rows, columns, mask in find_candidate_pairs(
        quantise(np.ones((2400, 3))), n_low, 0.95
    ):
        pair_counts[np.ix_(rows, columns)] += mask
    if n_low < 2400:
        expected[n_low:] = expected[:, :n_low] = 0
    assert np.array_equal(pair_counts, expected)


@pytest.mark.parametrize("block_vectors", [70, 1000])
def test_link_counts_and_components_match_brute_force(spark, block_vectors):
    vectors = make_clustered_vectors(32).astype(np.float32)
    adjacency = compute_cosine_similarities(vectors.astype(float)) >= 0.95
    component_ids = find_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    df = make_df(
        spark, "vec_id bigint, embedding array<float>", *enumerate(vectors.tolist())
    )
    assert_rows_equal(
        find_embedding_duplicates(df, block_vectors=block_vectors),
        [
            (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
            for i in range(600)
        ],
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid = list(
        enumerate(
            [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2, start=10
        )
    )
    valid = [
        (1, [1e-200, 1e-200]),
        (2, [1e200, 1e200]),
        (2, [1e200, 1e200]),
        (3, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    df = make_df(
        spark,
        "vec_id int, embedding array<double>, block int",
        *((*row, 0) for row in invalid + valid),
    )
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    assert_rows_equal(
        find_embedding_duplicates(df, block_vectors=1),
        expected + [(i, 0, i, True) for i, _ in invalid],
    )


def test_exact_duplicates_skip_pairwise_comparison(spark):
    # Comparing all pairs would take 45 billion dot products. The first two vectors have a cosine similarity of 0.97.
    df = spark.range(300_000).selectExpr(
        "id AS vec_id", "array(4D, array(0D, 1D, 9D)[int(id % 3)]) AS embedding"
    )
    actual = (
        find_embedding_duplicates(df).groupBy("n_links", "component_id", "kept").count()
    )
    expected = [
        (199_999, 0, True, 1),
        (199_999, 0, False, 199_999),
        (99_999, 2, True, 1),
        (99_999, 2, False, 99_999),
    ]
    assert_rows_equal(actual, expected)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(InvalidRequestError):
        find_embedding_duplicates(
            make_df(spark, "vec_id int, embedding array<double>"), threshold=95
        )
