"""Tests for the Jaccard join against a brute-force all-pairs reference. All texts are synthetic."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm import jaccard_join, neighbourhoods
from tabulark.llm.arrays import to_binary_array
from tabulark.llm.components import connected_components
from tabulark.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tabulark.llm.metric_join import LOAD_PER_SET, MEMBERS_SCHEMA, join_regions
from tabulark.llm.tasks import make_record_batch
from tabulark.llm.voronoi import JoinCriteria, Region, MetricSpace
from tabulark.llm.words import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_words,
    find_connected_components,
)
from tests.support import assert_rows_equal, make_df

DOC_SCHEMA = "doc_id bigint, text string"
FRAGMENTS = [*"aA É é\x00\n\x0b\x1c", "abcdefgh", " b "]


def get_shingles(text: str | None, shingle_size: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_jaccard_join(
    docs: list[tuple], shingle_size: int = 5, percent: int = 75
) -> list[tuple]:
    """Compare all pairs and return each document's id, shingle count, component id and link count."""
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in docs}
    neighbours = {
        left_id: [
            right_id
            for right_id, b in shingles.items()
            if right_id != left_id and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for left_id, a in shingles.items()
    }
    components = find_connected_components(
        shingles,
        (
            (left_id, right_id)
            for left_id in shingles
            for right_id in neighbours[left_id]
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], len(neighbours[doc_id]))
        for doc_id in shingles
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate overlapping windows, a tight and a loose cluster, templated texts, duplicates and unrelated texts."""
    rng = random.Random(seed)
    chain_words, tight_base, loose_base, template = (
        make_random_words(rng, count) for count in (700, 100, 60, 50)
    )

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        return [
            f"x{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(words)
        ]

    texts = [chain_words[start : start + 80] for start in rng.choices(range(620), k=90)]
    texts += [replace_random_words(tight_base, rng.randrange(3)) for _ in range(70)] + [
        loose_base
    ]
    texts += [replace_random_words(loose_base, rng.randrange(1, 4)) for _ in range(60)]
    texts += [
        template + make_random_words(rng, rng.randrange(4, 16)) for _ in range(50)
    ]
    texts += [make_random_words(rng, rng.randrange(12)) for _ in range(20)]
    texts += rng.choices(texts, k=20)
    return list(
        zip(
            rng.sample(range(-(10**12), 10**12), len(texts)),
            map(" ".join, texts),
            strict=True,
        )
    )


@settings(max_examples=200)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    values, offsets = shingle_sets(pa.array(["skipped", *texts])[1:], 3)
    hashed = [
        set(values[start:end]) for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    unhashed = [get_shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize("percent", [40, 75, 90, 100])
@pytest.mark.parametrize("count_links", [False, True])
def test_pivot_partitioning_matches_brute_force(percent, count_links):
    docs = list(
        enumerate(text for _, text in make_near_duplicate_corpus(percent) if text)
    )
    space = MetricSpace(
        shingle_sets(pa.array(text for _, text in docs), 5),
        JoinCriteria(percent, count_links),
    )
    all_indices = np.arange(len(docs))
    n_links = space.join(
        Region(all_indices, all_indices), np.zeros(len(docs)), np.ones_like(all_indices)
    )
    _, _, expected_components, expected_links = zip(
        *brute_force_jaccard_join(docs, percent=percent), strict=True
    )
    assert tuple(space.classes) == expected_components
    assert not count_links or tuple(n_links) == expected_links


def test_near_duplicate_cluster_needs_only_pivot_comparisons():
    base_text = " ".join(make_random_words(random.Random(0), 100))
    space = MetricSpace(
        shingle_sets(pa.array(f"{base_text} {i}" for i in range(500)), 5),
        JoinCriteria(75, False),
    )
    subregions = list(
        space.split(Region(np.arange(500), np.arange(500)), np.array([3, 77]))
    )
    assert not space.classes.any() and not any(
        len(region.seekers) * len(region.offers) for region in subregions
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_join_is_exact_when_regions_exceed_task_load(spark, monkeypatch, count_links):
    monkeypatch.setattr(neighbourhoods, "HOT_IN_CORPUS", 40)
    monkeypatch.setattr(neighbourhoods, "BUCKET_SHINGLES", 4000)
    docs = make_near_duplicate_corpus(1)
    docs_df = make_df(spark, DOC_SCHEMA, *docs).repartition(3)
    result_df = find_near_duplicates(
        docs_df, count_links=count_links, task_load=40 * LOAD_PER_SET
    ).drop("n_rows")
    assert_rows_equal(
        result_df,
        [row[: len(result_df.columns)] for row in brute_force_jaccard_join(docs)],
    )


def test_incidental_shared_phrases_do_not_merge_regions(spark, monkeypatch):
    rng, region_sizes = random.Random(3), []
    phrases, bodies = (
        [make_random_words(rng, count) for _ in range(30)] for count in (5, 80)
    )
    all_phrases_doc = [
        word for phrase in phrases for word in (*phrase, *make_random_words(rng, 20))
    ]
    texts = [
        all_phrases_doc,
        *bodies,
        *(body + phrase for body, phrase in zip(bodies, phrases, strict=True)),
    ]
    docs = list(enumerate(map(" ".join, texts)))

    def spy_join_regions(members_df, *args):
        region_sizes.extend(
            size for _, size in members_df.groupBy("region").count().collect()
        )
        return join_regions(members_df, *args)

    monkeypatch.setattr(jaccard_join, "join_regions", spy_join_regions)
    assert_rows_equal(
        find_near_duplicates(make_df(spark, DOC_SCHEMA, *docs)).drop("n_rows"),
        [row[:3] for row in brute_force_jaccard_join(docs)],
    )
    assert region_sizes == [2] * 30


def test_packed_entries_stay_compact_with_many_buckets():
    rng = np.random.default_rng(0)
    doc_ids = np.repeat(np.arange(2048) + 10**9, 512)
    buckets = rng.integers(1500, size=len(doc_ids))
    fingerprints = rng.integers(0, 2**32, len(doc_ids), np.uint32)
    packed = pa.table(neighbourhoods._pack_buckets(buckets, doc_ids, fingerprints))
    order = np.argsort(buckets, kind="stable")
    unpacked = neighbourhoods._unpack_buckets(packed, (np.int64, np.uint32))
    np.testing.assert_array_equal(unpacked, [doc_ids[order], fingerprints[order]])
    assert packed.nbytes < 4.7 * len(doc_ids)


def test_unsplittable_region_is_stored_once_per_join_side(spark):
    rng = random.Random(4)
    texts = [" ".join(make_random_words(rng, 40)) for _ in range(60)]
    shingles = shingle_sets(pa.array([*texts, *(f"{text} more" for text in texts)]), 5)
    ones = np.ones(120, np.int64)
    members = make_record_batch(
        MEMBERS_SCHEMA,
        ones,
        np.arange(120),
        ones,
        np.diff(shingles.offsets),
        ones,
        to_binary_array(*shingles),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("tabulark/shares-*"))
    links_df = join_regions(
        spark.createDataFrame(pa.table(members)),
        JoinCriteria(75, True),
        20 * LOAD_PER_SET,
    )
    result_df = links_df.groupBy("doc_id").agg({"linked_to": "min", "n_links": "sum"})
    assert_rows_equal(
        result_df.select("doc_id", "min(linked_to)", "sum(n_links)"),
        [(doc_id, doc_id % 60, 1) for doc_id in range(120)],
    )
    (new_dir,) = set(checkpoint_dir.glob("tabulark/shares-*")) - existing_dirs
    assert (
        spark.read.parquet(str(new_dir))
        .groupBy("doc_id", "seeks")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_inclusive_threshold(spark):
    boundary_docs = [
        (20, "a b c d e f g"),
        (21, "A B C D E F G H"),
        (22, "a b c d e f"),
        (23, "A"),
        (24, "a a"),
    ]
    docs = [*enumerate(EDGE_CASE_TEXTS), *boundary_docs]
    rows = [
        (*row, "clash", "clash") for row in (*docs, docs[-1], (None, "a"), (None, "a"))
    ]
    docs_df = make_df(
        spark, f"{DOC_SCHEMA}, version string, component_id string", *rows
    )
    result_df = find_near_duplicates(docs_df).drop("n_rows")
    assert_rows_equal(
        result_df,
        [
            *(row[:3] for row in brute_force_jaccard_join(docs)),
            (None, 1, None),
            (None, 1, None),
        ],
    )
    assert_rows_equal(
        result_df.filter("doc_id != component_id"), [(21, 4, 20), (23, 1, 4)]
    )


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    expected = [("x", 1, "a b"), ("y", 3, None), ("z", 4, None), ("w", None, "a b")]
    docs_df = make_df(
        spark,
        "`row.x` string, doc_id int, text string",
        *expected,
        expected[0],
        ("v", 2, "A  b"),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduplicated_df, expected)


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((leaf, 999) for leaf in range(100, 200)),
        (7, 7),
        (500, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", *edges), "a", "b"
    )
    assert_rows_equal(
        result_df,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )
