"""Tests for BPE, token files and sequence packing against the tokenizers library and brute-force references."""

import json
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tabulark.errors import InvalidRequestError
from tabulark.llm import packing
from tabulark.llm.arrays import lengths_to_offsets
from tabulark.llm.bpe import (
    TrieEncoder,
    bpe_decode,
    bpe_encode,
    trie_branches,
    trie_encoder,
)
from tabulark.llm.shards import shard_number
from tabulark.llm.token_files import read_token_files, write_token_files
from tabulark.llm.tokenizing import library_encoder, read_tokenizer
from tabulark.llm.varint import decode_rows, encode_rows
from tests.llm.support import EDGE_CASE_TEXTS, make_random_words, unpack_token_ids
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, make_df

FRAGMENTS = [
    *"  \n\n\t\r'.,!=-0aasTé  　世📚\x1c",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module", params=[trie_encoder, library_encoder])
def encoder(request):
    return request.param(read_tokenizer())


@pytest.fixture
def other_tokenizer(tmp_path) -> str:
    """Return the path of a lowercasing tokenizer, whose tokens do not round-trip to the original text."""
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "Lowercase"}})
    )
    return str(path)


@pytest.fixture
def docs() -> list[tuple]:
    """Return edge-case and regular synthetic documents sorted by non-contiguous id, including a duplicate row."""
    rng = random.Random(0)
    sentences = (
        " ".join(make_random_words(rng, rng.randrange(1, 9))) + "." for _ in range(3000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(next(sentences) for _ in range(rng.randrange(30)))
            for _ in range(100)
        ),
    ]
    rows = list(
        zip(
            [None, *sorted(rng.sample(range(-(10**15), 10**15), len(texts) - 1))],
            texts,
            strict=True,
        )
    )
    return [*rows, rows[-1]]


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none(),
        max_size=5,
    )
)
def test_encoders_match_library_token_ids(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        [*ids_of(text), 2] for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_library_for_random_merges(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 14:
        pair = tuple(
            rng.choices([token for token in vocabulary if len(token) < 4], k=2)
        )
        if "".join(pair) not in vocabulary:
            vocabulary["".join(pair)] = len(vocabulary)
            merges.append(pair)
    words = [
        "".join(letters).encode()
        for size in range(1, 10)
        for letters in product("ab", repeat=size)
    ]
    encoded = TrieEncoder(
        {"model": {"vocab": vocabulary, "merges": merges}, "added_tokens": []}
    ).encode_words(words)
    model = models.BPE(vocabulary, merges)
    assert all(
        unpack_token_ids(encoded[word])
        == [token.id for token in model.tokenize(word.decode())]
        for word in words
    )


def test_shared_prefixes_are_traversed_once():
    branches = trie_branches([b"tea", b"to", b"team", b"tea", b"ten"])
    assert [word[prefix_length:] for prefix_length, word in branches] == [
        b"tea",
        b"m",
        b"n",
        b"o",
    ]


def test_bpe_round_trips_edge_case_texts(spark, ids_of, docs):
    encoded_df = bpe_encode(make_df(spark, "token_ids bigint, text string", *docs))
    actual = collect_rows(
        bpe_decode(encoded_df).select("token_ids", "n_tokens", "decoded")
    )
    expected = [(ids_of(text), len(ids_of(text)), text or "") for _, text in docs]
    assert [(unpack_token_ids(ids), *rest) for ids, *rest in actual] == expected


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer):
    id_lists = [
        *np.random.default_rng(0).integers(0, 300, (200, 9)).tolist(),
        [50_256, 60_000, 7],
    ]
    packed = [(np.array(ids, "<u4").tobytes(),) for ids in id_lists]
    actual = collect_rows(
        bpe_decode(make_df(spark, "token_ids binary", *packed, (None,))).select(
            "decoded"
        )
    )
    assert actual == [
        (tokenizer.decode(ids, skip_special_tokens=False),) for ids in [*id_lists, []]
    ]


def test_normalizing_tokenizer_works_with_library_encoder_but_not_trie(
    spark, other_tokenizer
):
    ids, _ = library_encoder(read_tokenizer(other_tokenizer)).encode(
        pa.array(["İ Two  WORDS."])
    )
    assert (
        ids.tolist() == Tokenizer.from_file(other_tokenizer).encode("İ Two  WORDS.").ids
    )
    with pytest.raises(InvalidRequestError):
        bpe_encode(make_df(spark, "text string"), other_tokenizer)


@given(
    rows=st.lists(
        st.lists(
            st.integers(0, 2**32 - 1)
            | st.sampled_from([255, 256, 2**16, 2**24 - 1, 2**24])
        )
    )
)
def test_varint_round_trip(rows):
    lengths = np.array([len(row) for row in rows], np.int64)
    values = sum(rows, [])
    encoded = encode_rows(np.array(values, np.uint32), lengths_to_offsets(lengths))
    assert decode_rows(encoded.control, encoded.data, lengths).tolist() == values


def test_varint_stores_control_and_data_bytes_separately():
    encoded = encode_rows(
        np.array([7, 0x0102, 0x010203, 0x01020304, 9], np.uint32), np.array([0, 5])
    )
    assert encoded.control.tolist() == [0b11100100, 0]
    assert encoded.data.tolist() == [7, 2, 1, 3, 2, 1, 4, 3, 2, 1, 9, 0, 0, 0]


def test_token_files_contain_all_documents_in_order(spark, tmp_path, ids_of, docs):
    path = str(tmp_path / "tokens [1]")
    docs_df = make_df(
        spark, "doc_id bigint, text string, shard int", *((*row, 0) for row in docs)
    ).repartition(3)
    assert write_token_files(docs_df, path, end_id=2, shard_tokens=4000).count() > 2
    expected_ids = [[*ids_of(text), 2] for _, text in docs]
    actual = sorted(collect_rows(read_token_files(spark, path)), key=lambda row: row[1])
    assert [
        (doc_id, start, size, unpack_token_ids(ids))
        for doc_id, start, size, ids in actual
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(
            docs,
            accumulate(map(len, expected_ids), initial=0),
            expected_ids,
            strict=False,
        )
    ]
    token_counts = Counter(sum(expected_ids, []))
    assert unpack_token_ids(Path(path, "ranks.bin").read_bytes()) == sorted(
        range(50_257), key=lambda token: -token_counts[token]
    )


@given(
    steps=st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9
    )
)
def test_optimal_cuts_match_brute_force_minimum_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalty_by_position = dict(
        zip(positions, [0, *(penalty for _, penalty in steps)], strict=True)
    )

    def compute_cost(cuts) -> float:
        return sum(
            10 - (b - a) + penalty_by_position[b] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    candidates = (
        (0, *cuts, positions[-1])
        for n in range(len(steps))
        for cuts in combinations(positions[1:-1], n)
    )
    assert compute_cost(
        packing.find_optimal_cuts(positions, list(penalty_by_position.values()), 10)
    ) == min(map(compute_cost, candidates))


def test_packing_preserves_all_tokens_in_order_regardless_of_partitioning(
    spark, monkeypatch, ids_of, docs
):
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 6000)
    docs_df = make_df(
        spark, "doc_id bigint, text string, shard int", *((*row, 0) for row in docs)
    )
    packed_df = packing.pack_sequences(
        docs_df, end_id=1, window=256, shard_bytes=20_000
    )
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    sequence_lengths = defaultdict(int)
    rebuilt_docs = []
    for segment in segments:
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.offset, segment.start) == (
            sequence_lengths[segment.sequence_id],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(segment.token_ids))
        sequence_lengths[segment.sequence_id] += segment.length
    assert rebuilt_docs == [
        (doc_id, len(ids_of(text)) + 1, [*ids_of(text), 1]) for doc_id, text in docs
    ]
    assert max(sequence_lengths.values()) <= 256 and sum(
        sequence_lengths.values()
    ) > 0.92 * 256 * len(sequence_lengths)
    prose_doc_ids = {doc_id for doc_id, _ in docs[len(EDGE_CASE_TEXTS) :]}
    assert {
        unpack_token_ids(segment.token_ids)[-1]
        for segment in segments
        if segment.doc_id in prose_doc_ids
    } == {1, *ids_of(".")}
    assert_rows_equal(
        packing.pack_sequences(
            docs_df.repartition(5), end_id=1, window=256, shard_bytes=20_000
        ),
        packed_df,
    )


def test_document_is_not_split_unless_it_reduces_sequence_count(spark):
    docs_df = make_df(
        spark, "doc_id int, text string", (1, "a. b. c."), (2, "d. e. f.")
    )
    assert_rows_equal(
        packing.pack_sequences(docs_df, 1, window=10).select("doc_id", "length"),
        [(1, 7), (2, 7)],
    )


def test_assigns_shards_without_python_udfs(spark):
    doc_ids = [-(2**63), *range(-2, 20), 2**63 - 1]
    all_bounds = [
        np.array(bounds, np.int64)
        for bounds in ([], [5], [0, 3, 3, 9], range(15), [-(2**63), 2**63 - 1])
    ]
    docs_df = make_df(spark, "doc_id bigint", (None,), *zip(doc_ids))
    result_df = docs_df.select(
        "doc_id",
        *(
            shard_number(docs_df.doc_id, b).alias(f"n{i}")
            for i, b in enumerate(all_bounds)
        ),
    )
    expected = [
        (doc_id, *(int((bounds <= doc_id).sum()) for bounds in all_bounds))
        for doc_id in doc_ids
    ]
    assert_rows_equal(result_df, [(None, 0, 0, 0, 0, 0), *expected])
    assert "Python" not in get_physical_plan(result_df)
