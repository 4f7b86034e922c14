"""Byte-level BPE encoding by depth-first traversal of a trie of distinct words, and decoding by table lookup.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. Storing one state per trie node
(the last token of its prefix) therefore determines every word's encoding, and words with a common prefix share states.
"""

import json
import math
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from tabulark.errors import InvalidRequestError
from tabulark.functions.columns import column
from tabulark.llm.arrays import to_binary_array, flatten_bytes, flatten_items
from tabulark.llm.tasks import WorkerSingleton, with_computed_columns
from tabulark.llm.tokenizing import (
    TOKEN_ID,
    PieceEncoder,
    is_byte_level,
    read_tokenizer,
    token_bytes,
)

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_CACHED_PAIRS = 2**18

_ENCODED_SCHEMA = pa.schema({"token_ids": pa.binary(), "n_tokens": pa.int64()})


def trie_branches(words: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Traverse the trie of distinct `words` depth-first, yielding (branch depth, word) for each word.

    Words are visited in sorted order, so each adds nodes only below its common prefix with the previous word.
    """
    prev_word = b""
    for word in sorted(set(words)):
        depth = 0
        for prev_byte, byte in zip(prev_word, word, strict=False):
            if prev_byte != byte:
                break
            depth += 1
        yield depth, word
        prev_word = word


class TrieEncoder:
    """Trie-based BPE encoder, equivalent to applying the merges in rank order."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        bytes_by_id = token_bytes(spec)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._width = [len(token) for token in bytes_by_id]
        self._rank_of_pair = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._parts: dict[int, tuple[int, int]] = {}
        self._formed_at = {
            token: -1 for token in vocabulary.values() if self._width[token] == 1
        }
        for (left, right), rank in self._rank_of_pair.items():
            # A token is reachable only if encoding its own bytes produces that token.
            if (
                left in self._formed_at
                and right in self._formed_at
                and self._stay_apart(left, right, rank)
            ):
                token = vocabulary["".join(merges[rank])]
                self._parts[token], self._formed_at[token] = (left, right), rank
        # Index every token prefix. Prefixes that are not tokens themselves map to -1.
        self._token_of = {
            bytes_by_id[token][:end]: -1
            for token in self._formed_at
            for end in range(self._width[token])
        }
        self._token_of.update((bytes_by_id[token], token) for token in self._formed_at)
        self._may_follow = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked below `rank_limit` joins the two tokens or the subtokens at their boundary."""
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            if self._formed_at[left] > self._formed_at[right]:
                rank_limit = self._formed_at[left]
                left = self._parts[left][1]
            elif right in self._parts:
                # Merges of equal rank are applied left to right.
                rank_limit = self._formed_at[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Map each distinct word to its packed token ids."""
        prefix_to_token = self._token_of
        is_valid_pair = self._may_follow
        token_lengths = self._width
        # For each depth of the current path: the last token and the start of the longest suffix that is a token prefix.
        last_tokens, suffix_starts = [-1], [0]
        encodings = {}
        for branch_depth, word in trie_branches(words):
            del last_tokens[branch_depth + 1 :], suffix_starts[branch_depth + 1 :]
            suffix_start = suffix_starts[branch_depth]
            for depth in range(branch_depth + 1, len(word) + 1):
                while (token := prefix_to_token.get(word[suffix_start:depth])) is None:
                    suffix_start += 1
                start = suffix_start
                while token < 0 or (
                    start and not is_valid_pair(last_tokens[start], token)
                ):
                    start += 1
                    if start == depth:
                        raise ValueError(
                            "the tokenizer merges a token before the merge that forms it"
                        )
                    token = prefix_to_token.get(word[start:depth], -1)
                last_tokens.append(token)
                suffix_starts.append(suffix_start)
            ids, depth = [], len(word)
            while depth:
                ids.append(last_tokens[depth])
                depth -= token_lengths[ids[-1]]
            encodings[word] = struct.pack(f"<{len(ids)}I", *ids[::-1])
        return encodings


def trie_encoder(tokenizer_json: str) -> PieceEncoder:
    """Build a text encoder that maps added tokens directly to ids and encodes the remaining words with the trie."""
    spec = json.loads(tokenizer_json)
    trie = TrieEncoder(spec)
    added_tokens = {
        token["content"]: struct.pack("<I", token["id"])
        for token in spec["added_tokens"]
    }
    added_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    find_words = regex.compile(WORD_PATTERN).findall
    pre_tokenize = pre_tokenizers.Split(
        Regex(WORD_PATTERN), "isolated"
    ).pre_tokenize_str

    def split_words(text: str) -> list[bytes]:
        # Regex engines disagree on recently added Unicode letters, so use the tokenizer's engine for unusual text.
        is_plain = text.isascii() or text.strip().isprintable()
        return [
            word.encode()
            for word in (
                find_words(text)
                if is_plain
                else (word for word, _ in pre_tokenize(text))
            )
        ]

    def split_piece(piece: bytes) -> list[bytes | str]:
        """Split a piece into words (as bytes) and added tokens (as strings)."""
        spans = added_pattern.split(piece.decode())
        return [
            part
            for span in spans
            for part in ([span] if span in added_tokens else split_words(span))
        ]

    def encode_pieces(pieces: list[bytes]) -> list[bytes]:
        piece_parts = [split_piece(piece) for piece in pieces]
        encodings = trie.encode_words(
            part for parts in piece_parts for part in parts if isinstance(part, bytes)
        )
        encodings.update(added_tokens)
        return [b"".join(map(encodings.__getitem__, parts)) for parts in piece_parts]

    return PieceEncoder(spec, encode_pieces)


def _read_byte_level_tokenizer(path: str | None) -> str:
    tokenizer_json = read_tokenizer(path)
    if not is_byte_level(json.loads(tokenizer_json)):
        raise InvalidRequestError(
            "bad_tokenizer", "only plain byte-level BPE tokenizers are supported"
        )
    return tokenizer_json


def _build_decode_table(tokenizer_json: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final empty entry for unknown ids."""
    return pa.array([*token_bytes(json.loads(tokenizer_json)), b""], pa.large_binary())


def _decode(decode_table: pa.Array, packed: pa.Array) -> list[str]:
    ids, offsets = flatten_items(packed, TOKEN_ID)
    data, token_offsets = flatten_bytes(
        decode_table.take(np.minimum(ids, len(decode_table) - 1))
    )
    return [
        text.decode(errors="replace")
        for text in to_binary_array(data, token_offsets[offsets]).to_pylist()
    ]


def bpe_encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text_column: str = "text",
    decoded: str | None = None,
) -> DataFrame:
    """Tokenize `docs`, adding `token_ids` (packed as little-endian uint32) and the token count `n_tokens`.

    The ids match the tokenizers library: no special tokens are inserted, but any in the text are mapped to their ids.
    Set `decoded` to a column name to also get the `bpe_decode` result without a second Python worker per task.

    Rows are encoded independently, without truncation or a shuffle. Null or empty text produces no ids, duplicate rows
    are preserved, and existing columns with the output names are overwritten.
    """
    spark = docs.sparkSession
    tokenizer_json = _read_byte_level_tokenizer(tokenizer_path)
    encoder, decode_table = (
        WorkerSingleton(spark, build, tokenizer_json)
        for build in (trie_encoder, _build_decode_table)
    )

    def encode(texts: pa.Array) -> list:
        ids, offsets = encoder.get().encode(texts)
        packed = to_binary_array(ids, offsets)
        return [
            packed,
            np.diff(offsets),
            *([_decode(decode_table.get(), packed)] if decoded else []),
        ]

    schema = (
        _ENCODED_SCHEMA.append(pa.field(decoded, pa.string()))
        if decoded
        else _ENCODED_SCHEMA
    )
    return with_computed_columns(docs, [column(text_column)], encode, schema)


def bpe_decode(
    df: DataFrame,
    tokenizer_path: str | None = None,
    ids_column: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode packed token ids, including special tokens, into the text column `output`.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_table = WorkerSingleton(
        df.sparkSession, _build_decode_table, _read_byte_level_tokenizer(tokenizer_path)
    )
    schema = pa.schema({output: pa.string()})
    return with_computed_columns(
        df,
        [column(ids_column)],
        lambda packed: [_decode(decode_table.get(), packed)],
        schema,
    )
