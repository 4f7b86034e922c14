"""Batch tokenisation with caching to avoid re-encoding repeated words."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabulark.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_items,
    lengths_to_offsets,
    mix64,
)
from tabulark.llm.words import hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")
CACHE_SLOTS = 2**22
CACHE_BYTES = 2**25
MAX_CACHED_PIECE_BYTES = 32
PIECES_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. Defaults to `DEFAULT_TOKENIZER` under `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def is_byte_level(spec: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which is lossless and never merges across words."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
        and all(chr(code_point) in model["vocab"] for code_point in _unicode_to_bytes())
    )


def _unicode_to_bytes() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable, strict=True)) | dict(
        enumerate(non_printable, start=256)
    )


def token_bytes(spec: dict) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level tokenizer, indexed by token id."""
    byte_decoder = _unicode_to_bytes()
    added_tokens = {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    id_to_bytes = added_tokens | {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in spec["model"]["vocab"].items()
        if token_id not in added_tokens
    }
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _allocate_cache_array() -> pa.Array:
    """Allocate a binary array with one empty row and `CACHE_BYTES` of capacity. Memory is only committed on write."""
    buffers = [pa.py_buffer(np.zeros(CACHE_BYTES // 4 + 2, np.int32)) for _ in range(2)]
    return pa.Array.from_buffers(pa.binary(), 1, [None, *buffers])


def _append_in_place(rows: pa.Array, new_rows: pa.Array) -> pa.Array:
    """Append `new_rows` to the existing buffers of `rows`; copying would temporarily double memory usage."""
    (data, offsets), (_, offsets_buffer, data_buffer) = (
        flatten_bytes(new_rows),
        rows.buffers(),
    )
    tail_offsets = np.frombuffer(offsets_buffer, np.int32)[len(rows) :]
    np.frombuffer(data_buffer, np.uint8)[tail_offsets[0] :][: len(data)] = data
    tail_offsets[: len(offsets)] = tail_offsets[0] + offsets
    return pa.Array.from_buffers(
        pa.binary(), len(rows) + len(new_rows), [None, offsets_buffer, data_buffer]
    )


class PieceEncoder:
    """Splits texts into pieces at guaranteed token boundaries and passes only cache misses to `encode_pieces`.

    Short pieces are cached until `CACHE_BYTES` is reached, since frequent ones tend to appear early. A piece is cached
    only if its hash slot is empty. Texts are not split unless the tokenizer is byte-level.
    """

    def __init__(self, spec: dict, encode_pieces: Callable[[list[bytes]], list[bytes]]):
        self._encode_pieces = encode_pieces
        self._entry_in_slot = np.zeros(CACHE_SLOTS, np.int32)
        # Entry 0 (the empty piece) is the sentinel for an empty slot.
        self._pieces = _allocate_cache_array()
        self._encodings = _allocate_cache_array()
        added_tokens = [token["content"].encode() for token in spec["added_tokens"]]
        can_split = ~_make_byte_mask(b"".join(added_tokens)) & is_byte_level(spec)
        self._is_space = _make_byte_mask(string.whitespace.encode()) & can_split
        self._is_mark = _make_byte_mask(string.punctuation.encode()) & can_split
        self._is_letter = _make_byte_mask(string.ascii_letters.encode())
        # In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
        self._starts_word = ~_make_byte_mask(
            bytes(
                [
                    *range(33),
                    0xC2,
                    0xE1,
                    0xE2,
                    0xE3,
                    *(token[0] for token in added_tokens),
                ]
            )
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: text boundaries, the whitespace byte before a word, and punctuation after a letter."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        spaces = np.flatnonzero(self._is_space.take(data[:-1]))
        punctuation = np.flatnonzero(self._is_mark.take(data[1:])) + 1
        is_boundary[
            spaces[self._starts_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        is_boundary[punctuation[self._is_letter[data[punctuation - 1]]]] = True
        return np.flatnonzero(is_boundary)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and row offsets, appending `end_id` to each text if given. Null is treated as empty."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = flatten_items(
            self._look_up(pieces.dictionary).take(pieces.indices), TOKEN_ID
        )
        id_offsets = piece_offsets[np.searchsorted(boundaries, offsets)]
        if end_id is None:
            return ids, id_offsets
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        slots = mix64(hash_spans(data, offsets[:-1], offsets[1:])).view(np.int64) & (
            CACHE_SLOTS - 1
        )
        pieces = pieces.cast(pa.binary())
        entries = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), pieces).to_numpy(False)
        new_encodings = pa.array(
            self._encode_pieces(pieces.filter(is_miss).to_numpy(False).tolist()),
            pa.binary(),
        )
        encodings = pc.replace_with_mask(
            self._encodings.take(entries), pa.array(is_miss), new_encodings
        )
        if (
            free_bytes := CACHE_BYTES - self._pieces.nbytes - self._encodings.nbytes
        ) > 0:
            to_cache = np.flatnonzero(
                (entries == 0) & (np.diff(offsets) <= MAX_CACHED_PIECE_BYTES)
            )
            sizes = np.diff(offsets) + pc.binary_length(encodings).to_numpy() + 8
            to_cache = to_cache[sizes[to_cache].cumsum() <= free_bytes]
            self._entry_in_slot[slots[to_cache]] = len(self._pieces) + np.arange(
                len(to_cache)
            )
            self._pieces = _append_in_place(self._pieces, pieces.take(to_cache))
            self._encodings = _append_in_place(
                self._encodings, encodings.take(to_cache)
            )
        return encodings.cast(pa.large_binary())


def library_encoder(tokenizer_json: str) -> PieceEncoder:
    """Build an encoder backed by the `tokenizers` library, without special tokens, truncation or padding."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    spec = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: bytes) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[
                0
            ].ids,
            TOKEN_ID,
        )

    if not is_byte_level(spec):
        return PieceEncoder(
            spec, lambda pieces: [encode_text(piece).tobytes() for piece in pieces]
        )
    token_lengths = np.array([len(token) for token in token_bytes(spec)])

    def encode_pieces(pieces: list[bytes]) -> list[bytes]:
        # A space followed by letters always forms its own pre-token, so these pieces can be concatenated into one call.
        words = [
            piece
            for piece in pieces
            if piece[:1] == b" " and piece[1:].decode().isalpha()
        ]
        encoded = {}
        for start in range(0, len(words), PIECES_PER_CALL):
            batch = words[start : start + PIECES_PER_CALL]
            ids = encode_text(b"".join(batch))
            id_offsets = np.searchsorted(
                lengths_to_offsets(token_lengths[ids]),
                lengths_to_offsets(np.array([len(word) for word in batch])),
            )
            encoded.update(
                zip(
                    batch,
                    to_binary_array(ids, id_offsets).to_numpy(False).tolist(),
                    strict=True,
                )
            )
        return [encoded.get(piece) or encode_text(piece).tobytes() for piece in pieces]

    return PieceEncoder(spec, encode_pieces)
