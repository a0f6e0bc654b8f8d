"""Tokenize batches of text using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from playmart.llm.batches import (
    CHUNK_BYTES,
    iter_chunk_slices,
    split_words,
    iter_strings,
    to_utf8_bytes,
)

ID_TYPE = np.dtype("<u4")

# Larger chunks contain more repeated words, so deduplication saves more work.
ENCODING_BYTES = 3 * CHUNK_BYTES

_CACHE_BYTES = 16 << 20
_PIECE_BATCH_SIZE = 500
# Printable Latin-1, which is stable across Unicode versions and unchanged by NFC.
_PLAIN_WORD_PATTERN = r"\A[!-~¡-ÿ]+\z"
# Usual pre-tokenizer regex for end-of-word vocabularies: contractions, letters, single digits and symbols.
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"


class Encoder:
    """Encodes texts without truncating them or adding special tokens.

    The vocabulary file is read on the driver and serialized with the encoder. When `special_as_text`
    is true, special tokens that appear in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path, special_as_text: bool = True):
        definition = Path(path).read_bytes()
        self.special_as_text = special_as_text
        self._splits_words = _splits_words(json.loads(definition))
        self._packed_definition = zlib.compress(definition)

    def load(self) -> Callable[[pa.Array], Iterator[bytes]]:
        """Return a function that encodes each text as little-endian uint32 token ids (empty for null).

        The function holds about 60 MB. Keep it in a local variable so it is freed when the task ends.
        """
        # Disable tokenizer parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(zlib.decompress(self._packed_definition))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.special_as_text
        if self._splits_words:
            return _WordEncoder(tokenizer).encode
        return lambda texts: (
            _encode_text(tokenizer, text) for text in iter_strings(texts)
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def _splits_words(definition: dict) -> bool:
    """Return whether the tokenizer lowercases, pre-tokenizes with `_PIECE_PATTERN` and appends `_WORD_END`."""
    match definition:
        case {
            "model": {"end_of_word_suffix": suffix},
            "normalizer": {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        }:
            return (suffix, pattern) == (_WORD_END, _PIECE_PATTERN)
    return False


class _WordEncoder:
    """A fast path that produces identical ids for tokenizers that satisfy `_splits_words`.

    Words are deduplicated before being split into pieces, and pieces are deduplicated before encoding.
    This bypasses the library's normalization and pre-tokenization, which dominate the cost. The first
    pieces seen, which include all the frequent ones, are cached.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # Disable the model's own cache: it would never be hit, and its memory outlives the model.
        tokenizer.model._resize_cache(0)
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        to_byte_level = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self.spellings = [
            " " if chr(code) == " " else to_byte_level(chr(code))[0][0]
            for code in range(256)
        ]
        self.last_ids = np.array(
            [
                token_id
                for token, token_id in self.model.get_vocab().items()
                if token.endswith(_WORD_END)
            ]
        )
        self.known_pieces = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode each text, falling back to the full tokenizer if it may contain an added or special token."""
        added_tokens = [
            token.content.lower().encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        for chunk in iter_chunk_slices(texts, ENCODING_BYTES):
            lowercased = pc.ascii_lower(texts[chunk]).cast(pa.large_string())
            encoded = _encode_distinct_parts(lowercased, self._word_ids).to_pylist()
            for text, lower_text, ids in zip(
                iter_strings(texts[chunk]), to_utf8_bytes(lowercased), encoded
            ):
                yield (
                    _encode_text(self.tokenizer, text)
                    if any(token in lower_text for token in added_tokens)
                    else ids
                )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_non_alpha = pc.invert(pc.ascii_is_alpha(words))
        non_alpha = words.filter(is_non_alpha)
        needs_fallback = pc.invert(
            pc.match_substring_regex(non_alpha, _PLAIN_WORD_PATTERN)
        )
        pretokenized = pc.replace_substring_regex(
            pc.utf8_lower(pc.if_else(needs_fallback, "", non_alpha)),
            _PIECE_PATTERN,
            r"\0 ",
        )
        ids = _encode_distinct_parts(
            pc.replace_with_mask(words, is_non_alpha, pretokenized), self._piece_ids
        )
        fallback_ids = pa.array(
            [
                _encode_text(self.tokenizer, word)
                for word in iter_strings(non_alpha.filter(needs_fallback))
            ],
            ids.type,
        )
        return pc.replace_with_mask(
            ids,
            pc.replace_with_mask(is_non_alpha, is_non_alpha, needs_fallback),
            fallback_ids,
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        if not len(pieces):
            return self.known_ids[:0]
        # Hashing the few input pieces and probing with the cached ones is much cheaper than the reverse.
        indices = np.full(len(pieces) + 1, -1)
        indices[pc.index_in(self.known_pieces, pieces).fill_null(-1).to_numpy()] = (
            np.arange(len(self.known_pieces))
        )
        cache_misses = np.flatnonzero(indices[:-1] < 0)
        indices[cache_misses] = len(self.known_pieces) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self.known_ids, self._from_model(pieces.take(cache_misses))]
        )
        if self.known_pieces.nbytes + self.known_ids.nbytes < _CACHE_BYTES:
            self.known_pieces, self.known_ids = (
                pa.concat_arrays([self.known_pieces, pieces.take(cache_misses)]),
                ids,
            )
        return ids.take(indices[:-1])

    def _from_model(self, pieces: pa.Array) -> pa.Array:
        texts = (
            b" ".join(batch).decode().translate(self.spellings)
            for batch in batched(to_utf8_bytes(pieces), _PIECE_BATCH_SIZE)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self.model.encode_batch_fast([text])[0].ids for text in texts
            ),
            ID_TYPE,
        )
        end_offsets = np.flatnonzero(np.isin(ids, self.last_ids)) + 1
        return _to_binary_array(
            ID_TYPE.itemsize * np.concatenate(([0], end_offsets)), pa.py_buffer(ids)
        )


def _encode_distinct_parts(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split texts on whitespace, encode each distinct part once and concatenate the ids per text."""
    parts = split_words(texts)
    _, offsets, ids = encode(parts.distinct).take(parts.codes).buffers()
    return _to_binary_array(
        np.frombuffer(offsets, np.int64, len(parts.codes) + 1)[parts.bounds], ids
    )


def _to_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
