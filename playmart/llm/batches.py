"""Utilities for processing Arrow text batches within a task, in chunks of about one megabyte."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` has `codes[bounds[i]:bounds[i + 1]]`, which index into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `chunk_bytes` each, to bound intermediate array sizes."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(offsets // chunk_bytes, prepend=-1))
    yield from (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )
    # Workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return (
        data.decode(errors="replace")
        for chunk in iter_chunk_slices(texts)
        for data in to_utf8_bytes(texts[chunk])
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace without creating a Python object per word."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    bounds = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)
