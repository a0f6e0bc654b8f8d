"""Word shingling, MinHash signatures (Broder, 1997), and near-duplicate clustering of small sets of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playmart.llm.batches import iter_chunk_slices, split_words, to_utf8_bytes

# Sized so that a batch's matrix of shingles by hash functions fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for finding near-duplicate texts.

    Two texts match if the Jaccard similarity of their shingle sets is at least `percent`. The LSH bands
    and the signature filter are derived from `miss_chance`, the maximum false negative rate of each for
    a pair exactly at the threshold. More similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes: int = 256
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"not a similarity in percent: {self.percent}")

    @cached_property
    def band_rows(self) -> int:
        """The largest (most selective) number of rows per band that satisfies `miss_chance`."""
        threshold = self.percent / 100
        miss_rates = {
            rows: (1 - threshold**rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= self.miss_chance
            ),
            default=1,
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values for a pair to qualify for exact comparison."""
        threshold, n = self.percent / 100, self.hashes
        binomial_pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > self.miss_chance
        )

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients of the universal hash family `a * x + b` modulo 2^32, with odd `a`."""
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, self.hashes), np.uint32
        )
        return multipliers | 1, offsets

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
        words yields a single shingle of all its words; a text with no words yields an empty set.
        """
        width = self.shingle_words
        for chunk_slice in iter_chunk_slices(texts):
            words = split_words(pc.ascii_lower(texts[chunk_slice]))
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, to_utf8_bytes(words.distinct)), np.uint64
            )[words.codes]
            shingles = _hash_shingles(word_hashes, width)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start >= width:
                    doc_shingles = np.sort(shingles[start : end - width + 1])
                    yield doc_shingles[
                        np.concatenate(([True], doc_shingles[1:] != doc_shingles[:-1]))
                    ]
                else:
                    yield _hash_shingles(word_hashes[start:end], max(end - start, 1))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the minimum of each hash function over a shingle set."""
        multipliers, offsets = self._hash_functions
        keys = shingles.astype(np.uint32)[:, None]
        min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            values = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            values += offsets
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one 64-bit LSH bucket key per band for each signature."""
        n_rows = self.band_rows
        n_bands = self.hashes // self.band_rows
        keys = np.tile(np.arange(n_bands, dtype=np.uint64) << 32, (len(signatures), 1))
        for row in range(n_rows):
            _update_hash_state(keys, signatures[:, row : n_bands * n_rows : n_rows])
        return keys.view(np.int64)

    def merge_linked(
        self, shingle_sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Merge sets that match or share a label into components, and assign each component its minimum label.

        Pairs that pass the signature filter are verified by exact Jaccard similarity. Pairs already in
        the same component are skipped.
        """
        signatures = np.stack([self.signature(shingles) for shingles in shingle_sets])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bitsets = _shared_shingle_bits(shingle_sets, sizes)
        labels = labels.copy()
        for i in range(1, len(shingle_sets)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            candidates = candidates[
                (signatures[candidates] == signatures[i]).sum(axis=1)
                >= self.least_agreement
            ]
            overlaps = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                100 * overlaps
                >= self.percent * (sizes[candidates] + sizes[i] - overlaps)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[i])
                labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                    labels_to_merge.min()
                )
        return labels


def _update_hash_state(state: np.ndarray, values: np.ndarray) -> None:
    state ^= values
    state *= np.uint64(0x9E3779B97F4A7C15)
    state ^= state >> 32


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` word hashes."""
    shingle_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        _update_hash_state(
            shingle_hashes, word_hashes[offset : offset + len(shingle_hashes)]
        )
    return shingle_hashes


def _shared_shingle_bits(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build a bitset for each set, with one bit per shingle that occurs in at least two sets."""
    _, codes, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64)
    )
    return bitsets
