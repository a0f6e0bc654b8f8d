"""Similarity digests built from a text's statistically improbable byte windows (Roussev, 2010).

Each sliding window gets an entropy score and is ranked by how rare that score is in the corpus. A window
is selected as a feature if it is the rarest in enough of the neighbourhoods that contain it. Selection
depends only on nearby bytes, so a passage yields the same features at any offset. Features are inserted
into a sequence of Bloom filters, and two digests are compared by their bit overlap in excess of chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from playmart.llm.batches import lengths_to_offsets, iter_chunk_slices, to_utf8_bytes

WINDOW_BYTES = 32
NEIGHBOURHOOD_SIZE = 32
MIN_VOTES = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
ENTROPY_SCORES = 1000

# Bit overlap only counts if it is this many standard deviations above that expected of unrelated filters.
_SIGNIFICANCE = 4
_CACHED_BYTES = 1 << 16

# Fixed-point lookup table for n * log2(n). Integer sums are exact, so rolling scores accumulate no error.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_N_LOG_N_TABLE = np.rint(1024 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(
    np.int32
)


def compute_rarity_ranks(docs: DataFrame) -> list[int]:
    """Rank each entropy score by its frequency across all windows in the corpus, with 0 as the rarest.

    On ties, as with an empty table, higher entropy ranks first. Fingerprints are only comparable when
    built with the same ranks, so store the ranks alongside them.
    """

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(ENTROPY_SCORES + 1, np.int64)
        for batch in batches:
            for _, scores in _iter_scored_texts(batch["text"]):
                histogram += np.bincount(scores, minlength=len(histogram))
        yield pa.record_batch(
            {"score": np.flatnonzero(histogram), "windows": histogram[histogram > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_scores, "score long, windows long"
    )
    score_counts = dict(partial_counts.groupBy("score").sum("windows").collect())
    sorted_scores = sorted(
        range(ENTROPY_SCORES + 1),
        key=lambda score: (score_counts.get(score, 0), -score),
    )
    return np.argsort(sorted_scores).tolist()


def fingerprint(text: Column | str, rarity_ranks: Sequence[int]) -> Column:
    """Compute a text's fingerprint: Base64-encoded Bloom filters, about 1/12 the size of the text.

    Identical texts have identical fingerprints. A null or empty text has an empty fingerprint, and a
    text shorter than one window is treated as a single feature.
    """
    ranks = np.array(rarity_ranks, np.int64)

    @arrow_udf("string")
    def compute_digests(texts: pa.Array) -> pa.Array:
        digests = (
            _build_bloom_filters(_hash_features(data, ranks[scores])) if data else b""
            for data, scores in _iter_scored_texts(texts)
        )
        return pa.array(map(base64.b64encode, digests), pa.string())

    return compute_digests(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of content that two texts share, from 0 to 1, using their fingerprints.

    The score is symmetric, 1 for identical fingerprints, and 0 if only one is empty. Null counts as empty.
    """

    @arrow_udf("double")
    def compare_digests(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _bloom_filter_overlap,
                to_utf8_bytes(left_digests),
                to_utf8_bytes(right_digests),
            ),
            pa.float64(),
        )

    return compare_digests(left, right)


def entropy_scores(data: np.ndarray) -> np.ndarray:
    """Return the entropy of each sliding byte window, scaled from 0 to `ENTROPY_SCORES`."""
    starts = range(0, len(data) - WINDOW_BYTES + 1, _CACHED_BYTES)
    chunk_scores = [
        _rolling_entropy_scores(data[start : start + _CACHED_BYTES + WINDOW_BYTES - 1])
        for start in starts
    ]
    return np.concatenate([np.empty(0, np.int16), *chunk_scores])


def _rolling_entropy_scores(data: np.ndarray) -> np.ndarray:
    """Compute window entropies from a rolling sum of n * log2(n) over byte counts.

    An entering byte's delta depends on the equal bytes before it in the window, a leaving byte's on those after it.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    increments = np.diff(_N_LOG_N_TABLE)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    n_log_n_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    return (
        ENTROPY_SCORES - n_log_n_sums * ENTROPY_SCORES // _N_LOG_N_TABLE[-1]
    ).astype(np.int16)


def _iter_scored_texts(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each text's UTF-8 bytes and the entropy scores of the windows fully inside it."""
    for chunk_slice in iter_chunk_slices(texts):
        encoded_texts = to_utf8_bytes(texts[chunk_slice])
        scores = entropy_scores(np.frombuffer(b"".join(encoded_texts), np.uint8))
        for data, start in zip(
            encoded_texts,
            lengths_to_offsets([len(data) for data in encoded_texts]).tolist(),
        ):
            yield data, scores[start : start + max(len(data) - WINDOW_BYTES + 1, 0)]


def _select_feature_windows(ranks: np.ndarray) -> np.ndarray:
    """Return the indices of windows with at least `MIN_VOTES` votes.

    Each neighbourhood votes for its rarest window, choosing the leftmost on ties.
    """
    min_keys = np.full(
        len(ranks) + 2 * (NEIGHBOURHOOD_SIZE - 1), np.iinfo(np.int64).max
    )
    min_keys[NEIGHBOURHOOD_SIZE - 1 : 1 - NEIGHBOURHOOD_SIZE] = ranks << 32 | np.arange(
        len(ranks)
    )
    for level in range(NEIGHBOURHOOD_SIZE.bit_length() - 1):
        min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
    return np.flatnonzero(np.bincount(min_keys & 0xFFFFFFFF) >= MIN_VOTES)


def _hash_features(data: bytes, ranks: np.ndarray) -> np.ndarray:
    """Return the 64-bit hashes of a text's distinct features, in order of first occurrence."""
    windows = sliding_window_view(
        np.frombuffer(data.ljust(WINDOW_BYTES, b"\xff"), np.uint8), WINDOW_BYTES
    )
    words = windows[_select_feature_windows(ranks) if len(ranks) else [0]].view("<u8")
    hashes = np.zeros(len(words), np.uint64)
    for word in (*words.T, np.uint64(WINDOW_BYTES)):
        hashes = (hashes ^ word) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def _build_bloom_filters(hashes: np.ndarray) -> bytes:
    """Fill Bloom filters sequentially, using slices of each feature's hash as its bit positions."""
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * np.uint64(
        FILTER_BITS.bit_length() - 1
    )
    bits = np.zeros((-(-len(hashes) // FEATURES_PER_FILTER), FILTER_BITS), bool)
    bits[
        np.arange(len(hashes))[:, None] // FEATURES_PER_FILTER,
        (hashes[:, None] >> shifts) % FILTER_BITS,
    ] = True
    return np.packbits(bits).tobytes()


def _bloom_filter_overlap(one: bytes, other: bytes) -> float:
    """Return the overall fraction of set bits that filters share with their best match in the other digest."""
    if one == other or not one or not other:
        return float(one == other)
    digests = (
        np.frombuffer(base64.b64decode(encoded), np.uint64)
        for encoded in sorted((one, other), key=len)
    )
    shorter, longer = (digest.reshape(-1, FILTER_BITS // 64) for digest in digests)
    shorter_popcounts, longer_popcounts = (
        np.bitwise_count(digest).sum(axis=1, dtype=float)
        for digest in (shorter, longer)
    )
    shorter_overlap = 0.0
    longer_overlaps = np.zeros(len(longer))
    for bloom_filter, popcount in zip(shorter, shorter_popcounts):
        expected = popcount * longer_popcounts / FILTER_BITS
        excess = np.bitwise_count(bloom_filter & longer).sum(axis=1) - expected
        stddev = np.sqrt(
            expected
            * (1 - popcount / FILTER_BITS)
            * (1 - longer_popcounts / FILTER_BITS)
        )
        max_overlaps = np.minimum(popcount, longer_popcounts)
        overlaps = (
            (excess > _SIGNIFICANCE * stddev)
            * max_overlaps
            * excess
            / (max_overlaps - expected)
        )
        shorter_overlap += overlaps.max()
        np.maximum(longer_overlaps, overlaps, out=longer_overlaps)
    return min(
        1.0,
        (shorter_overlap + longer_overlaps.sum())
        / (shorter_popcounts.sum() + longer_popcounts.sum()),
    )
