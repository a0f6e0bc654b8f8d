"""One-bit quantisation of unit vectors for unbiased cosine similarity estimates (Gao and Long, 2024).

Each vector is randomly rotated and stored as sign bits plus a correction factor: the cosine between the
vector and its code. The code divided by that factor equals the vector in expectation over rotations.
Each vector is encoded under two independent rotations, so the dot product of one vector's first code and
another's second is also unbiased, and neither side of a pair needs its full vector.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np

# Number of leading 64-bit words used for bucket keys. Every code has at least this many.
KEY_WORDS = 4
_KEY_BITS = 64 * KEY_WORDS


class Quantiser:
    """Binary quantiser with two rotations for one dimensionality. Short vectors are padded to reduce variance."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions = dimensions
        self.bits = max(_KEY_BITS // 2, -(-dimensions // 64) * 64)
        gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
            (2, self.bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        self.rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's two codes, as interleaved 64-bit words, and its two correction factors."""
        rotated = unit_vectors @ self.rotations.transpose(0, 2, 1)
        words = np.packbits(rotated > 0, axis=2).view(np.int64)
        factors = np.abs(rotated).sum(axis=2) / math.sqrt(self.bits)
        return words.transpose(1, 2, 0).reshape(
            len(unit_vectors), -1
        ), factors.T.astype(np.float32)

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, rotation: int
    ) -> np.ndarray:
        """Return unbiased estimates of the unit vectors from their codes under rotation 0 or 1."""
        bits = np.unpackbits(
            np.ascontiguousarray(codes[:, rotation::2]).view(np.uint8), axis=1
        )
        directions = (2 * bits.astype(np.float32) - 1) @ self.rotations[
            rotation
        ].astype(np.float32)
        return directions / (math.sqrt(self.bits) * factors[:, [rotation]])

    def deviation(
        self, left_factors: np.ndarray, right_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the standard deviation of the estimate for pairs with the given factors and true cosine."""
        left_var, right_var = (
            (1 / factors**2 - 1) / (self.bits - 1)
            for factors in (left_factors, right_factors)
        )
        return np.sqrt(
            (left_var + right_var) * (1 - cosine**2)
            + left_var * right_var * (self.dimensions - 1)
        )


class QuantiserCache(dict):
    """Cache of lazily created quantisers, keyed by dimensionality."""

    def __init__(self, seed: int):
        super().__init__()
        self.seed = seed

    def __missing__(self, dimensions: int) -> Quantiser:
        return self.setdefault(dimensions, Quantiser(dimensions, self.seed))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit norm in double precision, without overflow or underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def generate_bucket_masks(
    key_bits: int, cosine: float, false_negative_rate: float, seed: int
) -> np.ndarray:
    """Generate LSH masks of `key_bits` bits each, enough to meet `false_negative_rate` for pairs at `cosine`."""
    p_flip = math.acos(cosine) / math.pi
    distances = range(_KEY_BITS + 1)
    p_distance = np.array(
        [
            math.comb(_KEY_BITS, n) * p_flip**n * (1 - p_flip) ** (_KEY_BITS - n)
            for n in distances
        ]
    )
    p_collision = np.array(
        [
            math.comb(_KEY_BITS - n, key_bits) / math.comb(_KEY_BITS, key_bits)
            for n in distances
        ]
    )
    num_masks = next(
        n
        for n in count(1)
        if p_distance @ (1 - p_collision) ** n <= false_negative_rate
    )
    sampled_bits = (
        np.random.default_rng(seed).random((num_masks, _KEY_BITS)).argsort(axis=1)
        < key_bits
    )
    return np.packbits(sampled_bits, axis=1).view(np.int64)
