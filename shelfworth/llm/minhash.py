"""MinHash signatures of word shingles, and a Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search" (2012).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfworth.llm import arrays
from shelfworth.llm.words import Words

# Number of hashes compared per step. The signature size must be a multiple of this.
HASHES_PER_STEP = 32
# Signatures store one byte per hash, so different hashes collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int, lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, including duplicates, and the count per text.

    A text with fewer than ``shingle_size`` words, even an empty one, yields a single shingle
    containing all its words.
    """
    words = Words(texts)
    padded_counts = np.maximum(words.counts, shingle_size)
    pad_positions = np.repeat(words.bounds[1:], padded_counts - words.counts)
    padded = np.insert(words.fingerprints(lanes), pad_positions, 0, axis=1)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(padded_counts)[:-1], padded_counts - shingle_size + 1
    )
    return (
        arrays.window_hashes(padded, shingle_size).take(starts, axis=1),
        padded_counts - shingle_size + 1,
    )


def compute_signatures(texts: pa.Array, shingle_size: int, size: int) -> np.ndarray:
    """Return a row of ``size`` one-byte MinHash values for each text."""
    (hashes,), counts = hash_shingles(texts, shingle_size, lanes=1)
    hashes32 = (arrays.mix64(hashes) >> 32).astype(np.uint32) | 1
    seeds = arrays.mix64(arrays.mix64(np.arange(1, size + 1, dtype=np.uint64)))
    starts = arrays.lengths_to_offsets(counts)[:-1]
    permuted = np.empty_like(hashes32)
    min_hashes = [
        np.minimum.reduceat(np.multiply(hashes32, multiplier, out=permuted), starts)
        for multiplier in (seeds >> 32).astype(np.uint32) | 1
    ]
    mixed = arrays.mix64(arrays.mix64(np.stack(min_hashes, axis=1) + seeds))
    return (mixed >> 56).astype(np.uint8)


class PosteriorTest:
    """Prune a candidate pair as soon as P(similarity >= threshold) falls below the tolerance.

    Under a uniform prior on the Jaccard similarity, this posterior depends only on how many hashes
    were compared and how many matched, so a minimum match count is precomputed for each step.
    """

    def __init__(self, size: int, threshold: float, tolerance: float):
        self.size = size
        similarity = np.union1d(np.linspace(0, 1, 2001), [threshold])
        match_prob = np.minimum(
            similarity + (1 - similarity) * _COLLISION_PROBABILITY, 1 - 1e-12
        )
        self.least_matches = []
        for num_compared in range(HASHES_PER_STEP, size + 1, HASHES_PER_STEP):
            matches = np.arange(num_compared + 1)[:, None]
            log_weights = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
            posterior = weights[:, similarity >= threshold].sum(axis=1) / weights.sum(
                axis=1
            )
            self.least_matches.append(int(np.argmax(posterior >= tolerance)))

    def in_steps(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack binary signatures into an array indexed by (step, text, hash)."""
        hashes = arrays.unpack(signatures)[0].reshape(
            -1, self.size // HASHES_PER_STEP, HASHES_PER_STEP
        )
        return np.ascontiguousarray(hashes.transpose(1, 0, 2))

    def survivors(
        self, hashes_by_step: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that reach the minimum match count at every step."""
        matches = np.zeros(len(left), np.uint16)
        for hashes, min_matches in zip(hashes_by_step, self.least_matches):
            match_bits = np.packbits(
                hashes.take(left, axis=0) == hashes.take(right, axis=0)
            )
            matches += np.bitwise_count(match_bits.view(np.uint32))
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right
