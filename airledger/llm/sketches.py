"""MinHash signatures, LSH band keys and odd sketches for shingle sets.

An odd sketch is a bitmap in which each MinHash sample flips one bit. Shared samples cancel in the
XOR of two sketches, so the Hamming distance depends only on the samples that differ. This makes a
small sketch most accurate at high similarity, where it matters most (Mitzenmacher, Pagh and Pham,
Efficient estimation for high similarities using odd sketches, 2014).
"""

from dataclasses import dataclass

import numpy as np

from airledger.llm.batches import splitmix64

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SketchConfig:
    """MinHash LSH and odd sketch parameters.

    A signature has `bands` bands of `rows` samples each. Its sketch has `bits` bits, which must be
    a multiple of 64. `risk` bounds the probability that the sketch filter rejects a pair at the
    similarity threshold.
    """

    bands: int = 72
    rows: int = 7
    bits: int = 1024
    risk: float = 1e-8

    @property
    def n_samples(self) -> int:
        return self.bands * self.rows

    def miss_chance(self, similarity: float) -> float:
        """Return an upper bound on the false negative rate at the threshold `similarity`."""
        return (1 - similarity**self.rows) ** self.bands + self.risk

    def samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set, hashing each permutation index with its minimum."""
        perm_indices = np.arange(self.n_samples, dtype=np.uint64)
        multipliers = (splitmix64(perm_indices) | np.uint64(1)).astype(np.uint32)
        min_hashes = np.full((len(shingle_sets), self.n_samples), 2**32 - 1, np.uint32)
        permuted = np.empty((_SHINGLE_BATCH_SIZE, self.n_samples), np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            keys = (splitmix64(shingles) >> np.uint64(32)).astype(np.uint32)[:, None]
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                batch = keys[start : start + _SHINGLE_BATCH_SIZE]
                ranks = np.multiply(batch, multipliers, out=permuted[: len(batch)])
                np.minimum(row, ranks.min(axis=0), out=row)
        return splitmix64(perm_indices << np.uint64(32) | min_hashes)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH key per band. Bands with identical samples get the same key."""
        return (
            signatures.reshape(len(signatures), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's odd sketch (sample parity per bit) as a row of 64-bit words."""
        slots = ((signatures >> np.uint64(32)) % np.uint64(self.bits)).astype(np.intp)
        slots += self.bits * np.arange(len(signatures))[:, None]
        counts = np.bincount(slots.ravel(), minlength=len(signatures) * self.bits)
        return (
            np.packbits(counts & 1)
            .view(np.uint64)
            .reshape(len(signatures), self.bits // 64)
        )

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        parity_bias = np.maximum(1 - 2 * distances / self.bits, 1 / self.bits)
        return np.maximum(1 + self.bits * np.log(parity_bias) / (4 * self.n_samples), 0)

    def most_differing(self, similarity: float) -> int:
        """Return the Hamming distance a pair at `similarity` exceeds with probability <= `risk`.

        Each mismatched sample flips two random bits of the XOR. Propagating probabilities through
        this random walk gives the exact distribution of the distance.
        """
        density = np.arange(self.bits + 1) / self.bits

        def flip_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * density, -1) + np.roll(pmf * (1 - density), 1)

        pmf = np.eye(1, self.bits + 1)[0]
        for _ in range(self.n_samples):
            pmf = similarity * pmf + (1 - similarity) * flip_bit(flip_bit(pmf))
        tail_probs = np.cumsum(pmf[::-1])[::-1]
        return int(np.flatnonzero(tail_probs > self.risk)[-1])


def pairwise_hamming_distances(
    left_sketches: np.ndarray, right_sketches: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance between every left sketch and every right sketch."""
    distances = np.zeros((len(left_sketches), len(right_sketches)), np.uint32)
    for left, right in zip(left_sketches.T, np.ascontiguousarray(right_sketches.T)):
        distances += np.bitwise_count(left[:, None] ^ right)
    return distances
