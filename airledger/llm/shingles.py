"""Executor-side helpers for word shingle sets: hashing, bitmap signatures and prefix filtering."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airledger.llm.batches import (
    Words,
    unique_with_counts,
    ngram_hashes,
    find_run_starts,
)

_BITMAP_BITS_PER_SHINGLE = 3
_COMMON_FILTER_BITS = 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (`words`) and minimum Jaccard similarity (`percent`) for two sets to match."""

    words: int = 5
    percent: int = 75

    def needed_overlap(self, size_a, size_b):
        """Return the minimum overlap for sets of these sizes (scalars or arrays) to match."""
        return -(-self.percent * (size_a + size_b) // (100 + self.percent))

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length for a set of `size` shingles.

        Under any fixed ordering, the prefixes of two matching sets share at least one shingle.
        """
        return size - -(-self.percent * size // 100) + 1 if size else 0


def build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `n`-word shingles.

    ASCII letters are lowercased first. A text with fewer than `n` words becomes a single shingle,
    and a text with no words produces an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, offsets = words.hashes(), words.offsets()
    ngrams, positions = ngram_hashes(hashes, words.owner, n)
    shingle_sets = []
    for (start, end), span in zip(
        pairwise(offsets), pairwise(np.searchsorted(positions, offsets))
    ):
        if 0 < end - start < n:
            shingle_sets.append(
                np.array([xxhash.xxh3_64_intdigest(hashes[start:end])], np.uint64)
            )
        else:
            sorted_ngrams = np.sort(ngrams[slice(*span)])
            shingle_sets.append(sorted_ngrams[find_run_starts(sorted_ngrams)])
    return shingle_sets


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each bit is the parity of the shingles that hash to it.

    The length is a power of two. Each bit that differs between two signatures implies at least one
    shingle in the symmetric difference of their sets.
    """
    n_bits = max(64, 1 << (_BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length())
    slots = (shingles >> np.uint64(16)).astype(np.intp) & (n_bits - 1)
    return np.packbits(np.bincount(slots, minlength=n_bits) & 1).tobytes()


def fold_bitmaps(bitmaps: list[bytes], n_bytes: int) -> np.ndarray:
    """XOR-fold each signature to `n_bytes` bytes and return them as rows of 64-bit words."""
    blocks = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_bytes // 8) for bitmap in bitmaps
    )
    return np.array(
        [rows[0] if len(rows) == 1 else np.bitwise_xor.reduce(rows) for rows in blocks]
    )


def count_shared_shingles(
    shingle_sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles found in more than one set, and their occurrence counts minus one."""
    shingles, counts = unique_with_counts(np.concatenate(shingle_sets))
    return shingles[counts > 1], counts[counts > 1] - 1


class RarityOrder:
    """Global shingle ordering by count, then hash. Shingles not listed as common sort first."""

    def __init__(self, common_shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(common_shingles)
        self._common = common_shingles[order]
        self._counts = counts[order]
        self._may_be_common = np.zeros(2**_COMMON_FILTER_BITS, bool)
        self._may_be_common[self._slots(common_shingles)] = True

    @staticmethod
    def _slots(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(64 - _COMMON_FILTER_BITS)).astype(np.intp)

    def _counts_of(self, shingles: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(shingles), np.int64)
        if len(
            candidates := np.flatnonzero(self._may_be_common[self._slots(shingles)])
        ):
            idx = np.searchsorted(self._common, shingles[candidates]).clip(
                max=len(self._common) - 1
            )
            counts[candidates] = self._counts[idx] * (
                self._common[idx] == shingles[candidates]
            )
        return counts

    def first(self, shingles: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `limit` rarest shingles of a sorted set and a mask of the common ones."""
        counts = self._counts_of(shingles)
        order = (
            np.argsort(counts, kind="stable")[:limit] if counts.any() else slice(limit)
        )
        return shingles[order], counts[order] > 0

    def levels(self, shingles: np.ndarray) -> list[tuple[int, int]]:
        """Return each distinct count and its start offset in rarity order, then (-1, set size)."""
        counts, sizes = unique_with_counts(self._counts_of(shingles))
        return list(zip([*counts.tolist(), -1], [0, *np.cumsum(sizes).tolist()]))


def intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return int(np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a))
