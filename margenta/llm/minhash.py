"""Shingle sets and their one-permutation MinHash signatures, for one batch of texts at a time."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from margenta.llm.arrays import (
    GOLDEN,
    tokenize_words,
    mix_hash64,
    run_starts,
    window_hashes,
)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    words = tokenize_words(texts)
    hashes = window_hashes(words.hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield window_hashes(words.hashes[start:end], width)[:1]
        else:
            shingles = np.sort(hashes[start : end - width + 1])
            yield shingles[run_starts(shingles)]


@dataclass(frozen=True)
class Banding:
    """LSH banding of ``bands * rows`` signature bins; sets that match on a band share a bucket."""

    bands: int = 32
    rows: int = 5

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands


class OnePermutationHasher:
    """Partition the range of a single hash function into bins and take the minimum hash of each.

    Empty bins are filled by optimal densification (Shrivastava, 2017): each probes the other bins
    in its own random order, fixed across all sets, and copies the first non-empty one.
    """

    def __init__(self, banding: Banding):
        self._bands = banding.bands
        self._bins = banding.bands * banding.rows
        random_keys = mix_hash64(
            np.arange(1, self._bins**2 + 1, dtype=np.uint64) * GOLDEN
        )
        self._salts = random_keys[: self._bins].copy()
        random_keys = random_keys.reshape(self._bins, self._bins)
        np.fill_diagonal(random_keys, 0)
        # Entry [i, j] is the rank of bin j in bin i's probe order. Each bin probes itself first.
        self._attempts = random_keys.argsort(axis=1).argsort(axis=1).astype(np.uint16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one hash per bin, of a sorted, non-empty shingle set."""
        bins = (shingles >> 32) * self._bins >> 32
        bin_starts = run_starts(bins)
        return shingles[bin_starts][self._attempts[:, bins[bin_starts]].argmin(axis=1)]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        salted = mix_hash64(self.signature(shingles) + self._salts)
        return salted.reshape(self._bands, -1).sum(axis=1).view(np.int64)
