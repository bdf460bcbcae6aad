"""Bloom filters over 64-bit hashes, used to drop non-matching rows before a shuffle.

Filters have no false negatives but can have false positives, so an exact join is still required.
Filter size is capped; exceeding its capacity only raises the false positive rate.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr

from margenta.session import broadcast

MAX_FILTER_BYTES = 64 * 2**20
# Gives a false positive rate of about 0.1%.
_BYTES_PER_HASH = 3
# The low 32 bits of a hash select a word; the 6-bit field at each offset selects a bit in it.
_BIT_FIELDS = (32, 38, 44, 50, 56)


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter. Each hash maps to one word, so a probe takes one memory read."""

    words: np.ndarray

    @classmethod
    def sized_for(cls, capacity: int, max_bytes: int = MAX_FILTER_BYTES) -> Self:
        """Create an empty filter sized for ``capacity`` distinct hashes."""
        return cls(
            np.zeros(
                max(1, min(capacity * _BYTES_PER_HASH + 512, max_bytes) // 8), np.int64
            )
        )

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.view(np.int64)
        masks = np.zeros_like(hashes)
        for offset in _BIT_FIELDS:
            masks |= 1 << (hashes >> offset & 63)
        return (hashes & 0xFFFFFFFF) * len(self.words) >> 32, masks

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        np.bitwise_or.at(self.words, *self._places(hashes))

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means it was definitely not added."""
        word_indices, masks = self._places(hashes)
        return self.words[word_indices] & masks == masks


def broadcast_filter(hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Broadcast:
    """Build and broadcast a ``BloomFilter`` from a DataFrame with a single bigint column.

    The input is scanned twice. Bit masks are aggregated on the executors, and only the resulting
    words are collected to the driver.
    """
    bloom = BloomFilter.sized_for(hashes.count(), max_bytes)
    word_index = f"shiftright((hash & {0xFFFFFFFF}) * {len(bloom.words)}, 32)"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {pos}) & 63))" for pos in _BIT_FIELDS
    )
    words = (
        hashes.toDF("hash").groupBy(expr(word_index)).agg(bit_or(expr(mask))).toArrow()
    )
    bloom.words[words[0].to_numpy()] = words[1].to_numpy()
    return broadcast(hashes.sparkSession, bloom)


def might_contain(bloom: Broadcast, hashes: Column) -> Column:
    """Return a boolean column that probes a broadcast filter. Only hashes are sent to Python."""

    @arrow_udf("boolean")
    def probe(values: pa.Array) -> pa.Array:
        return pa.array(bloom.value.might_contain(values.to_numpy()))

    return probe(hashes)
