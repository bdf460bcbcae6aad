"""NumPy helpers for vectorized tokenization and hashing of Arrow batches within a task.

Ragged arrays are stored as a flat array of values plus ``offsets``, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**19, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value per batch."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        split_indices = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
        for start, end in pairwise([*split_indices, batch.num_rows]):
            yield batch.slice(start, end - start)


def with_memory_release(
    batch_fn: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a batch function to release unused memory to the OS when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain that memory across jobs.
    """

    def wrapper(batches: Batches) -> Batches:
        yield from batch_fn(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def get_values_and_offsets(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer[int(offsets[0]) : int(offsets[-1])], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position, zero-padding past the end."""
    combined = hashes.copy()
    for step in range(1, window_size):
        combined *= GOLDEN
        combined[:-step] += hashes[step:]
    return mix_hash64(combined)


@dataclass(frozen=True)
class TokenizedWords:
    """Tokenized texts: word spans in ``data``, word hashes and per-text offsets (``bounds``)."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def phrase(self, start: int, end: int) -> bytes:
        """Join the words in the index range ``[start, end)`` with single spaces."""
        return b" ".join(self.data[self.starts[start] : self.ends[end - 1]].split())


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks. ``data`` must have 8 bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix_hash64(
            (uint64_view[positions] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * GOLDEN
        )

    sizes = ends - starts
    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        span_indices,
        hash_blocks(starts[span_indices] + offsets, sizes[span_indices] - offsets),
    )
    return hashes


def tokenize_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedWords:
    """Lowercase A-Z and split on the ASCII ``separators``, which must include all whitespace."""
    separator_table = bytes.maketrans(separators, b" " * len(separators))
    normalization_table = bytes(range(256)).lower().translate(separator_table)
    raw_bytes, text_offsets = get_values_and_offsets(
        pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data = raw_bytes.tobytes().translate(normalization_table) + b" " * 8
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    word_offsets = np.searchsorted(starts, text_offsets)
    return TokenizedWords(
        data, starts, ends, _hash_spans(data, starts, ends), word_offsets
    )
