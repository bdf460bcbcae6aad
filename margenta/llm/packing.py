"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

``split_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns pieces to sequences,
and ``assemble_sequences`` concatenates them. Token ids are serialized as little-endian uint32.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from margenta.llm.arrays import (
    Batches,
    list_array,
    get_values_and_offsets,
    with_memory_release,
    split_batches,
)
from margenta.llm.corpus import select_texts
from margenta.llm.tokenizing import SLICE_BYTES, ChunkEncoder, broadcast_vocabulary
from margenta.sources.scratch import materialize_with_count

CAPACITY = 1024

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECES_PER_BATCH = 2048


class OpenWindows:
    """Segment tree of partially filled windows, with leaves indexed by remaining capacity.

    Each node counts the windows in its subtree, so finding the best fit takes one pass up and down.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._first_leaf)
        self._windows: dict[int, list[int]] = {}

    def _count(self, remaining: int, delta: int) -> None:
        node = self._first_leaf + remaining
        while node:
            self._counts[node] += delta
            node //= 2

    def put(self, window: int, remaining: int) -> None:
        """Add a window with the given remaining capacity."""
        self._windows.setdefault(remaining, []).append(window)
        self._count(remaining, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting window and return ``(window, remaining)``, or None if none fits."""
        node = self._first_leaf + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        remaining = node - self._first_leaf
        self._count(remaining, -1)
        return self._windows[remaining].pop(), remaining


def best_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return ``(window, offset)`` per piece, in order. A window's id is its first piece's index."""
    windows, placements = OpenWindows(capacity), []
    for piece_idx, length in enumerate(lengths):
        window, remaining = windows.take(length) or (piece_idx, capacity)
        placements.append((window, capacity - remaining))
        if remaining > length:
            windows.put(window, remaining - length)
    return placements


def _split_token_batches(
    vocabulary: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encoder = ChunkEncoder(*vocabulary.value)
    end_token = np.array([end_id], "<u4")
    for batch in split_batches(batches, SLICE_BYTES):
        chunks, pieces = encoder.encode(batch["text"]), []
        for row_idx in range(batch.num_rows):
            token_ids = np.concatenate([chunks.ids_of(row_idx), end_token])
            for start in range(0, len(token_ids), capacity):
                piece = token_ids[start : start + capacity]
                pieces.append(
                    (row_idx, start, len(piece), len(token_ids), piece.tobytes())
                )
            if len(pieces) >= _PIECES_PER_BATCH or row_idx == batch.num_rows - 1:
                row_indices, *columns = map(pa.array, zip(*pieces, strict=True))
                names = ["doc_id", "start", "length", "doc_tokens", "ids"]
                yield pa.record_batch(
                    [batch["doc_id"].take(row_indices), *columns], names
                )
                pieces = []


def split_into_pieces(
    documents: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into ``(doc_id, start, length, doc_tokens, ids)`` pieces.

    ``end_id`` is appended to each document, so a null or empty text yields only that id. Documents
    longer than ``capacity`` are split into full windows and a remainder. Every row is a document,
    even with a null or duplicate id. Empty input yields no pieces, and other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    texts = select_texts(documents).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(
        with_memory_release(
            partial(_split_token_batches, vocabulary, capacity, end_id)
        ),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, shard_size: int = 2**13
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Full-length pieces form their own sequences and skip the shuffle. The rest are hash-partitioned
    into shards of about ``shard_size``, regardless of document id, and each shard is packed longest
    first, with ties broken by stored order. Sequence ids are unique but not consecutive.
    """
    indexed_pieces = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"),
        col("length"),
        monotonically_increasing_id().alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
    is_partial = f"length IS DISTINCT FROM {capacity}"
    materialized, n_partial = materialize_with_count(indexed_pieces, is_partial)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("sequence_id", "ascending")])
        lengths = shard["length"].to_pylist()
        if not all(length and 0 < length < capacity for length in lengths):
            raise ValueError(f"a piece must have 1 to {capacity} tokens")
        windows, offsets = np.array(best_fit(lengths, capacity)).T
        placements = {
            "sequence_id": shard["sequence_id"].take(windows),
            "offset": offsets,
        }
        return pa.table(
            {"piece": shard["piece"], "length": shard["length"], **placements}
        )

    shard_id = pmod(xxhash64("sequence_id"), lit(n_partial // shard_size + 1))
    shards = (
        materialized.filter(is_partial).withColumn("shard", shard_id).groupBy("shard")
    )
    packed = materialized.filter(f"length = {capacity}").union(
        shards.applyInArrow(pack_shard, materialized.schema)
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Build ``(sequence_id, doc_ids, lengths, input_ids)`` from packed pieces, padded to ``capacity``.

    ``doc_ids`` and ``lengths`` list each sequence's pieces in order, for building attention masks.
    """

    @arrow_udf("array<int>")
    def concat_and_pad(pieces: pa.Array) -> pa.Array:
        token_ids, piece_offsets = get_values_and_offsets(pieces.flatten(), "<u4")
        sequence_offsets = pieces.offsets.to_numpy()
        sequence_lengths = np.diff(
            piece_offsets[sequence_offsets - sequence_offsets[0]]
        )
        input_ids = np.full((len(pieces), capacity), pad_id, np.int32)
        input_ids[np.arange(capacity) < sequence_lengths[:, None]] = token_ids
        return list_array(input_ids.ravel(), np.arange(len(pieces) + 1) * capacity)

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            concat_and_pad("pieces.ids").alias("input_ids"),
        )
    )
