"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document stores a segment tree. A leaf covers a short run of complete pre-tokens, and each node
holds the character and token counts of its subtree. An edit locates the affected leaves by
character offset, re-encodes only those, and updates their ancestors. The root holds the totals.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from margenta.llm.arrays import sizes_to_offsets, concat_ranges, split_batches
from margenta.llm.corpus import unique_column_name, text_or_empty
from margenta.llm.tokenizing import (
    CHUNK_BOUNDARY,
    SLICE_BYTES,
    ChunkEncoder,
    EncodedChunks,
    broadcast_vocabulary,
)

LEAF_WORDS = 16
EDITS_TYPE = "array<struct<start:bigint,end:bigint,replacement:string>>"

_CHARS, _TOKENS = 0, 1
_COUNT_RESULT_TYPE = pa.struct({"n_tokens": pa.int64(), "token_tree": pa.binary()})
_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), *_COUNT_RESULT_TYPE, ("chars_encoded", pa.int64())]
)


class SegmentTree:
    """``(characters, tokens)`` sums in heap order: node ``i`` has children ``2i``, ``2i + 1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.width = len(sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        """Build a tree from ``leaves``, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), "<i4"))
        tree.assign(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, stored: bytes) -> Self:
        """Deserialize a mutable tree from the bytes of its ``sums``."""
        return cls(np.frombuffer(stored, "<i4").reshape(-1, 2).copy())

    def assign(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves starting at ``first_leaf`` and update their ancestors."""
        start = self.width + first_leaf
        end = self.width + first_leaf + len(leaves)
        self.sums[start:end] = leaves
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            children = self.sums[2 * start : 2 * end]
            self.sums[start:end] = children[0::2] + children[1::2]

    def replace(self, first_leaf: int, end_leaf: int, leaves: np.ndarray) -> Self:
        """Replace a range of leaves, rebuilding the tree only if the new leaves do not fit."""
        if len(leaves) > end_leaf - first_leaf:
            old_leaves = self.sums[self.width :]
            spliced = np.concatenate(
                [old_leaves[:first_leaf], leaves, old_leaves[end_leaf:]]
            )
            return self.over(spliced[spliced[:, _CHARS] > 0])
        padded = np.zeros((end_leaf - first_leaf, 2), "<i4")
        padded[: len(leaves)] = leaves
        self.assign(first_leaf, padded)
        return self

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing a character."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + (left_chars := self.sums.item(node, _CHARS)):
                node, start = node + 1, start + left_chars
        return node - self.width, start, start + self.sums.item(node, _CHARS)

    def total(self, measure: int) -> int:
        """Return the total character or token count of the text."""
        return self.sums.item(1, measure)


def _build_segment_trees(chunks: EncodedChunks) -> Iterator[SegmentTree]:
    """Build a segment tree for each encoded text."""
    n_leaves = -(-np.diff(chunks.text_bounds) // LEAF_WORDS)
    leaf_starts = np.repeat(
        chunks.text_bounds[:-1], n_leaves
    ) + LEAF_WORDS * concat_ranges(0, n_leaves)
    byte_offsets = np.append(chunks.cuts[leaf_starts], len(chunks.data))
    # Count characters by excluding UTF-8 continuation bytes.
    continuation_offsets = np.flatnonzero(chunks.data.view(np.int8) < -64)
    char_counts = np.diff(
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    )
    leaves = np.stack(
        [char_counts, np.add.reduceat(chunks.token_counts(), leaf_starts)], axis=1
    )
    return (
        SegmentTree.over(leaves[start:end])
        for start, end in pairwise(sizes_to_offsets(n_leaves))
    )


def _encode_leaves(region: str, encoder: ChunkEncoder) -> np.ndarray:
    """Encode a text region into leaves, which may be up to twice the usual size."""
    boundaries = [match.start() for match in CHUNK_BOUNDARY.finditer(region)]
    offsets = [0, *boundaries[LEAF_WORDS - 1 : -LEAF_WORDS : LEAF_WORDS], len(region)]
    leaf_texts = [region[start:end] for start, end in pairwise(offsets)]
    return np.array([list(map(len, leaf_texts)), encoder.count(leaf_texts)]).T


def _apply_text_edits(
    text: str,
    stored: bytes | None,
    edits: Sequence[dict | None] | None,
    encoder: ChunkEncoder,
) -> tuple:
    """Return the edited text, token count, serialized tree and number of characters encoded."""
    tree = stored and SegmentTree.from_bytes(stored)
    chars_encoded = 0
    if not tree or tree.total(_CHARS) != len(text):
        tree = SegmentTree.over(_encode_leaves(text, encoder))
        chars_encoded = len(text)
    for edit in edits or ():
        if not edit or edit["start"] is None or edit["end"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["end"], start), len(text))
        # A boundary depends on the characters on both sides, so also re-encode the leaves holding
        # the characters adjacent to the edit. This keeps the region's outer boundaries valid.
        first_leaf, region_start, _ = tree.locate(max(start - 1, 0))
        last_leaf, _, region_end = tree.locate(max(min(end, len(text) - 1), 0))
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        tree = tree.replace(first_leaf, last_leaf + 1, _encode_leaves(region, encoder))
        text = text[:region_start] + region + text[region_end:]
        chars_encoded = chars_encoded + len(region)
    return text, tree.total(_TOKENS), tree.sums.tobytes(), chars_encoded


def _with_struct_fields(
    df: DataFrame, struct: Column, fields: pa.StructType
) -> DataFrame:
    temp_name = unique_column_name(df, "computed")
    field_columns = {field: col(temp_name)[field] for field in fields.names}
    return df.withColumn(temp_name, struct).withColumns(field_columns).drop(temp_name)


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the ``n_tokens`` and ``token_tree`` columns.

    Store the result so that ``apply_edits`` only has to re-encode edited regions. Null or empty
    text has no tokens, and long text is not truncated. Rows are processed independently, regardless
    of id, so duplicates are preserved and empty input gives empty output.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    @arrow_udf("n_tokens long, token_tree binary")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(*vocabulary.value)
        for batch in split_batches(
            (pa.record_batch({"text": texts}) for texts in columns), SLICE_BYTES
        ):
            trees = _build_segment_trees(encoder.encode(batch["text"]))
            yield pa.array(
                [(tree.total(_TOKENS), tree.sums.tobytes()) for tree in trees],
                _COUNT_RESULT_TYPE,
            )

    return _with_struct_fields(
        documents, count(make_valid_utf8(text_or_empty())), _COUNT_RESULT_TYPE
    )


def apply_edits(
    documents: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Edit the output of ``count_tokens``, updating ``text``, ``n_tokens`` and ``token_tree``.

    ``edits`` is an array of ``(start, end, replacement)``, in code points with an exclusive end.
    Edits apply sequentially, each to the previous result, so they may overlap or share offsets.
    ``chars_encoded`` is added or replaced with the number of characters that were re-encoded.

    Out-of-range offsets are clamped, a null replacement deletes the range, and edits that are null
    or have a null offset are skipped. Null text is treated as empty. The tree is rebuilt if it is
    null or does not match the text length. All other columns are unchanged.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    @arrow_udf("text string, n_tokens long, token_tree binary, chars_encoded long")
    def edit(
        columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(*vocabulary.value)
        batches = (
            pa.record_batch(list(batch), ["text", "stored", "edits"])
            for batch in columns
        )
        for batch in split_batches(batches):
            yield pa.array(
                [
                    _apply_text_edits(**row, encoder=encoder)
                    for row in batch.to_pylist()
                ],
                _EDIT_RESULT_TYPE,
            )

    edited = edit(
        make_valid_utf8(text_or_empty()), "token_tree", edits.cast(EDITS_TYPE)
    )
    return _with_struct_fields(documents, edited, _EDIT_RESULT_TYPE)
