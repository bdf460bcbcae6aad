"""Batched byte-level BPE tokenization that encodes each distinct word only once.

BPE never merges across pre-tokens. Texts are therefore split into *chunks* at positions that are
pre-token boundaries in any context, and a text's token ids are its chunks' ids concatenated.
"""

import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from margenta.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    get_values_and_offsets,
    run_starts,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 6 * 2**20

# A pre-token always ends where a space or newline follows a non-whitespace character.
CHUNK_BOUNDARY = re.compile(r"(?<=\S)[ \n]")
_CHUNKS_PER_CALL = 256
# An encoder clears its chunk cache once it holds more than this many tokens.
_MAX_KNOWN_TOKENS = 2**22


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load a ``tokenizers`` file and broadcast it as ``ChunkEncoder`` constructor arguments.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    tokenizer_json = file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
        or config["normalizer"]
    ):
        raise ValueError(
            f"{file} is not a byte-level tokenizer that leaves its input unchanged"
        )
    # A byte-level vocabulary represents each byte as one character; added tokens are plain text.
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        added["id"]: len(added["content"].encode()) for added in config["added_tokens"]
    }
    token_bytes = np.zeros(max(byte_lengths) + 1, np.int32)
    token_bytes[list(byte_lengths)] = list(byte_lengths.values())
    return spark.sparkContext.broadcast((tokenizer_json, token_bytes))


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets of ``CHUNK_BOUNDARY`` matches in UTF-8 bytes.

    Skip matches that follow a character from a non-ASCII range containing whitespace.
    """
    candidates = np.flatnonzero(data[1:] <= ord(" ")).astype(np.int32) + 1
    current, prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in range(4)
    )
    # All non-ASCII whitespace is in U+0080-00BF, U+1000-2FFF and U+3000-303F.
    ambiguous = (prev2 == 0xC2) | (prev3 == 0xE1) | (prev3 == 0xE2)
    ambiguous |= (prev3 == 0xE3) & (prev2 == 0x80)
    return candidates[
        ((current == ord(" ")) | (current == ord("\n")))
        & (prev1 > ord(" "))
        & ~ambiguous
    ]


@dataclass(frozen=True)
class EncodedChunks:
    """Tokenized texts stored as dictionary-encoded chunks.

    Chunk ``i`` is ``data[cuts[i]:cuts[i + 1]]`` and has dictionary index ``kinds[i]``.
    """

    data: np.ndarray
    cuts: np.ndarray
    kinds: np.ndarray
    text_bounds: np.ndarray
    kind_ids: np.ndarray
    kind_bounds: np.ndarray

    def ids_of(self, row: int) -> np.ndarray:
        """Return the token ids of one text."""
        dict_indices = self.kinds[self.text_bounds[row] : self.text_bounds[row + 1]]
        starts = self.kind_bounds[dict_indices]
        return self.kind_ids[
            concat_ranges(starts, self.kind_bounds[dict_indices + 1] - starts)
        ]

    def token_counts(self) -> np.ndarray:
        """Return the number of tokens in each chunk."""
        return np.diff(self.kind_bounds).astype(np.int32)[self.kinds]


class ChunkEncoder:
    """A faster, caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``."""

    def __init__(self, tokenizer_json: str, token_bytes: np.ndarray):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # The model's word cache is never freed, so each task would leak memory in its worker.
        if isinstance(self._tokenizer.model, BPE):
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = token_bytes
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text. Intended for small batches of short texts."""
        return [len(encoding) for encoding in self._encode(texts)]

    def _encode_distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks together where they meet at a boundary, then split ids by byte offset."""
        data, offsets = get_values_and_offsets(chunks)
        split_mask = ~np.isin(offsets, _find_chunk_boundaries(data), kind="table")
        split_mask[::_CHUNKS_PER_CALL] = True
        runs = binary_array(data, offsets[split_mask]).cast(pa.string()).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(self._encode([run])[0].ids for run in runs), "<u4"
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def encode(self, texts: pa.Array) -> EncodedChunks:
        """Encode a column of valid UTF-8 without nulls."""
        if len(self._ids) > _MAX_KNOWN_TOKENS:
            self._forget()
        data, offsets = get_values_and_offsets(texts)
        chunk_offsets = np.sort(
            np.concatenate([_find_chunk_boundaries(data), offsets], dtype=np.int32),
            kind="stable",
        )
        chunk_offsets = chunk_offsets[run_starts(chunk_offsets)]
        n_cached = len(self._known)
        dict_array = pa.concat_arrays(
            [self._known, binary_array(data, chunk_offsets)]
        ).dictionary_encode()
        ids, id_offsets = self._encode_distinct(dict_array.dictionary[n_cached:])
        self._bounds = np.append(self._bounds, id_offsets[1:] + len(self._ids))
        self._known, self._ids = dict_array.dictionary, np.append(self._ids, ids)
        dict_indices = dict_array.indices[n_cached:]
        text_bounds = np.searchsorted(chunk_offsets, offsets.astype(np.int32))
        return EncodedChunks(
            data,
            chunk_offsets,
            dict_indices.to_numpy(),
            text_bounds,
            self._ids,
            self._bounds,
        )
