import os
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from margenta.llm.packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from margenta.llm.queries import packed_pieces
from margenta.llm.tokenizing import ChunkEncoder, broadcast_vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, make_document_rows, documents, token_ids
from tests.support import assert_rows_equal, make_df, read_input_rows, records


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def test_each_token_is_packed_once_and_sequences_are_nearly_full(spark, corpus_dir):
    expected = []
    for row in read_input_rows(corpus_dir, "documents"):
        ids = [*token_ids(row["text"]), 0]
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((row["doc_id"], start, len(piece), checksum, len(ids)))
    pieces = records(packed_pieces(spark, corpus_dir))
    assert_rows_equal([list(piece.values())[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert all(length <= 1024 for length in lengths)
    assert len(lengths) <= 1.01 * sum(lengths) / 1024 + 2


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_tightest_bin(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=500)
    free_space = {}
    for length, (bin_id, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        tightest = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        assert free_space.get(bin_id, capacity) == tightest == capacity - offset
        free_space[bin_id] = tightest - length


def test_packs_longest_pieces_first(spark):
    pieces_df = make_df(
        spark, [{"length": n} for n in (3, 3, 3, 7, 7, 7, 10)], "length long"
    )
    assert sequence_lengths(records(pack_pieces(pieces_df, capacity=10))) == [10] * 4


def test_documents_round_trip_through_sharded_packing(spark, many_ranges):
    texts = [row["text"] for row in make_document_rows(EDGE_CASE_TEXTS)]
    pieces_df = split_into_pieces(documents(spark, texts), capacity=50, end_id=50256)
    packed_df = pack_pieces(pieces_df, capacity=50, shard_size=5)
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(packed_df, 50, -1))
    }
    restored = defaultdict(list)
    for piece in records(packed_df.orderBy("start")):
        ids = sequences[piece["sequence_id"]]["input_ids"]
        restored[piece["doc_id"]] += ids[
            piece["offset"] : piece["offset"] + piece["length"]
        ]
    assert restored == {
        doc_id: [*token_ids(text), 50256] for doc_id, text in enumerate(texts)
    }
    assert all(
        row["input_ids"].count(-1) == 50 - sum(row["lengths"])
        for row in sequences.values()
    )


def test_chunked_encoding_matches_full_text_encoding_regardless_of_cache_state(
    spark, monkeypatch
):
    monkeypatch.setattr("margenta.llm.tokenizing._MAX_KNOWN_TOKENS", 20_000)
    fragments = [
        *" \n\t\r\x1c\x85\xa0 ᠎  　.,!'sé1あ”🙂",
        "  ",
        "ab",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = ChunkEncoder(*broadcast_vocabulary(spark).value)
    for size in [500] * 10 + [1, 0]:
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(size)
        ] + [""]
        chunks = encoder.encode(pa.array(texts))
        assert [chunks.ids_of(row).tolist() for row in range(size + 1)] == [
            *map(token_ids, texts)
        ]


def test_rejects_tokenizer_that_does_not_support_chunking(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_vocabulary(
            spark, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
