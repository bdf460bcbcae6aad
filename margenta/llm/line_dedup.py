"""Deduplicate lines shared by many documents, such as menus, footers and licence notices.

Most lines are unique, and two Bloom filters exclude them from exact comparison. The *seen* filter
is hash-partitioned across tasks and stays local to them; hashes it has already seen are added to
the much smaller *duplicate* filter, which is broadcast. A unique line thus costs eight bytes of
shuffle, and only candidate duplicates are counted exactly, by the SHA-256 of their key.
"""

import hashlib
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    size,
    split,
    transform,
    when,
)

from margenta.llm.arrays import Batches, split_batches
from margenta.llm.corpus import apply_decisions, text_hash, select_texts
from margenta.llm.expressions import range_array, let
from margenta.operators.bloom import MAX_FILTER_BYTES, BloomFilter, broadcast_filter
from margenta.operators.joins import look_up
from margenta.sources.scratch import materialize, materialize_with_count

_HASHES_PER_SHARD = 2**23
_SLICE_BYTES = 2**23
_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def _extract_line_keys(
    texts: pa.Array, min_length: int
) -> tuple[list[tuple], np.ndarray]:
    """Return ``(row, line number, key)`` for lines meeting ``min_length``, and the key hashes."""
    lines = [
        (row, line_number, key)
        for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist())
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n")))
        if len(key) >= 4 * min_length or len(key.decode(errors="replace")) >= min_length
    ]
    return lines, np.fromiter(
        (xxhash.xxh3_64_intdigest(line[2]) for line in lines), np.uint64
    )


def _hash_lines(min_length: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        hashes, counts = np.unique(
            _extract_line_keys(batch["text"], min_length)[1], return_counts=True
        )
        yield pa.record_batch({"hash": hashes.view(np.int64), "repeated": counts > 1})


def _find_repeated_hashes(expected: int, batches: Batches) -> Batches:
    """Yield the candidate duplicate hashes in one shard, using a task-local Bloom filter."""
    seen = BloomFilter.sized_for(expected)
    for batch in batches:
        hashes, first_indices, counts = np.unique(
            batch["hash"], return_index=True, return_counts=True
        )
        is_candidate = (
            seen.might_contain(hashes)
            | (counts > 1)
            | np.asarray(batch["repeated"])[first_indices]
        )
        seen.add(hashes)
        yield pa.record_batch({"hash": hashes[is_candidate]})


def _build_repeated_line_filter(
    texts: DataFrame, min_length: int, max_bytes: int
) -> Broadcast:
    hashes, n_hashes = materialize_with_count(
        texts.select("text").mapInArrow(
            partial(_hash_lines, min_length), "hash long, repeated boolean"
        )
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, n_hashes // _HASHES_PER_SHARD + 1)
    candidate_hashes = hashes.repartition(n_shards, "hash").mapInArrow(
        partial(_find_repeated_hashes, n_hashes // n_shards), "hash long"
    )
    return broadcast_filter(materialize(candidate_hashes.distinct()), max_bytes)


def _find_candidate_lines(
    twice: Broadcast, min_length: int, batches: Batches
) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        lines, hashes = _extract_line_keys(batch["text"], min_length)
        if candidates := [
            lines[i] for i in np.flatnonzero(twice.value.might_contain(hashes))
        ]:
            rows, line_numbers, keys = zip(*candidates, strict=True)
            yield (
                batch.select(["doc_id", "text_hash"])
                .take(list(rows))
                .append_column("line", pa.array(line_numbers, pa.int32()))
                .append_column(
                    "key", pa.array([hashlib.sha256(key).digest() for key in keys])
                )
            )


def find_repeated_lines(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return a materialized ``(doc_id, text_hash, lines)`` table of the line numbers to remove.

    A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. If a key has at least
    ``min_length`` code points and appears in at least ``min_documents`` documents, only the one
    with the smallest (``keep="first"``) or largest id retains it, with all of its occurrences.

    Rows with the same id count as one document, as do all rows with a null id, which never retain
    a duplicate line. A null or empty text is one empty line; long texts and lines are compared in
    full. Empty input produces no rows, and other columns are ignored. The result does not depend
    on ``max_filter_bytes``: a saturated filter only produces more candidates.
    """
    if min_documents < 2 or keep not in _KEEP_AGGREGATES:
        raise ValueError("min_documents must be 2 or more, and keep 'first' or 'last'")
    texts = select_texts(documents, text_hash().alias("text_hash"))
    find_candidates = partial(
        _find_candidate_lines,
        _build_repeated_line_filter(texts, min_length, max_filter_bytes),
        min_length,
    )
    candidates = materialize(
        texts.mapInArrow(
            find_candidates, "doc_id long, text_hash long, line int, key binary"
        )
    )
    duplicate_keys = materialize(
        candidates.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(
            count("*").alias("holders"),
            _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        )
        .filter(col("holders") >= min_documents)
    )
    return materialize(
        look_up(candidates, duplicate_keys, ["key"], "inner")
        .filter("doc_id IS DISTINCT FROM keeper")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line").alias("lines"))
    )


def remove_lines(
    documents: DataFrame, duplicate_lines: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines``, preserving all rows and columns.

    A text with all lines removed becomes empty, and a null text stays null. ``count_as`` names a
    column to add or overwrite with the number of lines removed.
    """

    def apply_removals(df: DataFrame, decision: Column) -> DataFrame:
        def join_retained_lines(lines: Column) -> Column:
            retained_indices = array_except(range_array(size(lines)), decision["lines"])
            return concat_ws("\n", transform(retained_indices, lambda i: lines[i]))

        text = when(decision.isNotNull(), let(split("text", "\n"), join_retained_lines))
        updates = {"text": coalesce(text, "text")}
        if count_as:
            updates[count_as] = coalesce(array_size(decision["lines"]), lit(0)).cast(
                "long"
            )
        return df.withColumns(updates)

    if count_as:
        documents = documents.withColumn(count_as, lit(0).cast("long"))
    return apply_decisions(documents, duplicate_lines, apply_removals)
