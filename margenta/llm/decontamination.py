"""Find benchmark passages in training documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A matching document must contain all of them, so the prefix filter only needs the rarest one.
That shingle is the join key between documents and windows; candidate pairs that pass the length
and position filters are then verified word for word.

Neither table is broadcast, and their full texts are never shuffled. Bloom filters of the
benchmark's shingles select which document positions take part in the joins.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from margenta.llm.arrays import (
    NOT_ALPHANUMERIC,
    Batches,
    TokenizedWords,
    tokenize_words,
    list_array,
    split_batches,
    window_hashes,
)
from margenta.llm.corpus import (
    text_hash,
    select_texts,
    text_or_empty,
    drop_rejected_documents,
)
from margenta.operators.bloom import broadcast_filter
from margenta.operators.joins import look_up
from margenta.sources.scratch import materialize

SHINGLE_WORDS = 4

_WINDOW_SCHEMA = "item_id string, phrase binary, size int, shingles array<long>"
_PROBE_TYPE = pa.struct(
    {"shingle": pa.int64(), "position": pa.int32(), "context": pa.binary()}
)
_PROBED_SCHEMA = (
    "doc_id long, text_hash long, n_words long,"
    " probes array<struct<shingle long, position int, context binary>>"
)


def _extract_windows(
    words: TokenizedWords, start: int, end: int, size: int
) -> dict[bytes, np.ndarray]:
    """Map each distinct phrase of ``size`` words in one item to its shingle hashes."""
    width = min(SHINGLE_WORDS, size)
    hashes = window_hashes(words.hashes[start:end], width).view(np.int64)
    return {
        words.phrase(start + i, start + i + size): hashes[i : i + size - width + 1]
        for i in range(end - start - size + 1)
    }


def _extract_benchmark_windows(window_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words = tokenize_words(batch["text"], NOT_ALPHANUMERIC)
        windows = [
            (row, phrase, np.int32(size), shingles)
            for row, (start, end) in enumerate(pairwise(words.bounds))
            if (size := min(window_words, end - start))
            for phrase, shingles in _extract_windows(words, start, end, size).items()
        ]
        if windows:
            rows, *columns = map(pa.array, zip(*windows, strict=True))
            names = ["item_id", "phrase", "size", "shingles"]
            yield pa.record_batch([batch["item_id"].take(rows), *columns], names)


def _find_matching_shingles(
    words: TokenizedWords, widths: Sequence[int], wanted: Broadcast
) -> list[np.ndarray]:
    """Return the positions and hashes of shingles that pass the Bloom filter, in word order."""
    remaining, matches = words.remaining(), []
    for width in widths:
        hashes = window_hashes(words.hashes, width).view(np.int64)
        positions = np.flatnonzero(
            wanted.value.might_contain(hashes) & (remaining >= width)
        )
        matches.append(np.stack([positions, hashes[positions]]))
    all_matches = np.concatenate(matches, axis=1)
    return list(all_matches[:, np.argsort(all_matches[0])])


def _count_shingles(
    widths: Sequence[int], wanted: Broadcast, batches: Batches
) -> Batches:
    for batch in batches:
        matched_hashes = [
            _find_matching_shingles(
                tokenize_words(chunk["text"], NOT_ALPHANUMERIC), widths, wanted
            )[1]
            for chunk in split_batches([batch])
        ]
        shingles, counts = np.unique(np.concatenate(matched_hashes), return_counts=True)
        yield pa.record_batch({"shingle": shingles, "uses": counts})


def _probe_documents(
    widths: Sequence[int], prefixes: Broadcast, reach: int, batches: Batches
) -> Batches:
    """Yield each document's candidate prefix matches, with ``reach`` words of context per side."""
    for batch in split_batches(batches):
        words = tokenize_words(batch["text"], NOT_ALPHANUMERIC)
        positions, shingles = _find_matching_shingles(words, widths, prefixes)
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        matches = np.stack(
            [shingles, positions, words.bounds[rows], words.bounds[rows + 1]], axis=1
        )
        probes = [
            (
                shingle,
                pos - start,
                words.phrase(max(start, pos - reach), min(end, pos + reach + 1)),
            )
            for shingle, pos, start, end in matches.tolist()
        ]
        probes_by_row = list_array(
            pa.array(probes, _PROBE_TYPE), np.searchsorted(positions, words.bounds)
        )
        with_word_counts = batch.drop_columns("text").append_column(
            "n_words", pa.array(np.diff(words.bounds))
        )
        yield with_word_counts.append_column("probes", probes_by_row)


def _select_rarest_shingles(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select the rarest ``shingle`` of each window, dropping windows that cannot match.

    ``uses`` is the shingle's corpus frequency, and ``lead`` is its word offset in the window.
    """
    window_shingles = windows.select(
        "window", posexplode("shingles").alias("lead", "shingle")
    )
    count_shingles = partial(
        _count_shingles, widths, broadcast_filter(window_shingles.select("shingle"))
    )
    frequencies = materialize(
        texts.select("text")
        .mapInArrow(count_shingles, "shingle long, uses long")
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
    )
    rarest_shingles = (
        look_up(window_shingles, frequencies, ["shingle"], "left")
        .groupBy("window")
        .agg(expr("min(struct(coalesce(uses, 0) AS uses, shingle, lead)) AS prefix"))
        .filter("prefix.uses > 0")
    )
    return materialize(
        rarest_shingles.select("window", "prefix.*").join(
            windows.drop("shingles"), "window"
        )
    )


def _find_exact_matches(
    probed_docs: DataFrame, prefixes: DataFrame, reach: int, rows_per_salt: int
) -> DataFrame:
    """Return ``(row, n_hit, item_ids)`` for documents that contain an exact window match.

    Hot join keys are identified by corpus frequency and salted proportionally to reduce skew.
    """
    prefixes = prefixes.withColumn("salts", ceil(col("uses") / rows_per_salt))
    hot_keys = materialize(
        prefixes.filter("salts > 1").select("shingle", "salts").distinct()
    )
    probes = look_up(
        probed_docs.select("row", "n_words", inline("probes")),
        hot_keys,
        ["shingle"],
        "left",
    )
    probes = probes.withColumn(
        "salt", expr("pmod(xxhash64(row, position), coalesce(salts, 1))")
    )
    windows = prefixes.withColumn("salt", expr("explode(sequence(0, salts - 1))"))
    context_offset = f"greatest(least(position, {reach}) - lead, 0)"
    matched_positions = "flatten(collect_set(sequence(start, start + size - 1)))"
    return (
        probes.join(windows, ["shingle", "salt"])
        .withColumn("start", expr("position - lead"))
        .filter("size <= n_words AND start BETWEEN 0 AND n_words - size")
        .filter(
            f"slice(split(context, ' '), {context_offset} + 1, size) = split(phrase, ' ')"
        )
        .groupBy("row")
        .agg(
            expr(f"bigint(size(array_distinct({matched_positions}))) AS n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    rows_per_salt: int = 2**17,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_words, n_hit, item_ids, contaminated)`` for every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of a ``benchmark`` text, or the whole text if shorter.
    ``n_hit`` counts the document's words covered by a matching window, and ``item_ids`` holds the
    sorted ids of the matching items, as strings. A document is contaminated if at least
    ``min_percent`` percent of its words are matched.

    Null and empty texts have no words and match nothing; long texts are not truncated. Each input
    row produces one output row, even with a null or duplicate id. Duplicate items are listed once,
    and items with a null id count toward ``n_hit`` but are not listed. Either table may be empty,
    and other columns are ignored.
    """
    texts = select_texts(documents, text_hash().alias("text_hash"))
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    windows = materialize(
        items.mapInArrow(
            partial(_extract_benchmark_windows, window_words), _WINDOW_SCHEMA
        ).withColumn("window", monotonically_increasing_id())
    )
    width_rows = windows.select(least("size", lit(SHINGLE_WORDS))).distinct().collect()
    widths = sorted(width for (width,) in width_rows) or [SHINGLE_WORDS]

    prefixes = _select_rarest_shingles(windows, texts, widths)
    reach = window_words - 1
    probe = partial(
        _probe_documents, widths, broadcast_filter(prefixes.select("shingle")), reach
    )
    probed_docs = materialize(
        texts.mapInArrow(probe, _PROBED_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    return probed_docs.join(
        _find_exact_matches(probed_docs, prefixes, reach, rows_per_salt), "row", "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"coalesce(100 * n_hit >= {min_percent} * n_words, false) AS contaminated",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    contaminated = find_contamination(documents, benchmark, **options).filter(
        "contaminated"
    )
    return drop_rejected_documents(
        documents, materialize(contaminated.select("doc_id", "text_hash").distinct())
    )
