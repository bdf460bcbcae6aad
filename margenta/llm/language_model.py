"""A hidden Markov language model, trained by Baum-Welch on a whole corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. States emit
*symbols*: the most frequent tokens have dedicated symbols, and any other word is emitted as a class
hashed from its last two bytes, then drawn from that class according to its count. This bounds the
size of the broadcast model; the full count table grows with the corpus and is only used in joins.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, monotonically_increasing_id

from margenta.llm.arrays import (
    Batches,
    binary_array,
    sizes_to_offsets,
    list_array,
    mix_hash64,
    concat_ranges,
    get_values_and_offsets,
    split_batches,
)
from margenta.llm.corpus import select_texts
from margenta.llm.hmm import HiddenMarkovModel
from margenta.operators.joins import look_up
from margenta.session import broadcast
from margenta.sources.scratch import materialize, scratch_scope

WORD_CLASSES = 1024

_MAX_BROADCAST_WORD_BYTES = 64
_MIN_SYMBOL_COUNT = 5
_SEGMENT_TOKENS = 256
_SYMBOL_DTYPE = "<u2"
_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens for a batch of texts. The end token is the empty string."""

    distinct: pa.Array
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
        # Splitting yields an empty string (the end token) for a trailing space or an empty text.
        terminated = pc.if_else(
            pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        encoded = token_lists.flatten().cast(pa.binary()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy().astype(int),
        )

    def classes(self) -> np.ndarray:
        """Return the word class of each distinct token."""
        data, offsets = get_values_and_offsets(
            pc.binary_replace_slice(self.distinct, 0, 0, "  ")
        )
        suffixes = data[offsets[1:] - 2].astype(np.uint64) << 8 | data[offsets[1:] - 1]
        return (mix_hash64(suffixes) % WORD_CLASSES).astype(np.int32)


@dataclass(frozen=True)
class Vocabulary:
    """The top tokens in descending frequency order, plus aggregate counts for the rest.

    The first ``n_own`` tokens have dedicated symbols, numbered after the word classes.
    ``class_sizes`` sums the add-one counts of all other words per class, plus one for unseen words.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int
    class_sizes: np.ndarray
    n_tokens: int
    n_distinct: int

    def symbols_only(self) -> Self:
        """Return a copy containing only the tokens with dedicated symbols."""
        return replace(
            self, tokens=self.tokens[: self.n_own], counts=self.counts[: self.n_own]
        )

    def look_up(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct token's symbol and count; out-of-vocabulary (OOV) counts are 0."""
        ranks = (
            pc.index_in(tokens.distinct, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        symbols = np.where(ranks < self.n_own, WORD_CLASSES + ranks, tokens.classes())
        return symbols.astype(_SYMBOL_DTYPE), np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` materializes ``(token, word_class, uses)`` per training token."""

    counts: DataFrame
    vocabulary: Vocabulary
    hmm: HiddenMarkovModel


def _count_tokens(batches: Batches) -> Batches:
    for batch in split_batches(batches, 4 * _SLICE_BYTES):
        tokens = _Tokens.of(batch["text"])
        counts = np.bincount(tokens.places)
        yield pa.record_batch(
            {"token": tokens.distinct, "word_class": tokens.classes(), "uses": counts}
        )


def _choose_vocabulary(
    counts: DataFrame, max_symbols: int, max_listed: int
) -> Vocabulary:
    """Collect the tokens above the lowest frequency cutoff that keeps at most ``max_listed``."""
    binned_counts = counts.withColumn("level", expr("int(8 * log2(uses))"))
    summary = (
        binned_counts.groupBy("word_class", "level")
        .agg(count("*"), F.sum("uses"))
        .toArrow()
    )
    classes, bins, n_distinct, n_tokens = (
        column.to_numpy() for column in summary.columns
    )
    size_by_cutoff = np.bincount(bins, n_distinct, 1)[::-1].cumsum()[::-1]
    top_tokens = (
        binned_counts.filter(
            col("level") >= int(np.count_nonzero(size_by_cutoff > max_listed))
        )
        .filter(length("token") <= _MAX_BROADCAST_WORD_BYTES)
        .toArrow()
        .sort_by([("uses", "descending"), ("token", "ascending")])
    )
    top_counts = top_tokens["uses"].to_numpy()
    n_dedicated = min(
        max_symbols - WORD_CLASSES, np.count_nonzero(top_counts >= _MIN_SYMBOL_COUNT)
    )
    dedicated_totals = np.bincount(
        top_tokens["word_class"][:n_dedicated],
        top_counts[:n_dedicated] + 1,
        WORD_CLASSES,
    )
    class_sizes = (
        np.bincount(classes, n_tokens + n_distinct, WORD_CLASSES) - dedicated_totals + 1
    )
    tokens = top_tokens["token"].combine_chunks()
    return Vocabulary(
        tokens,
        top_counts,
        n_dedicated,
        class_sizes,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
    )


def _encode_segments(vocabulary: Broadcast, batches: Batches) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        tokens = _Tokens.of(batch["text"])
        symbols = vocabulary.value.look_up(tokens)[0][tokens.places]
        n_segments = -(-np.diff(tokens.bounds) // _SEGMENT_TOKENS)
        segment_indices = concat_ranges(0, n_segments)
        starts = (
            np.repeat(tokens.bounds[:-1], n_segments)
            + segment_indices * _SEGMENT_TOKENS
        )
        packed = binary_array(symbols, np.append(starts, len(symbols)))
        yield pa.record_batch({"symbols": packed, "continues": segment_indices > 0})


def _compute_expected_counts(model: Broadcast, batches: Batches) -> Batches:
    """Compute one partition's expected counts and yield the nonzero rows of the stacked matrix."""
    counts = np.zeros(model.value.stacked().shape)
    for batch in split_batches(batches, 2**18, "symbols"):
        segments = get_values_and_offsets(batch["symbols"], _SYMBOL_DTYPE)
        counts += model.value.expected_counts(
            *segments, np.asarray(batch["continues"])
        ).stacked()
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    state_columns = {
        f"state_{state}": column
        for state, column in enumerate(counts[nonzero_rows].T.astype("f4"))
    }
    yield pa.record_batch({"row": nonzero_rows, **state_columns})


def _run_baum_welch_step(
    segments: DataFrame, hmm: HiddenMarkovModel
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration, summing the expected counts with a Spark aggregation."""
    counts = np.zeros_like(hmm.stacked())
    state_columns = [f"state_{state}" for state in range(counts.shape[1])]
    schema = ", ".join(["row long", *(f"{state} float" for state in state_columns)])
    model_broadcast = broadcast(segments.sparkSession, hmm.in_single_precision())
    partial_counts = segments.mapInArrow(
        partial(_compute_expected_counts, model_broadcast), schema
    )
    total_counts = partial_counts.groupBy("row").sum(*state_columns).toArrow()
    model_broadcast.destroy()
    rows, *columns = (column.to_numpy() for column in total_counts.columns)
    counts[rows] = np.stack(columns, axis=1)
    return HiddenMarkovModel.from_counts(counts, prior_tokens=len(hmm.emissions) / 2)


def train_language_model(
    documents: DataFrame,
    states: int = 12,
    iterations: int = 6,
    max_symbols: int = 2**14,
    max_listed: int = 2**18,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens and run ``iterations`` of Baum-Welch over the whole corpus.

    At most ``max_listed`` counts are broadcast. Texts are split into 256-token training segments,
    which bounds memory use without dropping tokens. A null or empty text is one end token,
    duplicate rows each count, and an empty table produces a model with uniform classes.
    Frequency ties are broken by token byte order.
    """
    if not WORD_CLASSES <= max_symbols <= 2**16:
        raise ValueError(f"max_symbols must be {WORD_CLASSES} to {2**16}")
    spark = documents.sparkSession
    texts = select_texts(documents).select("text")
    counts = materialize(
        texts.mapInArrow(_count_tokens, "token binary, word_class int, uses long")
        .groupBy("token", "word_class")
        .agg(F.sum("uses").alias("uses"))
    )
    vocabulary = _choose_vocabulary(counts, max_symbols, max_listed)
    symbol_counts = np.append(
        vocabulary.class_sizes, vocabulary.counts[: vocabulary.n_own]
    )
    hmm = HiddenMarkovModel.initial(symbol_counts, states, seed)
    with scratch_scope(spark):
        encode = partial(_encode_segments, broadcast(spark, vocabulary.symbols_only()))
        segments = materialize(
            texts.mapInArrow(encode, "symbols binary, continues boolean")
        )
        for _ in range(iterations):
            hmm = _run_baum_welch_step(segments, hmm)
    return LanguageModel(counts, vocabulary, hmm)


def _score_batches(model: Broadcast, batches: Batches) -> Batches:
    """Score texts, treating out-of-vocabulary tokens as unseen and emitting them for a join."""
    vocabulary, hmm = model.value
    for batch in split_batches(batches, 2 * _SLICE_BYTES):
        tokens = _Tokens.of(batch["text"])
        symbols, counts = vocabulary.look_up(tokens)
        log_counts = np.log10(counts + 1)
        in_class_log_probs = log_counts - np.log10(
            vocabulary.class_sizes[symbols % WORD_CLASSES]
        )
        in_class_log_probs[symbols >= WORD_CLASSES] = 0
        n_known, log_count, in_class_score = (
            np.add.reduceat(values[tokens.places], tokens.bounds[:-1])
            for values in (np.sign(counts), log_counts, in_class_log_probs)
        )
        n_tokens = np.diff(tokens.bounds)
        oov_tokens = tokens.distinct.take(tokens.places[(counts == 0)[tokens.places]])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_known": n_known,
                "log_count": log_count,
                "score": hmm.log10_likelihoods(symbols[tokens.places], tokens.bounds)
                + in_class_score,
                "unlisted": list_array(
                    oov_tokens, sizes_to_offsets(n_tokens - n_known)
                ),
            }
        )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, unigram_score, score, perplexity)`` for every row.

    ``score`` is the log10 probability of the full, untruncated text, and ``unigram_score`` is the
    same under an add-one smoothed unigram model. ``n_known`` counts the tokens seen in training. A
    null or empty text is scored as one end token. Each input row produces one output row, even with
    a null or duplicate id, so empty input produces no rows. Other columns are ignored.
    """
    model_broadcast = broadcast(documents.sparkSession, (model.vocabulary, model.hmm))
    schema = (
        "doc_id long, n_tokens long, n_known long, log_count double, score double,"
        " unlisted array<binary>"
    )
    scored = select_texts(documents).mapInArrow(
        partial(_score_batches, model_broadcast), schema
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    # Both scores need a factor of (count + 1) per out-of-vocabulary token, which the join supplies.
    oov_tokens = scored.selectExpr("row", "explode(unlisted) AS token")
    rare_token_stats = (
        look_up(oov_tokens, model.counts, ["token"], "inner")
        .groupBy("row")
        .agg(expr("count(*) AS n_rare"), expr("sum(log10(uses + 1)) AS log_rare"))
    )
    denominator = model.vocabulary.n_tokens + model.vocabulary.n_distinct + 1
    return (
        scored.join(rare_token_stats, "row", "left")
        .fillna(0, ["n_rare", "log_rare"])
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + n_rare AS n_known",
            f"log_count + log_rare - n_tokens * log10({denominator}) AS unigram_score",
            "score + log_rare AS score",
        )
        .withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
    )
