"""Score texts for toxicity with a sparse logistic regression over hashed words and word pairs.

Features are hashed words, bigrams and skip-grams (two words separated by one). A few abusive words
among thousands can determine the label, so features are scaled by their lift instead of being
binary. FTRL's L1 regularization produces sparse weights, which are broadcast so that scoring takes
a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, expr, lit, lower, pmod, xxhash64

from margenta.llm.arrays import (
    GOLDEN,
    NOT_ALPHANUMERIC,
    Batches,
    binary_array,
    sizes_to_offsets,
    tokenize_words,
    mix_hash64,
    offsets_to_row_indices,
    get_values_and_offsets,
    run_starts,
    split_batches,
)
from margenta.llm.corpus import select_texts, text_or_empty
from margenta.llm.ftrl import Ftrl, sigmoid
from margenta.operators.bloom import BloomFilter
from margenta.session import broadcast
from margenta.sources.scratch import materialize, materialize_with_count, scratch_scope

THRESHOLD = 0.3
HASH_BITS = 40

# Word distances for bigrams and skip-grams, respectively.
_PAIR_DISTANCES = (1, 2)
# Pairs far outnumber words and are mostly noise, so they are downweighted. Their hashes are odd.
_PAIR_VALUE = 0.3
_INTERCEPT_VALUE = 0.2
_MIN_VALUE = 0.01


class _FeatureIndex:
    """Binary search over sorted feature hashes, with a Bloom filter to skip most misses."""

    def __init__(self, features: np.ndarray):
        self._features = np.append(features, 2**HASH_BITS)
        self._bloom = BloomFilter.sized_for(len(features))
        self._bloom.add(mix_hash64(features.view(np.uint64)))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, feature index) matches as two parallel arrays."""
        rows, features = _extract_hashed_features(texts)
        is_candidate = self._bloom.might_contain(mix_hash64(features.view(np.uint64)))
        rows, features = _deduplicate_features(
            rows[is_candidate], features[is_candidate]
        )
        feature_indices = np.searchsorted(self._features, features)
        is_match = self._features[feature_indices] == features
        return rows[is_match], feature_indices[is_match]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their nonzero log-odds weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, bigram and skip-gram."""
    words = tokenize_words(texts, NOT_ALPHANUMERIC)
    row_indices = offsets_to_row_indices(words.bounds)
    remaining = words.remaining()
    shift = 65 - HASH_BITS
    rows = [row_indices]
    features = [words.hashes >> shift << 1]
    for distance in _PAIR_DISTANCES:
        starts = np.flatnonzero(remaining > distance)
        pair_hashes = mix_hash64(
            words.hashes[starts] * GOLDEN + words.hashes[starts + distance] + distance
        )
        rows.append(row_indices[starts])
        features.append(pair_hashes >> shift << 1 | 1)
    return np.concatenate(rows), np.concatenate(features).view(np.int64)


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << HASH_BITS | features)
    pairs = pairs[run_starts(pairs)]
    return pairs >> HASH_BITS, pairs & 2**HASH_BITS - 1


def _count_features(batches: Batches) -> Batches:
    for batch in split_batches(batches, 2**22):
        features = _deduplicate_features(*_extract_hashed_features(batch["text"]))[1]
        yield pa.record_batch(
            list(np.unique(features, return_counts=True)), ["feature", "texts"]
        )


def _encode(candidates: Broadcast, batches: Batches) -> Batches:
    """Encode texts as sparse coordinates: 0 for the intercept, then 1-based feature indices."""
    index = _FeatureIndex(candidates.value)
    for batch in split_batches(batches):
        rows, feature_indices = index.find(batch["text"])
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        coordinates = np.insert(feature_indices + 1, offsets[:-1], 0).astype("<i4")
        encoded = binary_array(coordinates, offsets + np.arange(len(offsets)))
        yield batch.drop_columns("text").append_column("present", encoded)


def _count_coordinates(batches: Batches) -> Batches:
    for batch in batches:
        coordinate_counts = np.unique(
            get_values_and_offsets(batch["present"], "<i4")[0], return_counts=True
        )
        yield pa.record_batch(list(coordinate_counts), ["coordinate", "texts"])


def _prune_features(useful: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        coordinates, offsets = get_values_and_offsets(batch["present"], "<i4")
        keep_mask = useful.value[coordinates]
        pruned = binary_array(
            coordinates[keep_mask], sizes_to_offsets(keep_mask)[offsets]
        )
        yield batch.drop_columns("present").append_column("present", pruned)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(order, label, text)`` for up to ``max_examples`` labelled ids, sampled by hash."""
    valid_labels, n_labels = materialize_with_count(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(boolean(toxic))) AS label"))
    )
    sampled_labels = valid_labels.filter(
        pmod(xxhash64("doc_id"), lit(max(n_labels, 1))) < max_examples
    )
    sample = materialize(sampled_labels.orderBy("doc_id").limit(max_examples))
    labelled = select_texts(documents).join(F.broadcast(sample), "doc_id")
    return labelled.selectExpr(
        "xxhash64(doc_id, text) AS order", "label", "lower(text) AS text"
    )


def _feature_values(
    examples: DataFrame,
    features: np.ndarray,
    toxic_doc_freq: np.ndarray,
    base_rate: float,
) -> np.ndarray:
    """Compute each coordinate's value from its squared normalized lift over the base toxic rate."""
    partial_counts = examples.select("present").mapInArrow(
        _count_coordinates, "coordinate int, texts long"
    )
    coordinates, counts = (
        partial_counts.groupBy("coordinate").sum("texts").toArrow().columns
    )
    doc_freq = np.bincount(coordinates, counts, len(features) + 1)[1:]
    lift = np.maximum(
        (toxic_doc_freq + 2 * base_rate) / (doc_freq + 2) - base_rate, 0
    ) / (1 - base_rate)
    return np.append(_INTERCEPT_VALUE, lift**2 * np.where(features % 2, _PAIR_VALUE, 1))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = 200_000,
    max_features: int = 2**19,
) -> ToxicityModel:
    """Train a toxicity model from ``labels``: ``(doc_id, toxic)`` rows where ``toxic`` is 0 or 1.

    Uses at most ``max_examples`` labelled ids and the top ``max_features`` features by toxic
    document frequency, with ties broken by the smaller hash. Labels with a null in either column
    are ignored, and an id with conflicting labels is treated as toxic. If there are no toxic
    examples, the model scores every text as 0.
    """
    spark = documents.sparkSession
    with scratch_scope(spark):
        sample = _sample_labelled_documents(documents, labels, max_examples)
        candidates = (
            sample.filter("label = 1")
            .mapInArrow(_count_features, "feature long, texts long")
            .groupBy("feature")
            .agg(F.sum("texts").alias("texts"))
            .filter("texts > 1 OR feature % 2 = 0")
            .orderBy(desc("texts"), "feature")
            .limit(max_features)
        )
        features, toxic_doc_freq = (
            c.to_numpy() for c in candidates.toArrow().sort_by("feature").columns
        )
        if not len(features):
            return ToxicityModel(features, np.zeros(0), -np.inf)
        schema = "order long, label int, present binary"
        encode = partial(_encode, broadcast(spark, features))
        examples = materialize(sample.mapInArrow(encode, schema))
        base_rate = examples.selectExpr("sum(label) / (count(*) + 1)").first()[0]
        values = _feature_values(examples, features, toxic_doc_freq, base_rate)
        prune = partial(_prune_features, broadcast(spark, values >= _MIN_VALUE))
        pruned = materialize(examples.mapInArrow(prune, schema))
        weights = learner.fit(pruned, values, base_rate) * values
    nonzero_indices = np.flatnonzero(weights[1:])
    return ToxicityModel(
        features[nonzero_indices], weights[1:][nonzero_indices], float(weights[0])
    )


def toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a column with the probability that each row's ``text`` is toxic.

    The score depends only on the text, which is never truncated. Null or empty text gets the
    intercept-only score.
    """
    broadcast_model = broadcast(spark, (model, _FeatureIndex(model.features)))

    @arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trained_model, index = broadcast_model.value
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in columns
        ):
            rows, feature_indices = index.find(batch["text"])
            margins = np.bincount(
                rows, trained_model.weights[feature_indices], batch.num_rows
            )
            yield pa.array(sigmoid(margins + trained_model.intercept))

    return score(lower(text_or_empty()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows with ``toxicity`` below the threshold, preserving all columns and duplicates."""
    return documents.filter(toxicity(documents.sparkSession, model) < threshold)
