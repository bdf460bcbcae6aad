"""The abusive words and phrases here are made up for the tests."""

import random

import numpy as np
import pytest

from margenta.llm.ftrl import Ftrl
from margenta.llm.queries import toxicity_scores
from margenta.llm.toxicity import drop_toxic, train_toxicity
from tests.llm import brute_force
from tests.llm.samples import TOXIC_WORD, LABELS_SCHEMA, documents, words
from tests.support import (
    assert_rows_equal,
    make_df,
    read_input_rows,
    records,
    sample_dir,
)


def generate_filler_text(seed: int, n_words: int = 15) -> str:
    return " ".join(random.Random(seed).choices(words(0, 300), k=n_words))


def train_model(spark, toxic: list[str], clean: list[str], **options):
    labels = [
        {"doc_id": i, "toxic": int(i < len(toxic))} for i in range(len(toxic + clean))
    ]
    return train_toxicity(
        documents(spark, toxic + clean),
        make_df(spark, labels, LABELS_SCHEMA),
        **options,
    )


def get_retained_doc_ids(spark, texts, model) -> list[int]:
    return sorted(
        row["doc_id"] for row in records(drop_toxic(documents(spark, texts), model))
    )


def test_every_row_has_valid_probability(spark, corpus_dir):
    scores = records(toxicity_scores(spark, corpus_dir))
    doc_ids = [row["doc_id"] for row in read_input_rows(corpus_dir, "documents")]
    expected = [(doc_id, brute_force.in_fold(doc_id, 4)) for doc_id in doc_ids]
    assert_rows_equal([(row["doc_id"], row["held_out"]) for row in scores], expected)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scores
    )


def test_held_out_recall_and_precision_exceed_thresholds(spark):
    data_dir = sample_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
    }
    held_out = records(toxicity_scores(spark, data_dir).filter("held_out"))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in held_out
        if row["doc_id"] in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.85
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.95


def test_ftrl_updates_match_hand_computed_values():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.2, l2=0)
    state = np.zeros((2, 3))
    optimizer.update(state, np.array([1, 2]), np.array([1, 0.2]), label=1)
    assert state == pytest.approx(np.array([[0, -0.5, -0.1], [0, 0.25, 0.01]]))
    assert optimizer.weights(np.arange(3), *state) == pytest.approx([0, 0.3 / 1.5, 0])
    optimizer.update(state, np.array([1]), np.array([1.0]), label=1)
    assert state[:, 1] == pytest.approx([-0.984725, 0.452649], abs=1e-5)


def test_model_is_sparse_and_detects_toxic_word_at_end_of_long_text(spark):
    toxic = [f"{generate_filler_text(seed)} {TOXIC_WORD}" for seed in range(80)]
    model = train_model(
        spark,
        toxic,
        [generate_filler_text(seed) for seed in range(80, 600)],
        max_examples=300,
    )
    assert 1 <= len(model.features) <= 20
    long_text = generate_filler_text(1000, 50_000)
    assert get_retained_doc_ids(
        spark, [long_text, f"{long_text} {TOXIC_WORD.upper()}!", "", None], model
    ) == [0, 2, 3]


def test_bigrams_and_skip_grams_detect_toxic_phrases_of_benign_words(spark):
    toxic = [f"{generate_filler_text(seed)} grey toad" for seed in range(60)]
    toxic += [
        f"{generate_filler_text(seed)} go {generate_filler_text(-seed - 999, 1)} away"
        for seed in range(60, 120)
    ]
    clean = [
        f"toad away {generate_filler_text(seed)} go grey" for seed in range(120, 500)
    ]
    texts = ["you grey toad", "go far away", "toad grey", "go away"]
    assert get_retained_doc_ids(spark, texts, train_model(spark, toxic, clean)) == [
        2,
        3,
    ]


def test_drops_nothing_without_toxic_training_examples(spark):
    assert get_retained_doc_ids(spark, [TOXIC_WORD], train_model(spark, [], [])) == [0]
    assert get_retained_doc_ids(
        spark, [TOXIC_WORD], train_model(spark, [], ["fine"])
    ) == [0]
