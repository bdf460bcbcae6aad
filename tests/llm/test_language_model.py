import random
from itertools import pairwise, product

import numpy as np
import pytest

from margenta.llm.hmm import HiddenMarkovModel
from margenta.llm.language_model import score_texts, train_language_model
from margenta.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_document_rows, documents, words
from tests.support import assert_rows_equal, read_input_rows, records, sample_dir

SEQUENCES = [[2], [0, 3, 1, 1, 2], [1, 0], [3, 3, 0, 2, 1]]
RAGGED_SEQUENCES = np.concatenate(SEQUENCES), np.cumsum([0, *map(len, SEQUENCES)])


@pytest.fixture
def hmm():
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3), 2), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def path_probabilities(hmm, symbols, start=0) -> dict[tuple, float]:
    return {
        path: hmm.starts[start, path[0]]
        * np.prod([hmm.transitions[transition] for transition in pairwise(path)])
        * np.prod(hmm.emissions[symbols, path])
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_matches_sum_over_all_paths(hmm):
    expected = [
        np.log10(sum(path_probabilities(hmm, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert hmm.log10_likelihoods(*RAGGED_SEQUENCES) == pytest.approx(expected)


def test_long_sequence_does_not_underflow():
    uniform_hmm = HiddenMarkovModel(
        np.full((2, 2), 0.5), np.full((2, 2), 0.5), np.full((10, 2), 0.1)
    )
    scores = uniform_hmm.log10_likelihoods(np.zeros(20_000, int), np.array([0, 20_000]))
    assert scores == pytest.approx([-20_000])


def test_expected_counts_weight_paths_by_posterior(hmm):
    is_continuation = np.array([False, True, False, False])
    starts = np.zeros((2, 3))
    transitions = np.zeros((3, 3))
    emissions = np.zeros((4, 3))
    for symbols, start in zip(SEQUENCES, is_continuation.astype(int), strict=True):
        probabilities = path_probabilities(hmm, symbols, start)
        for path, probability in probabilities.items():
            posterior = probability / sum(probabilities.values())
            starts[start, path[0]] += posterior
            np.add.at(emissions, (symbols, path), posterior)
            for transition in pairwise(path):
                transitions[transition] += posterior
    counts = hmm.expected_counts(*RAGGED_SEQUENCES, is_continuation)
    assert counts.stacked() == pytest.approx(
        np.concatenate([starts, transitions, emissions]), abs=1e-5
    )


def test_counts_and_base_scores_match_brute_force(spark, corpus_dir):
    scores = records(language_model_scores(spark, corpus_dir))
    expected = brute_force.unigram_scores(read_input_rows(corpus_dir, "documents"))
    assert_rows_equal([list(row.values())[:6] for row in scores], expected)
    assert all(-np.inf < row["score"] < 0 for row in scores)
    if corpus_dir == sample_dir():
        held_out = [row for row in scores if row["held_out"]]
        assert sum(row["score"] for row in held_out) > sum(
            row["base_score"] for row in held_out
        )


def test_words_outside_broadcast_vocabulary_get_counts_from_join(spark):
    rows = [
        row
        for row in make_document_rows(EDGE_CASE_TEXTS)
        if not brute_force.in_fold(row["doc_id"], 7)
    ]
    corpus_df = documents(spark, [(row["doc_id"], row["text"]) for row in rows])
    small_model, large_model = (
        train_language_model(
            corpus_df, iterations=1, max_symbols=1026, max_listed=vocab_limit
        )
        for vocab_limit in (4, 10**6)
    )
    assert len(small_model.vocabulary.tokens) <= 4 < len(large_model.vocabulary.tokens)
    scores = records(score_texts(corpus_df, small_model))
    expected = [
        (row[0], row[2], row[3], row[5]) for row in brute_force.unigram_scores(rows)
    ]
    assert_rows_equal([list(row.values())[:4] for row in scores], expected)
    broadcast_scores = sorted(
        row["score"] for row in records(score_texts(corpus_df, large_model))
    )
    assert sorted(row["score"] for row in scores) == pytest.approx(broadcast_scores)


def test_model_trained_on_empty_corpus_is_uniform_over_token_classes(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    scores_df = score_texts(documents(spark, ["two words", None]), model)
    assert_rows_equal(
        scores_df.select("n_tokens", "n_known", "perplexity"),
        [(3, 0, 1024.0), (1, 0, 1024.0)],
    )


def test_hidden_states_learn_word_cooccurrence(spark):
    rng = random.Random(0)
    vocabularies = [words(1, 30), words(2, 30)]
    texts = [" ".join(rng.choices(vocabularies[i % 2], k=300)) for i in range(60)]
    model = train_language_model(documents(spark, texts), states=4)
    first, second = (rng.choices(vocabulary, k=100) for vocabulary in vocabularies)
    interleaved_words = [
        word for pair in zip(first, second, strict=True) for word in pair
    ]
    held_out_df = documents(
        spark, [" ".join(first + second), " ".join(interleaved_words)]
    )
    grouped, interleaved = records(score_texts(held_out_df, model).orderBy("doc_id"))
    assert grouped["unigram_score"] == pytest.approx(interleaved["unigram_score"])
    assert grouped["score"] > grouped["unigram_score"] + 20 > interleaved["score"] + 20
