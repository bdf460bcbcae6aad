import random

import numpy as np
import pyarrow as pa
import pytest

from margenta.llm.minhash import Banding, OnePermutationHasher, shingle_sets
from margenta.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from margenta.llm.queries import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.samples import make_document_rows, documents, generate_text, words
from tests.support import assert_rows_equal, read_input_rows, records


def assert_matches_brute_force(spark, texts, shingle_words):
    result_df = find_near_duplicates(
        documents(spark, texts), shingle_words=shingle_words
    )
    expected = brute_force.near_duplicates(make_document_rows(texts), shingle_words)
    assert_rows_equal(
        result_df.select("doc_id", "n_shingles", "component_id"), expected
    )
    return [component for *_, component in expected]


def test_groups_match_brute_force(spark, corpus_dir):
    expected = brute_force.near_duplicates(read_input_rows(corpus_dir, "documents"), 4)
    assert_rows_equal(
        near_duplicate_groups(spark, corpus_dir),
        [(*row, row[0] == row[2]) for row in expected],
    )


@pytest.mark.parametrize("size", [6, 60, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hasher = OnePermutationHasher(Banding())
    estimates = []
    for seed in range(60):
        vocabulary = words(seed, size * 3 // 2)
        pair = pa.array([" ".join(vocabulary[:size]), " ".join(vocabulary[-size:])])
        left, right = map(hasher.signature, shingle_sets(pair, 1))
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.02)


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    texts = [
        generate_text(1, 100),
        generate_text(1, 80),
        generate_text(2, 100),
        generate_text(2, 79),
    ]
    assert assert_matches_brute_force(spark, texts, 1) == [0, 0, 2, 3]


def test_transitive_matches_form_one_connected_component(spark):
    vocabulary = words(0, 400)
    texts = [" ".join(vocabulary[start : start + 100]) for start in range(0, 300, 8)]
    random.Random(0).shuffle(texts)
    assert set(assert_matches_brute_force(spark, texts, 5)) == {0}


def test_no_matches_are_missed_in_large_buckets_of_near_threshold_texts(
    spark, many_ranges, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng, texts = random.Random(0), []
    for i in range(250):
        parts = [generate_text(seed, 6) for seed in rng.sample(range(1, 40), 3)]
        texts.append(
            " ".join(
                [
                    generate_text(0, 90),
                    *parts,
                    generate_text(100 + i, rng.randint(0, 12)),
                ]
            )
        )
    assert 50 < len(set(assert_matches_brute_force(spark, texts, 1))) < 200


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    texts = [
        (5, text),
        (5, text),
        (5, f"{text} more"),
        (7, text),
        (None, text),
        (None, other_text),
    ]
    corpus_df = documents(
        spark, [*texts, (1, None), (2, ""), (3, generate_text(3, 80))]
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert sorted(row["doc_id"] or 0 for row in records(deduplicated_df)) == [
        0,
        1,
        2,
        3,
        5,
    ]
