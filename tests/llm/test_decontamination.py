import random

from margenta.llm.decontamination import drop_contaminated, find_contamination
from margenta.llm.queries import benchmark_overlap
from tests.llm import brute_force
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    make_document_rows,
    documents,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, make_df, read_input_rows


def test_overlap_matches_brute_force(spark, corpus_dir):
    tables = (read_input_rows(corpus_dir, name) for name in ("documents", "benchmark"))
    assert_rows_equal(
        benchmark_overlap(spark, corpus_dir), brute_force.compute_contamination(*tables)
    )


def test_handles_skewed_prefixes_from_two_word_vocabulary(spark, many_ranges, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(120)]
    items = [
        {"item_id": n, "text": " ".join(rng.choices("ab", k=n))} for n in range(7, 30)
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, items, BENCHMARK_SCHEMA),
        rows_per_salt=50,
    )
    expected = brute_force.compute_contamination(make_document_rows(texts), items)
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)"),
        [r[:4] for r in expected],
    )


def test_contamination_requires_five_percent_overlap_and_full_13_gram(spark):
    item_words = words(1, 13)
    texts = [
        f"{generate_text(2, 247)} {', '.join(item_words)}",
        f"{generate_text(2, 248)} {', '.join(item_words)}",
        " ".join([*item_words[:12], "other", *item_words[1:]]),
        (0, "a clean text under a contaminated id"),
        (None, " ".join(item_words)),
        None,
    ]
    benchmark_df = make_df(
        spark, [{"item_id": 1, "text": " ".join(item_words)}], BENCHMARK_SCHEMA
    )
    expected = [make_document_rows(texts)[i] for i in (1, 2, 3, 5)]
    assert_rows_equal(
        drop_contaminated(documents(spark, texts), benchmark_df), expected
    )


def test_empty_benchmark_keeps_all_documents(spark):
    corpus_df = documents(spark, [generate_text(1, 20)])
    assert_rows_equal(
        drop_contaminated(corpus_df, make_df(spark, [], BENCHMARK_SCHEMA)), corpus_df
    )
