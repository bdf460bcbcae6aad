import random

from pyspark.sql.functions import col, expr, lit

from margenta.llm.token_counts import EDITS_TYPE, SegmentTree, apply_edits, count_tokens
from margenta.sources.scratch import materialize
from margenta.sources.tables import table_path
from tests.llm.samples import generate_text, token_ids
from tests.support import assert_rows_equal, make_df, read_input_rows, records

EDITED_SCHEMA = f"doc_id long, text string, first {EDITS_TYPE}, second {EDITS_TYPE}, computed string"
TEXT_FRAGMENTS = [
    *"  \n\t\xa0 .,'sé1🙂",
    " the",
    " word",
    "ing",
    "'ll",
    "<|endoftext|>",
]


def test_counts_match_tokenizer(spark, corpus_dir):
    counts_df = count_tokens(spark.read.parquet(table_path(corpus_dir, "documents")))
    edited_df = apply_edits(counts_df, expr("array(struct(1, 3, ' x'))"))
    texts = [
        (row["doc_id"], row["text"] or "")
        for row in read_input_rows(corpus_dir, "documents")
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(token_ids(text))) for doc_id, text in texts],
    )
    expected = [
        (doc_id, len(token_ids(f"{text[:1]} x{text[3:]}"))) for doc_id, text in texts
    ]
    assert_rows_equal(edited_df.select("doc_id", "n_tokens"), expected)


def test_materialized_segment_trees_stay_consistent_after_random_edits(spark):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(400):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 5, 200, 800])))
        rows.append({"doc_id": doc_id, "text": text, "first": [], "second": []})
        for column in ["first"] * 15 + ["second"] * 15:
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 1, 3, 150]))
            replacement = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 2, 250]))
            )
            rows[-1][column].append(
                {"start": start, "end": end, "replacement": replacement}
            )
            text = text[:start] + replacement + text[end:]
        expected.append((doc_id, text, len(token_ids(text))))
    materialized_df = materialize(
        apply_edits(count_tokens(make_df(spark, rows, EDITED_SCHEMA)), col("first"))
    )
    edited_rows = records(apply_edits(materialized_df, col("second")))
    assert_rows_equal(
        [(row["doc_id"], row["text"], row["n_tokens"]) for row in edited_rows], expected
    )
    for row in edited_rows:
        sums = SegmentTree.from_bytes(row["token_tree"]).sums
        assert (sums[1 : len(sums) // 2] == sums[2::2] + sums[3::2]).all()


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    rows = [
        {
            "text": generate_text(0, 50_000),
            "first": [{"start": 9000, "end": 9005, "replacement": "x"}],
        }
    ]
    (edited_row,) = records(
        apply_edits(count_tokens(make_df(spark, rows, EDITED_SCHEMA)), col("first"))
    )
    assert edited_row["n_tokens"] == len(token_ids(edited_row["text"]))
    assert 0 < edited_row["chars_encoded"] < 400


def test_handles_nulls_out_of_range_edits_and_invalid_trees(spark):
    cases = [
        ("abc def", None, "abc def"),
        ("abc def", [None, (None, 2, "x"), (1, None, "x")], "abc def"),
        ("abc def", [(-5, 2, None), (99, 200, "!"), (1, 0, "_")], "c_ def!"),
        ("abc def", [(0, 7, ""), (0, 0, "a"), (0, 0, "b")], "ba"),
        (None, [(0, 0, "new")], "new"),
    ]
    rows = [
        {"doc_id": doc_id, "text": case[0], "first": case[1]}
        for doc_id, case in enumerate(cases)
    ]
    counts_df = count_tokens(make_df(spark, rows, EDITED_SCHEMA))
    expected = [
        (doc_id, case[2], len(token_ids(case[2]))) for doc_id, case in enumerate(cases)
    ]
    for tree in (col("token_tree"), lit(None).cast("binary"), lit(bytes(16))):
        edited_df = apply_edits(counts_df.withColumn("token_tree", tree), col("first"))
        assert_rows_equal(edited_df.select("doc_id", "text", "n_tokens"), expected)
