import numpy as np
import pytest
import xxhash

from margenta.llm import line_dedup
from margenta.llm.line_dedup import find_repeated_lines, remove_lines
from margenta.llm.queries import deduplicated_lines
from tests.llm import brute_force
from tests.llm.samples import (
    FOOTER,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, read_input_rows


def test_deduplicated_texts_match_brute_force(spark, corpus_dir):
    rows = read_input_rows(corpus_dir, "documents")
    expected = []
    for row, retained_lines in zip(
        rows, brute_force.deduplicate_lines(rows), strict=True
    ):
        n_lines = (row["text"] or "").count("\n") + 1
        digest = brute_force.sha256("\n".join(retained_lines))
        expected.append((row["doc_id"], n_lines, n_lines - len(retained_lines), digest))
    assert_rows_equal(deduplicated_lines(spark, corpus_dir), expected)


@pytest.mark.parametrize("filter_bytes", [8, 2**20])
def test_first_document_retains_repeated_line_regardless_of_filter_size(
    spark, settings, filter_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    corpus_df = documents(spark, EDGE_CASE_TEXTS)
    rows = make_document_rows(EDGE_CASE_TEXTS)
    expected = [
        row | {"text": row["text"] and "\n".join(retained_lines)}
        for row, retained_lines in zip(
            rows, brute_force.deduplicate_lines(rows, keeper=min), strict=True
        )
    ]
    repeated_lines_df = find_repeated_lines(corpus_df, max_filter_bytes=filter_bytes)
    assert_rows_equal(remove_lines(corpus_df, repeated_lines_df), expected)


def test_repeats_in_two_documents_do_not_meet_three_document_threshold(spark):
    text = f"{FOOTER}\n{FOOTER}"
    assert find_repeated_lines(
        documents(spark, [(1, text), (1, text), (2, text)])
    ).isEmpty()


def test_repeated_line_filter_has_no_false_negatives_and_few_false_positives(spark):
    lines = [generate_text(seed, 6) for seed in range(3000)]
    line_filter = line_dedup._build_repeated_line_filter(
        documents(spark, lines + lines[:300]), 20, 2**20
    ).value
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(line.encode()) for line in lines], np.uint64
    )
    is_candidate = line_filter.might_contain(hashes)
    assert is_candidate[:300].all() and is_candidate[300:].mean() < 0.02
