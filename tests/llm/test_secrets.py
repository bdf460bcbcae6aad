"""All credentials here are made up for the tests."""

import random
import string

import pytest
from pyspark.sql.functions import col

from margenta.llm.queries import secret_spans
from margenta.llm.secrets import peak_entropy, scan_secrets
from tests.llm import brute_force
from tests.llm.samples import documents
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_df,
    read_input_rows,
    records,
)

RANDOM_BASE64 = "q7Zk2LmP9xVb4TnR8sWc1YdF6hJg3Ua0"


def get_secret_spans(spark, texts, **options) -> list[list[tuple]]:
    results = records(
        scan_secrets(documents(spark, texts), **options).orderBy("doc_id")
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in row["spans"]]
        for text, row in zip(texts, results, strict=True)
    ]


def test_known_pattern_counts_and_spans_match_brute_force(spark, corpus_dir):
    expected = []
    for row in read_input_rows(corpus_dir, "documents"):
        spans = brute_force.find_known_secrets(row["text"])
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (row["doc_id"], *counts, brute_force.sha256(",".join(spans)), spans)
        )
    actual = records(secret_spans(spark, corpus_dir))
    for row in actual:
        row["spans"] = [
            span for span in row["spans"].split(",") if span and "entropy" not in span
        ]
    assert_rows_equal(actual, expected)


def test_incremental_peak_entropy_matches_sliding_window_maximum(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdefgh"[:n], k=rng.randint(6, 90)))
        for n in [*range(1, 9)] * 4
    ]
    entropy_df = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(peak_entropy(col("text"), "abcdefgh", 6))
    )
    expected = [
        max(map(brute_force.entropy, brute_force.ngrams(text, 6))) for text in texts
    ]
    assert [bits for (bits,) in entropy_df.collect()] == pytest.approx(
        expected, abs=1e-9
    )


def test_each_charset_flags_random_strings_and_ignores_ordinary_text(spark):
    embedded_secret = "x" * 200 + RANDOM_BASE64 + "x" * 200
    texts = [
        f"🙂 use {RANDOM_BASE64}.",
        "key 9F86D081884C7D659A2FEA",
        "seed JBSWY3DPEHPK3PXPMZQW6YTB",
        embedded_secret,
        "Donaudampfschifffahrtsgesellschaft 31415926535897932384 " + "Ab1" * 20,
    ]
    assert get_secret_spans(spark, texts) == [
        [("entropy_base64", RANDOM_BASE64)],
        [("entropy_hex", "9F86D081884C7D659A2FEA")],
        [("entropy_base32", "JBSWY3DPEHPK3PXPMZQW6YTB")],
        [("entropy_base64", embedded_secret)],
        [],
    ]


def test_detects_nearly_all_random_keys(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(200)
    ]
    assert sum(map(bool, get_secret_spans(spark, keys))) >= 198


def test_allow_list_suppresses_only_entropy_findings(spark):
    texts = [
        f"sha256-{RANDOM_BASE64}",
        f"{RANDOM_BASE64}EXAMPLE",
        "password=example",
        RANDOM_BASE64,
    ]
    assert list(map(len, get_secret_spans(spark, texts))) == [0, 0, 1, 1]
    assert list(map(len, get_secret_spans(spark, texts, allow_list=["^q7.*a0$"]))) == [
        1,
        1,
        1,
        0,
    ]


def test_scan_plan_has_no_shuffle_or_python_udfs(spark):
    plan = get_final_plan(
        scan_secrets(make_df(spark, [{"text": "x"}], "doc_id long, text string"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
