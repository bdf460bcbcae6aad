import pyarrow.parquet as pq

import corpus_pipeline
from margenta.sources.scratch import materialize
from margenta.sources.tables import table_path
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    TOXIC_WORD,
    LABELS_SCHEMA,
    documents,
    generate_text,
    token_ids,
)
from tests.support import make_arrow_table, records
from tests.test_scale import fail_first_task_attempts


def test_each_stage_removes_only_targeted_content_despite_task_failures(
    spark, tmp_path
):
    boilerplate = generate_text(900, 60)
    benchmark_text = generate_text(901, 20)
    clean = {doc_id: generate_text(doc_id, 70) for doc_id in range(80)}
    toxic = {
        doc_id: f"{generate_text(doc_id, 30)} {TOXIC_WORD}"
        for doc_id in range(100, 130)
    }
    with_boilerplate = {
        doc_id: f"{generate_text(doc_id, 40)}\n{boilerplate}"
        for doc_id in range(200, 203)
    }
    duplicates = {300: clean[0], 301: f"{clean[1]} again"}
    contaminated = {400: f"{generate_text(400, 50)} {benchmark_text}"}
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic)}
        for doc_id in [*range(60), *range(100, 120)]
    ]
    pq.write_table(
        make_arrow_table(labels, LABELS_SCHEMA), table_path(tmp_path, "labels")
    )
    benchmark_table = make_arrow_table(
        [{"item_id": 1, "text": benchmark_text}], BENCHMARK_SCHEMA
    )
    pq.write_table(benchmark_table, table_path(tmp_path, "benchmark"))

    line_deduplicated = with_boilerplate | {
        200: generate_text(200, 40),
        201: generate_text(201, 40),
    }
    expected = [
        clean | with_boilerplate | duplicates | contaminated,
        clean | line_deduplicated | duplicates | contaminated,
        clean | line_deduplicated | contaminated,
        clean | line_deduplicated,
    ]
    docs_df = documents(
        spark, (clean | toxic | with_boilerplate | duplicates | contaminated).items()
    )
    *filter_stages, pack_stage = (stage for _, stage in corpus_pipeline.STAGES)
    input_dtypes = docs_df.dtypes
    for stage, texts in zip(filter_stages, expected, strict=True):
        flaky_df = fail_first_task_attempts(
            docs_df.selectExpr("struct(*) AS row")
        ).select("row.*")
        docs_df = materialize(stage(spark, flaky_df, str(tmp_path)))
        actual = sorted(
            (row["doc_id"], row["text"], row["n_chars"]) for row in records(docs_df)
        )
        assert actual == [
            (doc_id, text, len(text)) for doc_id, text in sorted(texts.items())
        ]
        assert docs_df.dtypes == input_dtypes
    token_counts = {
        row["doc_id"]: row["doc_tokens"]
        for row in records(pack_stage(spark, docs_df, str(tmp_path)))
    }
    assert token_counts == {
        doc_id: len(token_ids(text)) + 1 for doc_id, text in expected[-1].items()
    }


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    first_pieces = records(corpus_pipeline.run(spark, odd_corpus).filter("start = 0"))
    token_counts = {row["doc_id"]: row["doc_tokens"] for row in first_pieces}
    assert [token_counts[doc_id] for doc_id in (0, 1, 2)] == [1, 1, 1]
    assert {4, 16, 17} <= token_counts.keys() and not {
        5,
        8,
        9,
        10,
    } & token_counts.keys()


def test_empty_tables_produce_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
