import pyarrow.parquet as pq
import pytest

from margenta.sources.tables import table_path
from tests.llm import samples
from tests.support import make_arrow_table, sample_dir


def _write_corpus(folder, texts, benchmark, labels) -> str:
    tables = {
        "documents": make_arrow_table(
            samples.make_document_rows(texts), samples.DOCUMENTS_SCHEMA
        ),
        "benchmark": make_arrow_table(benchmark, samples.BENCHMARK_SCHEMA),
        "labels": make_arrow_table(labels, samples.LABELS_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(folder, name))
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    tables = (
        samples.EDGE_CASE_TEXTS,
        samples.EDGE_CASE_BENCHMARK,
        samples.EDGE_CASE_LABELS,
    )
    return _write_corpus(tmp_path_factory.mktemp("odd-corpus"), *tables)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [], [])


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty corpora.

    The edge cases cover nulls, duplicates, long texts and conflicting column names.
    """
    dataset = request.param
    return (
        sample_dir()
        if dataset == "sample"
        else request.getfixturevalue(f"{dataset}_corpus")
    )
