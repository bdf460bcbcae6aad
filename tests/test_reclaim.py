"""Test that storage reclamation preserves rows, deletes unused files and skips external files."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from margenta.jobs.reclaim import reclaim_storage, summarize_stored_rows
from margenta.schema import SERVED_LONG_SCHEMA
from margenta.sources import storage
from margenta.sources.serving import ServingStore
from tests.support import assert_rows_equal, make_df

STORED_ROWS = [
    ("kept", 2023, "MAYO", 2, 1, 3, 2.0),
    ("kept", 2024, "MAYO", 2, 2, 4, 2.0),
]


def rows(spark, years: dict[int, int]):
    records = [
        {"id": n, "ano": year, "mes": "MAYO", "total_mes": 1.0}
        for n, year in years.items()
    ]
    return make_df(spark, records, SERVED_LONG_SCHEMA)


def data_files(store, year="*") -> set[Path]:
    return set(Path(store.root).rglob(f"ano={year}/*.parquet"))


@pytest.fixture
def store(spark, tmp_path):
    store = ServingStore(spark, tmp_path / "serving")
    store.table("kept").append(rows(spark, {1: 2023, 2: 2024}))
    store.table("kept").append(rows(spark, {3: 2023, 4: 2024}))
    return store


def test_reclaim_compacts_files_and_is_idempotent(spark, store):
    store.table("gone").append(rows(spark, {9: 2024}))
    store.expose("tidied")
    store.drop("gone")
    report = reclaim_storage(store)
    files = data_files(store)
    assert (report.before.files, report.after.files, report.left) == (6, 3, [])
    assert report.after.bytes < report.before.bytes and len(files) == 2
    assert_rows_equal(summarize_stored_rows(store), STORED_ROWS)
    assert spark.table("tidied.kept").count() == 4
    rerun_report = reclaim_storage(store)
    assert (
        rerun_report.before == rerun_report.after == report.after
        and data_files(store) == files
    )


def test_rewrites_only_year_partitions_loaded_since_last_compaction(spark, store):
    reclaim_storage(store)
    compacted_files = data_files(store, 2023)
    store.table("kept").append(rows(spark, {5: 2024}))
    reclaim_storage(store)
    assert (
        data_files(store, 2023) == compacted_files and len(data_files(store, 2024)) == 1
    )
    assert_rows_equal(
        summarize_stored_rows(store),
        [STORED_ROWS[0], ("kept", 2024, "MAYO", 3, 2, 5, 3.0)],
    )


@pytest.mark.parametrize("step", ["publish_text", "discard"])
def test_failure_leaves_table_intact_and_retry_succeeds(store, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(storage, step, Mock(side_effect=OSError("made up for the test")))
        reclaim_storage(store)
    assert store.count("kept") == 4
    assert_rows_equal(summarize_stored_rows(store).select("n_rows"), [(4,), (4,)])
    reclaim_storage(store)
    assert_rows_equal(summarize_stored_rows(store), STORED_ROWS)


def test_preserves_inputs_external_files_and_uncommitted_writes(spark, store, tmp_path):
    rows(spark, {7: 2024}).write.parquet(f"{tmp_path}/given")
    store.table("adopted").adopt(tmp_path / "given", SERVED_LONG_SCHEMA)
    external_dir = Path(store.table("kept").data_folder, "write=000001-by-hand")
    external_dir.mkdir()
    pending_table = store.table("loading")
    version = pending_table.write(rows(spark, {8: 2024}))
    assert str(external_dir) in reclaim_storage(store).left and external_dir.exists()
    pending_table.publish(version)
    assert [store.count(name) for name in store.names()] == [1, 4, 1]


def test_data_from_another_process_is_reported_but_not_deleted(store, monkeypatch):
    original_files = data_files(store)
    monkeypatch.setattr(storage, "_own_folders", set())
    assert set(reclaim_storage(store).left) == {
        str(path.parents[1]) for path in original_files
    }
    assert original_files < data_files(store) and store.count("kept") == 4
