"""Tests that streaming results match batch results regardless of batching or restarts."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from margenta.jobs.etl import open_stage, rejected_archives_table
from margenta.jobs.staging import build_stage
from margenta.schema import FEED_SCHEMA, MONTH_COLUMNS, SALES_ACCOUNT, SALES_KEYS
from margenta.sources.published import PublishedTable
from margenta.sources.tables import TABLE_SCHEMAS, stream_table
from margenta.streaming import deliveries, feed, feed_sql
from margenta.streaming.runner import (
    KeyedTable,
    append_batch,
    has_batch,
    year_bucket_partition,
)
from tests.brute_force import accepted_rows, archive_rows, compute_long_totals
from tests.odd_data import START, make_export, make_zip
from tests.support import (
    KEY,
    KEY_BYTES,
    OTHER_KEY,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    cost,
    get_final_plan,
    make_df,
    read_input_rows,
    sale,
)


def deliver(input_dir, table_name, rows):
    """Append rows to an input table's directory as a new Parquet file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table_name]), file_path)


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash after the batch was written."""
    commits_dir = target / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


FEED_JOBS = {
    "clean": (feed.clean_feed, feed.cleaned_changes, feed_sql.STREAM_CLEAN_FEED),
    "share": (feed.track_cost_share, feed.restated_shares, feed_sql.STREAM_COST_SHARE),
    "latest": (
        feed.track_latest_lines,
        lambda spark, target: feed.open_latest_lines_table(spark, target).read(),
        feed_sql.STREAM_LATEST_LINES,
    ),
    "lateness": (
        feed.monitor_lateness,
        lambda spark, target: feed.open_daily_lateness_table(spark, target).read(),
        feed_sql.STREAM_FEED_LATENESS,
    ),
}


@pytest.mark.parametrize(("job", "result", "sql"), FEED_JOBS.values(), ids=FEED_JOBS)
def test_feed_jobs_match_batch_sql_after_restarts_and_replays(
    spark, odd_dir, tmp_path, job, result, sql
):
    changes = read_input_rows(odd_dir, "ledger_feed")
    target = tmp_path / "target"
    for run_index in range(3):
        deliver(tmp_path, "ledger_feed", changes[run_index::3])
        job(stream_table(spark, tmp_path, "ledger_feed"), target).awaitTermination()
        if run_index == 1:
            delete_last_commit(target)
    assert_matches_sql(result(spark, target), odd_dir, sql)


def test_newer_version_retracts_line_from_cost_share(spark, tmp_path):
    def apply_change(change_id, row):
        deliver(
            tmp_path,
            "ledger_feed",
            [row | {"change_id": change_id, "received_at": START}],
        )
        changes_df = spark.readStream.schema(FEED_SCHEMA).parquet(
            f"{tmp_path}/ledger_feed.parquet"
        )
        feed.track_cost_share(changes_df, tmp_path / "target").awaitTermination()
        return [
            row.cost
            for row in feed.restated_shares(spark, tmp_path / "target").collect()
        ]

    assert apply_change(2, cost(5.0)) == [5.0] * 12
    assert apply_change(1, cost(7.0)) == [5.0] * 12
    assert apply_change(3, cost(5.0, nombre_cia="PRESUPUESTOS")) == []


def test_keyed_table_keeps_latest_row_per_key_and_compacts_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FOLD_BETWEEN", (2, 4))
    for n in range(4):
        updates_df = make_df(
            spark, [{"k": None, "v": -n}, {"k": n, "v": n}], "k int, v int"
        )
        KeyedTable(spark, tmp_path, ["k"]).upsert(updates_df)
    table = KeyedTable(spark, tmp_path, ["k"])
    assert_rows_equal(table.read(), [(None, -3), (0, 0), (1, 1), (2, 2), (3, 3)])
    assert len(table.table.version.folders) == 2


def test_batch_reads_and_compacts_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FOLD_BETWEEN", (2, 64))
    keys = ["ano", "negocio", "linea"]
    schema = "ano int, negocio string, linea string, v int"
    table = KeyedTable(spark, tmp_path, keys, part=year_bucket_partition())
    rows = [
        {"ano": 2020 + n % 3, "negocio": str(n), "linea": None, "v": 0}
        for n in range(12)
    ]
    table.upsert(make_df(spark, rows, schema))
    files_before = set(table.table.read().inputFiles())
    for value in (1, 2):
        table.upsert(make_df(spark, [rows[0] | {"v": value}], schema))
    assert (
        len(files_before - set(table.table.read().inputFiles()))
        == 1
        < len(files_before)
    )
    assert_rows_equal(table.read(), [rows[0] | {"v": 2}, *rows[1:]])
    pruned_df = table.read(among=make_df(spark, rows[:1], schema).select(*keys))
    assert len(pruned_df.inputFiles()) == 1
    assert re.search(r"PartitionFilters: \[[^]]*part", get_final_plan(pruned_df))


def test_append_batch_keeps_data_folder_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("margenta.streaming.runner.MOST_WRITES", 4)
    for n in range(9):
        append_batch(
            table := PublishedTable(spark, tmp_path), spark.range(n, n + 1), batch_id=n
        )
    assert len(table.version.folders) < 4 and has_batch(table, 8)
    assert_rows_equal(table.read(), spark.range(9))


def test_hidden_files_skipped_by_file_source_are_staged_once(spark, tmp_path):
    (source := tmp_path / "source").mkdir()
    for run_index, names in enumerate([["a.csv", "_b.csv", "_c=1.csv"], [".d.csv"]]):
        for name in names:
            (source / name).write_bytes(make_export([cost(1.0)]))
        deliveries.ingest_exports(spark, source, tmp_path / "target").awaitTermination()
        assert open_stage(spark, tmp_path / "target").ledger().count() == 3 + run_index


def test_ingest_archives_recovers_from_wrong_key_without_data_loss(
    spark, tmp_path, fernet
):
    source = tmp_path / "source"
    staging = tmp_path / "staging"
    source.mkdir()
    first, second = (
        fernet.seal(make_zip(("a.csv", make_export([cost(x)])))) for x in (1.0, 2.0)
    )
    for name, token in {"a": first, "again": first, "_b": second, "empty": b""}.items():
        (source / name).write_bytes(token)
    for key in (OTHER_KEY, KEY, KEY):
        deliveries.ingest_archives(spark, source, staging, key).awaitTermination()
        (source / f"resent-{key}").write_bytes(second)
    assert_rows_equal(
        open_stage(spark, staging).ledger().select("vr_ene_sum"), [(1.0,), (2.0,)]
    )
    rejected_df = (
        rejected_archives_table(spark, staging).read().select("path", "status")
    )
    assert_rows_equal(rejected_df, [(f"file:{source}/empty", "bad_token")])


def test_track_sales_recovers_from_wrong_key_without_data_loss(spark, tmp_path, fernet):
    sale_token = fernet.seal(make_zip(("a.csv", make_export([sale(-10.0)]))))
    target = tmp_path / "target"
    runs = [(OTHER_KEY, [sale_token, b"no token"]), (KEY, []), (KEY, [sale_token])]
    for run_index, (key, tokens) in enumerate(runs):
        rows = [
            {"archive_id": 10 * run_index + n, "content": token}
            for n, token in enumerate(tokens)
        ]
        if rows:
            deliver(tmp_path, "sealed_archives", rows)
        archives_df = stream_table(spark, tmp_path, "sealed_archives")
        deliveries.track_sales(archives_df, target, key).awaitTermination()
        totals_df = (
            deliveries.open_sales_table(spark, target).read().select("total_mes")
        )
        assert_rows_equal(totals_df, [(10.0,)] * 12 * (key == KEY))
    rejected_df = (
        deliveries.open_sales_quarantine(spark, target)
        .read()
        .select("archive_id", "reason")
    )
    assert_rows_equal(rejected_df, [(1, "bad_token")])


def expected_staged_totals(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        amount = sum(row[month] or 0.0 for month in MONTH_COLUMNS)
        groups[tuple(row[key] for key in keys)].append(amount)
    return [(*key, len(amounts), sum(amounts)) for key, amounts in groups.items()]


def test_streamed_exports_match_reference_implementation(spark, data_dir):
    files = read_input_rows(data_dir, "export_files")
    rows = [file | row for file in files for row in accepted_rows(file["content"])]
    expected = expected_staged_totals(rows, "file_id", "ano", "nivel1")
    assert_rows_equal(deliveries.stream_ingest_exports(spark, data_dir), expected)


def test_each_export_is_staged_once(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()

    def ingest_and_count():
        deliveries.ingest_exports(spark, source, target).awaitTermination()
        stage = open_stage(spark, target)
        return stage.ledger().count(), stage.quarantine().count()

    assert ingest_and_count() == (0, 0)
    (source / "a.csv").write_bytes(make_export([cost(1.0)]) + b"ragged\n")
    assert [ingest_and_count(), ingest_and_count()] == [(1, 1), (1, 1)]
    delete_last_commit(target)
    (source / "b.csv").write_bytes(make_export([cost(1.0)] * 2))
    assert ingest_and_count() == (3, 1)
    open_stage(spark, target).compact()
    delete_last_commit(target)
    assert ingest_and_count() == (3, 1)
    assert len(open_stage(spark, target).read().inputFiles()) == 2


def test_stage_rejects_mixing_batch_and_streaming_ingestion(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    (source / "a.csv").write_bytes(make_export([cost(1.0)]))
    build_stage(open_stage(spark, tmp_path / "batch"), source)
    with pytest.raises(ValueError, match="would double"):
        deliveries.ingest_exports(spark, source, tmp_path / "batch")

    deliveries.ingest_exports(spark, source, tmp_path / "stream").awaitTermination()
    stage = open_stage(spark, tmp_path / "stream")
    stage.write(stage.read())
    assert build_stage(stage, source).action == "skipped"
    with pytest.raises(ValueError, match="a stream feeds"):
        build_stage(stage, source, force=True)


def test_has_batch_raises_if_table_is_ahead_of_checkpoint(spark, tmp_path):
    stage = open_stage(spark, tmp_path)
    stage.create(FEED_SCHEMA, batch_id=3)
    assert has_batch(stage, 3) and not has_batch(stage, 4)
    with pytest.raises(ValueError, match="checkpoint"):
        has_batch(stage, 0)


def test_each_archive_is_staged_once_regardless_of_filename(spark, tmp_path, fernet):
    source = tmp_path / "source"
    staging = tmp_path / "staging"
    source.mkdir()
    first, second = (
        fernet.seal(make_zip(("a.csv", make_export([cost(x)])))) for x in (1.0, 2.0)
    )
    for run_index, tokens in enumerate(
        [[first, b"no token"], [first, second], [second]]
    ):
        for n, token in enumerate(tokens):
            (source / f"{run_index}.{n}.enc").write_bytes(token)
        deliveries.ingest_archives(spark, source, staging, KEY).awaitTermination()
        if run_index == 0:
            delete_last_commit(staging)
    assert_rows_equal(
        open_stage(spark, staging).ledger().select("vr_ene_sum"), [(1.0,), (2.0,)]
    )
    assert_rows_equal(
        rejected_archives_table(spark, staging).read().select("status"),
        [("bad_token",)],
    )


def test_streamed_archives_match_reference_implementation(spark, data_dir, fernet):
    tokens = {row["content"] for row in read_input_rows(data_dir, "sealed_archives")}
    rows = archive_rows(tokens, fernet)
    expected_sales = compute_long_totals(rows, SALES_ACCOUNT, SALES_KEYS[:4])
    assert_rows_equal(
        deliveries.stream_archives_to_sales(spark, data_dir, KEY), expected_sales
    )
    expected_staged = expected_staged_totals(rows, "ano", "nivel1")
    assert_rows_equal(
        deliveries.stream_ingest_archives(spark, data_dir, KEY), expected_staged
    )


def test_track_sales_nets_across_deliveries_and_ignores_duplicates(
    spark, tmp_path, fernet
):
    sale_token, refund_token = (
        fernet.seal(make_zip(("a.csv", make_export([sale(amount)]) + b"ragged\n")))
        for amount in (-10.0, 3.0)
    )
    target = tmp_path / "target"
    for run_index, tokens in enumerate(
        [[sale_token], [refund_token, b"no token"], [sale_token]]
    ):
        rows = [
            {"archive_id": 10 * run_index + n, "content": token}
            for n, token in enumerate(tokens)
        ]
        deliver(tmp_path, "sealed_archives", rows)
        archives_df = stream_table(spark, tmp_path, "sealed_archives")
        deliveries.track_sales(archives_df, target, KEY).awaitTermination()
        if run_index == 1:
            delete_last_commit(target)
    assert_rows_equal(
        deliveries.open_sales_table(spark, target).read().select("total_mes"),
        [(7.0,)] * 12,
    )
    assert_rows_equal(
        deliveries.open_sales_quarantine(spark, target)
        .read()
        .select("archive_id", "member", "reason"),
        [(0, "a.csv", "ragged"), (10, "a.csv", "ragged"), (11, None, "bad_token")],
    )
    persisted_bytes = b"".join(
        path.read_bytes() for path in target.rglob("*") if path.is_file()
    )
    assert KEY.encode() not in persisted_bytes and KEY_BYTES[16:] not in persisted_bytes
