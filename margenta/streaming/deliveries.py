"""Streaming file ingestion jobs: incremental staging, and sales totals from encrypted archives.

Each job commits all of its tables together, once per micro-batch. An archive is marked as processed
only after its token is decrypted, and rejected tokens are retried on every start, so running with
the wrong key causes no data loss.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from margenta.functions.amounts import row_total, signed_total
from margenta.jobs.etl import open_stage, rejected_archives_table
from margenta.jobs.extraction import (
    as_archives,
    extract,
    read_extracted_exports,
    fetch_deliveries,
)
from margenta.operators.fernet import Key, KeyLike, resolve_key
from margenta.operators.filters import ACTUAL_SALES, filter_rows
from margenta.operators.reshape import to_long
from margenta.schema import LINE_YEAR, MONTH_COLUMNS, MONTHS, SALES_TABLE, TERRITORY
from margenta.sources.files import (
    materialize_files,
    is_skipped_by_file_source,
    list_files,
    map_files,
    read_chunks,
    watch_folder,
    with_content,
)
from margenta.sources.pieces import read_file_splits
from margenta.sources.published import Changes, PublishedTable, held_back
from margenta.sources.scratch import materialize, new_scratch_folder, scratch_scope
from margenta.sources.stage import PROVENANCE_COLUMNS, to_staged_records
from margenta.sources.tables import stream_table
from margenta.streaming.runner import (
    KeyedTable,
    append_batch,
    has_batch,
    start,
    year_bucket_partition,
)

_SALES_GROUP_KEYS = (*LINE_YEAR, TERRITORY)
_SALES_INPUT_COLUMNS = (
    *PROVENANCE_COLUMNS,
    "outcome",
    *_SALES_GROUP_KEYS,
    "nombre_cia",
    "nivel1",
    *MONTH_COLUMNS,
)


def _exclude_existing(table: PublishedTable, df: DataFrame, join_key: str) -> DataFrame:
    return materialize(
        df.join(table.read(), join_key, "left_anti") if table.exists() else df
    )


def _start_ingest_stream(
    spark: SparkSession,
    source: str,
    staging: str,
    pattern: str,
    every: str | None,
    read_exports: Callable[[DataFrame, Changes], DataFrame],
) -> StreamingQuery:
    """Stage the exports that ``read_exports`` returns for each new file, exactly once.

    The few files that Spark's file source skips are picked up by a separate directory listing, at
    startup and, in a long-running job, with each micro-batch.
    """

    def ingest_skipped_files(spark: SparkSession) -> None:
        with scratch_scope(spark), held_back() as pending:
            processed_table = PublishedTable(
                spark, f"{staging}/swept-files", pending=pending
            )
            skipped_df = list_files(spark, source, pattern).filter(
                is_skipped_by_file_source(spark, source)
            )
            if (
                not skipped_df.isEmpty()
                and not (
                    files_df := _exclude_existing(processed_table, skipped_df, "path")
                ).isEmpty()
            ):
                append_batch(processed_table, files_df.select("path"))
                records_df = to_staged_records(read_exports(files_df, pending))
                append_batch(open_stage(spark, staging, pending), records_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with scratch_scope(spark), held_back() as pending:
            staging_table = open_stage(spark, staging, pending)
            if not has_batch(staging_table, batch_id):
                append_batch(
                    staging_table,
                    to_staged_records(read_exports(batch_df, pending)),
                    batch_id=batch_id,
                )
        if every:
            ingest_skipped_files(spark)

    ingest_skipped_files(spark)
    writer = watch_folder(spark, source, pattern).writeStream.foreachBatch(
        process_batch
    )
    return start(spark, writer, staging, every)


def ingest_exports(
    spark: SparkSession,
    source: str,
    staging: str,
    pattern: str = "*",
    every: str | None = None,
) -> StreamingQuery:
    """Stage each new export under ``source`` exactly once, including its rejected records."""
    open_stage(spark, staging).open_for_stream()
    return _start_ingest_stream(
        spark,
        source,
        staging,
        pattern,
        every,
        lambda files_df, _: read_file_splits(files_df),
    )


def _digest_archive(archive: dict) -> list[dict]:
    digest = hashlib.sha256()
    for chunk in read_chunks(archive["path"]):
        digest.update(chunk)
    return [{"digest": digest.digest()}]


def _extract_new_archives(
    archives_df: DataFrame, target: str, key: Key, pending: Changes
) -> DataFrame:
    """Extract archives not previously decrypted and return their manifest.

    Deduplication shuffles only digests, not archive contents.
    """
    spark = archives_df.sparkSession
    decrypted_table = PublishedTable(
        spark, f"{target}/opened-archives", pending=pending
    )
    deduplicated_df = (
        map_files(materialize_files(archives_df), _digest_archive, "digest binary")
        .groupBy("digest")
        .agg(expr("min(struct(archive_id, path, length)) AS first"))
        .select("first.*", "digest")
    )
    manifest_df = extract(
        _exclude_existing(decrypted_table, deduplicated_df, "digest"),
        new_scratch_folder(spark, "extracted"),
        key,
    )
    append_batch(
        decrypted_table,
        manifest_df.filter("status != 'bad_token'").select("digest").distinct(),
    )
    return manifest_df.drop("digest")


def ingest_archives(
    spark: SparkSession,
    source: str,
    staging: str,
    key: KeyLike = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stage encrypted archives like ``ingest_exports``, without rebuilding the staging table.

    A duplicate archive is skipped before decryption, regardless of its file name. A rejected token
    is retried as long as its file remains under ``source``.
    """
    key = resolve_key(key)

    def extract_exports(
        files_df: DataFrame, rejected_table: PublishedTable
    ) -> DataFrame:
        manifest_df = _extract_new_archives(
            as_archives(files_df), staging, key, rejected_table.pending
        )
        append_batch(
            rejected_table, manifest_df.filter("status != 'ok'").drop("length")
        )
        return read_extracted_exports(manifest_df)

    def read_exports(files_df: DataFrame, pending: Changes) -> DataFrame:
        return extract_exports(
            files_df, rejected_archives_table(files_df.sparkSession, staging, pending)
        )

    open_stage(spark, staging).open_for_stream()
    with scratch_scope(spark), held_back() as pending:
        rejected_table = rejected_archives_table(spark, staging, pending)
        bad_tokens_df = (
            rejected_table.read().filter("status = 'bad_token'")
            if rejected_table.exists()
            else None
        )
        if bad_tokens_df is not None and not bad_tokens_df.isEmpty():
            retry_df = materialize(
                list_files(spark, source).join(bad_tokens_df, "path", "left_semi")
            )
            rejected_table.replace(
                rejected_table.read()
                .join(retry_df, "path", "left_anti")
                .select(*bad_tokens_df.columns)
            )
            append_batch(
                open_stage(spark, staging, pending),
                to_staged_records(extract_exports(retry_df, rejected_table)),
            )
    return _start_ingest_stream(spark, source, staging, "*", every, read_exports)


def open_sales_table(
    spark: SparkSession, target: str, pending: Changes | None = None
) -> KeyedTable:
    """Open the long-format table of ``track_sales``; ``net`` is the signed ``total_mes``."""
    root = f"{target}/{SALES_TABLE}"
    keys = [*_SALES_GROUP_KEYS, "mes"]
    return KeyedTable(spark, root, keys, part=year_bucket_partition(), pending=pending)


def open_sales_quarantine(
    spark: SparkSession, target: str, pending: Changes | None = None
) -> PublishedTable:
    """Open the quarantine table of archives and records rejected by ``track_sales``."""
    return PublishedTable(spark, f"{target}/quarantine", ["reason"], pending)


def _build_quarantine_records(
    manifest_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    rejected_archives_df = manifest_df.filter("status != 'ok'").selectExpr(
        "archive_id", "status AS reason"
    )
    rejected_records_df = records_df.filter("outcome = 'rejected'").selectExpr(
        "file_id AS archive_id",
        "substring_index(path, '/', -1) AS member",
        "reason",
        "record",
    )
    return rejected_records_df.unionByName(
        rejected_archives_df, allowMissingColumns=True
    )


def _add_sales(sales: KeyedTable, records_df: DataFrame, **metadata) -> None:
    """Add the records to the signed totals, so opposite amounts also net out across deliveries."""
    monthly_totals = [
        signed_total(column).alias(month)
        for column, month in zip(MONTH_COLUMNS, MONTHS, strict=True)
    ]
    actual_sales_df = filter_rows(records_df.filter("outcome = 'dated'"), ACTUAL_SALES)
    net_df = to_long(
        actual_sales_df.groupBy(*_SALES_GROUP_KEYS).agg(*monthly_totals)
    ).withColumnRenamed("total_mes", "net")
    if sales.table.exists():
        affected_keys_df = actual_sales_df.select(*_SALES_GROUP_KEYS).distinct()
        net_df = net_df.unionByName(
            sales.read(among=affected_keys_df).drop("total_mes")
        )
    totals_df = net_df.groupBy(*sales.keys).agg(
        expr("abs(sum(net)) AS total_mes"), expr("sum(net) AS net")
    )
    sales.upsert(totals_df, **metadata)


class _SalesTables:
    """The output tables of ``track_sales``, opened for a single shared commit."""

    def __init__(
        self, spark: SparkSession, target: str, key: Key, pending: Changes
    ) -> None:
        self.target = target
        self.key = key
        self.pending = pending
        self.sales = open_sales_table(spark, target, pending)
        self.quarantine = open_sales_quarantine(spark, target, pending)
        self.unopened = PublishedTable(
            spark, f"{target}/unopened-archives", pending=pending
        )

    def take_in(self, archives_df: DataFrame, **metadata) -> None:
        manifest_df = _extract_new_archives(
            archives_df, self.target, self.key, self.pending
        )
        records_df = materialize(
            to_staged_records(read_extracted_exports(manifest_df)).select(
                *_SALES_INPUT_COLUMNS
            )
        )
        append_batch(
            self.quarantine, _build_quarantine_records(manifest_df, records_df)
        )
        bad_tokens_df = manifest_df.filter("status = 'bad_token'").select(
            "archive_id", "path", "length"
        )
        if not bad_tokens_df.isEmpty():
            append_batch(
                self.unopened,
                with_content(bad_tokens_df).select("archive_id", "content"),
            )
        _add_sales(self.sales, records_df, **metadata)

    def retry_unopened(self) -> None:
        if self.unopened.exists():
            archives_df = self.unopened.read()
            self.unopened.drop()
            self.quarantine.replace_partitions(
                self.quarantine.read().limit(0), ["bad_token"]
            )
            self.take_in(archives_df)


def track_sales(
    archives_df: DataFrame, target: str, key: KeyLike = None, every: str | None = None
) -> StreamingQuery:
    """Incrementally update monthly sales from a stream of ``archive_id, content`` rows.

    A duplicate archive is skipped before decryption. Extracted files are deleted after each batch,
    but rejected tokens are persisted because the stream will not redeliver them.
    """
    key, spark = resolve_key(key), archives_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession), held_back() as pending:
            tables = _SalesTables(batch_df.sparkSession, target, key, pending)
            if not has_batch(tables.sales.table, batch_id):
                tables.take_in(batch_df, batch_id=batch_id)

    with scratch_scope(spark), held_back() as pending:
        _SalesTables(spark, target, key, pending).retry_unopened()
    writer = archives_df.select("archive_id", "content").writeStream.foreachBatch(
        process_batch
    )
    return start(spark, writer, target, every)


def _aggregate_staged_totals(
    spark: SparkSession, staging: str, *keys: str
) -> DataFrame:
    totals = (expr("count(*) AS n_rows"), F.sum(row_total()).alias("amount"))
    return open_stage(spark, staging).ledger().groupBy(*keys).agg(*totals)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export files into staging and return totals by file, year and account."""
    source = fetch_deliveries(spark, data_dir, "export_files")
    staging = new_scratch_folder(spark, "stream")
    ingest_exports(spark, source, staging).awaitTermination()
    return _aggregate_staged_totals(spark, staging, "file_id", "ano", "nivel1")


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, key: KeyLike = None
) -> DataFrame:
    """Stream encrypted archives into staging and return totals by year and top-level account."""
    source = fetch_deliveries(spark, data_dir, "sealed_archives")
    staging = new_scratch_folder(spark, "stream")
    ingest_archives(spark, source, staging, key).awaitTermination()
    return _aggregate_staged_totals(spark, staging, "ano", "nivel1")


def stream_archives_to_sales(
    spark: SparkSession, data_dir: str, key: KeyLike = None
) -> DataFrame:
    """Stream all available encrypted archives and return the long-format sales table."""
    target = new_scratch_folder(spark, "stream")
    track_sales(
        stream_table(spark, data_dir, "sealed_archives"), target, key
    ).awaitTermination()
    return open_sales_table(spark, target).read().drop("net")
