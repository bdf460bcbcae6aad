"""Reclaim storage in a serving store by compacting files and deleting unreferenced ones."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from margenta.functions.amounts import signed_total
from margenta.session import run_concurrently
from margenta.sources import storage
from margenta.sources.published import PublishedTable
from margenta.sources.serving import ServingStore
from margenta.sources.tables import create_local_df

log = logging.getLogger(__name__)

_AUDIT_SCHEMA = "id bigint, ano int, mes string, total_mes double"


@dataclass(frozen=True)
class StorageUsage:
    """File count and total size in bytes of a store's data folders."""

    files: int
    bytes: int


@dataclass(frozen=True)
class ReclaimReport:
    """Storage usage before and after cleanup, and unreferenced folders ``left`` for their owner."""

    before: StorageUsage
    after: StorageUsage
    left: list[str]


def _get_storage_usage(
    store: ServingStore, tables: list[PublishedTable]
) -> StorageUsage:
    spark = store.spark
    folders = (table.data_folder for table in tables)
    existing_folders = list(filter(partial(storage.exists, spark), folders))
    return StorageUsage(
        sum(storage.count_files(spark, folder) for folder in existing_folders),
        sum(storage.get_size_bytes(spark, folder) for folder in existing_folders),
    )


def reclaim_storage(store: ServingStore) -> ReclaimReport:
    """Compact the year partitions that loads have appended to, and delete unreferenced data.

    This is idempotent and preserves rows and ids. A folder is deleted only after a version that no
    longer references it is committed and exposed, so an interruption leaves every table intact.
    Queries still reading an older version will fail, so run this when the store is idle.

    Only data written by this process is deleted. Other processes' unused folders are reported.
    """
    table_names = store.names(with_dropped=True)
    tables = [
        get_table(name)
        for name in table_names
        for get_table in (store.table, store.set_aside)
    ]
    usage_before = _get_storage_usage(store, tables)
    run_concurrently(store.spark, *[table.compact_new_writes for table in tables])
    store.refresh_views()
    for table in tables:
        table.free_unused()
    unused_folders = [folder for table in tables for folder in table.unused_folders()]
    report = ReclaimReport(
        usage_before, _get_storage_usage(store, tables), unused_folders
    )
    log.info(
        "before: %s, after: %s, unused folders left: %d",
        usage_before,
        report.after,
        len(unused_folders),
    )
    return report


def summarize_stored_rows(store: ServingStore) -> DataFrame:
    """Return row count, id range and total per table and period, including unreferenced files.

    Values above those of the live tables indicate replaced or dropped data that is still stored.
    """
    spark, table_dfs = store.spark, []
    for name in store.names(with_dropped=True):
        if storage.exists(spark, folder := store.table(name).data_folder):
            df = spark.read.schema(_AUDIT_SCHEMA).parquet(folder)
            table_dfs.append(df.drop("write").withColumn("tabla", lit(name)))
    empty_df = create_local_df(spark, [], f"tabla string, {_AUDIT_SCHEMA}")
    return (
        reduce(DataFrame.unionByName, table_dfs, empty_df)
        .groupBy("tabla", "ano", "mes")
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(id) AS min_id"),
            expr("max(id) AS max_id"),
            signed_total("total_mes").alias("total"),
        )
    )
