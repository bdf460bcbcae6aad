"""The serving store: named tables written by load jobs and read by dashboards."""

import hashlib
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from margenta.sources import storage
from margenta.sources.published import Changes, PublishedTable, held_back
from margenta.sources.tables import create_local_df

_TABLE_NAME = re.compile(r"[a-z][a-z0-9_]*")

_refresh_lock = threading.Lock()


class ServingStore:
    """A folder of published tables, each partitioned by fiscal year."""

    def __init__(
        self, spark: SparkSession, root: str, pending: Changes | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.pending = pending

    def table(self, name: str) -> PublishedTable:
        """Open the named table at its current version. The table need not exist yet."""
        root = f"{self.root}/{_validate_table_name(name)}"
        on_change = partial(self._after_change, name)
        return PublishedTable(self.spark, root, ["ano"], self.pending, on_change)

    def set_aside(self, name: str) -> PublishedTable:
        """Open the hidden table of ledger rows excluded from the named table's last load."""
        root = f"{self.root}/set-aside/{_validate_table_name(name)}"
        return PublishedTable(self.spark, root, pending=self.pending)

    def journal(self) -> PublishedTable:
        """Open the hidden, metadata-only table whose notes track an unfinished load."""
        return PublishedTable(
            self.spark, f"{self.root}/load-journal", pending=self.pending
        )

    @contextmanager
    def all_at_once(self) -> Iterator[Self]:
        """Yield a handle to this store whose changes commit atomically when the block exits."""
        with held_back() as pending:
            yield type(self)(self.spark, self.root, pending)

    def names(self, with_dropped: bool = False) -> list[str]:
        """Return sorted table names. ``with_dropped`` includes every table that has a folder."""
        folders = filter(
            _TABLE_NAME.fullmatch, storage.list_names(self.spark, self.root)
        )
        return [name for name in folders if with_dropped or self.table(name).exists()]

    def count(self, name: str) -> int:
        """Return the number of rows in a table."""
        return self.table(name).read().count()

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self.table(name).drop()

    def inventory(self) -> DataFrame:
        """Return each table's row count at call time, as ``tabla, position, registros``."""
        rows = [
            (name, position, self.count(name))
            for position, name in enumerate(self.names(), 1)
        ]
        return create_local_df(
            self.spark, rows, "tabla string, position int, registros bigint"
        )

    def expose(self, database: str) -> None:
        """Register a view per table in a catalog database, for external tools to query.

        The registration is persisted in the store, so later commits by any job refresh the views.
        """
        storage.make_folder(
            self.spark, f"{self.root}/exposed-in/{_validate_table_name(database)}"
        )
        self.refresh_views()

    def refresh_views(self) -> None:
        """Atomically update each database's views to the store's committed state."""
        databases, applied_queries = self._databases(), {}
        with _refresh_lock:
            # Repeat until stable, so a concurrent commit by another job cannot leave stale views.
            while (
                databases
                and (queries := self._queries())
                and queries != applied_queries
            ):
                for database in databases:
                    self._show(database, queries)
                applied_queries = queries

    def _databases(self) -> list[str]:
        registered = storage.list_names(self.spark, f"{self.root}/exposed-in")
        return list(filter(_TABLE_NAME.fullmatch, registered))

    def _queries(self) -> dict[str, str]:
        return {name: self.table(name).as_sql() for name in self.names()}

    def _show(self, database: str, queries: dict[str, str]) -> None:
        """Define the table views on top of a single union view with one branch per table.

        Only the union view references files, because the catalog updates one view at a time. Each
        table view filters for its own branch, and the optimizer prunes the rest.
        """
        root_hash = hashlib.sha256(
            storage.qualify_path(self.spark, self.root).encode()
        ).hexdigest()
        union_view = f"{database}._store_{root_hash[:16]}"
        branches = []
        for name, query in queries.items():
            columns = (
                f"{'struct(*)' if table == name else 'NULL'} AS {table}"
                for table in queries
            )
            branches.append(
                f"SELECT '{name}' AS _table, {', '.join(columns)} FROM ({query})"
            )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self._define(union_view, " UNION ALL ".join(branches))
        for name in queries:
            branch = f"SELECT {name}.* FROM {union_view} WHERE _table = '{name}'"
            self._define(f"{database}.{name}", branch)

    def _define(self, view: str, query: str) -> None:
        """Create or alter a view. ``CREATE OR REPLACE`` would briefly drop it, breaking readers."""
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS {query}")

    def _after_change(self, name: str, table: PublishedTable) -> None:
        if not table.exists():
            for database in self._databases():
                self.spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")
        self.refresh_views()

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run Spark SQL that references the store's tables by name. ``:name`` binds a parameter."""
        names = self.names()
        try:
            for name in names:
                self.table(name).read().createOrReplaceTempView(name)
            return self.spark.sql(query, args=parameters)
        finally:
            for name in names:
                self.spark.catalog.dropTempView(name)


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(
            f"a name is a-z, then a-z, digits and underscores, not {name!r}"
        )
    return name
