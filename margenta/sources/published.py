"""Versioned Parquet tables with atomic commits.

Spark's append and overwrite modes leave partial output when a job fails midway. Here each write
goes to a new folder, and a small numbered manifest then lists the folders that make up the table:

    <root>/data/write=000002-<id>/ano=2024/part-*.zstd.parquet
    <root>/versions/000002.json

Readers see either the old version or the new one. A replaced folder written by this process is
retained for readers until the next commit or application exit; other folders are never deleted.
"""

import json
import posixpath
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from margenta.functions.text import quoted
from margenta.sources import storage
from margenta.sources.tables import parquet_writer

_COMMITTED, _VOID = "committed", "void"
_WRITE_DIR_PATTERN = re.compile(r"write=(?P<number>[0-9]+)-")

# Folders replaced by this process's most recent commit, keyed by table root.
_last_replaced: dict[str, list[str]] = {}


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table after it was opened. Nothing was published."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. A version without a schema means the table does not exist."""

    number: int = 0
    schema: dict | None = None
    # Size in bytes of each folder under ``data``.
    folders: dict[str, int] = field(default_factory=dict)
    # Path to external Parquet data that is read in place and never modified.
    adopted: str | None = None
    notes: dict = field(default_factory=dict)
    # Commit marker, relative to the table root. The version is visible once it holds "committed".
    mark: str | None = None


Changes = list[tuple["PublishedTable", TableVersion]]


@contextmanager
def held_back() -> Iterator[Changes]:
    """Open a multi-table transaction that commits atomically when the block exits.

    Tables join it by being opened with the yielded list as ``pending``. Their new versions share
    one commit marker, which is written last, so readers skip them if the job fails before then.
    """
    pending = []
    yield pending
    if not pending:
        return
    tables = list(dict.fromkeys(table for table, _ in pending))
    common_root = posixpath.commonprefix(
        [f"{table.root}/" for table in tables]
    ).rpartition("/")[0]
    marker = posixpath.join(common_root, "commit-marks", uuid.uuid4().hex)
    for table, version in pending:
        table._commit(replace(version, mark=posixpath.relpath(marker, table.root)))
    if not _try_set_outcome(tables[0].spark, marker, _COMMITTED):
        raise ConcurrentWriteError(
            f"a table under {common_root} changed while it was being written"
        )
    for table in tables:
        table._after_commit()


def _try_set_outcome(spark: SparkSession, marker: str, outcome: str) -> bool:
    """Try to write a commit marker and return whether it holds ``outcome``. First writer wins."""
    try:
        storage.publish_text(spark, marker, outcome)
    except FileExistsError:
        return storage.read_text(spark, marker) == outcome
    return True


class PublishedTable:
    """A snapshot of the table at ``root`` taken on open, plus changes published by this instance.

    Partitions are tracked, and can be overwritten, by the first column of ``partition_by``.
    ``on_change`` is called with the table after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        pending: Changes | None = None,
        on_change: Callable[["PublishedTable"], None] | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.data_folder = f"{self.root}/data"
        self.partition_by = list(partition_by)
        self.pending = pending
        self.on_change = on_change
        self.version, self._open_marks = (
            TableVersion(latest_number := self._newest_number()),
            [],
        )
        for number in range(latest_number, 0, -1):
            version = TableVersion(
                **json.loads(storage.read_text(spark, self._file(number)))
            )
            if not version.mark or self._is_committed(
                marker := f"{self.root}/{version.mark}"
            ):
                self.version = replace(version, number=latest_number)
                break
            self._open_marks.append(marker)
        self._folders_seen = set(self.version.folders)

    def exists(self) -> bool:
        """Return whether the table has been published and not dropped."""
        return self.version.schema is not None

    def is_intact(self) -> bool:
        """Return whether the table and its data exist, with folder sizes matching the manifest."""
        return (
            self.exists()
            and storage.exists(self.spark, self.version.adopted or self.root)
            and self._measure(self.version.folders) == self.version.folders
        )

    def has_unfinished_write(self) -> bool:
        """Return whether a write for the next version was started but not published."""
        next_write_prefix = f"write={self.version.number + 1:06d}"
        return any(name.startswith(next_write_prefix) for name in self._writes())

    def size(self) -> int:
        """Return the table size in bytes, excluding external data."""
        return sum(self.version.folders.values())

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the current version, or a version prepared by ``write``."""
        version = version or self.version
        if version.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.root}")
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.data_folder}/{folder}" for folder in version.folders]
        options = {"basePath": self.data_folder} if paths else {}
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        df = df.selectExpr(*schema.names)
        if version.adopted:
            external_df = self.spark.read.schema(schema).parquet(version.adopted)
            df = (
                df.unionByName(external_df)
                if paths
                else external_df.selectExpr(*schema.names)
            )
        return df

    def as_sql(self) -> str:
        """Return a SQL query for the current version that any Spark session can run."""
        schema, version = self.read().schema, self.version
        base_path = storage.qualify_path(self.spark, self.data_folder)
        sources = [f"parquet.{quoted(version.adopted)}"] if version.adopted else []
        if version.folders:
            folder_glob = quoted(f"{base_path}/{{{','.join(version.folders)}}}")
            sources.append(f"parquet.{folder_glob} WITH ('basePath' = {base_path!r})")
        null_columns = ", ".join(
            f"CAST(NULL AS {x.dataType.simpleString()}) AS {x.name}" for x in schema
        )
        selects = [
            f"SELECT {', '.join(schema.names)} FROM {source}" for source in sources
        ]
        return " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"

    def write(self, df: DataFrame) -> TableVersion:
        """Write ``df`` and return a version that is invisible to readers until published."""
        number = self.version.number + 1
        output_path = storage.unique_folder_path(
            self.data_folder, f"write={number:06d}"
        )
        parquet_writer(df).partitionBy(*self.partition_by).parquet(
            output_path, compression="zstd"
        )
        folders = self._folders_of(output_path.rpartition("/")[2])
        return TableVersion(number, df.schema.jsonValue(), self._measure(folders))

    def publish(self, version: TableVersion, **notes) -> None:
        """Make ``version`` current. Notes carry over to later versions until overwritten."""
        notes = {**self.version.notes, **notes} if version.schema else {}
        number = self.version.number + 1
        version = TableVersion(
            number, version.schema, version.folders, version.adopted, notes
        )
        if self.pending is None:
            self._commit(version)
        else:
            self.pending.append((self, version))
        self.version = version
        self._folders_seen.update(version.folders)
        if self.pending is None:
            self._after_commit()

    def create(self, schema: StructType, **notes) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(TableVersion(0, schema.jsonValue()), **notes)

    def adopt(self, path: str, schema: StructType) -> None:
        """Create the table as a shallow clone of existing Parquet data, without copying files."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self.root} already")
        self.publish(
            TableVersion(
                0, schema.jsonValue(), adopted=storage.qualify_path(self.spark, path)
            )
        )

    def append(self, df: DataFrame, **notes) -> None:
        """Append ``df``, creating the table if it does not exist."""
        new, old = self.write(df), self.version
        folders = {**old.folders, **new.folders}
        self.publish(
            TableVersion(0, old.schema or new.schema, folders, old.adopted), **notes
        )

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the entire table with ``df``."""
        self.publish(self.write(df), **notes)

    def replace_partitions(
        self, df: DataFrame, values: Iterable[int | str], **notes
    ) -> None:
        """Overwrite the given partitions with ``df`` without rewriting other partition folders."""
        column, values = self.partition_by[0], list(values)
        if self.version.adopted:
            external_df = self.read(
                TableVersion(0, self.version.schema, adopted=self.version.adopted)
            )
            df = external_df.filter(
                ~col(column).isin(values).eqNullSafe(True)
            ).unionByName(df)
        suffixes = tuple(f"/{column}={value}" for value in values)
        retained = {
            name: size
            for name, size in self.version.folders.items()
            if not name.endswith(suffixes)
        }
        new = self.write(df)
        self.publish(TableVersion(0, new.schema, {**retained, **new.folders}), **notes)

    def compact(self) -> None:
        """Compact the small files left by repeated appends into fewer, evenly sized files."""
        self.replace(self.read().hint("rebalance", *self.partition_by))

    def compact_new_writes(self) -> None:
        """Compact only the partitions written to since the last call."""
        partitions = {name: name.partition("/")[2] for name in self.version.folders}
        new_folders = partitions.keys() - self.version.notes.get("compacted", [])
        if changed := {partitions[name] for name in new_folders}:
            version = self._rewritten(
                name for name in partitions if partitions[name] in changed
            )
            self.publish(version, compacted=list(version.folders))

    def merge_small_writes(self, max_writes: int) -> None:
        """Compact the smaller half of the writes into one once their count reaches ``max_writes``."""
        folders = self.version.folders
        write_sizes = Counter()
        for name, size in folders.items():
            write_sizes[name.partition("/")[0]] += size
        if len(write_sizes) >= max_writes:
            small_writes = tuple(
                write for write, _ in write_sizes.most_common()[max_writes // 2 :]
            )
            self.publish(
                self._rewritten(
                    name for name in folders if name.startswith(small_writes)
                )
            )

    def drop(self) -> None:
        """Drop the table if it exists, deleting the data that this process wrote for it."""
        if self.exists():
            self.publish(TableVersion())

    def unused_folders(self) -> list[str]:
        """List the folders of replaced, dropped or incomplete writes, for the owner to clean up."""
        return [f"{self.data_folder}/{name}" for name in self._unused()]

    def free_unused(self) -> None:
        """Immediately delete unused folders written by this process, except in-progress writes."""
        if not self._void_open_marks():
            raise ConcurrentWriteError(f"{self.root} changed after it was opened")
        for write, _, partition in (name.partition("/") for name in self._unused()):
            match = _WRITE_DIR_PATTERN.match(write)
            if match and int(match["number"]) <= self.version.number:
                storage.discard(self.spark, f"{self.data_folder}/{write}", partition)

    def _unused(self) -> list[str]:
        """List unreferenced writes, and the replaced partitions of partly referenced ones."""
        active_writes = {name.partition("/")[0] for name in self.version.folders}
        candidates = (
            self._folders_of(write) if write in active_writes else [write]
            for write in self._writes()
        )
        return [
            name
            for names in candidates
            for name in names
            if name not in self.version.folders
        ]

    def _folders_of(self, write: str) -> list[str]:
        if not self.partition_by:
            return [write]
        entries = storage.list_names(self.spark, f"{self.data_folder}/{write}")
        return [
            f"{write}/{entry}"
            for entry in entries
            if entry.startswith(self.partition_by[0])
        ]

    def _rewritten(self, folders: Iterable[str]) -> TableVersion:
        """Compact ``folders`` into one write of evenly sized files and return the new version."""
        old = self.version
        to_compact = {name: old.folders[name] for name in folders}
        df = self.read(TableVersion(0, old.schema, to_compact)).hint(
            "rebalance", *self.partition_by
        )
        retained = {
            name: size for name, size in old.folders.items() if name not in to_compact
        }
        return replace(old, folders=retained | self.write(df).folders)

    def _file(self, number: int) -> str:
        return f"{self.root}/versions/{number:06d}.json"

    def _is_committed(self, marker: str) -> bool:
        marker_exists = storage.exists(self.spark, marker)
        return marker_exists and storage.read_text(self.spark, marker) == _COMMITTED

    def _void_open_marks(self) -> bool:
        return all(
            _try_set_outcome(self.spark, marker, _VOID) for marker in self._open_marks
        )

    def _commit(self, version: TableVersion) -> None:
        """Abort the uncommitted versions skipped on open, then write this version's manifest."""
        try:
            if self._void_open_marks():
                manifest = json.dumps(asdict(version))
                return storage.publish_text(
                    self.spark, self._file(version.number), manifest
                )
        except FileExistsError:
            pass
        raise ConcurrentWriteError(f"{self.root} changed while it was being written")

    def _after_commit(self) -> None:
        if self.on_change:
            self.on_change(self)
        active_writes = {name.partition("/")[0] for name in self.version.folders}
        replaced = [
            name if name.partition("/")[0] in active_writes else name.partition("/")[0]
            for name in self._folders_seen.difference(self.version.folders)
        ]
        for names, at_exit in (
            (_last_replaced.pop(self.root, []), False),
            (replaced, True),
        ):
            for write, _, partition in (name.partition("/") for name in names):
                storage.discard(
                    self.spark, f"{self.data_folder}/{write}", partition, at_exit
                )
        _last_replaced[self.root], self._folders_seen = replaced, set(
            self.version.folders
        )
        if not self.exists():
            for folder in self.unused_folders():
                storage.discard(self.spark, folder)

    def _newest_number(self) -> int:
        """Find the latest version number by binary search, since a stream adds one per batch."""

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _writes(self) -> list[str]:
        return storage.list_names(self.spark, self.data_folder)

    def _measure(self, folders: Iterable[str]) -> dict[str, int]:
        return {
            name: storage.get_size_bytes(self.spark, f"{self.data_folder}/{name}")
            for name in folders
        }
