"""List raw files, process them by path, and write rows out as files.

Spark's binary file source loads each file as one value, ignores names starting with ``_`` or ``.``,
skips empty files and is read-only. Executors use Arrow filesystems to list, read and write instead.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    substr,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from margenta.sources import storage
from margenta.sources.scratch import materialize, materialize_scoped, new_scratch_folder
from margenta.sources.tables import STREAM_OPTIONS

CHUNK_BYTES = 2**20

_TASK_BYTES = 128 * 2**20
# Estimated cost of opening a file, expressed as the bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 2**17

# Consecutive IDs share a subfolder, while hashed IDs are distributed across all subfolders.
_IDS_PER_FOLDER = 10_000
_NUM_FOLDERS = 1000

_MAX_NAME_LENGTH = 200
# Metadata and temporary files from Spark, Hadoop and this library, plus in-progress uploads.
_NON_DATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\..*\.(crc|draft)|.*\._COPYING_"
)
_QUALIFIED_PATH_PATTERN = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_filesystems: dict[str, tuple[fs.FileSystem, str]] = {}


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and path, reusing connections."""
    scheme, authority, fs_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
    base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if base_uri not in _filesystems:
        _filesystems[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystems[base_uri]
    return filesystem, root.rstrip("/") + fs_path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = open_filesystem(path)
    return filesystem.open_input_file(fs_path)


def sanitize_file_name(name: str) -> str:
    """Escape a string into a file name that is safe from path traversal and visible to Spark.

    Distinct inputs produce distinct names. Long names keep their suffix to preserve the extension.
    """
    escaped = quote(name, safe=" ")
    if escaped[:1] in ("", ".", "_"):
        escaped = f"%{escaped}"
    if escaped.endswith("_"):
        escaped = f"{escaped[:-1]}%5F"
    if len(escaped) > _MAX_NAME_LENGTH:
        escaped = f"{hashlib.sha256(escaped.encode()).hexdigest()}-{escaped[-100:]}"
    return escaped


def subfolder(folder: str, file_id: int) -> str:
    """Return the shard subfolder for an ID, so that files are spread across folders."""
    return f"{folder}/{file_id // _IDS_PER_FOLDER % _NUM_FOLDERS}"


def file_path(folder: str, file_id: int, name: str) -> str:
    """Build a file path that avoids name collisions and lets ``list_files`` recover the ID."""
    return f"{subfolder(folder, file_id)}/{file_id}-{sanitize_file_name(name)}"


def hashed_id(column: str) -> Column:
    """Derive a non-negative file ID by hashing a column, such as a path or URL."""
    return shiftrightunsigned(xxhash64(column), 1)


def read_chunks(path: str) -> Iterator[bytes]:
    """Yield a file's content in chunks of at most ``CHUNK_BYTES``."""
    with open_file(path) as file:
        for offset in range(0, file.size(), CHUNK_BYTES):
            yield file.read_at(min(CHUNK_BYTES, file.size() - offset), offset)


@contextmanager
def new_files() -> Iterator[Callable[[str, Iterable[bytes]], tuple[int, str]]]:
    """Yield a function that writes chunks to a path and returns their size and SHA-256.

    Files are written under hidden temporary names and renamed when the block succeeds, so a failed
    or retried task leaves no partial files.
    """
    pending_files = []

    def write(path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
        filesystem, fs_path = open_filesystem(path)
        folder = posixpath.dirname(fs_path)
        digest = hashlib.sha256()
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            pending_files.append((filesystem, temp_path, fs_path))
            for chunk in chunks:
                digest.update(chunk)
                stream.write(chunk)
            return stream.tell(), digest.hexdigest()

    try:
        yield write
    except Exception:
        for filesystem, temp_path, _ in pending_files:
            filesystem.delete_file(temp_path)
        raise
    for filesystem, temp_path, fs_path in pending_files:
        filesystem.move(temp_path, fs_path)


def write_file(path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
    """Write a file atomically and return its size and SHA-256."""
    with new_files() as write:
        return write(path, chunks)


def create_target_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for executors to write to, and return its fully qualified path."""
    storage.make_folder(spark, folder)
    return storage.qualify_path(spark, folder)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: StructType | str,
    batch: int = 512,
) -> DataFrame:
    """Flat-map ``func`` over the rows. Columns it omits take the input row's value, or null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row | result
            for input_batch in batches
            for row in input_batch.to_pylist()
            for result in func(row)
        )
        while batch_rows := list(islice(output_rows, batch)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    extra_schema = StructType.fromDDL(extra_ddl)
    return StructType([*df.drop(*extra_schema.names).schema, *extra_schema])


def write_files(
    files_df: DataFrame, folder: str, id_column: str, name_column: str
) -> DataFrame:
    """Write each ``content`` as ``<id>-<name>``, in numbered subfolders of ``folder``.

    Files are written eagerly, and null content produces an empty file. Returns the input rows with
    ``path`` and ``length`` in place of ``content``.
    """
    target_folder = create_target_folder(files_df.sparkSession, folder)

    def write_row(row: dict) -> list[dict]:
        path = file_path(target_folder, row[id_column], row[name_column])
        return [{"path": path, "length": write_file(path, [row["content"] or b""])[0]}]

    schema = _extend_schema(files_df.drop("content"), "path string, length bigint")
    return materialize(flat_map_rows(files_df, write_row, schema))


def materialize_files(files_df: DataFrame) -> DataFrame:
    """Return rows with ``path`` and ``length``, writing any inline ``content`` to scratch files."""
    if "content" not in files_df.columns:
        return files_df
    named_df = files_df.withColumns(
        {"_id": hashed_id("content"), "_name": expr("uuid()")}
    )
    folder = new_scratch_folder(files_df.sparkSession, "landing")
    return write_files(named_df, folder, "_id", "_name").drop("_id", "_name")


def estimate_task_count(files_df: DataFrame) -> tuple[int, int]:
    """Return the estimated task count and the largest file size, based on the ``length`` column."""
    total_cost_bytes, max_length = files_df.selectExpr(
        f"coalesce(sum(length + {_FILE_OPEN_COST_BYTES}), 0)",
        "coalesce(max(length), 0)",
    ).first()
    return (
        max(
            files_df.sparkSession.sparkContext.defaultParallelism,
            total_cost_bytes // _TASK_BYTES,
        ),
        max_length,
    )


def map_files(
    files_df: DataFrame, func: Callable[[dict], Iterable[dict]], extra_ddl: str
) -> DataFrame:
    """Eagerly apply ``func`` to each file and materialize its rows, adding ``extra_ddl`` columns.

    Only paths are shuffled, so file size is not limited. Files passed as inline ``content`` get a
    temporary path that is only valid until this function returns.
    """

    def process_files() -> DataFrame:
        stored_df = materialize_files(files_df)
        repartitioned_df = stored_df.repartition(estimate_task_count(stored_df)[0])
        return flat_map_rows(
            repartitioned_df, func, _extend_schema(stored_df, extra_ddl)
        )

    return materialize_scoped(files_df.sparkSession, process_files)


def with_content(files_df: DataFrame) -> DataFrame:
    """Add the full ``content`` of each non-null ``path``. Each file must fit in a column value."""

    def read_content(row: dict) -> list[dict]:
        return [{"content": row["path"] and b"".join(read_chunks(row["path"]))}]

    repartitioned_df = files_df.repartition(estimate_task_count(files_df)[0])
    return flat_map_rows(
        repartitioned_df,
        read_content,
        _extend_schema(files_df, "content binary"),
        batch=1,
    )


def _with_file_id_and_name(files_df: DataFrame, unique_ids: bool) -> DataFrame:
    """Add file ID and name. A numeric name prefix only counts as an ID in that ID's subfolder."""
    parsed_id = regexp_extract("path", r"/\d+/(-?\d+)-[^/]*\z", 1).try_cast("bigint")
    actual_shard = regexp_extract("path", r"/(\d+)/[^/]*\z", 1)
    expected_shard = pmod(
        floor(parsed_id.cast("decimal(19)") / _IDS_PER_FOLDER), lit(_NUM_FOLDERS)
    )
    has_valid_id = actual_shard == expected_shard.cast("string")
    if unique_ids:
        candidate_id = when(has_valid_id, parsed_id).otherwise(hashed_id("path"))
        has_valid_id &= count("*").over(Window.partitionBy(candidate_id)) == 1
    name = substring_index("path", "/", -1)
    name_without_id = regexp_replace(name, r"\A-?\d+-", "")
    return files_df.select(
        when(has_valid_id, parsed_id).otherwise(hashed_id("path")).alias("file_id"),
        when(has_valid_id, name_without_id).otherwise(name).alias("file_name"),
        "path",
        "length",
    )


def _list_entries(pattern: str, descend: bool, entry: dict) -> Iterator[dict]:
    """Yield a file entry unchanged, or list a folder's contents. Folders have a null ``length``."""
    if entry["length"] is not None:
        yield entry
        return
    filesystem, fs_path = open_filesystem(entry["path"])
    for file_info in filesystem.get_file_info(fs.FileSelector(fs_path)):
        is_candidate = not file_info.is_file or fnmatchcase(
            file_info.base_name, pattern
        )
        if is_candidate and not _NON_DATA_FILE_PATTERN.fullmatch(file_info.base_name):
            child = {
                "path": f"{entry['path']}/{file_info.base_name}",
                "length": file_info.size,
            }
            yield from _list_entries(pattern, descend, child) if descend else [child]


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return a materialized ``file_id, file_name, path, length`` listing of a file or folder.

    Subfolders are listed on the executors. All matching files are included, even hidden or empty
    ones. Files written by ``write_files`` keep their original ID unless it is duplicated; all
    other files use a hash of their path.
    """
    root = storage.qualify_path(spark, path)
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"there is no file or folder {root}")
    length = (
        storage.get_size_bytes(spark, root) if storage.is_file(spark, root) else None
    )
    root_df = spark.range(1, numPartitions=1).select(
        lit(root).alias("path"), lit(length).cast("bigint").alias("length")
    )
    schema = "path string, length bigint"
    top_level_df = flat_map_rows(
        root_df, partial(_list_entries, pattern, False), schema
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    files_df = flat_map_rows(
        repartitioned_df, partial(_list_entries, pattern, True), schema
    )
    return materialize(_with_file_id_and_name(files_df, unique_ids=True))


def read_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return the ``list_files`` listing with the ``content`` of each file."""
    return with_content(list_files(spark, path, pattern))


def is_skipped_by_file_source(spark: SparkSession, folder: str) -> Column:
    """Return a predicate for empty or hidden files in a folder, which Spark's file source skips."""
    relative_path = substr(
        col("path"), lit(len(storage.qualify_path(spark, folder)) + 1)
    )
    return relative_path.rlike("/[._]") | (col("length") == 0)


def watch_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Stream the files that arrive in a folder, with the same columns as ``list_files``.

    Empty and hidden files are excluded; see ``is_skipped_by_file_source``.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter=pattern, **STREAM_OPTIONS)
        .load(str(folder))
    )
    return _with_file_id_and_name(
        files_df.where(~is_skipped_by_file_source(spark, folder)), unique_ids=False
    )
