"""Folder and small-file operations on any Hadoop file system available to the Spark session."""

import uuid

from pyspark.sql import SparkSession

# Paths generated by ``unique_folder_path`` in this process. No other folders are ever deleted.
_own_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def count_files(spark: SparkSession, path: str) -> int:
    """Return the number of files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, folder: str, target: str) -> None:
    """Move a completed folder to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, folder)[1], target_path
    ):
        raise FileExistsError(target)


def unique_folder_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``. The folder is created on first write."""
    folder = f"{str(parent).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def new_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder that is deleted when the Spark application exits."""
    folder = unique_folder_path(parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def discard(
    spark: SparkSession, folder: str, part: str = "", at_exit: bool = False
) -> None:
    """Delete a folder only if this process generated its path with ``unique_folder_path``.

    ``part`` limits the deletion to that subfolder; ``at_exit`` defers it until application exit.
    """
    if folder not in _own_folders:
        return
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{part}")
    if at_exit:
        fs.deleteOnExit(hadoop_path)
        return
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
    if not part:
        deleted_folders = [
            path for path in _own_folders.copy() if path.startswith(folder)
        ]
        _own_folders.difference_update(deleted_folders)
