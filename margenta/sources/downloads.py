"""Download deliveries from their URLs to a landing folder, running on the executors."""

import hashlib
import os
import posixpath
from collections.abc import Iterable, Iterator
from functools import partial
from http.client import HTTPException
from urllib.parse import unquote, urlsplit
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession

from margenta.sources.files import (
    CHUNK_BYTES,
    file_path,
    flat_map_rows,
    hashed_id,
    read_chunks,
    create_target_folder,
    write_file,
)
from margenta.sources.scratch import materialize
from margenta.sources.tables import create_local_df

URLS_VARIABLE = "DELIVERY_URLS"

_SCHEMES = ("http", "https", "file")
_REPORT = (
    "file_id bigint, url string, file_name string, status string, n_bytes bigint, sha256 string,"
    " error string"
)


class _SourceError(Exception):
    """Raised for an unreadable source, as opposed to a failure in the destination storage."""


def load_delivery_urls(
    spark: SparkSession, urls: Iterable[str] | None = None
) -> DataFrame:
    """Return URLs as a DataFrame, defaulting to the whitespace-separated list in the environment."""
    if urls is None and not (urls := os.environ.get(URLS_VARIABLE, "").split()):
        raise ValueError(f"no URLs were given, and {URLS_VARIABLE} names none")
    return create_local_df(spark, [(url,) for url in urls], "url string")


def _stream_url(url: str, timeout: float) -> Iterator[bytes]:
    size = 0
    try:
        if urlsplit(url).scheme not in _SCHEMES:
            raise _SourceError(f"the scheme is none of {', '.join(_SCHEMES)}")
        with urlopen(url, timeout=timeout) as response:
            while chunk := response.read(CHUNK_BYTES):
                size += len(chunk)
                yield chunk
            expected_size = int(response.headers.get("Content-Length", size))
    except (OSError, HTTPException, ValueError) as exc:
        raise _SourceError(f"{type(exc).__name__}: {exc}") from exc
    if size != expected_size:
        raise _SourceError(f"{size} of {expected_size} bytes arrived")


def _inspect_file(path: str) -> dict:
    size, digest = 0, hashlib.sha256()
    try:
        for chunk in read_chunks(path):
            size += len(chunk)
            digest.update(chunk)
    except FileNotFoundError:
        return {"status": "failed"}
    return {"status": "landed", "n_bytes": size, "sha256": digest.hexdigest()}


def _fetch(folder: str, timeout: float, wanted: dict) -> list[dict]:
    base_url = wanted["url"].partition("#")[0].partition("?")[0]
    file_name = unquote(posixpath.basename(base_url))
    error = None
    path = file_path(folder, wanted["file_id"], file_name)
    try:
        write_file(path, _stream_url(wanted["url"], timeout))
    except _SourceError as exc:
        error = str(exc)
    return [{"file_name": file_name, "error": error, **_inspect_file(path)}]


def download(urls: DataFrame, folder: str, timeout: float = 300) -> DataFrame:
    """Stream each distinct ``url`` into a folder and report the state of its stored file.

    ``status`` is ``landed``, with the ``n_bytes`` and ``sha256`` of the stored file, or ``failed``.
    A source that is missing, disconnects or stalls for ``timeout`` seconds gets an ``error``,
    leaves no partial file and does not stop other downloads. File IDs are derived from URLs, so
    downloading a URL again overwrites its file on success and keeps the existing file on failure.
    """
    spark = urls.sparkSession
    requests_df = urls.filter("url IS NOT NULL").select(
        hashed_id("url").alias("file_id"), "url"
    )
    repartitioned_df = requests_df.repartition(
        spark.sparkContext.defaultParallelism, "url"
    ).distinct()
    fetch = partial(_fetch, create_target_folder(spark, folder), timeout)
    return materialize(flat_map_rows(repartitioned_df, fetch, _REPORT))
