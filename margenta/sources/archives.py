"""Create ZIP archives and extract encrypted ones on the executors, streaming in chunks."""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from margenta.operators.fernet import Key
from margenta.sources.files import (
    CHUNK_BYTES,
    map_files,
    new_files,
    sanitize_file_name,
    subfolder,
    create_target_folder,
)
from margenta.sources.sealed import BadTokenError, SealedFile

_MEMBER_SCHEMA = (
    "member string, status string, n_bytes bigint, sha256 string, written_to string"
)

# Errors ``zipfile`` raises for truncated, corrupt or encrypted archives, or unsupported compression.
_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _BadZipError(Exception):
    """Raised for an unreadable archive, as opposed to a failure in the destination storage."""


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPT_ZIP_ERRORS as exc:
        raise _BadZipError from exc


def _read_member_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[bytes]:
    with _translate_zip_errors(), archive.open(entry) as member:
        while chunk := member.read(CHUNK_BYTES):
            yield chunk


def _write_members(decrypted_file: SealedFile, folder: str) -> list[dict]:
    """Extract each member in a single pass, committing the files only after all checksums match."""
    with _translate_zip_errors():
        archive = zipfile.ZipFile(decrypted_file)
    members = {}
    with new_files() as write:
        for entry in archive.infolist():
            if not entry.is_dir():
                path = f"{folder}/{sanitize_file_name(entry.filename)}"
                size, digest = write(path, _read_member_chunks(archive, entry))
                members[entry.filename] = {
                    "n_bytes": size,
                    "sha256": digest,
                    "written_to": path,
                }
    return [
        {"member": name, "status": "ok", **metadata}
        for name, metadata in members.items()
    ]


def _extract_archive(target: str, key: Key, archive: dict) -> list[dict]:
    path_hash = hashlib.sha256(archive["path"].encode()).hexdigest()[:16]
    folder = f"{subfolder(target, archive['archive_id'])}/archive-{archive['archive_id']}-{path_hash}"
    try:
        with SealedFile(archive["path"], key) as decrypted_file:
            return _write_members(decrypted_file, folder) or [{"status": "empty"}]
    except BadTokenError:
        return [{"status": "bad_token"}]
    except _BadZipError:
        return [{"status": "bad_zip"}]


def unpack_archives(archives_df: DataFrame, folder: str, key: Key) -> DataFrame:
    """Extract encrypted archives into one subfolder per source path, even if their IDs collide.

    Archives and members are streamed, so their size is not limited by memory. A failed extraction
    leaves no partial files.

    The result has the input columns, with one row per member (status ``ok``, output path in
    ``written_to``). Every other archive gets one ``bad_token``, ``bad_zip`` or ``empty`` row.
    """
    extract = partial(
        _extract_archive, create_target_folder(archives_df.sparkSession, folder), key
    )
    return map_files(archives_df, extract, _MEMBER_SCHEMA)


class _UnseekableBuffer(io.RawIOBase):
    """Write buffer drained by ``take``. It is not seekable, so ``zipfile`` writes sequentially."""

    def __init__(self) -> None:
        self._written = []

    def write(self, data: bytes) -> int:
        self._written.append(bytes(data))
        return len(data)

    def take(self) -> bytes:
        data, self._written = b"".join(self._written), []
        return data


def zip_chunks(member_name: str, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Stream a ZIP with one deflated member of any size, yielding about once per input chunk."""
    buffer = _UnseekableBuffer()
    with (
        zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive,
        archive.open(member_name, "w", force_zip64=True) as member,
    ):
        for chunk in chunks:
            member.write(chunk)
            yield buffer.take()
    yield buffer.take()
