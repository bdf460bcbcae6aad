"""Encryption, decryption and key rotation jobs for files and columns.

File jobs take rows with either ``path`` and ``length``, as returned by ``list_files``, or inline
``content``. In both cases each file is streamed, so its size is not limited by memory.
"""

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from margenta.operators.fernet import (
    NEW_KEY_ENV_VAR,
    KeyLike,
    resolve_key,
    seal,
    unseal,
)
from margenta.schema import LINE_KEY
from margenta.sources.files import (
    file_path,
    map_files,
    read_chunks,
    create_target_folder,
    with_content,
    write_file,
)
from margenta.sources.published import PublishedTable
from margenta.sources.scratch import new_scratch_folder
from margenta.sources.sealed import BadTokenError, SealedFile, seal_chunks
from margenta.sources.tables import read_repartitioned

ENCRYPTED_SUFFIX = ".enc"


def plain_name(name_col: str = "file_name") -> Column:
    """Return the decrypted file name: strip ``.enc``, or add ``_decrypted`` before the extension."""
    return expr(
        f"IF(endswith({name_col}, '{ENCRYPTED_SUFFIX}'),"
        f" left({name_col}, length({name_col}) - {len(ENCRYPTED_SUFFIX)}),"
        rf" regexp_replace({name_col}, r'(?s)\A(.*?)(\.[^.]*)?\z', '$1_decrypted$2'))"
    )


def encrypt_files(files: DataFrame, target: str, key: KeyLike = None) -> DataFrame:
    """Encrypt each ``file_id, file_name`` into a folder; return its new name, path and length."""
    key, folder = resolve_key(key), create_target_folder(files.sparkSession, target)

    def encrypt_file(file: dict) -> list[dict]:
        name = file["file_name"] + ENCRYPTED_SUFFIX
        path = file_path(folder, file["file_id"], name)
        length, _ = write_file(path, seal_chunks(read_chunks(file["path"]), key))
        return [{"sealed_name": name, "path": path, "length": length}]

    encrypted = map_files(files, encrypt_file, "sealed_name string")
    return encrypted.select("file_id", "sealed_name", "path", "length")


def decrypt_files(archives: DataFrame, target: str, key: KeyLike = None) -> DataFrame:
    """Decrypt each ``archive_id, file_name`` into a folder and return one result row per archive.

    Archives that fail authentication are reported as invalid and are not written.
    """
    key, folder = resolve_key(key), create_target_folder(archives.sparkSession, target)

    def decrypt_archive(archive: dict) -> list[dict]:
        try:
            with SealedFile(archive["path"], key) as plaintext:
                path = file_path(folder, archive["archive_id"], archive["plain_name"])
                size, digest = write_file(path, plaintext.chunks())
        except BadTokenError:
            return [{"valid": False, "plain_name": None}]
        return [{"valid": True, "n_bytes": size, "sha256": digest}]

    result_schema = "valid boolean, plain_name string, n_bytes bigint, sha256 string"
    decrypted = map_files(
        archives.withColumn("plain_name", plain_name()), decrypt_archive, result_schema
    )
    return decrypted.select("archive_id", "valid", "plain_name", "n_bytes", "sha256")


def rotate_key(
    archives: DataFrame, target: str, key: KeyLike = None, new_key: KeyLike = None
) -> DataFrame:
    """Re-encrypt each ``archive_id, file_name`` into a folder with a new key.

    Returns each archive's ``status``, its new ``path`` and ``length``, and the ``sha256`` of its
    plaintext. The last three are null for a ``bad_token``. Plaintext exists only inside a task.
    """
    key, new_key = resolve_key(key), resolve_key(new_key, NEW_KEY_ENV_VAR)
    folder = create_target_folder(archives.sparkSession, target)

    def reencrypt_archive(archive: dict) -> list[dict]:
        path = file_path(folder, archive["archive_id"], archive["file_name"])
        digest = hashlib.sha256()

        def read_and_hash(plaintext: SealedFile) -> Iterator[bytes]:
            for chunk in plaintext.chunks():
                digest.update(chunk)
                yield chunk

        try:
            with SealedFile(archive["path"], key) as plaintext:
                length, _ = write_file(
                    path, seal_chunks(read_and_hash(plaintext), new_key)
                )
        except BadTokenError:
            return [{"status": "bad_token", "path": None, "length": None}]
        return [
            {
                "status": "rotated",
                "path": path,
                "length": length,
                "sha256": digest.hexdigest(),
            }
        ]

    rotated = map_files(
        archives,
        reencrypt_archive,
        "status string, path string, length bigint, sha256 string",
    )
    return rotated.select("archive_id", "status", "path", "length", "sha256")


def write_with_encrypted_column(
    df: DataFrame, column: str, target: str, key: KeyLike = None
) -> DataFrame:
    """Write the rows with one text column encrypted as Fernet tokens, and return them as stored."""
    table = PublishedTable(df.sparkSession, target)
    table.replace(seal(df, column, column, key))
    return table.read()


def decrypt_text_column(
    df: DataFrame, column: str, output_col: str, key: KeyLike = None
) -> DataFrame:
    """Decrypt a column of Fernet tokens into ``output_col`` as text. Fails on any invalid token."""
    return unseal(df, column, output_col, key).withColumn(
        output_col, col(output_col).cast("string")
    )


def seal_exports(spark: SparkSession, data_dir: str, key: KeyLike = None) -> DataFrame:
    """Encrypt every export for transfer and return the Fernet tokens from the written files."""
    exports = read_repartitioned(spark, data_dir, "export_files")
    return with_content(
        encrypt_files(exports, new_scratch_folder(spark, "sealed"), key)
    ).selectExpr(
        "file_id", "sealed_name", "string(content) AS token", "length AS token_length"
    )


def decrypt_archives(
    spark: SparkSession, data_dir: str, key: KeyLike = None
) -> DataFrame:
    """Decrypt deliveries without unpacking them, rejecting any tampered or wrong-key archives."""
    archives = read_repartitioned(spark, data_dir, "sealed_archives")
    return decrypt_files(archives, new_scratch_folder(spark, "opened"), key)


def rotate_archive_key(
    spark: SparkSession, data_dir: str, key: KeyLike = None, new_key: KeyLike = None
) -> DataFrame:
    """Re-encrypt all stored deliveries with a new key."""
    archives = read_repartitioned(spark, data_dir, "sealed_archives")
    rotated = rotate_key(archives, new_scratch_folder(spark, "rotated"), key, new_key)
    return with_content(rotated).selectExpr(
        "archive_id",
        "status",
        "string(content) AS token",
        "length AS token_length",
        "sha256",
    )


def encrypt_column(
    spark: SparkSession, data_dir: str, key: KeyLike = None
) -> DataFrame:
    """Write the ledger with encrypted company names, then read it back and decrypt them."""
    ledger = read_repartitioned(spark, data_dir, "ledger")
    encrypted = write_with_encrypted_column(
        ledger, "nombre_cia", new_scratch_folder(spark, "sealed"), key
    )
    return decrypt_text_column(encrypted, "nombre_cia", "restored", key).selectExpr(
        *LINE_KEY,
        "nombre_cia AS token",
        "length(nombre_cia) AS token_length",
        "restored",
    )
