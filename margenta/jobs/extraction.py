"""Extract readable export files from encrypted deliveries."""

from pyspark.sql import DataFrame, SparkSession

from margenta.operators.fernet import KeyLike, resolve_key
from margenta.sources.archives import unpack_archives
from margenta.sources.files import (
    file_path,
    list_files,
    map_files,
    read_chunks,
    create_target_folder,
    write_file,
    write_files,
)
from margenta.sources.pieces import read_file_splits
from margenta.sources.scratch import new_scratch_folder
from margenta.sources.tables import read_repartitioned


def fetch_deliveries(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a delivery table's files to a new landing folder for file jobs and return its path."""
    files = read_repartitioned(spark, data_dir, table)
    folder = new_scratch_folder(spark, "landing")
    id_column = files.columns[0]
    write_files(
        files.select(id_column, "file_name", "content"), folder, id_column, "file_name"
    )
    return folder


def as_archives(files: DataFrame) -> DataFrame:
    """Project a file listing to ``archive_id, path, length``."""
    return files.selectExpr("file_id AS archive_id", "path", "length")


def extract(archives: DataFrame, target: str, key: KeyLike = None) -> DataFrame:
    """Authenticate, decrypt and unpack archives of any size into a folder.

    Each input row has an ``archive_id`` and either ``path`` and ``length`` or inline ``content``.
    Returns a manifest with one row per extracted member and one per archive that yielded no files.
    The decrypted ZIP itself is never stored.
    """
    return unpack_archives(archives, target, resolve_key(key))


def extract_folder(
    spark: SparkSession, source: str, target: str, key: KeyLike = None
) -> DataFrame:
    """Run ``extract`` on every file under ``source``."""
    key = resolve_key(key)
    return extract(as_archives(list_files(spark, source)), target, key).drop("length")


def read_extracted_exports(manifest: DataFrame) -> DataFrame:
    """Read a manifest's CSV members as ``file_id, path, content``; ``file_id`` is the archive id."""
    csv_members = manifest.filter("member ILIKE '%.csv'")
    return read_file_splits(
        csv_members.selectExpr(
            "archive_id AS file_id", "written_to AS path", "n_bytes AS length"
        )
    )


def transcode(files: DataFrame, target: str) -> DataFrame:
    """Convert each Latin-1 file to UTF-8 in chunks; return the sizes and the output digest."""
    folder = create_target_folder(files.sparkSession, target)

    def transcode_file(file: dict) -> list[dict]:
        chunks = (
            chunk.decode("latin-1").encode() for chunk in read_chunks(file["path"])
        )
        size, digest = write_file(
            file_path(folder, file["file_id"], file["file_name"]), chunks
        )
        return [{"bytes_out": size, "sha256": digest}]

    converted = map_files(files, transcode_file, "bytes_out bigint, sha256 string")
    return converted.selectExpr("file_id", "length AS bytes_in", "bytes_out", "sha256")


def extract_archives(
    spark: SparkSession, data_dir: str, key: KeyLike = None
) -> DataFrame:
    """Unpack every delivered archive and return the extraction manifest."""
    archives = read_repartitioned(spark, data_dir, "sealed_archives").select(
        "archive_id", "content"
    )
    manifest = extract(archives, new_scratch_folder(spark, "extracted"), key)
    return manifest.drop("path", "length", "written_to")


def transcode_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every export to UTF-8, for tools that cannot read Latin-1."""
    return transcode(
        read_repartitioned(spark, data_dir, "export_files"),
        new_scratch_folder(spark, "utf8"),
    )
