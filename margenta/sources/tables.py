"""Schemas and I/O helpers for input tables, each stored as ``<name>.parquet`` in a data folder."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from margenta.schema import (
    FEED_SCHEMA,
    LEDGER_SCHEMA,
    SERVED_LONG_SCHEMA,
    SERVED_WIDE_SCHEMA,
)
from margenta.sources import storage

TABLE_SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "ledger_feed": FEED_SCHEMA,
    "export_files": "file_id bigint, file_name string, arrived_at timestamp, content binary",
    "sealed_archives": "archive_id bigint, file_name string, arrived_at timestamp, content binary",
    "served_costs": SERVED_LONG_SCHEMA,
    "served_sales": SERVED_LONG_SCHEMA,
    "served_wide": SERVED_WIDE_SCHEMA,
    "report_specs": (
        "spec_id bigint, title string,"
        " filters array<struct<col_name string, op string, operand string>>,"
        " group_keys array<string>, with_quarters boolean, with_annual boolean"
    ),
}

# Process a backlog in bounded micro-batches, and never skip a file because of its age.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30), "maxFileAge": "36500d"}

# Below this many bytes per core, a Parquet table has too few row groups to use every core.
_BYTES_PER_CORE = 64 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged ledger from a data folder."""
    return read_table(spark, data_dir, "ledger")


def repartition_if_few_splits(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source at ``path`` has few input splits.

    A table that is large or has many files is not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    has_few_files = storage.count_files(spark, path) < num_cores
    has_few_splits = (
        has_few_files
        and storage.get_size_bytes(spark, path) < num_cores * _BYTES_PER_CORE
    )
    return df.repartition(num_cores) if has_few_splits else df


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for expensive per-row processing; see ``repartition_if_few_splits``."""
    return repartition_if_few_splits(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly added Parquet files."""
    # Spark streams a plain path only if it is a folder, but a glob can also match a single file.
    escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**STREAM_OPTIONS)
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that skips costly dictionary encoding for amounts, which rarely repeat."""
    amount_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in amount_columns}
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
