"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from margenta.session import set_defaults
from margenta.sources import storage
from margenta.sources.tables import parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# By default, a finished step's shuffle files remain until the JVM garbage-collects its plan.
_STEPWISE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_session_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the temp folder."""
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _get_session_folder(spark: SparkSession) -> str:
    checkpoint_folder = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
    if cache_key not in _session_folders:
        _session_folders[cache_key] = storage.new_session_folder(
            spark, checkpoint_folder, "margenta"
        )
    return _session_folders[cache_key]


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    return storage.unique_folder_path(
        _scope_folder.get() or _get_session_folder(spark), prefix
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running jobs do not accumulate them."""
    folder = new_scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        storage.discard(spark, folder)


def _write_and_read_parquet(df: DataFrame, folder: str) -> DataFrame:
    parquet_writer(df).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to scratch space as Parquet and reading it back.

    This truncates the lineage, freezes nondeterministic values, survives executor loss, and gives
    the optimizer accurate size statistics for downstream joins.
    """
    return _write_and_read_parquet(df, new_scratch_folder(df.sparkSession, "rows"))


def materialize_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"count_if({condition}) AS rows"))
    )
    return materialized_df, observation.get["rows"]


def materialize_scoped(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data.

    Shuffle files are also cleaned up after each step, unless the session configures otherwise.
    """
    folder = new_scratch_folder(spark, "rows")
    applied_settings = set_defaults(spark, _STEPWISE_SETTINGS)
    try:
        with scratch_scope(spark):
            return _write_and_read_parquet(compute(), folder)
    finally:
        for key in applied_settings:
            spark.conf.unset(key)
