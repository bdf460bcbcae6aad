"""Joins that handle null and skewed join keys.

Adaptive query execution (AQE) broadcasts small inputs and splits large partitions. However, it
uses compressed sizes, so it can miss skew from duplicate rows, which compress very well. Joins
exposed to such data handle the skew explicitly.
"""

import posixpath
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    expr,
    lit,
    pmod,
    xxhash64,
)

from margenta.sources import storage
from margenta.sources.scratch import materialize

# Salt buckets per group: one for each bit of a bigint bitmask.
NUM_SALT_BUCKETS = 64
# A key is hot if it has more rows than an average shuffle partition, with the partition count
# clamped to these bounds. There are always fewer hot keys than partitions.
_FEWEST_PARTITIONS, _MOST_PARTITIONS = 100, 2000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame's files fit within the auto-broadcast threshold."""
    spark = df.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", threshold.strip().lower()
    ).groups()
    input_dirs = {unquote(posixpath.dirname(file)) for file in df.inputFiles()}
    size_bytes = sum(
        storage.get_size_bytes(spark, input_dir) for input_dir in input_dirs
    )
    return size_bytes <= int(number) * 1024 ** "bkmgt".index(unit)


def _find_skewed_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return key hashes whose approximate count exceeds the average rows per partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max(num_partitions, _FEWEST_PARTITIONS), _MOST_PARTITIONS)
    sketch = call_function("approx_top_k", key_hash, lit(num_partitions))
    top_hashes, num_rows = df.agg(sketch, F.count("*")).first()
    return [
        value
        for value, count in top_hashes
        if count > max(1, num_rows / num_partitions)
    ]


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply ``null_safe_join`` against a materialized lookup table with few rows per key.

    The planner broadcasts small lookup tables. For larger ones, a top-k sketch detects hot keys,
    and only their lookup rows are broadcast, so input rows with hot keys are not shuffled.
    """
    if can_broadcast(lookup_df):
        return null_safe_join(df, lookup_df, keys, how)
    key_hash = xxhash64(*keys)
    hot_hashes = _find_skewed_hashes(df, key_hash)
    if not hot_hashes:
        return null_safe_join(df, lookup_df, keys, how)
    is_hot = key_hash.isin(hot_hashes)
    hot_df = null_safe_join(
        df.filter(is_hot), broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return hot_df.unionByName(null_safe_join(df.filter(~is_hot), lookup_df, keys, how))


def tiled_skew_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 4096
) -> DataFrame:
    """Inner join two materialized DataFrames whose join key may be skewed on both sides.

    On each side, rows with a skewed key are salted into buckets of about ``tile_rows`` rows. Each
    pair of left and right buckets (a tile) gets its own join key.
    """
    keys_df = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    bucket_counts = keys_df.groupBy(key).agg(
        expr(f"ceil(count_if(is_left) / {tile_rows}) AS _n_left"),
        expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS _n_right"),
    )
    skewed_keys_df = materialize(bucket_counts.filter("_n_left * _n_right > 1"))

    def salt_and_replicate(df: DataFrame, side: str, other: str) -> DataFrame:
        return (
            look_up(df, skewed_keys_df, [key], "left")
            .withColumn(
                f"_{side}", pmod(F.hash(*df.columns), coalesce(f"_n_{side}", lit(1)))
            )
            .withColumn(
                f"_{other}", expr(f"explode(sequence(0, coalesce(_n_{other}, 1) - 1))")
            )
            .drop("_n_left", "_n_right")
        )

    salt_cols = ["_left", "_right"]
    joined_df = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left"), [key, *salt_cols]
    )
    return joined_df.drop(*salt_cols)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would run each group in one task.

    Rows are salted on ``salt_by``, the columns that identify a row within its group. Aggregates
    are replicated only to non-empty salt buckets, so the copies never outnumber the group's rows.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_by), lit(NUM_SALT_BUCKETS)))
    totals_df = (
        salted_df.groupBy(*keys)
        .agg(expr("bit_or(shiftleft(1L, _salt)) AS _occupied"), *agg_exprs)
        .withColumn("_salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))"))
        .filter("bit_get(_occupied, _salt) = 1")
    )
    return null_safe_join(salted_df, totals_df, [*keys, "_salt"]).drop(
        "_salt", "_occupied"
    )
