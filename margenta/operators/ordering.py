"""Distributed row numbers, ranks, running totals and lag/lead for data too large for one task.

Rows are range-partitioned on the sort keys, so even heavily skewed groups are spread across tasks.
Partitions are materialized to shared storage before use, because resampling after executor loss
could change their boundaries. Similarly, callers must materialize floating-point sums before
sorting by them: a recomputed sum could fall into a different partition.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
)

from margenta.operators.joins import null_safe_join
from margenta.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with a ``position`` column numbered from 1 to ``size``."""

    rows: DataFrame
    size: int


def number_rows(df: DataFrame, order_by: Sequence[str | Column]) -> NumberedRows:
    """Assign consecutive 1-based row numbers in sort order, collecting only partition sizes."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slot", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_slot, {_ROW_BITS}))"
    sizes = dict(partitioned_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = [1]
    for partition_id in range(max(sizes, default=0)):
        offsets.append(offsets[-1] + sizes.get(partition_id, 0))
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    position_sql = f"{offset_sql} + (_slot & {2**_ROW_BITS - 1}) AS position"
    return NumberedRows(
        partitioned_df.selectExpr(position_sql, "* EXCEPT (_slot)"), sum(sizes.values())
    )


def repartition_by_position(numbered: NumberedRows, max_rows: int) -> NumberedRows:
    """Split into partitions of at most ``max_rows`` consecutive rows, unless all rows fit in one.

    Spark otherwise splits stored data by compressed size, which is a poor proxy for row count.
    """
    df, num_rows = numbered
    if num_rows <= max_rows:
        return numbered
    partition_id = expr(f"int((position - 1) div {max_rows})")
    return NumberedRows(
        df.repartitionById((num_rows - 1) // max_rows + 1, partition_id), num_rows
    )


def with_distributed_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    running: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute window functions per group without requiring a group to fit in one task.

    Adds ``position`` (1-based rank, equal for ties) and ``group_size``. For each column ``c`` in
    ``running``, adds ``c_before`` (the sum over preceding rows) and ``c_total``. For each column
    in ``neighbours``, adds ``c_previous`` (lag) and ``c_next`` (lead); these require ``order_by``
    to be column names that define an ascending order with no ties.

    Windows are evaluated within each range partition. Groups that span partitions are then
    adjusted using one summary row per partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    window_keys = ["_range", *group_by]
    window = Window.partitionBy(*window_keys)
    ordered_window = window.orderBy(*order_by)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = {
        "position": rank().over(ordered_window),
        "group_size": count("*").over(window),
    }
    global_sql = {
        "position": "position + coalesce(_rows_before, 0L)",
        "group_size": "coalesce(_rows_total, group_size)",
    }
    for name in running:
        local_cols[f"{name}_before"] = F.sum(name).over(preceding_window)
        local_cols[f"{name}_total"] = F.sum(name).over(window)
        global_sql[f"{name}_before"] = (
            f"coalesce({name}_before, 0) + coalesce(_{name}_before, 0)"
        )
        global_sql[f"{name}_total"] = f"coalesce(_{name}_total, {name}_total)"
    for name in neighbours:
        local_cols[f"{name}_previous"] = lag(name).over(ordered_window)
        local_cols[f"{name}_next"] = lead(name).over(ordered_window)
        global_sql[f"{name}_previous"] = (
            f"IF(position = 1, _{name}_previous, {name}_previous)"
        )
        global_sql[f"{name}_next"] = (
            f"IF(position = group_size, _{name}_next, {name}_next)"
        )

    # Only a partition's first and last groups can cross a boundary, so the broadcast has at most
    # two rows per partition.
    carryover_df = broadcast(
        _compute_partition_carryover(
            partitioned_df, group_by, order_by, running, neighbours
        )
    )
    return (
        null_safe_join(
            partitioned_df.withColumns(local_cols), carryover_df, window_keys, "left"
        )
        .withColumns({name: expr(sql) for name, sql in global_sql.items()})
        .select(*df.columns, *global_sql)
    )


def _compute_partition_carryover(
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    running: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    """Compute per-partition offsets, totals and lag/lead values for groups that span partitions."""
    window = Window.partitionBy(*group_by)
    ordered_window = window.orderBy("_range")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    agg_exprs = [count("*").alias("_rows")]
    carryover_cols = {
        "_rows_before": F.sum("_rows").over(preceding_window),
        "_rows_total": F.sum("_rows").over(window),
    }
    for name in running:
        agg_exprs.append(F.sum(name).alias(f"_{name}_sum"))
        carryover_cols[f"_{name}_before"] = F.sum(f"_{name}_sum").over(preceding_window)
        carryover_cols[f"_{name}_total"] = F.sum(f"_{name}_sum").over(window)
    for name in neighbours:
        agg_exprs.append(min_by(name, struct(*order_by)).alias(f"_{name}_first"))
        agg_exprs.append(max_by(name, struct(*order_by)).alias(f"_{name}_last"))
        carryover_cols[f"_{name}_previous"] = lag(f"_{name}_last").over(ordered_window)
        carryover_cols[f"_{name}_next"] = lead(f"_{name}_first").over(ordered_window)
    summary_df = partitioned_df.groupBy("_range", *group_by).agg(*agg_exprs)
    return summary_df.withColumns(carryover_cols).filter("_rows < _rows_total")
