"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from margenta.schema import LINE_KEY

# Order restatements by export time (nulls are oldest), breaking ties by message ID.
VERSION_ORDER = ("exported_at", "change_id")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``, treating nulls as oldest.

    Map-side partial aggregation means that even a key with millions of versions shuffles only
    one row per task.
    """
    values_sql = ", ".join(column for column in df.columns if column not in keys)
    latest = expr(
        f"max_by(struct({values_sql}), struct({', '.join(order_by)})) AS latest"
    )
    output_cols = [
        column if column in keys else f"latest.{column}" for column in df.columns
    ]
    return df.groupBy(*keys).agg(latest).selectExpr(*output_cols)
