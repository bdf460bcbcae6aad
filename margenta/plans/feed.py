"""Reports on the restatement feed: normalized text and version history per ledger line."""

from pyspark.sql import DataFrame, SparkSession

from margenta.functions.amounts import row_total
from margenta.functions.text import replace_symbols_with_ascii
from margenta.operators.cleaning import strip_column_accents
from margenta.operators.ordering import with_distributed_window
from margenta.operators.versions import VERSION_ORDER
from margenta.schema import LINE_KEY
from margenta.sources.tables import read_table


def build_version_history(feed: DataFrame) -> DataFrame:
    """Return every version of each line with its validity interval and amount delta (SCD Type 2).

    The number of versions per line is unbounded, so the window is distributed across tasks.
    """
    versions = feed.select(
        *LINE_KEY, *VERSION_ORDER, row_total().alias("amount")
    ).distinct()
    history = with_distributed_window(
        versions, LINE_KEY, VERSION_ORDER, neighbours=["exported_at", "amount"]
    )
    return history.selectExpr(
        "change_id",
        *LINE_KEY,
        "position AS version_no",
        "exported_at AS valid_from",
        "exported_at_next AS valid_to",
        "position = group_size AS is_current",
        "amount",
        "amount - amount_previous AS delta",
    )


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every restated ledger line."""
    return build_version_history(read_table(spark, data_dir, "ledger_feed"))


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip Spanish accents and corrupt characters from every string column of the feed."""
    return strip_column_accents(read_table(spark, data_dir, "ledger_feed"))


def replace_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace symbols in the feed's notes with ASCII equivalents that report fonts can render."""
    feed = read_table(spark, data_dir, "ledger_feed")
    return feed.select(
        "change_id", replace_symbols_with_ascii(feed.variaciones).alias("plain")
    )
