"""Streaming jobs over the restatement feed.

Each job takes the feed as a streaming DataFrame, from files or from a queue, and returns the
running query. Results are independent of batching, arrival order and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, window
from pyspark.sql.streaming import StreamingQuery

from margenta.functions.amounts import row_total
from margenta.operators.cleaning import strip_column_accents
from margenta.operators.versions import VERSION_ORDER, latest_per_key
from margenta.plans.facts import aggregate_monthly_amounts, line_months
from margenta.schema import (
    BUDGET_COMPANY,
    COST_LEVELS,
    FEED_SCHEMA,
    LINE_KEY,
    LINE_YEAR,
    MONTH_COLUMNS,
    PRODUCT_LINE,
    TERRITORY,
)
from margenta.sources.scratch import materialize, new_scratch_folder, scratch_scope
from margenta.sources.tables import stream_table
from margenta.streaming.runner import (
    KeyedTable,
    deduplicate_stream,
    start,
    year_bucket_partition,
)

LATE_THRESHOLD_SECONDS = 3600

_SHARE_KEYS = ("ano", "month_no", *PRODUCT_LINE)
_SHARE_INPUT_COLUMNS = ("nombre_cia", TERRITORY, "nivel1", *COST_LEVELS, *MONTH_COLUMNS)


def clean_feed(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate changes, strip accents and append them. State holds one ID per change."""
    cleaned_df = strip_column_accents(deduplicate_stream(feed, "change_id"))
    writer = cleaned_df.writeStream.format("parquet").options(
        path=f"{target}/changes", compression="zstd"
    )
    return start(feed.sparkSession, writer, target, every)


def cleaned_changes(spark: SparkSession, target: str) -> DataFrame:
    """Read the output table of ``clean_feed``."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{target}/changes")


def open_latest_lines_table(spark: SparkSession, target: str) -> KeyedTable:
    """Open the output table of ``track_latest_lines``."""
    return KeyedTable(spark, f"{target}/lines", LINE_KEY)


def track_latest_lines(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest version and the version count of each restated line."""
    versions_df = feed.select(*LINE_KEY, *VERSION_ORDER, row_total().alias("amount"))
    latest_df = (
        deduplicate_stream(versions_df, "change_id")
        .groupBy(*LINE_KEY)
        .agg(
            F.max(struct(*VERSION_ORDER, "amount")).alias("newest"),
            expr("count(*) AS n_versions"),
        )
        .selectExpr(
            *LINE_KEY,
            "newest.change_id",
            "newest.exported_at",
            "newest.amount",
            "n_versions",
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        open_latest_lines_table(batch_df.sparkSession, target).upsert(batch_df)

    writer = latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(feed.sparkSession, writer, target, every)


def _open_shares_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(spark, f"{target}/shares", _SHARE_KEYS)


def restated_shares(spark: SparkSession, target: str) -> DataFrame:
    """Read the output of ``track_cost_share`` for lines that still have cost or sales."""
    shares_df = (
        _open_shares_table(spark, target)
        .read()
        .filter("cost IS NOT NULL OR sales IS NOT NULL")
    )
    return shares_df.selectExpr(*_SHARE_KEYS, "cost", "sales", "share")


def track_cost_share(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the monthly cost share of restated lines.

    Each batch is upserted into a table of current lines, and only the affected product lines and
    years are re-aggregated. Old amounts are never subtracted, so rounding errors do not accumulate
    and batch processing is idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        lines_table = KeyedTable(
            spark, f"{target}/lines", LINE_KEY, VERSION_ORDER, year_bucket_partition()
        )
        with scratch_scope(spark):
            updates_df = materialize(latest_per_key(batch_df))
            lines_table.upsert(updates_df)
            current_df = lines_table.read(
                among=updates_df.select(*LINE_YEAR).distinct()
            )
            # Keep excluded rows, as neither cost nor sales, to clear their line's stale result.
            actuals_account = expr(
                f"IF(nombre_cia != '{BUDGET_COMPANY}', nivel1, NULL)"
            )
            monthly_df = aggregate_monthly_amounts(
                current_df.withColumn("nivel1", actuals_account)
            )
            _open_shares_table(spark, target).upsert(line_months(monthly_df))

    dated_df = feed.filter("ano IS NOT NULL").selectExpr(
        *LINE_KEY, *VERSION_ORDER, *_SHARE_INPUT_COLUMNS
    )
    writer = strip_column_accents(dated_df).writeStream.foreachBatch(process_batch)
    return start(feed.sparkSession, writer, target, every)


def open_daily_lateness_table(spark: SparkSession, target: str) -> KeyedTable:
    """Open the output table of ``monitor_lateness``."""
    return KeyedTable(spark, f"{target}/days", ["window_start", "negocio"])


def monitor_lateness(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Count deliveries, changes and late changes per business and UTC day of export."""
    deliveries_df = feed.filter("exported_at IS NOT NULL").selectExpr(
        "change_id",
        "exported_at",
        "negocio",
        "(unix_micros(received_at) - unix_micros(exported_at)) / 1e6 AS delay",
    )
    # Emit one row per distinct change with its delay, plus one per delivery with a null delay.
    events_df = deduplicate_stream(deliveries_df, "change_id").unionByName(
        deliveries_df.drop("delay"), allowMissingColumns=True
    )
    daily_df = (
        events_df.groupBy(window("exported_at", "1 day"), "negocio")
        .agg(
            expr("count_if(delay IS NULL) AS n_deliveries"),
            expr("count(delay) AS n_changes"),
            expr(f"count_if(delay > {LATE_THRESHOLD_SECONDS}) AS n_late"),
            expr("max(delay) AS max_delay"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        open_daily_lateness_table(batch_df.sparkSession, target).upsert(batch_df)

    writer = daily_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(feed.sparkSession, writer, target, every)


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available feed and return the cleaned, deduplicated changes."""
    target = new_scratch_folder(spark, "stream")
    clean_feed(stream_table(spark, data_dir, "ledger_feed"), target).awaitTermination()
    return cleaned_changes(spark, target)


def stream_latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available feed and return the latest version of each restated line."""
    target = new_scratch_folder(spark, "stream")
    track_latest_lines(
        stream_table(spark, data_dir, "ledger_feed"), target
    ).awaitTermination()
    return open_latest_lines_table(spark, target).read()


def stream_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available feed and return the cost share of the restated lines."""
    target = new_scratch_folder(spark, "stream")
    track_cost_share(
        stream_table(spark, data_dir, "ledger_feed"), target
    ).awaitTermination()
    return restated_shares(spark, target)


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available feed and return daily volume, redelivery and lateness metrics."""
    target = new_scratch_folder(spark, "stream")
    monitor_lateness(
        stream_table(spark, data_dir, "ledger_feed"), target
    ).awaitTermination()
    return open_daily_lateness_table(spark, target).read()
