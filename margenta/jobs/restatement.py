"""Merge the restatement feed into the staged ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from margenta.operators.bloom import broadcast_filter, might_contain
from margenta.operators.cleaning import strip_column_accents
from margenta.operators.joins import can_broadcast, null_safe_join, look_up
from margenta.operators.versions import latest_per_key
from margenta.schema import LEDGER_COLUMNS, LINE_KEY
from margenta.sources.published import PublishedTable
from margenta.sources.scratch import materialize, new_scratch_folder
from margenta.sources.tables import read_ledger, read_table


def _split_restatement_candidates(
    ledger: DataFrame, restated_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into rows that are definitely not restated and candidates for the join."""
    if can_broadcast(restated_keys):
        return ledger.filter("false"), ledger
    key_hash = xxhash64(*LINE_KEY)
    is_candidate = might_contain(
        broadcast_filter(restated_keys.select(key_hash)), key_hash
    )
    return ledger.filter(~is_candidate), materialize(ledger.filter(is_candidate))


def apply_feed(ledger: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert the latest version of each restated line, replacing all its staged ledger rows.

    ``origin`` marks each row as ``kept``, ``replaced`` or ``added``. To avoid shuffling unchanged
    rows, the restated keys are broadcast, falling back to a Bloom filter if there are too many.
    """
    latest_df = materialize(latest_per_key(strip_column_accents(feed_df)))
    restated_keys = latest_df.select(*LINE_KEY)
    unaffected_df, candidates_df = _split_restatement_candidates(ledger, restated_keys)
    unchanged_df = unaffected_df.unionByName(
        look_up(candidates_df, restated_keys, LINE_KEY, "left_anti")
    ).selectExpr(*LEDGER_COLUMNS, "'kept' AS origin", "bigint(NULL) AS change_id")
    matched_keys = null_safe_join(
        candidates_df.select(*LINE_KEY).distinct(), restated_keys, LINE_KEY, "left_semi"
    )
    replaced_keys = matched_keys.withColumn("origin", lit("replaced"))
    upserts_df = null_safe_join(latest_df, replaced_keys, LINE_KEY, "left").selectExpr(
        *LEDGER_COLUMNS, "coalesce(origin, 'added') AS origin", "change_id"
    )
    return unchanged_df.unionByName(upserts_df)


def merge_feed_into_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger with all restatements applied and return the written table."""
    merged_table = PublishedTable(spark, new_scratch_folder(spark, "merged"))
    feed_df = read_table(spark, data_dir, "ledger_feed")
    merged_table.replace(apply_feed(read_ledger(spark, data_dir), feed_df))
    return merged_table.read()
