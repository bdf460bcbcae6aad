"""Impact analysis: preview how a ledger change would affect the reported metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.functions.amounts import TOLERANCE, share
from margenta.operators.cleaning import strip_column_accents
from margenta.operators.joins import look_up
from margenta.operators.repairs import repair_rows
from margenta.operators.versions import latest_per_key
from margenta.plans.facts import ACCOUNT_BY_SIDE, totals_by
from margenta.schema import COST_KEYS, LINE_KEY, LINE_YEAR, MONTH_COLUMNS
from margenta.sources.scratch import materialize
from margenta.sources.tables import read_ledger, read_repartitioned, read_table

_REPORTED_COLUMNS = (*COST_KEYS, "nombre_cia", *MONTH_COLUMNS)


def compare_ledgers(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = LINE_YEAR
) -> DataFrame:
    """Return cost, sales and share from two ledger snapshots for keys whose amounts differ."""
    snapshots = {"before": before, "after": after}
    before_totals, after_totals = (
        totals_by(ledger, keys).withColumnsRenamed(
            {side: f"{side}_{suffix}" for side in ACCOUNT_BY_SIDE}
        )
        for suffix, ledger in snapshots.items()
    )
    amount_columns = [
        f"{side}_{suffix}" for side in ACCOUNT_BY_SIDE for suffix in snapshots
    ]
    has_changed = " OR ".join(
        f"abs(coalesce({side}_after, 0D) - coalesce({side}_before, 0D)) > {TOLERANCE}D"
        for side in ACCOUNT_BY_SIDE
    )
    shares = {
        f"share_{suffix}": share(f"cost_{suffix}", f"sales_{suffix}")
        for suffix in snapshots
    }
    return (
        before_totals.unionByName(after_totals, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in amount_columns])
        .filter(has_changed)
        .withColumns(shares)
    )


def compute_restatement_impact(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the lines and years whose totals change after upserting the latest restatements."""
    latest = materialize(
        latest_per_key(strip_column_accents(feed)).select(*ledger.columns)
    )
    unchanged = look_up(ledger, latest.select(*LINE_KEY), LINE_KEY, "left_anti")
    return compare_ledgers(ledger, unchanged.unionByName(latest))


def compute_repair_impact(ledger: DataFrame) -> DataFrame:
    """Return the lines and years whose totals change after repairing codes and labels.

    A misspelt top-level account excludes amounts from the reports, a misspelt budget marker counts
    budget rows as actuals, and a code missing its leading zeros is grouped as a separate line.
    """
    return compare_ledgers(ledger, repair_rows(ledger.select(*_REPORTED_COLUMNS)))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the restatement feed would change each line's yearly cost, sales and share."""
    ledger = read_ledger(spark, data_dir).select("cia", "objeto", *_REPORTED_COLUMNS)
    return compute_restatement_impact(
        ledger, read_table(spark, data_dir, "ledger_feed")
    )


def repaired_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with leading zeros restored and corrupt or misspelt labels corrected."""
    return repair_rows(read_repartitioned(spark, data_dir, "ledger"))


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how code and label repairs would change each line's yearly cost, sales and share."""
    return compute_repair_impact(read_ledger(spark, data_dir))
