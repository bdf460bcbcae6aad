"""Label consistency checks: spelling variants and accounts with multiple parents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from margenta.functions.text import normalize_label, without_accents
from margenta.operators.joins import with_group_totals
from margenta.schema import LABEL_COLUMNS, LEVELS
from margenta.sources.scratch import materialize
from margenta.sources.tables import read_ledger, read_table


def find_label_variants(df: DataFrame) -> DataFrame:
    """Find labels with multiple spellings and count the variants left after accent folding.

    Rows are counted per spelling first, so the text functions run once per distinct value.
    """
    spellings = (
        df.unpivot([], list(LABEL_COLUMNS), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(expr("count(*) AS uses"))
        .withColumn("normal", normalize_label(col("spelling")))
        .withColumn("folded", without_accents(col("spelling")))
    )
    return (
        spellings.groupBy("column_name", "normal")
        .agg(
            expr("count(*) AS n_variants"),
            expr("count(DISTINCT folded) AS n_after_folding"),
            expr("sum(uses) AS n_rows"),
            expr("min_by(spelling, struct(-uses, spelling)) AS commonest"),
        )
        .filter("n_variants > 1")
    )


def find_hierarchy_conflicts(ledger: DataFrame) -> DataFrame:
    """Find accounts with multiple parents, with the row count and year range for each parent."""
    paths = ledger.groupBy(*LEVELS).agg(
        expr("count(*) AS n_rows"),
        expr("min(ano) AS first_year"),
        expr("max(ano) AS last_year"),
    )
    stack_args = ", ".join(
        f"{i + 1}, {LEVELS[i]}, coalesce({', '.join(reversed(LEVELS[:i]))})"
        for i in range(1, len(LEVELS))
    )
    edges = materialize(
        paths.selectExpr(
            f"stack({len(LEVELS) - 1}, {stack_args}) AS (depth, label, parent)", "*"
        )
        .filter("label IS NOT NULL AND parent IS NOT NULL")
        .groupBy("depth", "label", "parent")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("min(first_year) AS first_year"),
            expr("max(last_year) AS last_year"),
        )
    )
    parent_count = expr("count(*) AS parents")
    edges_with_counts = with_group_totals(
        edges, ["depth", "label"], ["parent"], parent_count
    )
    return edges_with_counts.filter("parents > 1").drop("parents")


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels with multiple spellings in the restatement feed."""
    return find_label_variants(read_table(spark, data_dir, "ledger_feed"))


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that appear under multiple parents, e.g. after a reclassification."""
    return find_hierarchy_conflicts(read_ledger(spark, data_dir))
