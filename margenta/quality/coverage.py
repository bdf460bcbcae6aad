"""Coverage checks for years in which a product line has no meaningful cost share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lag

from margenta.plans.facts import line_window, totals_by
from margenta.schema import LINE_YEAR, PRODUCT_LINE
from margenta.sources.tables import read_ledger


def find_coverage_gaps(ledger: DataFrame) -> DataFrame:
    """Find each line's ``no_sales``, ``no_cost`` and ``zero_sales`` years and ``absent`` ranges.

    Dashboards show the first three as a zero or blank share, which can be mistaken for a good
    result. Missing years are ``absent`` only if the line has rows before and after them. The
    window operates on one row per year.
    """
    gap_type = """CASE WHEN sales IS NULL THEN 'no_sales' WHEN cost IS NULL THEN 'no_cost'
                    WHEN sales = 0 THEN 'zero_sales' END"""
    current_year_gap = f"{gap_type}, ano, ano"
    missing_years_gap = (
        "IF(previous + 1 < ano, 'absent', NULL), previous + 1, try_subtract(ano, 1)"
    )
    return (
        totals_by(ledger, LINE_YEAR)
        .withColumn("previous", lag("ano").over(line_window().orderBy("ano")))
        .selectExpr(
            *PRODUCT_LINE,
            f"stack(2, {current_year_gap}, {missing_years_gap}) AS (gap, first_year, last_year)",
        )
        .filter("gap IS NOT NULL")
    )


def line_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years for which a product line lacks cost, sales or both."""
    return find_coverage_gaps(read_ledger(spark, data_dir))
