"""Dashboard model over the serving tables: periods, calendar dimension, keys and cost share.

Cost and sales rows are unioned and aggregated together. Combining the two fact tables without a
join avoids row fan-out and skew on territory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from margenta.functions.amounts import share
from margenta.functions.periods import is_month, period_date, period_key, period_text
from margenta.operators.reshape import to_long, to_wide
from margenta.schema import COSTS_TABLE, LINE_YEAR, SALES_TABLE, TERRITORY
from margenta.sources.tables import read_table

CALENDAR_KEYS = ("periodo", TERRITORY, "idperiodo")
SLICERS = (*LINE_YEAR, TERRITORY)


def _aggregate_costs_and_sales(
    costs: DataFrame, sales: DataFrame, *keys: str
) -> DataFrame:
    """Sum and count the monthly rows of each table for every key present in either."""
    combined = costs.selectExpr(
        *keys, "mes AS label", "total_mes", "true AS is_cost"
    ).unionByName(
        sales.selectExpr(*keys, "mes AS label", "total_mes", "false AS is_cost")
    )
    return (
        combined.filter(is_month("label"))
        .groupBy(*keys)
        .agg(
            expr("sum(total_mes) FILTER (WHERE is_cost) AS cost"),
            expr("sum(total_mes) FILTER (WHERE NOT is_cost) AS sales"),
            expr("count_if(is_cost) AS cost_rows"),
            expr("count_if(NOT is_cost) AS sales_rows"),
        )
    )


def with_periods(facts: DataFrame) -> DataFrame:
    """Add ``periodo`` and ``idperiodo`` to a long table; both are null for non-monthly rows."""
    return facts.withColumn("periodo", period_date()).withColumn(
        "idperiodo", period_key()
    )


def build_calendar(costs: DataFrame) -> DataFrame:
    """Return the distinct periods and territories with cost. Expects ``with_periods`` output."""
    return costs.filter("periodo IS NOT NULL").select(*CALENDAR_KEYS).distinct()


def compute_calendar_share(costs: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the cost share per calendar entry. Both inputs must come from ``with_periods``."""
    return (
        _aggregate_costs_and_sales(costs, sales, *CALENDAR_KEYS)
        .filter("periodo IS NOT NULL AND cost_rows > 0")
        .withColumn("share", share())
        .selectExpr(
            *CALENDAR_KEYS, "cost", "sales", "share", "100 * share AS share_pct"
        )
    )


def find_unmatched_sales(costs: DataFrame, sales: DataFrame) -> DataFrame:
    """Return sales for months and territories with no cost rows, which the calendar excludes."""
    keys = ("ano", "mes", TERRITORY)
    return (
        _aggregate_costs_and_sales(costs, sales, *keys)
        .filter("cost_rows = 0")
        .selectExpr(*keys, "sales_rows AS n_rows", "coalesce(sales, 0D) AS sales")
    )


def build_kpi_cube(costs: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate cost, sales and share for every combination of the dashboard's four filters.

    ``grain`` has a 1 for each filter that is set. The facts are pre-aggregated to the finest grain
    before the cube expands them into sixteen grouping sets.
    """
    grain = expr(
        f"concat({', '.join(f'string(1 - grouping({key}))' for key in SLICERS)})"
    )
    return (
        _aggregate_costs_and_sales(costs, sales, *SLICERS)
        .cube(*SLICERS)
        .agg(
            grain.alias("grain"), expr("sum(cost) AS cost"), expr("sum(sales) AS sales")
        )
        .select("grain", *SLICERS, "cost", "sales", share().alias("share"))
    )


def read_serving_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the long-format cost and sales tables from ``data_dir``."""
    return read_table(spark, data_dir, "served_costs"), read_table(
        spark, data_dir, "served_sales"
    )


def fact_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cost and sales fact with its period text, period date and calendar key."""
    costs, sales = read_serving_tables(spark, data_dir)
    facts = costs.withColumn("tabla", lit(COSTS_TABLE)).unionByName(
        sales.withColumn("tabla", lit(SALES_TABLE))
    )
    return with_periods(facts).select(
        "tabla",
        "id",
        period_text().alias("period_text"),
        "periodo",
        "idperiodo",
        "total_mes",
    )


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension: each period and territory that has cost, with its key."""
    return build_calendar(with_periods(read_table(spark, data_dir, "served_costs")))


def sales_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales missing from the dashboard because its calendar is built from cost only."""
    return find_unmatched_sales(*read_serving_tables(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard KPIs for every filter combination."""
    return build_kpi_cube(*read_serving_tables(spark, data_dir))


def unpivot_served_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide serving table to long format for reporting tools."""
    return to_long(read_table(spark, data_dir, "served_wide"))


def pivot_served_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long sales table to one column per month."""
    return to_wide(read_table(spark, data_dir, "served_sales"), SLICERS)
