"""Maintain long-format serving tables across reruns: deduplication, upsert and yearly reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from margenta.functions.amounts import signed_total
from margenta.jobs.loading import (
    conform_to_schema,
    last_id,
    number_long_rows,
    unpivot_and_number_months,
    validate_periods_not_null,
    with_ids,
    create_working_store,
)
from margenta.operators.joins import null_safe_join, look_up
from margenta.plans.ledger_reports import monthly_costs, monthly_sales
from margenta.schema import COSTS_TABLE, FIGURE_KEYS, SALES_TABLE, SERVED_LONG_SCHEMA
from margenta.sources.published import PublishedTable
from margenta.sources.scratch import materialize, scratch_scope
from margenta.sources.tables import read_ledger


def deduplicate_table(table: PublishedTable) -> DataFrame:
    """Deduplicate a table on ``FIGURE_KEYS``, keeping the most recently loaded row per key.

    Returns the deduplicated rows, with each key's original row count in ``copies``.
    """
    deduplicated_df = materialize(
        table.read()
        .groupBy(*FIGURE_KEYS)
        .agg(
            expr("max(id) AS id"),
            expr("max_by(total_mes, id) AS total_mes"),
            expr("count(*) AS copies"),
        )
        .selectExpr(*SERVED_LONG_SCHEMA.names, "copies")
    )
    table.replace(deduplicated_df.drop("copies"))
    return deduplicated_df


def upsert_long(table: PublishedTable, source_df: DataFrame) -> DataFrame:
    """Upsert a long-format result, unique on ``FIGURE_KEYS``, so that reruns add no duplicates.

    A matched key keeps its lowest id, takes the source amount and has its duplicates removed. Only
    the year partitions in ``source_df`` are rewritten. Returns the table with each row's ``action``.
    """
    table.create(SERVED_LONG_SCHEMA)
    target_df = table.read()
    id_offset = last_id(table)
    min_ids_df = target_df.groupBy(*FIGURE_KEYS).agg(expr("min(id) AS id"))
    joined_df = materialize(
        null_safe_join(
            conform_to_schema(source_df, SERVED_LONG_SCHEMA),
            min_ids_df,
            FIGURE_KEYS,
            "left",
        )
    )
    validate_periods_not_null(joined_df)
    years = [row.ano for row in joined_df.select("ano").distinct().collect()]

    updates_df = joined_df.filter("id IS NOT NULL")
    inserts = number_long_rows(joined_df.filter("id IS NULL"))
    affected_df = target_df.filter(col("ano").isin(years))
    unchanged_df = look_up(
        affected_df, updates_df.select(*FIGURE_KEYS), FIGURE_KEYS, "left_anti"
    )
    merged_df = unchanged_df.unionByName(updates_df).unionByName(
        with_ids(inserts, id_offset)
    )
    table.replace_partitions(merged_df, years, last_id=id_offset + inserts.size)

    action_expr = f"CASE WHEN updated THEN 'updated' WHEN id > {id_offset}L THEN 'inserted' ELSE 'kept' END"
    return (
        table.read()
        .join(updates_df.selectExpr("id", "true AS updated"), "id", "left")
        .selectExpr(*SERVED_LONG_SCHEMA.names, f"{action_expr} AS action")
    )


def _replace_year(table: PublishedTable, groups: DataFrame, year: int) -> int:
    with scratch_scope(table.spark):
        numbered = unpivot_and_number_months(groups.filter(col("ano") == year))
        id_offset = last_id(table)
        table.replace_partitions(
            with_ids(numbered, id_offset), [year], last_id=id_offset + numbered.size
        )
    return numbered.size


def reload_cost_year(table: PublishedTable, ledger: DataFrame, year: int) -> int:
    """Reload one year of a long-format cost table from the ledger; return the inserted count."""
    return _replace_year(table, monthly_costs(ledger, long=False), year)


def reload_sales_year(table: PublishedTable, ledger: DataFrame, year: int) -> int:
    """Reload one year of a long-format sales table from the ledger; return the inserted count."""
    return _replace_year(table, monthly_sales(ledger, long=False), year)


def dedupe_served_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format cost table after removing duplicates caused by reruns."""
    return deduplicate_table(
        create_working_store(spark, data_dir, COSTS_TABLE).table(COSTS_TABLE)
    )


def upsert_served_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly sales from the ledger into the long-format sales table and return it."""
    table = create_working_store(spark, data_dir, SALES_TABLE).table(SALES_TABLE)
    return upsert_long(
        table, monthly_sales(read_ledger(spark, data_dir).filter("ano IS NOT NULL"))
    )


def replace_served_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the latest fiscal year of the long-format cost table and return totals per period."""
    table = create_working_store(spark, data_dir, COSTS_TABLE).table(COSTS_TABLE)
    ledger = read_ledger(spark, data_dir)
    latest_year = ledger.selectExpr("max(ano)").first()[0]
    if latest_year is not None:
        reload_cost_year(table, ledger, latest_year)
    return (
        table.read()
        .groupBy("ano", "mes")
        .agg(expr("count(*) AS n_rows"), signed_total("total_mes").alias("total"))
        .withColumn("replaced", col("ano").eqNullSafe(latest_year))
    )
