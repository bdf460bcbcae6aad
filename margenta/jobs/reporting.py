"""Reporting jobs on the serving store: BI model refresh, ad hoc SQL and table inventory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from margenta.functions.amounts import share
from margenta.functions.periods import MONTH_LIST
from margenta.jobs.loading import SEED_TABLES, create_working_store
from margenta.plans.dashboard import (
    build_calendar,
    compute_calendar_share,
    read_serving_tables,
    with_periods,
)
from margenta.plans.facts import ACCOUNT_BY_SIDE
from margenta.schema import COSTS_TABLE, SALES_TABLE, WIDE_TABLE
from margenta.session import run_concurrently
from margenta.sources.published import PublishedTable, held_back
from margenta.sources.scratch import new_scratch_folder
from margenta.sources.serving import ServingStore
from margenta.sources.tables import read_table

CALENDAR_TABLE = "calendario"

LOSS_MAKING_LINES = f"""
SELECT ano, negocio, linea,
       coalesce(sum(spent), 0) AS cost,
       coalesce(sum(sold), 0) AS sales,
       coalesce(sum(spent), 0) - coalesce(sum(sold), 0) AS loss
FROM (
    SELECT ano, negocio, linea, mes, total_mes AS spent, NULL AS sold FROM {COSTS_TABLE}
    UNION ALL
    SELECT ano, negocio, linea, mes, NULL, total_mes FROM {SALES_TABLE}
)
WHERE mes IN ({MONTH_LIST})
GROUP BY ano, negocio, linea
HAVING cost > sales
"""


def refresh_model(
    costs_df: DataFrame, sales_df: DataFrame, target_dir: str
) -> DataFrame:
    """Rebuild the calendar and both fact tables in ``target_dir``; return the cost-to-sales ratio.

    The three tables are published together, so an interrupted refresh leaves the old model intact.
    """
    spark = costs_df.sparkSession
    costs_df, sales_df = (
        with_periods(df).filter("periodo IS NOT NULL") for df in (costs_df, sales_df)
    )
    model = {
        COSTS_TABLE: costs_df,
        SALES_TABLE: sales_df,
        CALENDAR_TABLE: build_calendar(costs_df),
    }
    with held_back() as pending:
        tables = {
            name: PublishedTable(spark, f"{target_dir}/{name}", (), pending)
            for name in model
        }
        run_concurrently(
            spark, *[partial(tables[name].replace, model[name]) for name in model]
        )
    return compute_calendar_share(
        tables[COSTS_TABLE].read(), tables[SALES_TABLE].read()
    )


def yearly_report(spark: SparkSession, database: str) -> DataFrame:
    """Return counts of monthly rows, cost, sales and share per year from a store's catalog views."""
    # Resolve both views in one statement so that a load cannot commit between the two lookups.
    facts_df = spark.sql(
        f"SELECT ano, mes, total_mes, 'cost' AS side FROM {database}.{COSTS_TABLE}"
        f" UNION ALL SELECT ano, mes, total_mes, 'sales' FROM {database}.{SALES_TABLE}"
    )
    count_exprs = [
        f"count_if(side = '{side}') AS {side}_rows" for side in ACCOUNT_BY_SIDE
    ]
    total_exprs = [
        f"coalesce(sum(IF(side = '{side}', total_mes, 0)), 0) AS {side}"
        for side in ACCOUNT_BY_SIDE
    ]
    yearly_df = (
        facts_df.filter(f"mes IN ({MONTH_LIST})")
        .groupBy("ano")
        .agg(*map(expr, count_exprs + total_exprs))
    )
    return yearly_df.withColumn("share", share())


def bi_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reporting model and return the cost-to-sales ratio per territory and period."""
    return refresh_model(
        *read_serving_tables(spark, data_dir), new_scratch_folder(spark, "model")
    )


def served_sql(
    spark: SparkSession, data_dir: str, query: str = LOSS_MAKING_LINES
) -> DataFrame:
    """Run a SQL query on the long-format tables. The default query finds loss-making lines."""
    return create_working_store(spark, data_dir, COSTS_TABLE, SALES_TABLE).sql(query)


def served_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three serving tables and list them before and after dropping the wide table."""
    store = ServingStore(spark, new_scratch_folder(spark, "serving"))
    copy_tasks = [
        partial(store.table(name).replace, read_table(spark, data_dir, seed_table))
        for name, seed_table in SEED_TABLES.items()
    ]
    run_concurrently(spark, *copy_tasks)
    before_df = store.inventory().selectExpr("'before' AS phase", "*")
    # Dropping is idempotent, so the retry is a no-op.
    store.drop(WIDE_TABLE)
    store.drop(WIDE_TABLE)
    return before_df.unionByName(store.inventory().selectExpr("'after' AS phase", "*"))
