"""Checks on the staged ledger: schema, column profiles, budget rows, duplicates and spikes."""

import operator
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, sort_array

from margenta.functions.amounts import TOLERANCE, row_absolute_total
from margenta.functions.text import has_accents
from margenta.plans.facts import YEAR_TOTAL, aggregate_actuals
from margenta.schema import (
    BUDGET_COMPANY,
    COST_ACCOUNT,
    LEDGER_SCHEMA,
    LEDGER_COLUMNS,
    LINE_KEY,
    MONTH_COLUMNS,
    SALES_ACCOUNT,
    TEXT_COLUMNS,
)
from margenta.sources.tables import (
    read_ledger,
    read_repartitioned,
    create_local_df,
    table_path,
)

# Each profiling task holds the distinct values from roughly this many table cells.
_CELLS_PER_TASK = 2**21


def require_ledger_schema(staged_ledger: DataFrame) -> None:
    """Raise ``ValueError`` unless the column names and types exactly match the ledger schema."""
    expected = {(field.name, field.dataType.simpleString()) for field in LEDGER_SCHEMA}
    actual = set(staged_ledger.dtypes)
    if actual != expected:
        raise ValueError(
            f"the stage differs from the ledger schema: it lacks {sorted(expected - actual)}"
            f" and has {sorted(actual - expected)}"
        )


def validate_run(staged_ledger: DataFrame) -> DataFrame:
    """Validate the schema and return a one-row report of suspect row counts and control totals."""
    require_ledger_schema(staged_ledger)
    has_invalid_code = (
        r"negocio NOT RLIKE r'\A[0-9]{4}\z' OR linea NOT RLIKE r'\A[0-9]{3}\z'"
    )
    has_accented_text = reduce(
        operator.or_, [has_accents(col(name)) for name in TEXT_COLUMNS]
    )
    counts = staged_ledger.agg(
        expr("count(*) AS total"),
        expr(f"count_if({has_invalid_code}) AS bad_code_rows"),
        count_if(has_accented_text).alias("unclean_rows"),
        expr(f"count_if(nombre_cia = '{BUDGET_COMPANY}') AS budget_rows"),
    )
    cost_filter, sales_filter = (
        f"FILTER (WHERE nivel1 = '{account}')"
        for account in (COST_ACCOUNT, SALES_ACCOUNT)
    )
    control_totals = aggregate_actuals(staged_ledger).selectExpr(
        f"sum(marzo) {cost_filter} AS march_cost",
        f"sum(marzo) {sales_filter} AS march_sales",
        f"try_divide(100 * sum({YEAR_TOTAL}) {cost_filter}, sum({YEAR_TOTAL}) {sales_filter}) AS share_pct",
    )
    metrics = counts.unionByName(control_totals, allowMissingColumns=True)
    return metrics.selectExpr(
        *[f"coalesce(max({name}), 0) AS {name}" for name in metrics.columns]
    )


def audit_budget_filter(ledger: DataFrame) -> DataFrame:
    """Count the rows the budget filter drops and keeps, and the likely budget rows it misses."""
    is_not_budget = f"nombre_cia != '{BUDGET_COMPANY}'"
    return ledger.groupBy("ano", "nivel1").agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if(nombre_cia = '{BUDGET_COMPANY}') AS budget_rows"),
        expr("count_if(nombre_cia IS NULL) AS unknown_rows"),
        expr(f"count_if({is_not_budget}) AS kept_rows"),
        expr(
            f"count_if({is_not_budget} AND nombre_cia RLIKE '(?i){BUDGET_COMPANY}') AS suspect_rows"
        ),
    )


def _count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for column_index, column in enumerate(batch.columns):
            values, counts = column.value_counts().flatten()
            is_number = pa.types.is_floating(values.type)
            size = len(values)
            yield pa.record_batch(
                {
                    "place": pa.repeat(pa.scalar(column_index, pa.int32()), size),
                    "text": (
                        pa.nulls(size, pa.string())
                        if is_number
                        else values.cast(pa.string())
                    ),
                    "number": values if is_number else pa.nulls(size, pa.float64()),
                    "uses": counts,
                }
            )


def _count_values(df: DataFrame) -> DataFrame:
    """Return per-column value counts, including nulls, as ``(place, text, number, uses)``.

    Amounts have high cardinality, so map-side aggregation of a whole input split would hold nearly
    all its cells in memory. Pre-aggregating each batch is enough to avoid skew from common values.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, df.count() * len(df.columns) // _CELLS_PER_TASK + 1
    )
    select_exprs = [
        name if dtype == "string" else f"double({name})" for name, dtype in df.dtypes
    ]
    return (
        df.selectExpr(*select_exprs)
        .mapInArrow(
            _count_in_batches, "place int, text string, number double, uses bigint"
        )
        # groupBy normalises doubles, so partitioning on the raw number would add a second shuffle.
        .withColumn(
            "shard", expr(f"int(pmod(xxhash64(place, text, number), {num_partitions}))")
        )
        .repartitionById(num_partitions, "shard")
        .groupBy("shard", "place", "text", "number")
        .agg(expr("sum(uses) AS uses"))
        .drop("shard")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count, range and max length per text or numeric column.

    One scan counts ``(column, value)`` pairs, so a column's values are spread over all tasks. The
    rows are counted first so that the number of partitions scales with the table size.
    """
    value_counts = _count_values(df)
    # Placeholder rows keep every column in the profile when the input is empty.
    zero_counts = [(column_index, 0) for column_index in range(len(df.columns))]
    placeholders = create_local_df(
        df.sparkSession, zero_counts, "place int, uses bigint"
    )
    stats = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            expr("sum(uses) AS n_rows"),
            expr("sum(uses) FILTER (WHERE text IS NULL AND number IS NULL) AS n_null"),
            expr("count(text) + count(number) AS n_distinct"),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
            expr("max(length(text)) AS max_length"),
        )
    )
    column_names = f"array({', '.join(map(repr, df.columns))})"
    return stats.selectExpr(f"{column_names}[place] AS column_name", "* EXCEPT (place)")


def find_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Find duplicate line keys, with their row counts, net amount and whether they cancel out."""
    distinct_rows = (
        ledger.groupBy(*LEDGER_COLUMNS)
        .agg(expr("count(*) AS copies"))
        .withColumn("moves_money", row_absolute_total() > 0)
    )
    lines = distinct_rows.groupBy(*LINE_KEY).agg(
        expr("sum(copies) AS n_rows"),
        expr("count(*) AS n_distinct"),
        expr("any(moves_money) AS moves_money"),
        *[
            expr(f"coalesce(sum(copies * {month}), 0D) AS {month}")
            for month in MONTH_COLUMNS
        ],
    )
    nets_to_zero = " AND ".join(
        f"abs({month}) <= {TOLERANCE}D" for month in MONTH_COLUMNS
    )
    return lines.filter("n_rows > 1").selectExpr(
        *LINE_KEY,
        "n_rows",
        "n_distinct",
        f"{' + '.join(MONTH_COLUMNS)} AS net",
        f"moves_money AND {nets_to_zero} AS cancels",
    )


def find_spikes(ledger: DataFrame, factor: float = 5, min_months: int = 6) -> DataFrame:
    """Find months whose absolute amount exceeds ``factor`` times the next largest in the row.

    These are the likely data entry errors behind an anomalous cost share. Rows with fewer than
    ``min_months`` non-zero months are treated as one-off bookings and skipped.
    """
    amounts = ", ".join(MONTH_COLUMNS)
    abs_amounts = ", ".join(f"coalesce(abs({month}), 0D)" for month in MONTH_COLUMNS)
    return (
        ledger.selectExpr(
            *LINE_KEY, f"array({amounts}) AS amounts", f"array({abs_amounts}) AS sizes"
        )
        .withColumn("ranked", sort_array("sizes", asc=False))
        .filter(col("ranked")[0] > factor * col("ranked")[1])
        .filter(col("ranked")[min_months - 1] > 0)
        .withColumn("month_no", expr("int(array_position(sizes, ranked[0]))"))
        .selectExpr(
            *LINE_KEY,
            "month_no",
            "amounts[month_no - 1] AS amount",
            "ranked[1] AS next_largest",
        )
    )


def run_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation report for the staged ledger, read with its stored Parquet schema."""
    return validate_run(spark.read.parquet(table_path(data_dir, "ledger")))


def budget_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of the budget filter per year and top-level account."""
    return audit_budget_filter(read_ledger(spark, data_dir))


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every ledger column."""
    return profile_columns(read_repartitioned(spark, data_dir, "ledger"))


def duplicate_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger lines that occur more than once, such as exact duplicates or reversals."""
    return find_duplicate_lines(read_ledger(spark, data_dir))


def ledger_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly amounts that are far larger than the others in their ledger row."""
    return find_spikes(read_ledger(spark, data_dir))
