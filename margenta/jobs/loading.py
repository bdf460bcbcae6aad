"""Append results to serving tables with consecutive ids.

Loads are atomic. Rows are numbered and validated before the write, and become visible to readers
only after all of them have been written.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from margenta.functions.periods import label_order
from margenta.operators.filters import ACTUAL_COST, ACTUAL_SALES, filter_rows
from margenta.operators.ledger_query import query_ledger
from margenta.operators.ordering import (
    NumberedRows,
    repartition_by_position,
    number_rows,
)
from margenta.operators.reshape import to_long
from margenta.plans.ledger_reports import monthly_costs, monthly_sales
from margenta.schema import (
    COST_KEYS,
    COSTS_TABLE,
    FIGURE_KEYS,
    MONTHS,
    SALES_TABLE,
    SERVED_LONG_SCHEMA,
    SERVED_WIDE_SCHEMA,
    WIDE_TABLE,
)
from margenta.sources.published import PublishedTable, TableVersion
from margenta.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_folder,
    scratch_scope,
)
from margenta.sources.serving import ServingStore
from margenta.sources.tables import (
    TABLE_SCHEMAS,
    read_ledger,
    create_local_df,
    table_path,
)

log = logging.getLogger(__name__)

# Maps each serving table to the input table that holds its previous loads.
SEED_TABLES = {
    COSTS_TABLE: "served_costs",
    SALES_TABLE: "served_sales",
    WIDE_TABLE: "served_wide",
}

# Each write task sorts all its rows by year before writing, at a few hundred bytes per row.
_ROWS_PER_WRITER = 2**19


@dataclass(frozen=True)
class LoadReport:
    """Counts of rows inserted by a load and of ledger rows quarantined for a null year."""

    table: str
    inserted: int
    set_aside: int


class NotNullError(ValueError):
    """Raised when a load is rejected because some rows have a null year or month."""

    def __init__(self, offered: int, violations: int) -> None:
        super().__init__(
            f"{violations} of {offered} rows have no year or month; none was loaded"
        )
        self.offered = offered
        self.violations = violations


def validate_periods_not_null(rows: DataFrame) -> None:
    """Raise ``NotNullError`` if ``ano`` or, when present, ``mes`` contains nulls."""
    null_condition = " OR ".join(
        f"{name} IS NULL" for name in ("ano", "mes") if name in rows.columns
    )
    if not rows.filter(null_condition).isEmpty():
        raise NotNullError(
            *rows.selectExpr("count(*)", f"count_if({null_condition})").first()
        )


def last_id(table: PublishedTable) -> int:
    """Return the highest id ever assigned in the table, or 0 for a new table."""
    if "last_id" in table.version.notes:
        return table.version.notes["last_id"]
    return (
        table.read().selectExpr("coalesce(max(id), 0)").first()[0]
        if table.exists()
        else 0
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast ``columns`` (default: all but ``id``), filling missing ones with null."""
    existing_columns = {column.lower() for column in rows.columns}
    return rows.selectExpr(
        *[
            f"CAST({name if name in existing_columns else 'NULL'} AS {schema[name].dataType.simpleString()})"
            f" AS {name}"
            for name in columns or schema.names[1:]
        ]
    )


def number_long_rows(rows: DataFrame) -> NumberedRows:
    """Assign row numbers to a long-format result, ordered by month and then by key."""
    sort_keys = [label_order(), *FIGURE_KEYS, "total_mes"]
    return repartition_by_position(
        number_rows(conform_to_schema(rows, SERVED_LONG_SCHEMA), sort_keys),
        _ROWS_PER_WRITER,
    )


def unpivot_and_number_months(groups: DataFrame) -> NumberedRows:
    """Unpivot the month columns and number the rows as ``number_long_rows`` does.

    Only the groups are sorted (1/12 of the output rows); row numbers are then offset by month.
    """
    numbered = number_rows(
        conform_to_schema(groups, SERVED_WIDE_SCHEMA, (*COST_KEYS, *MONTHS)), COST_KEYS
    )
    ranked_df, group_count = repartition_by_position(
        numbered, _ROWS_PER_WRITER // len(MONTHS)
    )
    position = col("position") + (label_order() - 1) * group_count
    return NumberedRows(
        to_long(ranked_df).withColumn("position", position), group_count * len(MONTHS)
    )


def with_ids(numbered: NumberedRows, id_offset: int) -> DataFrame:
    """Replace ``position`` with an ``id`` column starting at ``id_offset + 1``."""
    return numbered.rows.selectExpr(
        f"position + {id_offset}L AS id", "* EXCEPT (position)"
    )


def append_numbered(
    table: PublishedTable, numbered: NumberedRows, overwrite: bool = False
) -> int:
    """Append rows with the next ids, creating the table if needed. Return the inserted row count.

    With ``overwrite``, existing rows are replaced atomically and their ids are not reused.
    """
    validate_periods_not_null(numbered.rows)
    id_offset = last_id(table)
    write_fn = table.replace if overwrite else table.append
    write_fn(with_ids(numbered, id_offset), last_id=id_offset + numbered.size)
    return numbered.size


def append_long(table: PublishedTable, rows: DataFrame, overwrite: bool = False) -> int:
    """Append a long-format result, filling missing key columns with null."""
    with scratch_scope(table.spark):
        return append_numbered(table, number_long_rows(materialize(rows)), overwrite)


def append_months(
    table: PublishedTable, groups: DataFrame, overwrite: bool = False
) -> int:
    """Unpivot and append a result with one column per month. Cheaper than ``append_long``."""
    with scratch_scope(table.spark):
        return append_numbered(table, unpivot_and_number_months(groups), overwrite)


def append_wide(table: PublishedTable, rows: DataFrame, overwrite: bool = False) -> int:
    """Append a wide-format result. All key and amount columns are required."""
    existing_columns = {column.lower() for column in rows.columns}
    if missing_columns := [
        name for name in SERVED_WIDE_SCHEMA.names[1:] if name not in existing_columns
    ]:
        raise ValueError(f"a wide load needs the columns {missing_columns}")
    with scratch_scope(table.spark):
        numbered = number_rows(conform_to_schema(rows, SERVED_WIDE_SCHEMA), COST_KEYS)
        return append_numbered(
            table, repartition_by_position(numbered, _ROWS_PER_WRITER), overwrite
        )


def _write_and_count(
    table: PublishedTable, rows: DataFrame
) -> tuple[TableVersion, int]:
    observation = Observation()
    version = table.write(
        rows.hint("rebalance").observe(observation, expr("count(*) AS rows"))
    )
    return version, observation.get["rows"]


def _load(
    rows: DataFrame,
    result_df: DataFrame,
    append_fn: Callable,
    store: ServingStore,
    name: str,
) -> LoadReport:
    """Append the result rows that have a year, then quarantine null-year source rows for repair.

    The ledger is rescanned for those rows only if the result contains a null year.
    """
    quarantine = store.set_aside(name)
    quarantine_version = TableVersion(0, rows.schema.jsonValue())
    quarantined_count = 0
    with scratch_scope(store.spark):
        result_df, null_year_count = materialize_with_count(result_df, "ano IS NULL")
        if null_year_count:
            quarantine_version, quarantined_count = _write_and_count(
                quarantine, rows.filter("ano IS NULL")
            )
        inserted_count = append_fn(
            store.table(name), result_df.filter("ano IS NOT NULL")
        )
    quarantine.publish(quarantine_version)
    log.info(
        "%s: %d rows inserted, %d set aside", name, inserted_count, quarantined_count
    )
    return LoadReport(name, inserted_count, quarantined_count)


def load_costs(
    ledger: DataFrame,
    store: ServingStore,
    name: str = COSTS_TABLE,
    overwrite: bool = False,
) -> LoadReport:
    """Append monthly actual costs by account level to a long-format table."""
    append_fn = partial(append_months, overwrite=overwrite)
    result_df = monthly_costs(ledger, long=False)
    return _load(filter_rows(ledger, ACTUAL_COST), result_df, append_fn, store, name)


def load_sales(
    ledger: DataFrame,
    store: ServingStore,
    name: str = SALES_TABLE,
    overwrite: bool = False,
) -> LoadReport:
    """Append monthly actual sales to a long-format table."""
    append_fn = partial(append_months, overwrite=overwrite)
    result_df = monthly_sales(ledger, long=False)
    return _load(filter_rows(ledger, ACTUAL_SALES), result_df, append_fn, store, name)


def load_wide_costs(
    ledger: DataFrame,
    store: ServingStore,
    name: str = WIDE_TABLE,
    overwrite: bool = False,
) -> LoadReport:
    """Append actual costs with monthly, quarterly and annual columns to a wide-format table."""
    append_fn = partial(append_wide, overwrite=overwrite)
    result_df = query_ledger(ledger, ACTUAL_COST, COST_KEYS)
    return _load(filter_rows(ledger, ACTUAL_COST), result_df, append_fn, store, name)


def create_working_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> ServingStore:
    """Create a scratch serving store, seeding the named tables from ``data_dir``."""
    store = ServingStore(spark, new_scratch_folder(spark, "serving"))
    for name in table_names:
        seed_table = SEED_TABLES[name]
        store.table(name).adopt(
            table_path(data_dir, seed_table), TABLE_SCHEMAS[seed_table]
        )
    return store


def load_costs_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a load to the long-format cost table and return the updated table."""
    store = create_working_store(spark, data_dir, COSTS_TABLE)
    load_costs(read_ledger(spark, data_dir), store)
    return store.table(COSTS_TABLE).read()


def load_sales_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a load to the long-format sales table and return the updated table."""
    store = create_working_store(spark, data_dir, SALES_TABLE)
    load_sales(read_ledger(spark, data_dir), store)
    return store.table(SALES_TABLE).read()


def load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a load to the wide-format cost table and return the updated table."""
    store = create_working_store(spark, data_dir, WIDE_TABLE)
    load_wide_costs(read_ledger(spark, data_dir), store)
    return store.table(WIDE_TABLE).read()


def load_not_null_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt the cost load with and then without null-year groups, and report each outcome."""
    table = create_working_store(spark, data_dir, COSTS_TABLE).table(COSTS_TABLE)
    groups = monthly_costs(read_ledger(spark, data_dir), long=False)
    attempts = []
    for attempt, input_df in enumerate([groups, groups.filter("ano IS NOT NULL")], 1):
        try:
            input_count, violation_count = append_months(table, input_df), 0
        except NotNullError as exc:
            input_count, violation_count = exc.offered, exc.violations
        table_stats = table.read().selectExpr("count(*)", "max(id)").first()
        attempts.append(
            (attempt, input_count, violation_count, violation_count == 0, *table_stats)
        )
    return create_local_df(
        spark,
        attempts,
        "attempt int, offered bigint, violations bigint, accepted boolean,"
        " rows_after bigint, max_id bigint",
    )
