"""Saved reports: stored ledger query parameters, validated and run as a batch.

Report specs are configuration and are compiled to expressions. All reports then share one ledger
scan, which filters out rows that match no report. Each row is emitted once per matching report,
and reports with identical filters and grouping keys are computed only once.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, array_remove, col, explode, expr, lit, when

from margenta.operators.filters import (
    COMPARISONS,
    Filter,
    build_condition,
    parse_operand,
)
from margenta.operators.ledger_query import amount_totals
from margenta.operators.reshape import to_long
from margenta.schema import (
    AMOUNTS,
    DOUBLE_COLUMNS,
    LEDGER_SCHEMA,
    LEDGER_COLUMNS,
    MONTH_COLUMNS,
    QUARTER_COLUMNS,
)
from margenta.sources.tables import read_ledger, read_table, create_local_df

log = logging.getLogger(__name__)

# Reports beyond this limit use another scan, keeping the generated code small enough to compile.
REPORTS_PER_SCAN = 64

# Saved filters encode equality as a null operator.
_SAVED_OPERATORS = {None if op == "=" else op: op for op in COMPARISONS}


@dataclass(frozen=True)
class SavedReport:
    """A saved report and its ``status``: ``ok`` or the first validation error."""

    spec_id: int
    status: str
    filters: tuple[Filter, ...] = ()
    group_keys: tuple[str, ...] = ()
    quarters: bool = True
    annual: bool = True


def validate_report(spec: Row) -> SavedReport:
    """Validate one row of the report table against the ledger schema."""
    raw_filters = [
        raw_filter or (None, None, None) for raw_filter in spec.filters or ()
    ]
    keys = tuple(spec.group_keys or ())
    if not {*keys, *(column for column, _, _ in raw_filters)} <= set(LEDGER_COLUMNS):
        return SavedReport(spec.spec_id, "unknown_column")
    if any(op not in _SAVED_OPERATORS for _, op, _ in raw_filters):
        return SavedReport(spec.spec_id, "unknown_operator")
    filters = tuple(
        Filter(column, _SAVED_OPERATORS[op], parse_operand(column, operand))
        for column, op, operand in raw_filters
    )
    if any(parsed_filter.value is None for parsed_filter in filters):
        return SavedReport(spec.spec_id, "bad_operand")
    if len(set(keys)) < len(keys) or set(keys) & set(DOUBLE_COLUMNS):
        return SavedReport(spec.spec_id, "bad_key")
    flags = (spec.with_quarters is not False, spec.with_annual is not False)
    return SavedReport(spec.spec_id, "ok", filters, keys, *flags)


def load_reports(specs: DataFrame) -> list[SavedReport]:
    """Collect and validate all specs. The table is hand-maintained and does not grow with the data."""
    return [validate_report(spec) for spec in specs.collect()]


def _explode_report_rows(
    ledger: DataFrame, reports: Sequence[SavedReport], columns: Sequence[str]
) -> DataFrame:
    """Emit ``spec_id``, ``group_values`` and ``columns`` for each ledger row and matching report.

    A report without grouping keys also gets a placeholder row with ``covered`` 0 and null columns,
    so its single group exists even if no ledger row matches its filters.
    """
    placeholders = create_local_df(
        ledger.sparkSession,
        [(report.spec_id, [], 0) for report in reports if not report.group_keys],
        "spec_id bigint, group_values array<string>, covered int",
    )
    scans = [ledger.select(*columns).filter("false")]
    for start in range(0, len(reports), REPORTS_PER_SCAN):
        batch = reports[start : start + REPORTS_PER_SCAN]
        conditions = {
            report.spec_id: build_condition(LEDGER_SCHEMA, report.filters)
            for report in batch
        }
        # ``array_compact`` needs no sentinel, but it bypasses codegen, including for the conditions.
        sentinel_id = expr(f"{next(n for n in count() if n not in conditions)}L")
        matched_ids = [
            when(conditions[n], expr(f"{n}L")).otherwise(sentinel_id)
            for n in conditions
        ]
        when_clauses = " ".join(
            f"WHEN {report.spec_id}L THEN CAST(array("
            f"{', '.join(f'string({key})' for key in report.group_keys)}) AS array<string>)"
            for report in batch
        )
        scans.append(
            ledger.filter(reduce(or_, conditions.values()))
            .withColumn(
                "spec_id", explode(array_remove(array(*matched_ids), sentinel_id))
            )
            .selectExpr(
                "spec_id",
                f"CASE spec_id {when_clauses} END AS group_values",
                "1 AS covered",
                *columns,
            )
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), scans, placeholders
    )


def _aggregate_report_groups(
    ledger: DataFrame,
    reports: Sequence[SavedReport],
    columns: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate each report's matching rows by ``spec_id`` and ``group_values``."""
    reports_by_query = defaultdict(list)
    for report in reports:
        reports_by_query[frozenset(report.filters), report.group_keys].append(report)
    exploded = _explode_report_rows(
        ledger, [group[0] for group in reports_by_query.values()], columns
    )
    aggregated = exploded.groupBy("spec_id", "group_values").agg(*agg_exprs)
    spec_ids = array("spec_id")
    for first, *duplicates in reports_by_query.values():
        if duplicates:
            equivalent_ids = lit([report.spec_id for report in (first, *duplicates)])
            spec_ids = when(col("spec_id") == first.spec_id, equivalent_ids).otherwise(
                spec_ids
            )
    return aggregated.withColumn("spec_id", explode(spec_ids))


def run_reports(ledger: DataFrame, reports: Sequence[SavedReport]) -> DataFrame:
    """Return the long-format result of every valid report. Invalid ones are skipped and logged."""
    valid = [report for report in reports if report.status == "ok"]
    skipped = {
        report.spec_id: report.status for report in reports if report.status != "ok"
    }
    if skipped:
        log.warning("skipped saved reports: %s", skipped)
    amount_columns = [*MONTH_COLUMNS, *QUARTER_COLUMNS]
    totals = _aggregate_report_groups(
        ledger, valid, amount_columns, *amount_totals(AMOUNTS)
    )
    with_quarters = col("spec_id").isin(
        [report.spec_id for report in valid if report.quarters]
    )
    with_annual = col("spec_id").isin(
        [report.spec_id for report in valid if report.annual]
    )
    return (
        to_long(totals)
        .filter(with_quarters | expr("mes NOT LIKE 'TRIMESTRE%'"))
        .filter(with_annual | expr("mes != 'TOTAL_ANUAL'"))
    )


def dry_run_reports(ledger: DataFrame, reports: Sequence[SavedReport]) -> DataFrame:
    """Return each report's status and, if it is valid, its matching row and group counts."""
    valid = [report for report in reports if report.status == "ok"]
    row_counts = _aggregate_report_groups(
        ledger, valid, [], expr("sum(covered) AS covered")
    )
    statuses = create_local_df(
        ledger.sparkSession,
        [(report.spec_id, report.status) for report in reports],
        "spec_id bigint, status string",
    )
    return (
        statuses.unionByName(row_counts, allowMissingColumns=True)
        .groupBy("spec_id")
        .agg(
            expr("max(status) AS status"),
            expr("IF(max(status) = 'ok', coalesce(sum(covered), 0), NULL) AS n_rows"),
            expr("IF(max(status) = 'ok', count(covered), NULL) AS n_groups"),
        )
    )


def saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid saved report and return the results in long format."""
    reports = load_reports(read_table(spark, data_dir, "report_specs"))
    return run_reports(read_ledger(spark, data_dir), reports)


def saved_report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved report's validation status, with row and group counts for valid ones."""
    reports = load_reports(read_table(spark, data_dir, "report_specs"))
    return dry_run_reports(read_ledger(spark, data_dir), reports)
