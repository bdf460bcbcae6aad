"""DuckDB reference queries for the tables written by ``loading``."""

from margenta.schema import COST_KEYS
from margenta.sql_parts import (
    IS_ACTUAL,
    AMOUNT_TOTALS,
    FACTS_CTES,
    IS_COST,
    IS_NOT_BUDGET,
    ascending,
    sql_list,
)


def build_append_sql(source_table: str, target_table: str) -> str:
    """Build a query that assigns ids to long-format rows, continuing from the target's max id."""
    return f"""
SELECT (SELECT coalesce(max(id), 0) FROM {target_table})
       + row_number() OVER (ORDER BY month_no, {ascending(COST_KEYS)}) AS id,
       {sql_list(COST_KEYS)}, mes, total_mes
FROM {source_table}"""


LOAD_COSTS_LONG = f"""
WITH {FACTS_CTES} SELECT * FROM served_costs UNION ALL {build_append_sql("cost_groups", "served_costs")}
"""

LOAD_SALES_LONG = f"""
WITH {FACTS_CTES} SELECT * FROM served_sales UNION ALL {build_append_sql("sales_groups", "served_sales")}
"""

LOAD_WIDE = f"""
SELECT * FROM served_wide
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM served_wide)
       + row_number() OVER (ORDER BY {ascending(COST_KEYS)}), *
FROM (SELECT {sql_list(COST_KEYS)}, {AMOUNT_TOTALS}
      FROM ledger WHERE {IS_COST} AND {IS_ACTUAL} GROUP BY ALL)
"""

LOAD_NOT_NULL_GUARD = f"""
WITH offer AS (
    SELECT 12 * count(*) AS offered, 12 * count(ano) AS dated,
           (SELECT count(*) FROM served_costs) AS n_rows, (SELECT max(id) FROM served_costs) AS top
    FROM (SELECT DISTINCT {sql_list(COST_KEYS)} FROM ledger WHERE {IS_COST} AND {IS_NOT_BUDGET})),
attempts AS (
    SELECT 1 AS attempt, offered, offered - dated AS violations,
           if(offered = dated, dated, 0) AS added, n_rows, top
    FROM offer
    UNION ALL
    SELECT 2, dated, 0, if(offered = dated, 2 * dated, dated), n_rows, top FROM offer)
SELECT attempt, offered, violations, violations = 0 AS accepted, n_rows + added AS rows_after,
       if(added = 0, top, coalesce(top, 0) + added) AS max_id
FROM attempts
"""
