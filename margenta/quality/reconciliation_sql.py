"""DuckDB SQL equivalents of the queries in ``reconciliation``."""

from margenta.schema import (
    LINE_KEY,
    LINE_YEAR,
    MONTH_COLUMNS,
    PERCENT_COLUMNS,
    QUARTER_COLUMNS,
)
from margenta.sql_parts import (
    FACTS_CTES,
    IS_MONTH,
    IS_NOT_BUDGET,
    ROW_TOTAL,
    sql_list,
    null_safe_join_condition,
)

_SUM_OF_MONTHS = " + ".join(MONTH_COLUMNS)

QUARTER_RECONCILIATION = f"""
SELECT {sql_list(LINE_KEY)}, quarter_no, [{sql_list(QUARTER_COLUMNS)}][quarter_no] AS "stored",
       coalesce(list_sum([{sql_list(MONTH_COLUMNS)}][3 * quarter_no - 2 : 3 * quarter_no]), 0)
           AS from_months,
       coalesce("stored", 0) - from_months AS gap
FROM (SELECT *, unnest([1, 2, 3, 4]) AS quarter_no FROM ledger) WHERE abs(gap) > 0.01
"""

PERCENTAGE_RECONCILIATION = f"""
SELECT {sql_list(LINE_KEY)}, quarter_no, [{sql_list(PERCENT_COLUMNS)}][quarter_no] AS "stored",
       100 * coalesce(quarters[quarter_no], 0) / nullif(list_sum(quarters), 0) AS from_quarters
FROM (SELECT *, [{sql_list(QUARTER_COLUMNS)}] AS quarters, unnest([1, 2, 3, 4]) AS quarter_no
      FROM ledger)
WHERE abs("stored" - coalesce(from_quarters, 0)) > 0.01
"""

ANNUAL_TOTAL_GAP = f"""
SELECT ano, negocio, linea, nivel1,
       {" + ".join(f"abs(coalesce(sum({month}), 0))" for month in MONTH_COLUMNS)} AS sum_of_months,
       abs(sum({ROW_TOTAL})) AS net_total,
       abs(coalesce(sum({_SUM_OF_MONTHS}), 0)) AS total_anual,
       count(*) - count({_SUM_OF_MONTHS}) AS incomplete_rows
FROM ledger WHERE {IS_NOT_BUDGET} GROUP BY ALL HAVING abs(total_anual - sum_of_months) > 0.01
"""

NETTING_GAP = f"""
WITH {FACTS_CTES}
SELECT ano, month_no, negocio, sum(total_mes) AS reported, abs(sum(net)) AS netted,
       sum(total_mes) - abs(sum(net)) AS gap, count(*) FILTER (net < 0) AS credit_groups
FROM cost_groups GROUP BY ALL
"""

SERVED_VS_LEDGER = f"""
WITH {FACTS_CTES},
a AS (SELECT ano, negocio, linea, sum(total_mes) AS ledger_cost FROM cost_groups GROUP BY ALL),
b AS (
    SELECT ano, negocio, linea, coalesce(sum(total_mes), 0) AS served_cost
    FROM served_costs WHERE {IS_MONTH} GROUP BY ALL)
SELECT {sql_list(f"coalesce(a.{key}, b.{key}) AS {key}" for key in LINE_YEAR)},
       ledger_cost, served_cost,
       CASE WHEN b.ano IS NULL THEN 'ledger_only' WHEN a.ano IS NULL THEN 'served_only'
            WHEN abs(ledger_cost - served_cost) <= 0.01 THEN 'equal' ELSE 'differs' END AS status
FROM a FULL JOIN b ON {null_safe_join_condition("a", "b", LINE_YEAR)}
"""
