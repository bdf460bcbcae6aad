"""DuckDB SQL equivalents of the ``ledger_reports`` queries."""

from margenta.schema import AMOUNTS, COST_KEYS, LINE_YEAR, SALES_KEYS
from margenta.sql_parts import (
    AMOUNT_TOTALS,
    IS_COST,
    IS_SALES,
    IS_NOT_BUDGET,
    ascending,
    sql_list,
    build_facts_ctes,
)

_UNPIVOT_AMOUNTS = (
    f"upper(unnest({list(AMOUNTS)})) AS mes, unnest([{sql_list(AMOUNTS)}]) AS total_mes"
)
_WITH_UNDATED = build_facts_ctes(f"FROM ledger WHERE {IS_NOT_BUDGET}")

FILTER_LEDGER_ROWS = f"""
SELECT * FROM ledger
WHERE {IS_COST} AND {IS_NOT_BUDGET} AND ano BETWEEN 2020 AND 2024 AND linea > '010' AND vr_mar_sum < 0
"""

LEDGER_QUERY_WIDE_SORTED = f"""
SELECT row_number() OVER (ORDER BY {ascending([*LINE_YEAR, "nivel1"])}) AS position, *
FROM (SELECT ano, negocio, linea, nivel1, {AMOUNT_TOTALS} FROM ledger GROUP BY ALL)
"""

LEDGER_QUERY_LONG_ALL = f"""
SELECT ano, cia, nivel1, {_UNPIVOT_AMOUNTS}
FROM (SELECT ano, cia, nivel1, {AMOUNT_TOTALS} FROM ledger WHERE {IS_NOT_BUDGET} GROUP BY ALL)
"""

GLOBAL_TOTALS = f"""
SELECT 'all' AS scope, count(*) AS total, {AMOUNT_TOTALS} FROM ledger
UNION ALL
SELECT 'future', count(*), {AMOUNT_TOTALS} FROM ledger WHERE ano > 2090
"""

GLOBAL_TOTALS_LONG = f"""
SELECT {_UNPIVOT_AMOUNTS} FROM (SELECT {AMOUNT_TOTALS} FROM ledger WHERE {IS_SALES} AND {IS_NOT_BUDGET})
"""

COSTS_LONG = f"WITH {_WITH_UNDATED} SELECT {sql_list(COST_KEYS)}, mes, total_mes FROM cost_groups"

SALES_LONG = f"WITH {_WITH_UNDATED} SELECT {sql_list(SALES_KEYS)}, mes, total_mes FROM sales_groups"

MONTH_SLICE = f"{COSTS_LONG} WHERE mes = 'MARZO'"
