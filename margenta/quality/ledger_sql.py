"""DuckDB SQL equivalents of the queries in ``ledger``."""

from margenta.schema import LEDGER_COLUMNS, LINE_KEY, MONTH_COLUMNS, TEXT_COLUMNS
from margenta.sql_parts import FACTS_CTES, IS_NOT_BUDGET, ROW_TOTAL, folded, sql_list

RUN_VALIDATIONS = f"""
WITH {FACTS_CTES}
SELECT count(*) AS total,
       count(*) FILTER (negocio NOT SIMILAR TO '[0-9]{{4}}' OR linea NOT SIMILAR TO '[0-9]{{3}}')
           AS bad_code_rows,
       count(*) FILTER ({" OR ".join(f"{name} <> {folded(name)}" for name in TEXT_COLUMNS)})
           AS unclean_rows,
       count(*) FILTER (nombre_cia = 'PRESUPUESTOS') AS budget_rows,
       (SELECT coalesce(sum(cost), 0) FROM facts WHERE month_no = 3) AS march_cost,
       (SELECT coalesce(sum(sales), 0) FROM facts WHERE month_no = 3) AS march_sales,
       (SELECT coalesce(100 * sum(cost) / nullif(sum(sales), 0), 0) FROM facts) AS share_pct
FROM ledger
"""

BUDGET_EXCLUSION_AUDIT = f"""
SELECT ano, nivel1, count(*) AS n_rows,
       count(*) FILTER (nombre_cia = 'PRESUPUESTOS') AS budget_rows,
       count(*) - count(nombre_cia) AS unknown_rows,
       count(*) FILTER ({IS_NOT_BUDGET}) AS kept_rows,
       count(*) FILTER (
           {IS_NOT_BUDGET} AND contains(translate(nombre_cia, 'presuto', 'PRESUTO'), 'PRESUPUESTOS')
       ) AS suspect_rows
FROM ledger GROUP BY ALL
"""

LEDGER_PROFILE = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
       count(DISTINCT {name}) AS n_distinct,
       {"NULL" if name in TEXT_COLUMNS else f"min({name})"}::DOUBLE AS min_value,
       {"NULL" if name in TEXT_COLUMNS else f"max({name})"}::DOUBLE AS max_value,
       {f"max(length({name}))" if name in TEXT_COLUMNS else "NULL"}::INT AS max_length
FROM ledger
""" for name in LEDGER_COLUMNS)

DUPLICATE_LEDGER_LINES = f"""
SELECT {sql_list(LINE_KEY)}, count(*) AS n_rows,
       count(DISTINCT row({sql_list(LEDGER_COLUMNS)})) AS n_distinct, sum({ROW_TOTAL}) AS net,
       {" AND ".join(f"abs(coalesce(sum({month}), 0)) <= 0.01" for month in MONTH_COLUMNS)}
       AND count(*) FILTER ({" OR ".join(f"{month} <> 0" for month in MONTH_COLUMNS)}) > 0
           AS cancels
FROM ledger GROUP BY ALL HAVING count(*) >= 2
"""

LEDGER_SPIKES = f"""
SELECT {sql_list(LINE_KEY)}, month_no, amounts[month_no] AS amount,
       list_max([abs(x) FOR x IN amounts[:month_no - 1] || amounts[month_no + 1:]]) AS next_largest
FROM (SELECT *, [{sql_list(MONTH_COLUMNS)}] AS amounts, unnest(range(1, 13))::INT AS month_no
      FROM ledger)
WHERE abs(amount) > 5 * next_largest AND len([x FOR x IN amounts IF x <> 0]) >= 6
"""
