"""DuckDB SQL equivalents of the queries in ``structure``."""

from collections.abc import Sequence

from margenta.schema import COST_LEVELS, LEVELS, MONTH_COLUMNS, MONTHS, QUARTER_COLUMNS
from margenta.sql_parts import (
    IS_ACTUAL,
    FACTS_CTES,
    ROW_TOTAL,
    sql_list,
    build_facts_ctes,
)

_SERVED_LEVELS = ("nivel1", *COST_LEVELS)
_BUDGET_FACTS = build_facts_ctes(
    "FROM ledger WHERE ano IS NOT NULL AND nombre_cia = 'PRESUPUESTOS'"
)
_SIGNED_MONTHS = sql_list(
    f"coalesce(sum({column}), 0) AS {month}"
    for column, month in zip(MONTH_COLUMNS, MONTHS, strict=True)
)


def _level_prefix_exprs(levels: Sequence[str], depth_expr: str) -> list[str]:
    return [f"if({depth_expr} > {i}, {level}, NULL)" for i, level in enumerate(levels)]


def _node_columns_sql(levels: Sequence[str]) -> str:
    return sql_list(
        map("{} AS {}".format, _level_prefix_exprs(levels, "depth"), levels)
    )


COST_STRUCTURE = f"""
WITH {FACTS_CTES},
nodes AS (
    SELECT ano, negocio, depth::INT AS depth, {_node_columns_sql(_SERVED_LEVELS)}, sum(total_mes) AS cost
    FROM (SELECT *, unnest(range(1, 6)) AS depth FROM cost_groups) GROUP BY ALL)
SELECT *, if(depth = 1, NULL, cost / nullif(sum(cost) OVER (
    PARTITION BY ano, negocio, depth, {sql_list(_level_prefix_exprs(_SERVED_LEVELS, "depth - 1"))}), 0)
    ) AS of_parent
FROM nodes
"""

INCOME_STATEMENT_ROLLUP = f"""
SELECT ano, depth::INT AS depth, {_node_columns_sql(LEVELS)}, {_SIGNED_MONTHS},
       sum({ROW_TOTAL}) AS amount, count(*) AS n_rows
FROM (SELECT *, unnest(range(10)) AS depth FROM ledger WHERE {IS_ACTUAL}) GROUP BY ALL
"""

TOP_COST_ACCOUNTS = f"""
WITH {FACTS_CTES},
accounts AS (SELECT ano, negocio, nivel9, sum(total_mes) AS cost FROM cost_groups GROUP BY ALL),
weighed AS (
    SELECT ano, negocio, (row_number() OVER (
               PARTITION BY ano, negocio ORDER BY cost DESC, nivel9 NULLS FIRST))::INT AS position,
           nivel9, cost, cost / sum(cost) OVER (PARTITION BY ano, negocio) AS weight
    FROM accounts WHERE cost > 0)
SELECT *, sum(weight) OVER (PARTITION BY ano, negocio ORDER BY position) AS cum_weight
FROM weighed WHERE position <= 10
"""

LINE_SALES_PARETO = f"""
WITH {FACTS_CTES},
years AS (SELECT ano, negocio, linea, sum(total_mes) AS sales FROM sales_groups GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER by_sales AS position, sum(sales) OVER by_sales AS through,
           sum(sales) OVER (PARTITION BY ano) AS total
    FROM years WHERE sales > 0
    WINDOW by_sales AS (
        PARTITION BY ano ORDER BY sales DESC, negocio NULLS FIRST, linea NULLS FIRST))
SELECT ano, negocio, linea, sales, position, through / total AS cum_weight,
       CASE WHEN (through - sales) / total < 0.8 THEN 'A'
            WHEN (through - sales) / total < 0.95 THEN 'B' ELSE 'C' END AS tier
FROM ranked
"""

QUARTER_DISTRIBUTION = f"""
WITH quarters AS (
    SELECT ano, negocio, linea, nivel1, quarter_no, abs(coalesce(sum(held), 0)) AS amount
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS quarter_no, unnest([{sql_list(QUARTER_COLUMNS)}]) AS held
          FROM ledger WHERE {IS_ACTUAL})
    GROUP BY ALL)
SELECT *, 100 * amount
          / nullif(sum(amount) OVER (PARTITION BY ano, negocio, linea, nivel1), 0) AS pct
FROM quarters
"""

BUDGET_VS_ACTUAL = f"""
WITH both_sets AS (
    (WITH {FACTS_CTES} SELECT *, total_mes AS actual, NULL::DOUBLE AS budget FROM facts)
    UNION ALL
    (WITH {_BUDGET_FACTS} SELECT *, NULL, total_mes FROM facts))
SELECT *, coalesce(actual, 0) - coalesce(budget, 0) AS variance,
       actual / nullif(budget, 0) AS attainment
FROM (SELECT if(cost IS NULL, 'sales', 'cost') AS measure, ano, month_no, negocio, linea,
             sum(actual) AS actual, sum(budget) AS budget
      FROM both_sets GROUP BY ALL)
"""
