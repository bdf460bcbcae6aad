"""DuckDB SQL equivalents of the ``dashboard`` queries."""

from margenta.schema import (
    AMOUNTS,
    COST_KEYS,
    LINE_YEAR,
    MONTH_LABELS,
    MONTHS,
    TERRITORY,
)
from margenta.sql_parts import (
    IS_MONTH,
    COST_SHARE_EXPR,
    sql_list,
    null_safe_join_condition,
)

_SLICERS = (*LINE_YEAR, TERRITORY)

DATED_FACTS = f"""
dated_facts AS (
    SELECT *, coalesce(pais_territorio_negocio, '') || strftime(periodo, '%Y-%m-%d') AS idperiodo
    FROM (SELECT *, CASE WHEN ano BETWEEN 1900 AND 9999
                    THEN make_date(ano, list_position({list(MONTH_LABELS)}, mes), 1) END AS periodo
          FROM (SELECT 'costos_totales_largo' AS tabla, * FROM served_costs
                UNION ALL SELECT 'ventas_largo', * FROM served_sales)))"""

FACT_PERIOD_KEYS = f"""
WITH {DATED_FACTS}
SELECT tabla, id, '1/' || mes || '/' || ano AS period_text, periodo, idperiodo, total_mes
FROM dated_facts
"""

CALENDAR_DIM = f"""
WITH {DATED_FACTS}
SELECT DISTINCT periodo, pais_territorio_negocio, idperiodo
FROM dated_facts WHERE tabla = 'costos_totales_largo' AND periodo IS NOT NULL
"""

SALES_OUTSIDE_CALENDAR = f"""
SELECT ano, mes, pais_territorio_negocio, count(*) AS n_rows, coalesce(sum(total_mes), 0) AS sales
FROM served_sales s
WHERE {IS_MONTH}
  AND NOT EXISTS (FROM served_costs c WHERE {null_safe_join_condition("s", "c", ["ano", "mes", TERRITORY])})
GROUP BY ALL
"""

DASHBOARD_KPIS = f"""
SELECT *, {COST_SHARE_EXPR} AS share
FROM (SELECT lpad(bin(15 - grouping({sql_list(_SLICERS)})), 4, '0') AS grain, {sql_list(_SLICERS)},
             sum(spent) AS cost, sum(sold) AS sales
      FROM (SELECT *, total_mes AS spent, NULL::DOUBLE AS sold FROM served_costs
            UNION ALL SELECT *, NULL, total_mes FROM served_sales)
      WHERE {IS_MONTH} GROUP BY CUBE ({sql_list(_SLICERS)}) HAVING count(*) > 0)
"""

UNPIVOT_SERVED_WIDE = f"""
SELECT id, {sql_list(COST_KEYS)}, upper(mes) AS mes, total_mes
FROM served_wide UNPIVOT INCLUDE NULLS (total_mes FOR mes IN ({sql_list(AMOUNTS)}))
"""

PIVOT_SERVED_LONG = f"""
SELECT {sql_list(_SLICERS)},
       {sql_list(f"sum(if(mes = '{month.upper()}', total_mes, NULL)) AS {month}" for month in MONTHS)},
       count(*) AS n_rows
FROM served_sales WHERE {IS_MONTH} GROUP BY ALL
"""
