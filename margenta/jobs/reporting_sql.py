"""DuckDB reference queries for the results of ``reporting``."""

from margenta.plans.dashboard_sql import DATED_FACTS
from margenta.schema import LINE_YEAR, TERRITORY
from margenta.sql_parts import (
    IS_MONTH,
    COST_SHARE_EXPR,
    sql_list,
    null_safe_join_condition,
)

_CALENDAR_JOIN_CONDITION = null_safe_join_condition(
    "fact", "entry", ["periodo", TERRITORY]
)

BI_MODEL_REFRESH = f"""
WITH {DATED_FACTS},
calendar AS (
    SELECT DISTINCT periodo, pais_territorio_negocio, idperiodo FROM dated_facts
    WHERE tabla = 'costos_totales_largo' AND periodo IS NOT NULL),
measured AS (
    SELECT entry.*, sum(total_mes) FILTER (tabla = 'costos_totales_largo') AS cost,
           sum(total_mes) FILTER (tabla = 'ventas_largo') AS sales
    FROM calendar entry JOIN dated_facts fact ON {_CALENDAR_JOIN_CONDITION} GROUP BY ALL)
SELECT *, {COST_SHARE_EXPR} AS share, 100 * share AS share_pct FROM measured
"""

SERVED_SQL = f"""
WITH c AS (
    SELECT ano, negocio, linea, sum(total_mes) AS total FROM served_costs WHERE {IS_MONTH}
    GROUP BY ALL),
s AS (
    SELECT ano, negocio, linea, sum(total_mes) AS total FROM served_sales WHERE {IS_MONTH}
    GROUP BY ALL)
SELECT {sql_list(f"coalesce(c.{key}, s.{key}) AS {key}" for key in LINE_YEAR)},
       coalesce(c.total, 0) AS cost, coalesce(s.total, 0) AS sales, cost - sales AS loss
FROM c FULL JOIN s ON {null_safe_join_condition("c", "s", LINE_YEAR)} WHERE cost > sales
"""

SERVED_INVENTORY = """
WITH store AS (
    SELECT 'costos_totales_largo' AS tabla, count(*) AS registros FROM served_costs
    UNION ALL SELECT 'ventas_largo', count(*) FROM served_sales
    UNION ALL SELECT 'costos_ancho', count(*) FROM served_wide)
SELECT phase, tabla, (row_number() OVER (PARTITION BY phase ORDER BY tabla))::INT AS position,
       registros
FROM (SELECT 'before' AS phase, * FROM store
      UNION ALL SELECT 'after', * FROM store WHERE tabla <> 'costos_ancho')
"""
