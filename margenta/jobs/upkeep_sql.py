"""DuckDB reference queries for the tables written by ``upkeep``."""

from margenta.jobs.loading_sql import build_append_sql
from margenta.schema import FIGURE_KEYS
from margenta.sql_parts import FACTS_CTES, sql_list, null_safe_join_condition

_UPSERT_JOIN_CONDITION = null_safe_join_condition("s", "f", FIGURE_KEYS)

DEDUPE_SERVED_COSTS = f"""
SELECT *, count(*) OVER figure AS copies FROM served_costs
WINDOW figure AS (PARTITION BY {sql_list(FIGURE_KEYS)}) QUALIFY id = max(id) OVER figure
"""

UPSERT_SERVED_SALES = f"""
WITH {FACTS_CTES},
unmatched AS (FROM sales_groups f ANTI JOIN served_sales s ON {_UPSERT_JOIN_CONDITION})
SELECT *, 'kept' AS action FROM served_sales s ANTI JOIN sales_groups f ON {_UPSERT_JOIN_CONDITION}
UNION ALL
SELECT min(s.id), {sql_list(f"f.{key}" for key in FIGURE_KEYS)}, f.total_mes, 'updated'
FROM served_sales s JOIN sales_groups f ON {_UPSERT_JOIN_CONDITION} GROUP BY ALL
UNION ALL
SELECT *, 'inserted' FROM ({build_append_sql("unmatched", "served_sales")})
"""

REPLACE_SERVED_YEAR = f"""
WITH {FACTS_CTES},
refreshed AS (
    SELECT ano, mes, total_mes, false AS replaced FROM served_costs
    WHERE ano IS DISTINCT FROM (SELECT max(ano) FROM ledger)
    UNION ALL
    SELECT ano, mes, total_mes, true FROM cost_groups WHERE ano = (SELECT max(ano) FROM ledger))
SELECT ano, mes, count(*) AS n_rows, coalesce(sum(total_mes), 0) AS total, replaced
FROM refreshed GROUP BY ALL
"""
