"""DuckDB reference query for the results of running ``etl`` twice on a complete staging area."""

from margenta.sql_parts import FACTS_CTES

ETL_RERUN_FROM_STAGE = f"""
WITH {FACTS_CTES},
loads AS (
    SELECT 'costos_totales_largo' AS tabla, count(*) AS n, coalesce(sum(total_mes), 0) AS total
    FROM cost_groups
    UNION ALL
    SELECT 'ventas_largo', count(*), coalesce(sum(total_mes), 0) FROM sales_groups)
SELECT run_no, tabla, n AS inserted, (run_no - 1) * nullif(n, 0) + 1 AS first_id,
       run_no * nullif(n, 0) AS last_id, run_no * n AS rows_after, run_no * total AS amount_after
FROM (SELECT *, unnest([1, 2]) AS run_no FROM loads)
"""
