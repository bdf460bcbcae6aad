"""DuckDB SQL equivalent of the query in ``coverage``."""

from margenta.schema import PRODUCT_LINE
from margenta.sql_parts import FACTS_CTES, null_safe_join_condition

LINE_COVERAGE_GAPS = f"""
WITH {FACTS_CTES},
years AS (
    SELECT negocio, linea, ano, sum(cost) AS cost, sum(sales) AS sales FROM facts GROUP BY ALL)
SELECT negocio, linea,
       CASE WHEN sales IS NULL THEN 'no_sales' WHEN cost IS NULL THEN 'no_cost'
            ELSE 'zero_sales' END AS gap,
       ano AS first_year, ano AS last_year
FROM years WHERE cost IS NULL OR sales IS NULL OR sales = 0
UNION ALL
SELECT a.negocio, a.linea, 'absent', a.ano + 1, min(b.ano) - 1
FROM years a JOIN years b ON {null_safe_join_condition("a", "b", PRODUCT_LINE)} AND b.ano > a.ano
GROUP BY a.negocio, a.linea, a.ano HAVING min(b.ano) > a.ano + 1"""
