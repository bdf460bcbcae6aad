"""DuckDB SQL equivalents of the ``shares`` queries."""

from margenta.schema import PRODUCT_LINE
from margenta.sql_parts import (
    FACTS_CTES,
    LINE_MONTHS_CTES,
    COST_SHARE_EXPR,
    null_safe_join_condition,
)

COST_SHARE_BY_BUSINESS_LINE = f"""
WITH {LINE_MONTHS_CTES}
SELECT ano, mes, negocio, linea, cost, sales, share, 100 * share AS share_pct FROM line_months
"""

SHARE_BY_BUSINESS = f"""
WITH {FACTS_CTES},
totals AS (
    SELECT 'business' AS grain, negocio, NULL AS linea, sum(cost) AS cost, sum(sales) AS sales
    FROM facts GROUP BY negocio
    UNION ALL
    SELECT 'line', negocio, linea, sum(cost), sum(sales) FROM facts GROUP BY negocio, linea),
shares AS (SELECT *, {COST_SHARE_EXPR} AS share FROM totals)
SELECT *, CASE WHEN cost IS NOT NULL AND sales > 0 THEN 1 + (
    SELECT count(*) FROM shares peer
    WHERE peer.grain = own.grain AND peer.sales > 0 AND peer.share < own.share
      AND (own.grain = 'business' OR peer.negocio IS NOT DISTINCT FROM own.negocio)
    ) END AS share_rank
FROM shares own
"""

SHARE_BY_TERRITORY = f"""
WITH {FACTS_CTES}
SELECT *, {COST_SHARE_EXPR} AS share, sales / nullif(sum(sales) OVER (PARTITION BY ano), 0) AS sales_weight
FROM (SELECT ano, pais_territorio_negocio, sum(cost) AS cost, sum(sales) AS sales
      FROM facts GROUP BY ALL)
"""

SHARE_AFTER_ALLOCATION = f"""
WITH {FACTS_CTES},
lines AS (
    SELECT *, sum(if(linea IS NULL, cost, 0)) OVER business AS unassigned,
           sum(if(linea IS NULL, 0, sales)) OVER business AS line_sales
    FROM (SELECT ano, negocio, linea, sum(cost) AS cost, sum(sales) AS sales
          FROM facts GROUP BY ALL)
    WINDOW business AS (PARTITION BY ano, negocio))
SELECT ano, negocio, linea, cost, sales,
       coalesce(unassigned * (if(linea IS NULL, -line_sales, sales) / nullif(line_sales, 0)), 0)
           AS allocated,
       coalesce(cost, 0) + allocated AS full_cost, {COST_SHARE_EXPR} AS share,
       if(sales > 0, full_cost / sales, 0) AS full_share
FROM lines
"""

SHARE_CHANGE_DRIVERS = f"""
WITH {FACTS_CTES},
sold AS (SELECT ano, negocio, sum(sales) AS sales FROM facts GROUP BY ALL HAVING sum(sales) > 0),
pairs AS (
    SELECT b.ano, b.negocio, a.sales AS sales_before, b.sales AS sales_now
    FROM sold a JOIN sold b ON b.ano = a.ano + 1 AND {null_safe_join_condition("a", "b", ["negocio"])})
SELECT *, share_now - share_before AS contribution
FROM (SELECT p.ano, p.negocio, c.nivel2,
             coalesce(sum(total_mes) FILTER (c.ano < p.ano), 0) / max(sales_before) AS share_before,
             coalesce(sum(total_mes) FILTER (c.ano = p.ano), 0) / max(sales_now) AS share_now
      FROM pairs p JOIN cost_groups c
        ON c.ano IN (p.ano, p.ano - 1) AND {null_safe_join_condition("p", "c", ["negocio"])}
      GROUP BY ALL)
"""

SHARE_MIX_AND_RATE = f"""
WITH {FACTS_CTES},
years AS (
    SELECT ano, negocio, linea, coalesce(sum(cost), 0) AS cost, sum(sales) AS sales
    FROM facts GROUP BY ALL HAVING sum(sales) > 0)
SELECT b.ano, b.negocio, count(*) AS n_lines,
       sum(a.cost) / sum(a.sales) AS share_before,
       weighted_avg(a.cost / a.sales, b.sales) AS share_at_old_rates,
       sum(b.cost) / sum(b.sales) AS share_now
FROM years a JOIN years b ON b.ano = a.ano + 1 AND {null_safe_join_condition("a", "b", PRODUCT_LINE)}
GROUP BY b.ano, b.negocio
"""
