"""DuckDB SQL equivalents of the queries in ``trends``."""

from margenta.schema import PRODUCT_LINE
from margenta.sql_parts import LINE_MONTHS_CTES, null_safe_join_condition

_SAME_LINE = null_safe_join_condition("a", "b", PRODUCT_LINE)

SHARE_TREND = f"""
WITH {LINE_MONTHS_CTES}
SELECT negocio, linea, ano, month_no, share,
       share - (SELECT share FROM line_months b WHERE {_SAME_LINE} AND b.t = a.t - 1)
           AS change_month,
       share - (SELECT share FROM line_months b WHERE {_SAME_LINE} AND b.t = a.t - 12)
           AS change_year
FROM line_months a
"""

SHARE_YTD_AND_TRAILING = f"""
WITH {LINE_MONTHS_CTES}
SELECT a.negocio, a.linea, a.ano, a.month_no,
       coalesce(sum(b.cost) FILTER (b.ano = a.ano), 0) AS cost_ytd,
       coalesce(sum(b.sales) FILTER (b.ano = a.ano), 0) AS sales_ytd,
       if(sales_ytd = 0, 0, cost_ytd / sales_ytd) AS share_ytd,
       coalesce(sum(b.cost), 0) AS cost_12m,
       coalesce(sum(b.sales), 0) AS sales_12m,
       if(sales_12m = 0, 0, cost_12m / sales_12m) AS share_12m
FROM line_months a JOIN line_months b ON {_SAME_LINE} AND b.t BETWEEN a.t - 11 AND a.t
GROUP BY a.negocio, a.linea, a.ano, a.month_no
"""

SHARE_RISING_STREAKS = f"""
WITH {LINE_MONTHS_CTES},
marked AS (
    SELECT a.*, b.share AS share_before, coalesce(b.share < a.share, false) AS rises
    FROM points a LEFT JOIN points b ON {_SAME_LINE} AND b.t = a.t - 1),
runs AS (
    SELECT *, count(*) FILTER (NOT rises) OVER (PARTITION BY negocio, linea ORDER BY t) AS run
    FROM marked)
SELECT negocio, linea, first(ano ORDER BY t) AS ano, first(month_no ORDER BY t) AS month_no,
       count(*)::INT AS n_months, first(share_before ORDER BY t) AS share_before,
       last(share ORDER BY t) AS share_end
FROM runs WHERE rises GROUP BY negocio, linea, run HAVING count(*) >= 3
"""

SHARE_ANOMALIES = f"""
WITH {LINE_MONTHS_CTES},
usual AS (
    SELECT negocio, linea, median(share) AS median_share, mad(share) AS mad
    FROM points GROUP BY ALL HAVING count(*) >= 12 AND mad(share) >= 1e-9)
SELECT a.negocio, a.linea, ano, month_no, share, median_share, mad,
       0.6745 * (share - median_share) / mad AS score
FROM points a JOIN usual b ON {_SAME_LINE} WHERE abs(score) > 3.5
"""

SHARE_CHANGE_POINT = f"""
WITH {LINE_MONTHS_CTES},
splits AS (
    SELECT a.negocio, a.linea, a.ano, a.month_no, a.t,
           avg(b.share) FILTER (b.t < a.t) AS mean_before,
           avg(b.share) FILTER (b.t >= a.t) AS mean_after,
           var_pop(b.share) FILTER (b.t < a.t) * count(*) FILTER (b.t < a.t)
           + var_pop(b.share) FILTER (b.t >= a.t) * count(*) FILTER (b.t >= a.t) AS squares
    FROM points a JOIN points b ON {_SAME_LINE}
    GROUP BY ALL HAVING count(*) FILTER (b.t < a.t) >= 6 AND count(*) FILTER (b.t >= a.t) >= 6),
best AS (
    SELECT * FROM splits QUALIFY squares <= min(squares) OVER (PARTITION BY negocio, linea) + 1e-9)
SELECT negocio, linea, ano, month_no, mean_before, mean_after
FROM best QUALIFY t = min(t) OVER (PARTITION BY negocio, linea)
"""

SHARE_SMOOTHING = f"""
WITH {LINE_MONTHS_CTES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY negocio, linea ORDER BY t) AS n FROM points)
SELECT a.negocio, a.linea, a.ano, a.month_no, a.share,
       sum(b.share * if(b.n = 1, 1, 0.3) * pow(0.7, a.n - b.n)) AS smoothed
FROM numbered a JOIN numbered b ON {_SAME_LINE} AND b.n <= a.n GROUP BY ALL
"""
