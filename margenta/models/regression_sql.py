"""DuckDB SQL equivalent of the least-squares fit in ``regression``."""

from margenta.sql_parts import LINE_MONTHS_CTES

FIXED_VARIABLE_COST = f"""
WITH {LINE_MONTHS_CTES}
SELECT negocio, linea, count(*) AS n_points,
       avg(cost) - avg(sales) * covar_pop(cost, sales) / var_pop(sales) AS fixed_cost,
       covar_pop(cost, sales) / var_pop(sales) AS variable_rate,
       if(count(DISTINCT cost) > 1, pow(corr(cost, sales), 2), NULL) AS r2
FROM points GROUP BY ALL HAVING count(*) >= 12 AND count(DISTINCT sales) >= 2
"""
