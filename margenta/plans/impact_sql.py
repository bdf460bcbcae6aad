"""DuckDB SQL equivalents of the ``impact`` queries."""

from margenta.schema import LEDGER_COLUMNS, LINE_KEY
from margenta.sql_parts import (
    IS_ACTUAL,
    NORMALIZED_FEED,
    IS_LATEST,
    COST_SHARE_EXPR,
    sql_list,
    null_safe_join_condition,
    build_facts_ctes,
)


def build_impact_sql(changed_ledger: str) -> str:
    """Build a query diffing yearly cost and sales per line in ``ledger`` and ``changed_ledger``."""
    before_sql, after_sql = (
        f"""(WITH {build_facts_ctes(f"FROM {relation} WHERE {IS_ACTUAL}")}
             SELECT *, {COST_SHARE_EXPR} AS share FROM (
                 SELECT ano, negocio, linea, sum(cost) AS cost, sum(sales) AS sales
                 FROM facts GROUP BY ALL))""" for relation in ("ledger", changed_ledger)
    )
    return f"""
SELECT coalesce(b.ano, a.ano) AS ano, coalesce(b.negocio, a.negocio) AS negocio,
       coalesce(b.linea, a.linea) AS linea,
       b.cost AS cost_before, a.cost AS cost_after, b.sales AS sales_before, a.sales AS sales_after,
       if(b.ano IS NULL, 0.0, b.share) AS share_before,
       if(a.ano IS NULL, 0.0, a.share) AS share_after
FROM {before_sql} b FULL JOIN {after_sql} a ON {null_safe_join_condition("b", "a", ["ano", "negocio", "linea"])}
WHERE abs(coalesce(a.cost, 0) - coalesce(b.cost, 0)) > 0.01
   OR abs(coalesce(a.sales, 0) - coalesce(b.sales, 0)) > 0.01"""


RESTATEMENT_IMPACT = build_impact_sql(f"""(
    WITH newest AS (SELECT {sql_list(LEDGER_COLUMNS)} FROM ({NORMALIZED_FEED}) QUALIFY {IS_LATEST})
    SELECT * FROM ledger ANTI JOIN newest ON {null_safe_join_condition("ledger", "newest", LINE_KEY)}
    UNION ALL SELECT * FROM newest)""")
