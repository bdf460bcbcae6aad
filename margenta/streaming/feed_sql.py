"""DuckDB queries equivalent to the ``feed`` jobs after all available input is processed."""

from margenta.schema import LINE_KEY
from margenta.sql_parts import (
    IS_ACTUAL,
    NORMALIZED_FEED,
    IS_LATEST,
    ROW_TOTAL,
    COST_SHARE_EXPR,
    sql_list,
    build_facts_ctes,
)

_FROM_LATEST_ACTUALS = (
    f"FROM (SELECT * FROM ({NORMALIZED_FEED}) QUALIFY {IS_LATEST}) WHERE {IS_ACTUAL}"
)

STREAM_CLEAN_FEED = f"SELECT DISTINCT * FROM ({NORMALIZED_FEED})"

STREAM_LATEST_LINES = f"""
SELECT {sql_list(LINE_KEY)}, change_id, exported_at, {ROW_TOTAL} AS amount,
       count(DISTINCT change_id) OVER (PARTITION BY {sql_list(LINE_KEY)}) AS n_versions
FROM ledger_feed QUALIFY {IS_LATEST}
"""

STREAM_COST_SHARE = f"""
WITH {build_facts_ctes(_FROM_LATEST_ACTUALS)}
SELECT *, {COST_SHARE_EXPR} AS share
FROM (SELECT ano, month_no, negocio, linea, sum(cost) AS cost, sum(sales) AS sales
      FROM facts GROUP BY ALL)
"""

STREAM_FEED_LATENESS = """
SELECT to_timestamp(floor(epoch(exported_at) / 86400) * 86400) AS window_start, negocio,
       count(*) AS n_deliveries, count(DISTINCT change_id) AS n_changes,
       count(DISTINCT change_id) FILTER (delay > 3600) AS n_late, max(delay) AS max_delay
FROM (SELECT *, (epoch_us(received_at) - epoch_us(exported_at)) / 1e6 AS delay FROM ledger_feed)
WHERE exported_at IS NOT NULL GROUP BY ALL
"""
