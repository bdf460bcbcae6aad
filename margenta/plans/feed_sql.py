"""DuckDB SQL equivalents of the ``feed`` queries."""

from margenta.schema import LINE_KEY
from margenta.sql_parts import NORMALIZED_FEED, ROW_TOTAL, sql_list

FOLD_ACCENTS = NORMALIZED_FEED

REPLACE_SYMBOLS = """
SELECT change_id,
       translate(variaciones, '┌┐└┘├┤┬┴┼─│▼↓▲↑►◄', '+++++++++-|vv^^><')
           .replace('→', '->').replace('←', '<-').replace('✅', '[OK]').replace('❌', '[X]')
           .replace(chr(9888) || chr(65039), '[!]') AS plain
FROM ledger_feed
"""

RESTATEMENT_HISTORY = f"""
SELECT change_id, {sql_list(LINE_KEY)}, row_number() OVER line AS version_no,
       exported_at AS valid_from, lead(exported_at) OVER line AS valid_to,
       lead(change_id) OVER line IS NULL AS is_current,
       amount, amount - lag(amount) OVER line AS delta
FROM (SELECT DISTINCT *, {ROW_TOTAL} AS amount FROM ledger_feed)
WINDOW line AS (PARTITION BY {sql_list(LINE_KEY)} ORDER BY exported_at NULLS FIRST, change_id)
"""
