"""DuckDB reference query for the ledger written by ``restatement``."""

from margenta.schema import LEDGER_COLUMNS, LINE_KEY
from margenta.sql_parts import (
    NORMALIZED_FEED,
    IS_LATEST,
    sql_list,
    null_safe_join_condition,
)

MERGE_FEED_INTO_LEDGER = f"""
WITH newest AS (SELECT * FROM ({NORMALIZED_FEED}) QUALIFY {IS_LATEST})
SELECT *, 'kept' AS origin, NULL::BIGINT AS change_id
FROM ledger ANTI JOIN newest ON {null_safe_join_condition("ledger", "newest", LINE_KEY)}
UNION ALL
SELECT {sql_list(LEDGER_COLUMNS)},
       if(EXISTS (FROM ledger WHERE {null_safe_join_condition("ledger", "newest", LINE_KEY)}), 'replaced', 'added'),
       change_id
FROM newest
"""
