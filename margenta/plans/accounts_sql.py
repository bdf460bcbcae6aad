"""DuckDB reference queries for the reports in ``accounts``."""

from margenta.schema import LEVELS
from margenta.sql_parts import sql_list

ACCOUNT_TREE_CLOSURE = f"""
WITH RECURSIVE
links AS (
    SELECT DISTINCT unnest(labels[:-2]) AS parent, unnest(labels[2:]) AS child
    FROM (SELECT [label FOR label IN [{sql_list(LEVELS)}] IF label IS NOT NULL] AS labels
          FROM ledger)),
reach(ancestor, descendant, distance) USING KEY (ancestor, descendant) AS (
    SELECT DISTINCT parent, parent, 0 FROM links
    UNION ALL
    SELECT DISTINCT ancestor, child, distance + 1
    FROM reach JOIN links ON parent = descendant
    WHERE NOT EXISTS (
        FROM recurring.reach known
        WHERE known.ancestor = reach.ancestor AND known.descendant = child))
SELECT * FROM reach WHERE distance > 0
"""

ACCOUNT_FAMILIES = """
WITH RECURSIVE
pairs AS (SELECT DISTINCT objeto, nivel9 FROM ledger WHERE objeto IS NOT NULL),
related(objeto, other) AS (
    SELECT objeto, objeto FROM pairs
    UNION
    SELECT related.objeto, b.objeto
    FROM related JOIN pairs a ON a.objeto = other JOIN pairs b ON b.nivel9 = a.nivel9)
SELECT related.objeto, min(other) AS family, count(DISTINCT other) AS n_codes,
       count(DISTINCT nivel9) AS n_labels
FROM related JOIN pairs ON pairs.objeto = other GROUP BY ALL
"""
