"""DuckDB SQL equivalents of the queries in ``labels``."""

from string import ascii_lowercase, ascii_uppercase

from margenta.schema import LEVELS
from margenta.sql_parts import folded, sql_list

LABEL_VARIANTS = f"""
WITH spellings AS (
    SELECT column_name, spelling, {folded("spelling")} AS plain, count(*) AS uses
    FROM ledger_feed
    UNPIVOT (spelling FOR column_name IN (nombre_cia, pais_territorio_negocio, {sql_list(LEVELS)}))
    GROUP BY ALL)
SELECT column_name,
       trim(regexp_replace(translate(plain, '{ascii_lowercase}' || chr(160), '{ascii_uppercase} '),
                           ' +', ' ', 'g'), ' ') AS normal,
       count(*) AS n_variants, count(DISTINCT plain) AS n_after_folding,
       sum(uses)::BIGINT AS n_rows, first(spelling ORDER BY uses DESC, spelling) AS commonest
FROM spellings GROUP BY ALL HAVING count(*) >= 2
"""

HIERARCHY_CONFLICTS = f"""
WITH pairings AS (
    SELECT depth::INT AS depth, labels[depth] AS label,
           [above FOR above IN labels[:depth - 1] IF above IS NOT NULL][-1] AS parent,
           count(*) AS n_rows, min(ano) AS first_year, max(ano) AS last_year
    FROM (SELECT ano, [{sql_list(LEVELS)}] AS labels, unnest(range(2, 10)) AS depth FROM ledger)
    GROUP BY ALL)
SELECT * FROM pairings WHERE label IS NOT NULL AND parent IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY depth, label) >= 2
"""
