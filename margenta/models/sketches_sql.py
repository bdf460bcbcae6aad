"""DuckDB reference query for the only exact result in ``sketches``."""

APPROX_HEAVY_RESTATEMENTS = """
SELECT ano, negocio, linea, count(*) AS n_rows
FROM ledger_feed GROUP BY ALL HAVING count(*) > 0.002 * (SELECT count(*) FROM ledger_feed)
"""
