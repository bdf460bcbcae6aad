"""DuckDB SQL equivalent of the only query in ``exports`` that needs no parsing."""

RESENT_EXPORTS = """
SELECT *, file_id <> original_id AS resent
FROM (SELECT file_id,
             first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_id,
             count(*) OVER (PARTITION BY content) AS copies
      FROM export_files)
"""
