"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each query's expected result in plain DuckDB SQL over the input tables, with
no regard for scale. Tests use them as the reference implementation for the Spark queries.
"""

from collections.abc import Iterable, Sequence

from margenta.schema import (
    COST_KEYS,
    FEED_SCHEMA,
    LINE_KEY,
    MONTH_COLUMNS,
    MONTH_LABELS,
    MONTHS,
    QUARTER_COLUMNS,
    QUARTERS,
    SALES_KEYS,
    TEXT_COLUMNS,
)


def sql_list(items: Iterable[str]) -> str:
    """Join the items into a comma-separated SQL list."""
    return ", ".join(items)


def ascending(keys: Sequence[str]) -> str:
    """Build an ORDER BY list that sorts the keys ascending, with nulls first."""
    return sql_list(f"{key} NULLS FIRST" for key in keys)


def null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> str:
    """Build a join condition that treats null join keys as equal."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )


def folded(text: str) -> str:
    """Build a SQL expression that strips Spanish diacritics and U+FFFD from ``text``."""
    return f"replace(translate({text}, 'áéíóúÁÉÍÓÚüÜñÑ', 'aeiouAEIOUuUnN'), chr(65533), '')"


IS_NOT_BUDGET = "nombre_cia <> 'PRESUPUESTOS'"
IS_ACTUAL = f"ano IS NOT NULL AND {IS_NOT_BUDGET}"
IS_COST = "nivel1 = '1123-COSTO TOTAL'"
IS_SALES = "nivel1 = '739-VENTAS TOTALES'"
IS_MONTH = f"mes IN ({sql_list(map(repr, MONTH_LABELS))})"
COST_SHARE_EXPR = "CASE WHEN sales IS NULL OR sales = 0 THEN 0.0 ELSE cost / sales END"
ROW_TOTAL = " + ".join(f"coalesce({month}, 0)" for month in MONTH_COLUMNS)

AMOUNT_TOTALS = sql_list(
    f"abs(coalesce(sum({expr}), 0)) AS {alias}"
    for expr, alias in zip(
        (*MONTH_COLUMNS, *QUARTER_COLUMNS, " + ".join(MONTH_COLUMNS)),
        (*MONTHS, *QUARTERS, "total_anual"),
        strict=True,
    )
)

NORMALIZED_FEED = "SELECT {} FROM ledger_feed".format(
    sql_list(
        f"{folded(name)} AS {name}" if name in TEXT_COLUMNS else name
        for name in FEED_SCHEMA.names
    )
)
IS_LATEST = f"""row_number() OVER (
    PARTITION BY {sql_list(LINE_KEY)} ORDER BY exported_at DESC NULLS LAST, change_id DESC) = 1"""


def build_facts_ctes(from_clause: str = f"FROM ledger WHERE {IS_ACTUAL}") -> str:
    """Build the ``cost_groups``, ``sales_groups`` and ``facts`` CTEs over ledger rows.

    ``facts`` has one row per group and month, with the amount in either ``cost`` or ``sales``.
    """
    return f"""
cells AS (
    SELECT *, unnest(range(1, 13))::INT AS month_no, unnest({list(MONTH_LABELS)}) AS mes,
           unnest([{sql_list(f"coalesce({month}, 0)" for month in MONTH_COLUMNS)}]) AS amount
    {from_clause}),
cost_groups AS (
    SELECT {sql_list(COST_KEYS)}, month_no, mes, sum(amount) AS net, abs(sum(amount)) AS total_mes
    FROM cells WHERE {IS_COST} GROUP BY ALL),
sales_groups AS (
    SELECT {sql_list(SALES_KEYS)}, NULL::TEXT AS nivel2, NULL::TEXT AS nivel3, NULL::TEXT AS nivel4,
           NULL::TEXT AS nivel9, month_no, mes, sum(amount) AS net, abs(sum(amount)) AS total_mes
    FROM cells WHERE {IS_SALES} GROUP BY {sql_list(SALES_KEYS)}, month_no, mes),
facts AS (
    SELECT *, total_mes AS cost, NULL::DOUBLE AS sales FROM cost_groups
    UNION ALL
    SELECT *, NULL, total_mes FROM sales_groups)"""


FACTS_CTES = build_facts_ctes()

LINE_MONTHS_CTES = f"""{FACTS_CTES},
line_months AS (
    SELECT *, {COST_SHARE_EXPR} AS share, ano::BIGINT * 12 + month_no AS t
    FROM (SELECT negocio, linea, ano, month_no, mes, sum(cost) AS cost, sum(sales) AS sales
          FROM facts GROUP BY ALL)),
points AS (SELECT * FROM line_months WHERE cost IS NOT NULL AND sales > 0)"""
