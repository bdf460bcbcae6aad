"""Names, labels and schemas for the ledger and its serving tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Top-level sales and cost accounts, and the company name that identifies budget rows.
SALES_ACCOUNT = "739-VENTAS TOTALES"
COST_ACCOUNT = "1123-COSTO TOTAL"
BUDGET_COMPANY = "PRESUPUESTOS"

# Serving table names that the dashboards depend on.
COSTS_TABLE = "costos_totales_largo"
SALES_TABLE = "ventas_largo"
WIDE_TABLE = "costos_ancho"

# Output amount columns. Their uppercase forms are the ``mes`` labels in long-format output.
MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
QUARTERS = tuple(f"trimestre_{n}" for n in range(1, 5))
ANNUAL = "total_anual"
AMOUNTS = (*MONTHS, *QUARTERS, ANNUAL)
MONTH_LABELS = tuple(month.upper() for month in MONTHS)
AMOUNT_LABELS = tuple(amount.upper() for amount in AMOUNTS)

# Ledger columns.
MONTH_COLUMNS = tuple(f"vr_{month[:3]}_sum" for month in MONTHS)
QUARTER_COLUMNS = tuple(f"vr_t{n}_sum" for n in range(1, 5))
PERCENT_COLUMNS = tuple(f"porc_distribucion_t{n}_sum" for n in range(1, 5))
DOUBLE_COLUMNS = (*MONTH_COLUMNS, *QUARTER_COLUMNS, *PERCENT_COLUMNS)
LEVELS = tuple(f"nivel{n}" for n in range(1, 10))
TERRITORY = "pais_territorio_negocio"
DIMENSIONS = ("negocio", "linea", "cia", "nombre_cia", TERRITORY, "objeto", *LEVELS)
TEXT_COLUMNS = (*DIMENSIONS, "variaciones")
LABEL_COLUMNS = ("nombre_cia", TERRITORY, *LEVELS)
# Codes are fixed-width digit strings; leading zeros are significant.
CODE_DIGITS = {"negocio": 4, "linea": 3, "cia": 5}

# Grouping keys. None of them is unique in the ledger, and all are nullable.
PRODUCT_LINE = ("negocio", "linea")
BUSINESS_YEAR = ("ano", "negocio")
LINE_YEAR = ("ano", *PRODUCT_LINE)
LINE_KEY = ("ano", "cia", "negocio", "linea", "objeto")
COST_LEVELS = ("nivel2", "nivel3", "nivel4", "nivel9")
SALES_KEYS = (*LINE_YEAR, TERRITORY, "nivel1")
COST_KEYS = (*SALES_KEYS, *COST_LEVELS)
FIGURE_KEYS = (*COST_KEYS, "mes")


def _fields(names: Iterable[str], data_type: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


LEDGER_SCHEMA = StructType(
    _fields(["ano"], IntegerType())
    + _fields(DIMENSIONS, StringType())
    + _fields(DOUBLE_COLUMNS, DoubleType())
    + _fields(["variaciones"], StringType())
)
LEDGER_COLUMNS = tuple(LEDGER_SCHEMA.names)

FEED_SCHEMA = StructType(
    _fields(["change_id"], LongType())
    + _fields(["exported_at", "received_at"], TimestampType())
    + LEDGER_SCHEMA.fields
)

_SERVED_KEY_FIELDS = (
    _fields(["id"], LongType())
    + _fields(["ano"], IntegerType())
    + _fields(COST_KEYS[1:], StringType())
)
SERVED_LONG_SCHEMA = StructType(
    _SERVED_KEY_FIELDS
    + _fields(["mes"], StringType())
    + _fields(["total_mes"], DoubleType())
)
SERVED_WIDE_SCHEMA = StructType(_SERVED_KEY_FIELDS + _fields(AMOUNTS, DoubleType()))
