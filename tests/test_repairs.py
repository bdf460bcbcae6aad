"""Test code and label repairs against a reference implementation using Python's codecs."""

import contextlib
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from margenta.operators.repairs import repair_rows
from margenta.plans.impact import repair_impact, repaired_ledger, compute_repair_impact
from margenta.plans.impact_sql import build_impact_sql
from margenta.schema import CODE_DIGITS, LABEL_COLUMNS, LEDGER_SCHEMA
from tests.brute_force import STRIP_ACCENTS_TABLE
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    cost,
    make_df,
    read_input_rows,
    sale,
)

# The corrupted text is synthetic test data.
LABEL_CASES = [
    ("DISTRIBUCIÓN".encode().decode("latin-1"), "DISTRIBUCION"),
    ("façon".encode().decode("latin-1"), "FAÇON"),
    (" 739-Ventas\xa0 Totales ", "739-VENTAS TOTALES"),
    ("AÑO�", "ANO"),
    ("SÃO À", "SÃO À"),
    ("Ã\x93 \U0001f30e", "Ã\x93 \U0001f30e"),
    ("", ""),
    (None, None),
]


def expected_repaired_label(text):
    with contextlib.suppress(UnicodeError):
        text = text.encode("latin-1").decode()
    chars = [char for char in text if unicodedata.category(char) != "Mn"]
    uppercased = "".join(x.upper() if re.match("[a-zà-öø-þ]", x) else x for x in chars)
    return re.sub("[ \xa0]+", " ", uppercased.translate(STRIP_ACCENTS_TABLE)).strip(" ")


def expected_repaired_row(row):
    padded_codes = {
        name: row[name].zfill(digits)
        for name, digits in CODE_DIGITS.items()
        if re.fullmatch("[0-9]+", row[name] or "")
    }
    return (
        row
        | padded_codes
        | {
            name: expected_repaired_label(row[name])
            for name in LABEL_COLUMNS
            if row[name]
        }
    )


def test_repair_normalizes_labels_and_is_idempotent(spark):
    df = make_df(spark, [{"nivel1": text} for text, _ in LABEL_CASES], "nivel1 string")
    assert_rows_equal(
        repair_rows(df),
        [(expected, expected != text) for text, expected in LABEL_CASES],
    )
    assert_rows_equal(
        repair_rows(repair_rows(df)), [(expected, False) for _, expected in LABEL_CASES]
    )


@pytest.mark.parametrize(
    ("code", "right"), [("42", "0042"), ("00042", "00042"), ("4A", "4A")]
)
def test_only_short_numeric_codes_are_padded(spark, code, right):
    df = make_df(spark, [{"negocio": code}], "negocio string")
    assert_rows_equal(repair_rows(df), [(right, right != code)])


def test_repairs_and_impact_match_reference_implementation(spark, data_dir, tmp_path):
    ledger = read_input_rows(data_dir, "ledger")
    repaired = [expected_repaired_row(row) for row in ledger]
    flagged = [
        new | {"repaired": new != old}
        for new, old in zip(repaired, ledger, strict=True)
    ]
    assert_rows_equal(repaired_ledger(spark, data_dir), flagged)
    pq.write_table(
        make_arrow_table(repaired, LEDGER_SCHEMA), tmp_path / "repaired.parquet"
    )
    expected_sql = build_impact_sql(f"'{tmp_path}/repaired.parquet'")
    assert_matches_sql(repair_impact(spark, data_dir), data_dir, expected_sql)


def test_repaired_totals_include_mislabelled_cost_and_exclude_budget(spark):
    rows = [
        cost(1.0),
        cost(2.0, nivel1="1123-Costo Total"),
        sale(-10.0),
        sale(-90.0, nombre_cia="Presupuestos "),
        cost(5.0, linea="002"),
    ]
    expected = [(2024, "0001", "001", 12.0, 36.0, 1200.0, 120.0, 0.01, 0.3)]
    assert_rows_equal(compute_repair_impact(make_df(spark, rows)), expected)
