"""Tests for the general ledger query, its reports and text cleaning, using hand-written rows."""

import operator
from collections import defaultdict

import pytest

from margenta.operators.cleaning import strip_column_accents, underscore_column_names
from margenta.operators.filters import filter_rows
from margenta.operators.ledger_query import query_ledger
from margenta.plans import saved
from margenta.plans.shares import allocate_cost, monthly_cost_share
from margenta.quality.coverage import find_coverage_gaps
from margenta.quality.ledger import find_spikes
from margenta.schema import (
    AMOUNT_LABELS,
    AMOUNTS,
    DOUBLE_COLUMNS,
    MONTH_COLUMNS,
    QUARTER_COLUMNS,
    TERRITORY,
)
from tests.support import (
    assert_rows_equal,
    cost,
    make_df,
    read_input_rows,
    records,
    sale,
)


@pytest.fixture
def years(spark):
    return make_df(spark, [cost(1.0, ano=year) for year in (2020, 2021, 2022, None)])


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (None, [2020, 2021, 2022, None]),
        ({"Ano": 2021}, [2021]),
        ({"ano": ("!=", 2021)}, [2020, 2022]),
        ({"ano": (">", 2021), "negocio": "0001"}, [2022]),
        ({"ano": ("<", 2021)}, [2020]),
        ([("ano", ">=", 2021), ("ano", "<=", 2021)], [2021]),
        ({"negocio": "1"}, []),
    ],
)
def test_filters_select_matching_rows_and_exclude_nulls(years, filters, expected):
    assert_rows_equal(
        filter_rows(years, filters).select("ano"), [(year,) for year in expected]
    )


@pytest.mark.parametrize(
    ("filters", "error"),
    [
        ({"ano": ("==", 2021)}, ValueError),
        ({"ano": ("in", [2021])}, ValueError),
        ({"planta": "01"}, ValueError),
        ({"vr_ene_sum": float("nan")}, ValueError),
        ({"negocio": 7}, TypeError),
        ({"ano": "2021"}, TypeError),
        ({"ano": True}, TypeError),
        ({"ano": None}, TypeError),
    ],
)
def test_rejects_invalid_filters(years, filters, error):
    with pytest.raises(error):
        filter_rows(years, filters)


@pytest.mark.parametrize(
    "arguments",
    [{"group_by": ["ano", "Ano"]}, {"group_by": ["canal"]}, {"months": ["MARCH"]}],
)
def test_rejects_invalid_query_arguments(years, arguments):
    with pytest.raises(ValueError):
        query_ledger(years, **arguments)


def test_totals_are_absolute_sums_and_annual_total_skips_incomplete_rows(spark):
    rows = [cost(-4.0, vr_t1_sum=-7.0), cost([None] + [1.0] * 11)]
    (totals,) = records(query_ledger(make_df(spark, rows)))
    assert (totals["enero"], totals["febrero"]) == (4.0, 3.0)
    assert (totals["trimestre_1"], totals["trimestre_2"]) == (7.0, 0.0)
    assert totals["total_anual"] == 48.0


def test_unmatched_filter_returns_zeros_if_ungrouped_and_no_rows_if_grouped(years):
    assert records(query_ledger(years, {"ano": 1})) == [dict.fromkeys(AMOUNTS, 0.0)]
    assert query_ledger(years, {"ano": 1}, ["ano"]).isEmpty()


def test_long_format_sorts_by_month_then_key_with_nulls_first(years):
    result = query_ledger(years, group_by=["ano"], long=True, sort=True)
    expected = [
        (label, year) for label in AMOUNT_LABELS for year in (None, 2020, 2021, 2022)
    ]
    assert [(row.mes, row.ano) for row in result.collect()] == expected


def test_amounts_are_netted_only_within_each_serving_group(spark):
    rows = [
        cost(-4.0, nivel9="a"),
        cost(1.0, nivel9="a"),
        cost(2.0, nivel9="b"),
        sale(-30.0, nivel9="a"),
        sale(15.0, nivel9="b"),
        sale(5.0, **{TERRITORY: "SUR"}),
        sale(-99.0, nombre_cia="PRESUPUESTOS"),
        sale(-99.0, nombre_cia=None),
        cost(1.0, linea="only cost"),
        sale(1.0, linea="only sales"),
    ]
    march_df = monthly_cost_share(make_df(spark, rows)).filter("mes = 'MARZO'")
    assert_rows_equal(
        march_df.select("linea", "cost", "sales", "share_pct"),
        [
            ("001", 5.0, 20.0, 25.0),
            ("only cost", 1.0, None, 0.0),
            ("only sales", None, 1.0, None),
        ],
    )


def test_unassigned_cost_is_allocated_pro_rata_when_sales_exist(spark):
    rows = [
        cost(8.0, linea=None),
        sale(-10.0),
        sale(-30.0, linea="002"),
        cost(5.0, linea=None, negocio="sells nothing"),
    ]
    assert_rows_equal(
        allocate_cost(make_df(spark, rows)).select("linea", "allocated", "full_cost"),
        [
            (None, -96.0, 0.0),
            ("001", 24.0, 24.0),
            ("002", 72.0, 72.0),
            (None, 0.0, 60.0),
        ],
    )


def test_spike_detection_ignores_one_off_postings(spark):
    rows = [
        cost([2.0, -90.0, None] + [1.0] * 9),
        cost([90.0, 1.0] + [0.0] * 10),
        cost(90.0),
    ]
    spikes = find_spikes(make_df(spark, rows)).select(
        "month_no", "amount", "next_largest"
    )
    assert_rows_equal(spikes, [(2, -90.0, 2.0)])


def test_coverage_gaps_are_classified_by_type(spark):
    rows = [
        cost(1.0, ano=2019),
        sale(1.0, ano=2022),
        cost(1.0, ano=2023),
        sale(0.0, ano=2023),
    ]
    gaps = find_coverage_gaps(make_df(spark, [*rows, cost(1.0), sale(1.0)]))
    gap_types = {2019: "no_sales", 2022: "no_cost", 2023: "zero_sales"}
    expected = [(gap, year, year) for year, gap in gap_types.items()] + [
        ("absent", 2020, 2021)
    ]
    assert_rows_equal(gaps.select("gap", "first_year", "last_year"), expected)


def test_accent_stripping_only_affects_spanish_letters_in_string_columns(spark):
    # The corrupted text is synthetic test data.
    texts = ["áÉñÑüàçê�x", "e\u0301", "�", None]
    df = make_df(
        spark, [{"a.ñ`o": text, "n": 1} for text in texts], "`a.ñ``o` string, n int"
    )
    cleaned_df = strip_column_accents(df)
    assert cleaned_df.columns == df.columns
    assert_rows_equal(
        cleaned_df, [("aEnNuàçêx", 1), ("e\u0301", 1), ("", 1), (None, 1)]
    )
    assert_rows_equal(strip_column_accents(cleaned_df), cleaned_df)


def test_spaces_in_column_names_become_underscores_unless_names_collide(spark):
    assert underscore_column_names(make_df(spark, [], "`Año  fiscal` int")).columns == [
        "Año__fiscal"
    ]
    with pytest.raises(ValueError, match="collide"):
        underscore_column_names(make_df(spark, [], "`a b` int, A_b int"))


def report_groups(ledger, spec):
    op_names = {None: "eq", "!=": "ne", "<": "lt", "<=": "le", ">": "gt", ">=": "ge"}
    for column, op, text in (condition.values() for condition in spec["filters"] or []):
        value = (
            int(text)
            if column == "ano"
            else float(text) if column in DOUBLE_COLUMNS else text
        )
        compare = getattr(operator, op_names[op])
        ledger = [
            row
            for row in ledger
            if row[column] is not None and compare(row[column], value)
        ]
    keys = spec["group_keys"] or []
    groups = defaultdict(list, {} if keys else {(): []})
    for row in ledger:
        groups[
            tuple(None if row[key] is None else str(row[key]) for key in keys)
        ].append(row)
    return groups


def report_amounts(rows, spec):
    sums = [
        sum(row[name] or 0.0 for row in rows)
        for name in (*MONTH_COLUMNS, *QUARTER_COLUMNS)
    ]
    monthly_amounts = [[row[name] for name in MONTH_COLUMNS] for row in rows]
    sums.append(sum(sum(amounts) for amounts in monthly_amounts if None not in amounts))
    include_flags = [True] * 12 + [spec["with_quarters"]] * 4 + [spec["with_annual"]]
    labelled = zip(AMOUNT_LABELS, sums, include_flags, strict=True)
    return [
        (label, float(abs(total)))
        for label, total, flag in labelled
        if flag is not False
    ]


def test_saved_reports_match_reference_implementation(spark, data_dir, monkeypatch):
    monkeypatch.setattr(saved, "REPORTS_PER_SCAN", 5)
    ledger = read_input_rows(data_dir, "ledger")
    specs = read_input_rows(data_dir, "report_specs")
    stats = {
        row.spec_id: row
        for row in saved.saved_report_validation(spark, data_dir).collect()
    }
    assert len(stats) == len(specs)
    expected = []
    for spec in specs:
        _, status, *counts = stats[spec["spec_id"]]
        groups = report_groups(ledger, spec) if status == "ok" else {}
        expected_counts = [sum(map(len, groups.values())), len(groups)]
        assert counts == (expected_counts if status == "ok" else [None, None])
        for group_key, rows in groups.items():
            expected += [
                (spec["spec_id"], list(group_key), *x)
                for x in report_amounts(rows, spec)
            ]
    assert_rows_equal(saved.saved_reports(spark, data_dir), expected)


def test_invalid_saved_report_status_is_first_validation_error(spark, odd_dir, caplog):
    reports = sorted(saved.saved_report_validation(spark, odd_dir).collect())
    statuses = [report.status for report in reports]
    errors = (
        ["unknown_column"] * 3
        + ["unknown_operator"]
        + ["bad_operand"] * 4
        + ["bad_key"] * 2
    )
    assert statuses == ["ok"] * 7 + errors
    saved.saved_reports(spark, odd_dir)
    assert "9: 'unknown_operator'" in caplog.text
