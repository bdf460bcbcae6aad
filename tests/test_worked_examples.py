"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

import pytest

from margenta.plans import dashboard, feed, shares, structure, trends
from margenta.quality import reconciliation
from margenta.schema import COST_ACCOUNT, PERCENT_COLUMNS, QUARTER_COLUMNS
from tests.support import assert_rows_equal, cost, sale, write_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on ledger rows and any tables passed by keyword."""

    def run_query(query, *ledger_rows, **tables):
        for name, rows in {"ledger": ledger_rows, **tables}.items():
            write_table(tmp_path, name, rows)
        return query(spark, str(tmp_path))

    return run_query


def year(fiscal_year, costs, sales=100.0, **overrides):
    """Build a line's cost and sales rows for a year. With default sales, costs equal shares in %."""
    return cost(costs, ano=fiscal_year, **overrides), sale(
        sales, ano=fiscal_year, **overrides
    )


def test_trend_spans_year_boundary_but_not_missing_year(run):
    costs_by_year = {2020: [10] * 11 + [30], 2021: [50] + [20] * 11, 2023: 70}
    rows = [
        row
        for fiscal_year, costs in costs_by_year.items()
        for row in year(fiscal_year, costs, linea=None)
    ]
    result_df = (
        run(trends.share_trend, *rows).filter("month_no <= 2").drop("negocio", "linea")
    )
    expected = [
        (2020, 1, 0.1, None, None),
        (2020, 2, 0.1, 0.0, None),
        (2021, 1, 0.5, 0.2, 0.4),
        (2021, 2, 0.2, -0.3, 0.1),
        (2023, 1, 0.7, None, None),
        (2023, 2, 0.7, 0.0, None),
    ]
    assert_rows_equal(result_df, expected)


def test_trailing_totals_treat_missing_year_as_zero(run):
    rows = *year(2020, 10), *year(2021, 40, 50), cost(5, ano=2023)
    result_df = run(trends.share_ytd_and_trailing, *rows).filter("month_no = 2")
    expected = [
        (2020, 20.0, 200.0, 0.1, 20.0, 200.0, 0.1),
        (2021, 80.0, 100.0, 0.8, 180.0, 1100.0, 180 / 1100),
        (2023, 10.0, 0.0, 0.0, 10.0, 0.0, 0.0),
    ]
    assert_rows_equal(result_df.drop("negocio", "linea", "month_no"), expected)


def test_rising_streak_ends_at_tie_or_missing_year(run):
    rows = (
        *year(2020, [10, 20, 30, 30, 40, 50, 5, 5, 5, 5, 6, 7]),
        *year(2021, [8, 9, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3]),
        *year(2023, 50),
    )
    assert_rows_equal(
        run(trends.share_rising_streaks, *rows),
        [("0001", "001", 2020, 11, 4, 0.05, 0.09)],
    )


def test_anomaly_score_uses_interpolated_median_for_even_count(run):
    rows = *year(2024, [10] * 6 + [20] * 5 + [90]), *year(
        2024, [10] * 11 + [90], linea="flat"
    )
    expected = [("0001", "001", 2024, 12, 0.9, 0.15, 0.05, 10.1175)]
    assert_rows_equal(run(trends.share_anomalies, *rows), expected)


def test_change_point_ignores_gaps_and_breaks_ties_by_earliest_split(run):
    step_rows = *year(2020, 10), *year(2022, [10] * 3 + [40] * 9)
    flat_rows = *year(2020, 25, linea=None), *year(2021, 25, linea=None)
    expected = [("0001", "001", 2022, 4, 0.1, 0.4), ("0001", None, 2020, 7, 0.25, 0.25)]
    assert_rows_equal(run(trends.share_change_point, *step_rows, *flat_rows), expected)


def test_smoothing_skips_months_without_sales_and_missing_years(run):
    rows = (
        *year(2020, [10, 99, 20] + [0] * 9, [100, 0, 100] + [0] * 9),
        *year(2022, 50, [100] + [0] * 11),
    )
    expected = [(2020, 1, 0.1, 0.1), (2020, 3, 0.2, 0.13), (2022, 1, 0.5, 0.241)]
    assert_rows_equal(
        run(trends.share_smoothing, *rows).drop("negocio", "linea"), expected
    )


def test_lines_with_equal_shares_have_same_rank(run):
    rows = (
        *year(2024, 1, 4, linea="a"),
        *year(2024, 2, -8, linea=None),
        *year(2024, 3, 4, linea="b"),
        cost(2, linea="unsold"),
        sale(1, negocio=None),
    )
    expected = [
        ("business", "0001", None, 96.0, 192.0, 0.5, 1),
        ("line", "0001", "a", 12.0, 48.0, 0.25, 1),
        ("line", "0001", None, 24.0, 96.0, 0.25, 1),
        ("line", "0001", "b", 36.0, 48.0, 0.75, 3),
        ("line", "0001", "unsold", 24.0, None, 0.0, None),
        ("business", None, None, None, 12.0, None, None),
        ("line", None, "001", None, 12.0, None, None),
    ]
    assert_rows_equal(run(shares.share_by_business, *rows), expected)


def test_territories_are_weighted_by_sales_netted_per_line(run):
    north = {"pais_territorio_negocio": "NORTE"}
    sales = sale(-5, **north), sale(1, **north), sale(2, linea="002", **north), sale(2)
    rows = cost(3, **north), *sales
    expected = [
        (2024, "NORTE", 36.0, 72.0, 0.5, 0.75),
        (2024, None, None, 24.0, None, 0.25),
    ]
    assert_rows_equal(run(shares.share_by_territory, *rows), expected)


def test_change_drivers_treat_missing_category_as_zero_cost(run):
    rows = (
        *year(2020, 30, nivel2="A"),
        *year(2021, 20, 200),
        *year(2023, 90, nivel2="A"),
    )
    expected = [
        (2021, "0001", "A", 0.3, 0.0, -0.3),
        (2021, "0001", None, 0.0, 0.1, 0.1),
    ]
    assert_rows_equal(run(shares.share_change_drivers, *rows), expected)


def test_mix_and_rate_count_only_lines_sold_in_both_years(run):
    rows = (
        *year(2020, 20),
        *year(2021, 90, 300),
        *year(2020, 60, linea=None),
        sale(100, ano=2021, linea=None),
        *year(2021, 99, linea="new"),
    )
    assert_rows_equal(
        run(shares.share_mix_and_rate, *rows), [(2021, "0001", 2, 0.4, 0.3, 0.225)]
    )


def test_cost_structure_keeps_null_level_as_node(run):
    rows = cost(1, nivel2="A", nivel3="x"), cost(-2, nivel2="A"), cost(1), sale(9)
    result_df = run(structure.cost_structure, *rows).filter("depth <= 3")
    expected = [
        (1, None, None, 48.0, None),
        (2, "A", None, 36.0, 0.75),
        (2, None, None, 12.0, 0.25),
        (3, "A", "x", 12.0, 1 / 3),
        (3, "A", None, 24.0, 2 / 3),
        (3, None, None, 12.0, 1.0),
    ]
    assert_rows_equal(
        result_df.select("depth", "nivel2", "nivel3", "cost", "of_parent"), expected
    )


def test_budget_vs_actual_excludes_rows_with_null_company(run):
    budget = {"nombre_cia": "PRESUPUESTOS"}
    costs = cost(6), cost(8, **budget), cost(99, nombre_cia=None)
    rows = *costs, sale(-5, **budget), sale(2, linea=None)
    result_df = run(structure.budget_vs_actual, *rows).filter("month_no = 1")
    expected = [
        ("cost", "001", 6.0, 8.0, -2.0, 0.75),
        ("sales", "001", None, 5.0, -5.0, None),
        ("sales", None, 2.0, None, 2.0, None),
    ]
    assert_rows_equal(result_df.drop("ano", "month_no", "negocio"), expected)


def test_dashboard_shares_use_sums_of_monthly_rows(run):
    def make_served_rows(*rows):
        columns = ("negocio", "mes", "total_mes")
        return [{"ano": 2024, **dict(zip(columns, row, strict=True))} for row in rows]

    costs = make_served_rows(
        ("A", "ENERO", 1), ("A", "ENERO", 1), ("A", "TRIMESTRE_1", 9), (None, "MAYO", 3)
    )
    sales = make_served_rows(("A", "MAYO", 8), ("B", "MAYO", 2))
    result_df = run(dashboard.dashboard_kpis, served_costs=costs, served_sales=sales)
    result_df = result_df.filter("grain IN ('0000', '0100')").select(
        "grain", "negocio", "cost", "sales", "share"
    )
    expected = [
        ("0000", None, 5.0, 10.0, 0.5),
        ("0100", "A", 2.0, 8.0, 0.25),
        ("0100", "B", None, 2.0, None),
        ("0100", None, 3.0, None, 0.0),
    ]
    assert_rows_equal(result_df, expected)


def test_replaces_symbols_with_ascii_except_bare_warning_sign(run):
    notes = ["┌─┐│ a→b ←▲▼►◄", "✅❌ ⚠️ ⚠ Ñ", None]
    rows = [{"change_id": n, "variaciones": note} for n, note in enumerate(notes)]
    expected = [(0, "+-+| a->b <-^v><"), (1, "[OK][X] [!] ⚠ Ñ"), (2, None)]
    assert_rows_equal(run(feed.replace_symbols, ledger_feed=rows), expected)


def test_stored_quarters_and_percentages_are_reconciled_per_row(run):
    stored_values = zip(
        (*QUARTER_COLUMNS, *PERCENT_COLUMNS),
        (2, 3, 5, None, 20, 40, None, 0),
        strict=True,
    )
    row = cost([None] + [1] * 11, **dict(stored_values))
    quarters_df = run(reconciliation.quarter_reconciliation, row, row)
    expected = [(3, 5.0, 3.0, 2.0), (4, None, 3.0, -3.0)] * 2
    assert_rows_equal(
        quarters_df.select("quarter_no", "stored", "from_months", "gap"), expected
    )
    percentages_df = run(reconciliation.percentage_reconciliation, row)
    assert_rows_equal(
        percentages_df.select("quarter_no", "stored", "from_quarters"),
        [(2, 40.0, 30.0)],
    )


def test_annual_total_is_understated_by_netting_and_incomplete_rows(run):
    rows = cost([1] * 11 + [-4]), cost([2] + [None] * 11), cost(1, linea="002")
    expected = [(2024, "0001", "001", COST_ACCOUNT, 17.0, 9.0, 7.0, 1)]
    assert_rows_equal(run(reconciliation.annual_total_gap, *rows), expected)


def test_credit_in_separate_group_overstates_cost_by_twice_its_amount(run):
    result_df = run(
        reconciliation.netting_gap, cost(10), cost(-1), cost(-3, nivel2="A")
    )
    assert_rows_equal(
        result_df.filter("month_no = 5"), [(2024, 5, "0001", 12.0, 6.0, 6.0, 1)]
    )


def test_served_vs_ledger_classifies_matching_duplicated_missing_and_stale_costs(run):
    served_rows = [
        {"ano": 2024, "negocio": "0001", "linea": line, "mes": "MAYO", "total_mes": 12}
        for line in (None, "twice", "twice", "old")
    ]
    ledger_rows = [cost(1, linea=line) for line in (None, "twice", "new")]
    result_df = run(
        reconciliation.served_vs_ledger, *ledger_rows, served_costs=served_rows
    )
    expected = [
        (None, 12.0, 12.0, "equal"),
        ("twice", 12.0, 24.0, "differs"),
        ("new", 12.0, None, "ledger_only"),
        ("old", None, 12.0, "served_only"),
    ]
    assert_rows_equal(result_df.drop("ano", "negocio"), expected)
