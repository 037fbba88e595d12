"""Tests for balances computed from numbered statement lines. All data is synthetic."""

import pytest

from ledgerloom.crosscheck import crosscheck_sql
from ledgerloom.functions.amounts import cast_decimals_to_double
from ledgerloom.inputs import read_account_lines
from ledgerloom.models import balances
from ledgerloom.models.queries import month_end_balances
from ledgerloom.quality import queries
from ledgerloom.quality.balances import check_continuity
from tests.support import (
    assert_matches_sql,
    make_raw_row,
    collect_sorted_rows,
    write_tables,
)


def line(filename, line_no, day, debit=None, credit=None, balance=None, **overrides):
    line_fields = {
        "account_no": 1,
        "line_no": line_no,
        "saldo": balance,
        "_sdc_filename": filename,
    }
    return make_raw_row("itau", day, debit, credit, **line_fields, **overrides)


@pytest.fixture(scope="module")
def account_dir(tmp_path_factory):
    lines = [
        line("jan", 1, "2024-01-05", 10),
        line("jan", 2, "2024-01-20", None, 50, "140"),
        line("jan", 2, "2024-01-20", None, 50, "999", loaded=None),
        *[line("feb", 1, "2024-02-03", 40, None, "100")] * 2,
        line("feb", 2, "2024-02-09", 30),
        line("apr", 1, "2024-04-02", 5, None, "20"),
        line("apr", 2, "2024-04-03", 1, None, "19"),
        line("apr", 2, "2024-04-03", 1, None, "18"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("account"), {"itau_account_lines": lines}
    )


def test_missing_statement_breaks_balance_continuity(spark, account_dir):
    continuity_df = queries.statement_continuity(spark, account_dir)
    assert collect_sorted_rows(
        continuity_df, "source_file", "opening_balance", "closing_balance", "status"
    ) == [
        ("apr", 25, 20, "BREAK"),
        ("feb", 140, 70, "OK"),
        ("jan", 100, 140, "FIRST"),
    ]


def test_balance_is_forward_filled_for_month_without_lines(spark, account_dir):
    balances_df = month_end_balances(spark, account_dir)
    assert collect_sorted_rows(
        balances_df, "year_month", "balance", "is_carried", "balance_change"
    ) == [
        ("2024-01", 140, False, None),
        ("2024-02", 70, False, -70),
        ("2024-03", 70, True, 0),
        ("2024-04", 20, False, -50),
    ]


def test_missing_statement_causes_reconciliation_mismatch(spark, account_dir):
    reconciliation_df = queries.reconcile_cashflow_to_balances(spark, account_dir)
    assert collect_sorted_rows(
        reconciliation_df, "year_month", "unexplained", "status"
    ) == [
        ("2024-01", None, "INCOMPLETE"),
        ("2024-02", 0, "OK"),
        ("2024-03", 0, "OK"),
        ("2024-04", -44, "MISMATCH"),
    ]


@pytest.mark.parametrize("block_lines", [1, 3])
def test_balances_are_independent_of_block_size(spark, awkward_dir, block_lines):
    lines_df = read_account_lines(spark, awkward_dir)
    results = {
        "month_end_balances": balances.month_end_balances(lines_df, block_lines),
        "statement_continuity": check_continuity(
            balances.statement_spans(lines_df, block_lines)
        ),
    }
    for name, result_df in results.items():
        assert_matches_sql(
            cast_decimals_to_double(result_df), crosscheck_sql(name), awkward_dir
        )
