"""Reconcile statements and cash flow against bank-reported balances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lag, when

from ledgerloom.functions.amounts import CENT, zero_if_null, total
from ledgerloom.functions.dates import year_month
from ledgerloom.models.balances import ACCOUNT_KEY
from ledgerloom.models.silver import TRANSFER, expense_amount, income_amount, is_type

_MONTH_KEY = ["holder_id", "bank_code", "year_month"]


def check_continuity(spans_df: DataFrame) -> DataFrame:
    """Check each statement's opening balance against the account's previous closing balance.

    Takes the output of ``statement_spans``. A mismatch is an ``OVERLAP`` if the two date ranges
    overlap, and otherwise a ``BREAK``, which indicates missing data between the statements.
    """
    account_window = Window.partitionBy(ACCOUNT_KEY).orderBy(
        "first_date", "last_date", "source_file"
    )
    difference = col("opening_balance") - col("previous_closing")
    status = (
        when(col("previous_file").isNull(), "FIRST")
        .when(difference.isNull(), "INCOMPLETE")
        .when(F.abs(difference) < CENT, "OK")
        .when(col("first_date") <= col("previous_date"), "OVERLAP")
        .otherwise("BREAK")
    )
    lag_columns = {
        "file": "source_file",
        "closing": "closing_balance",
        "date": "last_date",
    }
    return (
        spans_df.withColumns(
            {
                f"previous_{suffix}": lag(column).over(account_window)
                for suffix, column in lag_columns.items()
            }
        )
        .withColumns({"difference": difference, "status": status})
        .drop("previous_date")
    )


def reconcile_cashflow(
    silver_df: DataFrame, month_end_balances_df: DataFrame
) -> DataFrame:
    """Compute the balance change not explained by movements, per holder, bank and month."""
    balance_change = col("balance_change")
    balance_changes_df = month_end_balances_df.groupBy(_MONTH_KEY).agg(
        count("*").alias("accounts"),
        when(bool_and(balance_change.isNotNull()), F.sum(balance_change)).alias(
            "balance_change"
        ),
    )
    net_amount = zero_if_null("credit_amount") - zero_if_null("debit_amount")
    sum_exprs = {
        "income": total(income_amount()),
        "expense": total(expense_amount()),
        "transfer_net": total(net_amount, is_type(TRANSFER)),
    }
    cashflow_df = (
        silver_df.withColumn("year_month", year_month("transaction_date"))
        .groupBy(_MONTH_KEY)
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
    )
    unexplained = balance_change - (
        col("income") - col("expense") + col("transfer_net")
    )
    status = when(unexplained.isNull(), "INCOMPLETE").when(
        F.abs(unexplained) < CENT, "OK"
    )
    return (
        balance_changes_df.join(cashflow_df, _MONTH_KEY, "left")
        .withColumns({name: zero_if_null(name) for name in sum_exprs})
        .withColumns(
            {"unexplained": unexplained, "status": status.otherwise("MISMATCH")}
        )
    )
