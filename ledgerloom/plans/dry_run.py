"""Preview the cash flow impact of loading one bank's statements, without updating any tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.banks import Bank
from ledgerloom.models import gold, silver
from ledgerloom.models.canonical import canonicalize
from ledgerloom.models.tables import MONTHLY
from ledgerloom.sources.tables import union_raw_tables
from ledgerloom.storage.scratch import materialize


def compute_cashflow_impact(
    raw_df: DataFrame, bank: Bank, records_df: DataFrame
) -> DataFrame:
    """Return the monthly rows that would change if ``records_df`` replaced the bank's raw data.

    Other banks' monthly rows also change when a movement gains or loses its transfer match.
    """
    current_df = materialize(canonicalize(raw_df).select(silver.MOVEMENT_KEY))
    incoming_df = canonicalize(union_raw_tables({bank: records_df})).select(
        silver.MOVEMENT_KEY
    )
    updated_df = current_df.filter(col("bank_code") != bank.code).union(incoming_df)
    old_cashflow_df, new_cashflow_df = (
        gold.monthly_cashflow(silver.classify_movements(silver.split_hot_holders(df)))
        for df in (current_df, updated_df)
    )
    return gold.cashflow_changes(old_cashflow_df, new_cashflow_df, MONTHLY.key)
