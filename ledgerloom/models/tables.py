"""Definitions of all warehouse tables."""

from ledgerloom.banks import BANKS
from ledgerloom.storage.warehouse import Table

_DATE = "transaction_date"

# Unparsed statement lines with lineage metadata.
BRONZE = {bank: Table("bronze", bank.table) for bank in BANKS}
RECEIPTS = Table("bronze", "file_receipts")

# Typed movements. The hash determines bank and date; they are in the key for predicate pushdown.
_MOVEMENT_KEY = ("row_hash", "holder_id", "bank_code", _DATE)
SILVER = Table(
    "silver", "stg_movimientos", _MOVEMENT_KEY, dated_by=_DATE, written_by_task=True
)
TYPE_HISTORY = Table("silver", "movement_type_history")
FIRST_SEEN = Table("silver", "first_seen_movements")
TRANSFER_PAIRS = Table("silver", "transfer_pairs")

# Facts, dimensions and aggregates.
DIM_BANK = Table("gold", "dim_bank")
DIM_DATE = Table("gold", "dim_date")
FACT = Table("gold", "fact_transactions", dated_by=_DATE, written_by_task=True)
MONTHLY = Table(
    "gold", "agg_monthly_cashflow", key=("holder_id", "year_month", "bank_code")
)
MONTHLY_TOTAL = Table(
    "gold", "agg_monthly_cashflow_total", key=("holder_id", "year_month")
)
QUARTERLY = Table("gold", "agg_quarterly_cashflow")
SEMESTER = Table("gold", "agg_semester_cashflow")
YEARLY = Table("gold", "agg_yearly_cashflow")
MONTHLY_SKETCHES = Table("gold", "monthly_distinct_sketches")
INVESTMENT_STATUS = Table(
    "gold",
    "investment_status",
    ("debit_hash", "holder_id", "debit_date"),
    dated_by="debit_date",
)

# Records that failed ingestion or were rejected before silver.
QUARANTINE = {bank: Table("quarantine", bank.table) for bank in BANKS}
REJECTED_ROWS = Table("quarantine", "rejected_rows")

# Data quality results. A late-arriving row can merge two sessions, so they are replaced per holder.
FAILING_VALUES = Table("quality", "failing_values")
RECONCILIATION = Table("quality", "reconciliation")
LOAD_QUALITY = Table("quality", "daily_loads", key=("bank_code", "load_date"))
UPLOAD_SESSIONS = Table("quality", "upload_sessions", key=("holder_id",))

# Model training outputs.
MODEL_QUALITY = Table("learning", "model_quality", key=("model", "metric"))
SEGMENT_CENTRES = Table("learning", "segment_centres")

# Job state persisted between runs.
CONVERTED = Table("staging", "converted_workbooks", key=("file_id",))
CONVERSION_LOG = Table("staging", "conversion_log")
TRANSFER_CANDIDATES = Table("staging", "transfer_candidates", dated_by=_DATE)
PLACEMENT_CANDIDATES = Table("staging", "placement_candidates", dated_by=_DATE)
RECOVERING_CREDITS = Table("staging", "recovering_credits", dated_by="credit_date")


def all_tables() -> list[Table]:
    """Return all tables defined in this module."""
    module_tables = [value for value in globals().values() if isinstance(value, Table)]
    return [*BRONZE.values(), *QUARANTINE.values(), *module_tables]
