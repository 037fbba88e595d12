"""Track the status of every investment debit from a stream of one bank's unified raw rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set

from ledgerloom.functions.dates import year_month
from ledgerloom.functions.keywords import OPEN_ENDED
from ledgerloom.models import silver
from ledgerloom.models.canonical import canonicalize, keyword_prefilter
from ledgerloom.models.tables import (
    INVESTMENT_STATUS,
    PLACEMENT_CANDIDATES,
    RECOVERING_CREDITS,
)
from ledgerloom.operators.band_totals import get_amount_boundary_points
from ledgerloom.operators.prefilter import possibly_among
from ledgerloom.reports import cycles
from ledgerloom.reports.investments import get_placement_status
from ledgerloom.storage.scratch import materialize, scratch_scope
from ledgerloom.storage.warehouse import Warehouse, stored_month
from ledgerloom.streaming.runner import run_batches

_KEY_COLUMNS = list(INVESTMENT_STATUS.key)
_STATUS_COLUMNS = [
    "holder_id",
    "debit_hash",
    "debit_date",
    "debit_amt",
    "status",
    "first_credit_date",
]


def track_placements(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert each investment as open or recovered, whether its debit or credit arrives first.

    State is limited to debits that match a keyword and each day's boundary credit amounts. Incoming
    debits are matched against credits from their month onwards, and incoming credits only against
    investments for which they could be the earliest recovery.
    """
    is_candidate = (col("debit_amount") > 0) & keyword_prefilter(OPEN_ENDED)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with scratch_scope(warehouse.spark):
            incoming_df = materialize(batch_df)
            debits_df = warehouse.apply(
                PLACEMENT_CANDIDATES, incoming_df.filter(is_candidate), batch_name
            )
            boundary_credits_df = get_amount_boundary_points(
                cycles.credits(incoming_df), cycles.OPEN_ENDED
            )
            credits_df = warehouse.apply(
                RECOVERING_CREDITS, boundary_credits_df, batch_name
            )
            changes_df = _compute_incoming_debit_status(warehouse, debits_df)
            if warehouse.exists(INVESTMENT_STATUS):
                recovered_df = _find_recovered_investments(warehouse, credits_df).join(
                    _get_debit_keys(debits_df), _KEY_COLUMNS, "left_anti"
                )
                changes_df = changes_df.unionByName(recovered_df)
            warehouse.apply(
                INVESTMENT_STATUS, changes_df.select(_STATUS_COLUMNS), batch_name
            )

    candidates_df = canonicalize(raw).filter(is_candidate | (col("credit_amount") > 0))
    state_tables = [PLACEMENT_CANDIDATES, RECOVERING_CREDITS]
    status_df = run_batches(
        warehouse, INVESTMENT_STATUS, candidates_df, process_batch, every, state_tables
    )
    return status_df.dropna(subset="status")


def _get_debit_keys(debits_df: DataFrame) -> DataFrame:
    return cycles.debits(debits_df).select(_KEY_COLUMNS).distinct()


def _compute_incoming_debit_status(
    warehouse: Warehouse, debits_df: DataFrame
) -> DataFrame:
    """Return each debit's status, or null as a tombstone if its latest version lacks the keyword."""
    months = debits_df.agg(collect_set(year_month("transaction_date"))).first()[0]
    key_filter = partial(possibly_among, keys=debits_df, on=["holder_id", "row_hash"])
    versions_df = warehouse.read(
        PLACEMENT_CANDIDATES, key_filter, stored_month().isin(months)
    )
    holder_filter = partial(possibly_among, keys=debits_df, on=["holder_id"])
    month_filter = stored_month() >= min(months, default=None)
    credits_df = warehouse.read(RECOVERING_CREDITS, holder_filter, month_filter)
    status_df = get_placement_status(
        cycles.debits(silver.deduplicate_movements(versions_df), OPEN_ENDED), credits_df
    )
    return _get_debit_keys(debits_df).join(status_df, _KEY_COLUMNS, "left")


def _find_recovered_investments(
    warehouse: Warehouse, credits_df: DataFrame
) -> DataFrame:
    """Return the stored investments whose earliest matching credit is in the incoming batch."""
    date_range_df = credits_df.agg(
        F.min("credit_date").cast("string"), year_month(F.max("credit_date"))
    )
    min_date, max_month = date_range_df.first()
    holder_filter = partial(possibly_among, keys=credits_df, on=["holder_id"])
    stored_df = warehouse.read(
        INVESTMENT_STATUS, holder_filter, stored_month() <= max_month
    )
    first_credit_date = col("first_credit_date")
    candidates_df = materialize(
        stored_df.filter((col("status") == "open") | (first_credit_date > min_date))
    )
    return (
        get_placement_status(
            candidates_df.drop("status", "first_credit_date"), credits_df
        )
        .join(
            candidates_df.select(*_KEY_COLUMNS, first_credit_date.alias("so_far")),
            _KEY_COLUMNS,
        )
        .filter(
            coalesce(first_credit_date < col("so_far"), first_credit_date.isNotNull())
        )
        .drop("so_far")
    )
