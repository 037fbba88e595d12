"""Incrementally update the silver and gold tables with new loads.

An incoming row can only affect the same holder's movements within the transfer window, and can
only reclassify them as transfers, never the reverse. As a result, only that window is reprocessed,
only changed rows are written, and batches can be applied in any order.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    date_add,
    explode,
    lit,
    when,
    xxhash64,
)

from ledgerloom.functions import dates
from ledgerloom.models import gold, silver
from ledgerloom.models.tables import MONTHLY, MONTHLY_TOTAL, SILVER
from ledgerloom.models.transfers import MAX_LAG_DAYS
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.prefilter import possibly_among, split_by_keys
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Table, Warehouse, stored_month

_BLOCK_DAYS = 4


class MergeResult(NamedTuple):
    """The names of all batches in the input, and of those newly applied by this merge."""

    batches: list[str]
    merged: list[str]


def merge_batch(warehouse: Warehouse, arrivals: DataFrame, batch: str) -> DataFrame:
    """Upsert canonical rows into silver and return the changed rows. Idempotent per batch name."""
    if batch in warehouse.applied_batches(SILVER):
        return warehouse.read_batch(SILVER, batch)
    if not warehouse.exists(SILVER):
        return warehouse.apply(
            SILVER, silver.classify_movements(silver.split_hot_holders(arrivals)), batch
        )
    existing_df = read_transfer_window_rows(warehouse, SILVER, arrivals)
    return warehouse.apply(
        SILVER, _compute_silver_changes(existing_df, arrivals), batch
    )


def merge_by_load_month(warehouse: Warehouse, arrivals: DataFrame) -> MergeResult:
    """Merge canonical rows into silver in one batch per ingestion month.

    Batch names are derived from the month and content. A resumed run skips batches that were
    already applied, but merges a month again if it has gained rows.
    """
    load_month = coalesce(dates.year_month("ingested_at"), lit("unknown"))
    staged_df = materialize(
        arrivals.withColumn("load_month", load_month).sortWithinPartitions(
            "load_month"
        ),
        dense=True,
    )
    batch_by_month = dict(
        sorted(staged_df.groupBy("load_month").agg(_batch_name("load_month")).collect())
    )
    applied_batches = set(warehouse.applied_batches(SILVER))
    merged_batches = []
    for month, batch in batch_by_month.items():
        if batch not in applied_batches:
            batch_df = staged_df.filter(col("load_month") == month).drop("load_month")
            merge_batch(warehouse, batch_df, batch)
            merged_batches.append(batch)
    return MergeResult(list(batch_by_month.values()), merged_batches)


def diff_silver(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each movement in ``after`` as inserted, reclassified, reloaded or unchanged."""
    join_keys = ["holder_id", "row_hash"]
    previous_df = before.select(*join_keys, "movement_type", "ingested_at")
    change_kind = (
        when(col("previous_type").isNull(), "inserted")
        .when(col("previous_type") != col("movement_type"), "reclassified")
        .when(~col("previous_load").eqNullSafe(col("ingested_at")), "reloaded")
        .otherwise("unchanged")
    )
    return after.join(
        previous_df.toDF(*join_keys, "previous_type", "previous_load"),
        join_keys[::-1],
        "left",
    ).select(
        *join_keys,
        "bank_code",
        "transaction_date",
        "movement_type",
        "ingested_at",
        "previous_type",
        change_kind.alias("change_kind"),
    )


def diff_silver_since(warehouse: Warehouse, batches: Collection[str]) -> DataFrame:
    """Run ``diff_silver`` on the silver table against its state before the first of ``batches``.

    Only account months written since then are joined. All other rows are marked as unchanged.
    """
    written_df = _with_month(warehouse.written_since(SILVER, batches))
    before_df = _with_month(warehouse.read_before(SILVER, batches))
    affected_df, unaffected_df = split_by_keys(before_df, written_df, MONTHLY.key)
    after_df = warehouse.read(
        SILVER, lambda df: possibly_among(_with_month(df), written_df, MONTHLY.key)
    )
    diff_df = diff_silver(affected_df, after_df)
    unchanged_exprs = {
        "previous_type": col("movement_type"),
        "change_kind": lit("unchanged"),
    }
    return diff_df.union(
        unaffected_df.withColumns(unchanged_exprs).select(diff_df.columns)
    )


def refresh_monthly(
    warehouse: Warehouse, changes_df: DataFrame, batch: str
) -> DataFrame:
    """Recompute the account months changed by ``merge_batch``, or all if the table is missing."""
    if warehouse.exists(MONTHLY):
        movements_df = _read_group_movements(
            warehouse, _with_month(changes_df).select(*MONTHLY.key)
        )
    else:
        movements_df = warehouse.read(SILVER)
    return warehouse.apply(MONTHLY, gold.monthly_cashflow(movements_df), batch)


def restate_totals(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Merge canonical rows into silver and upsert any new or restated monthly totals.

    Returns the changed months with their new and previously published values. Affected months are
    derived from ``arrivals`` rather than the merge output, so the result is the same even if
    another job has already merged the rows.
    """
    arrivals = materialize(arrivals, dense=True)
    merge_batch(
        warehouse, arrivals, arrivals.agg(_batch_name(lit("refresh"))).first()[0]
    )
    affected_keys_df = arrivals.select("holder_id", _explode_affected_months())
    totals_df = gold.monthly_total(
        gold.monthly_cashflow(_read_group_movements(warehouse, affected_keys_df))
    )
    published_df = warehouse.read(
        MONTHLY_TOTAL,
        lambda df: possibly_among(df, affected_keys_df, affected_keys_df.columns),
    )
    changes_df = materialize(
        gold.cashflow_changes(published_df, totals_df, MONTHLY_TOTAL.key, "left")
    )
    batch = f"refresh{len(warehouse.applied_batches(MONTHLY_TOTAL)) + 1}"
    warehouse.apply(MONTHLY_TOTAL, changes_df.select(totals_df.columns), batch)
    return changes_df.drop("bank_scope")


def read_transfer_window_rows(
    warehouse: Warehouse, table: Table, arrivals: DataFrame
) -> DataFrame:
    """Read a superset of the stored row versions within the transfer window of any incoming row."""
    transaction_date = col("transaction_date")
    window_buckets = explode(
        dates.day_buckets(transaction_date, _BLOCK_DAYS, MAX_LAG_DAYS, MAX_LAG_DAYS)
    )
    stored_df = warehouse.read_versions(
        table, _month_pruning_filter(arrivals.select(_explode_affected_months()))
    )
    return possibly_among(
        stored_df.withColumn("block", dates.day_bucket(transaction_date, _BLOCK_DAYS)),
        arrivals.withColumn("block", window_buckets),
        ["holder_id", "block"],
    )


def _batch_name(prefix: Column | str) -> Column:
    checksum = F.sum(
        xxhash64("holder_id", "row_hash", "ingested_at").cast("decimal(38,0)")
    )
    return concat_ws("-", prefix, count("*"), F.hex(xxhash64(checksum)))


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year_month", dates.year_month("transaction_date"))


def _explode_affected_months() -> Column:
    window_bounds = [
        date_add("transaction_date", days) for days in (-MAX_LAG_DAYS, MAX_LAG_DAYS)
    ]
    return explode(array_distinct(array(*map(dates.year_month, window_bounds)))).alias(
        "year_month"
    )


def _month_pruning_filter(rows: DataFrame) -> Column:
    """Build a predicate pruning a scan to the months in ``rows``, a small set to collect."""
    return stored_month().isin(rows.agg(collect_set("year_month")).first()[0])


def _read_group_movements(warehouse: Warehouse, group_keys_df: DataFrame) -> DataFrame:
    """Read a superset of the silver rows for the group keys, which must include ``year_month``."""

    def prefilter(stored_df: DataFrame) -> DataFrame:
        return possibly_among(
            _with_month(stored_df), group_keys_df, group_keys_df.columns
        )

    return warehouse.read(SILVER, prefilter, _month_pruning_filter(group_keys_df))


def _compute_silver_changes(existing_df: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return new or changed silver rows. ``existing_df`` may contain superseded row versions."""
    is_stored = col("movement_type").isNotNull()
    row_version = silver.dedup_order_struct(arrivals)
    merged_df = silver.deduplicate_and_match(
        silver.split_hot_holders(union_all([existing_df, arrivals])),
        F.max(row_version).alias("copy"),
        F.max(row_version)
        .eqNullSafe(F.max(when(is_stored, row_version)))
        .alias("same_copy"),
        (count_if(silver.is_type(silver.TRANSFER)) > 0).alias("was_transfer"),
    )
    is_transfer = col("is_transfer")
    was_transfer = col("was_transfer")
    movement_type = silver.movement_type(is_transfer | was_transfer).alias(
        "movement_type"
    )
    return (
        merged_df.filter(~col("same_copy") | (is_transfer & ~was_transfer))
        .select("*", "copy.*", movement_type)
        .selectExpr(*silver.SILVER_COLUMNS)
    )
