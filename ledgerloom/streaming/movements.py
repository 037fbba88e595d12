"""Derive movements, transfers and cash flow from a stream of unified raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from ledgerloom.models import silver
from ledgerloom.models.canonical import canonicalize
from ledgerloom.models.tables import (
    FIRST_SEEN,
    MONTHLY,
    SILVER,
    TRANSFER_CANDIDATES,
    TRANSFER_PAIRS,
)
from ledgerloom.models.transfers import transfer_pairs
from ledgerloom.operators.frames import deduplicate_stream, union_all
from ledgerloom.plans.incremental import (
    merge_batch,
    read_transfer_window_rows,
    refresh_monthly,
)
from ledgerloom.storage.scratch import materialize, scratch_scope
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.runner import run_batches, stream_to_table


def publish_first_seen(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Deduplicate the stream, appending only the first occurrence of each movement."""
    key_cols = ["holder_id", "row_hash"]
    attribute_cols = [name for name in silver.MOVEMENT_KEY if name not in key_cols]
    movements_df = canonicalize(raw).select(*key_cols, *attribute_cols, "source_file")
    return stream_to_table(
        warehouse, FIRST_SEEN, deduplicate_stream(movements_df, key_cols), every
    )


def publish_transfers(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Append each transfer pair once both legs have arrived, in either order.

    Earlier movements are stored in a table. A stream-stream join would keep them in the state store,
    where a common amount becomes a hot key that cannot be split across tasks.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with scratch_scope(warehouse.spark):
            new_df, existing_df = _get_new_and_existing_movements(
                warehouse, materialize(batch_df)
            )
            pairs_df = transfer_pairs(new_df, new_df.union(existing_df)).union(
                transfer_pairs(existing_df, new_df)
            )
            # Write the pairs first: once the movements are stored, a replay won't see them as new.
            warehouse.apply(TRANSFER_PAIRS, pairs_df, batch_name)
            warehouse.apply(TRANSFER_CANDIDATES, new_df, batch_name)

    movements_df = canonicalize(raw).select(silver.MOVEMENT_KEY)
    return run_batches(
        warehouse,
        TRANSFER_PAIRS,
        movements_df,
        process_batch,
        every,
        [TRANSFER_CANDIDATES],
    )


def maintain_cashflow(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Update silver and monthly cash flow, correcting months affected by late transfer legs."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with scratch_scope(warehouse.spark):
            refresh_monthly(
                warehouse,
                merge_batch(warehouse, materialize(batch_df), batch_name),
                batch_name,
            )

    return run_batches(
        warehouse, MONTHLY, canonicalize(raw), process_batch, every, [SILVER]
    )


def _get_new_and_existing_movements(
    warehouse: Warehouse, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the previously unseen movements and the existing movements they may match."""
    flagged_df = incoming_df.withColumn("is_new", lit(True))
    if warehouse.exists(TRANSFER_CANDIDATES):
        stored_df = read_transfer_window_rows(
            warehouse, TRANSFER_CANDIDATES, incoming_df
        )
        flagged_df = union_all([flagged_df, stored_df.withColumn("is_new", lit(False))])
    movements_df = materialize(
        flagged_df.groupBy(silver.MOVEMENT_KEY).agg(bool_and("is_new").alias("is_new"))
    )
    return movements_df.filter("is_new").drop("is_new"), movements_df.filter(
        "NOT is_new"
    ).drop("is_new")
