"""SCD Type 2 history of movement classifications, used to reproduce past reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from ledgerloom.models import transfers
from ledgerloom.models.silver import MOVEMENT_KEY, movement_type
from ledgerloom.operators.frames import enable_skew_join


def build_type_history(canonical_df: DataFrame) -> DataFrame:
    """Build validity periods for each movement's type from canonical rows' ingestion times.

    A movement permanently becomes a transfer once both it and its first matching leg are ingested.
    Rows with a null ``ingested_at`` cannot be assigned a period and are excluded.
    """
    timestamped_df = canonical_df.filter(col("ingested_at").isNotNull())
    matches_df = (
        transfers.get_first_matches(timestamped_df, col("ingested_at"))
        .groupBy(transfers.SIGNATURE)
        .agg(F.min(array_min("partners.rank")).alias("matched_at"))
    )
    movements_df = timestamped_df.groupBy(MOVEMENT_KEY).agg(
        F.min("ingested_at").alias("loaded_at")
    )
    loaded_at = col("loaded_at")
    matched_at = col("matched_at")

    def build_period(start: Column, end: Column, is_transfer: bool) -> Column:
        type_col = movement_type(lit(is_transfer)).alias("movement_type")
        return struct(start.alias("valid_from"), end.alias("valid_to"), type_col)

    unmatched_period = build_period(loaded_at, matched_at, False)
    matched_period = build_period(
        greatest(loaded_at, matched_at), lit(None).cast("timestamp_ntz"), True
    )
    periods = (
        when(matched_at.isNull(), array(unmatched_period))
        .when(matched_at <= loaded_at, array(matched_period))
        .otherwise(array(unmatched_period, matched_period))
    )
    return (
        transfers.with_signature(movements_df)
        .join(enable_skew_join(matches_df), transfers.SIGNATURE, "left")
        .select("holder_id", "row_hash", inline(periods))
    )
