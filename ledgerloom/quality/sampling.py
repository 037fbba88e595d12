"""Sampling of movements for manual audits against bank statements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, least, lit, md5

from ledgerloom.functions.dates import year_month
from ledgerloom.operators.frames import top_n_per_group

ROWS_PER_STRATUM = 20

_STRATUM_KEY = ["bank_code", "year_month", "movement_type"]


def stratified_sample(
    silver_df: DataFrame, rows_per_stratum: int = ROWS_PER_STRATUM
) -> DataFrame:
    """Sample up to ``rows_per_stratum`` movements per bank, month and type, with sampling weights.

    Rows are selected by a hash of the movement key, so the sample is deterministic.
    """
    movements_df = silver_df.withColumn("year_month", year_month("transaction_date"))
    sampling_hash = md5(concat_ws("|", "holder_id", "row_hash"))
    stratum_sizes_df = movements_df.groupBy(_STRATUM_KEY).agg(
        count("*").alias("stratum_rows")
    )
    sample_df = top_n_per_group(
        movements_df,
        _STRATUM_KEY,
        [sampling_hash, "holder_id", "row_hash"],
        rows_per_stratum,
    )
    return sample_df.join(stratum_sizes_df, _STRATUM_KEY).select(
        "holder_id",
        "row_hash",
        *_STRATUM_KEY,
        "transaction_date",
        "description",
        "debit_amount",
        "credit_amount",
        "stratum_rows",
        (col("stratum_rows") / least("stratum_rows", lit(rows_per_stratum))).alias(
            "weight"
        ),
    )
