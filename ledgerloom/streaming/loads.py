"""Monitor load quality and upload sessions from a stream of unified raw rows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, to_date, window

from ledgerloom.banks import BANK_CODES
from ledgerloom.functions.dates import parse_date
from ledgerloom.models.bronze import filter_cause
from ledgerloom.models.tables import LOAD_QUALITY, UPLOAD_SESSIONS
from ledgerloom.operators.prefilter import possibly_among
from ledgerloom.storage.scratch import materialize, scratch_scope
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.runner import run_batches, stream_to_table

LATE_AFTER_DAYS = 60
ALERT_UNDATED_PERCENT = 10
SESSION_GAP = timedelta(minutes=30)

_ROW_COUNT_COLUMNS = ["raw_rows", *[f"{code}_rows" for code in BANK_CODES]]


def watch_quality(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain filtered, undated and late row counts and an alert flag per bank and load date."""
    is_retained = filter_cause().isNull()
    transaction_date = col("transaction_date")
    is_late = datediff("ingested_at", transaction_date) > LATE_AFTER_DAYS
    counts_df = (
        raw.filter(col("ingested_at").isNotNull())
        .withColumn("transaction_date", parse_date(col("date_text")))
        .groupBy("bank_code", to_date("ingested_at").alias("load_date"))
        .agg(
            count("*").alias("raw_rows"),
            count_if(~is_retained).alias("filtered_rows"),
            count_if(is_retained & transaction_date.isNull()).alias("undated_rows"),
            count_if(is_retained & is_late).alias("late_rows"),
        )
    )
    retained_count = col("raw_rows") - col("filtered_rows")
    should_alert = col("undated_rows") * 100 > retained_count * ALERT_UNDATED_PERCENT
    return stream_to_table(
        warehouse, LOAD_QUALITY, counts_df.withColumn("alert", should_alert), every
    )


def track_sessions(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Sessionize each holder's loads, splitting on gaps longer than ``SESSION_GAP``.

    Without a watermark, Spark's session window would rewrite every session in every batch. Instead,
    each batch is merged with the stored sessions of the affected holders only.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with scratch_scope(warehouse.spark):
            intervals_df = materialize(_aggregate_load_windows(batch_df))
            if warehouse.exists(UPLOAD_SESSIONS):
                holder_filter = partial(
                    possibly_among, keys=intervals_df, on=["holder_id"]
                )
                intervals_df = intervals_df.unionByName(
                    warehouse.read(UPLOAD_SESSIONS, holder_filter)
                )
            warehouse.apply(UPLOAD_SESSIONS, _sessionize(intervals_df), batch_name)

    loads_df = raw.select("holder_id", "bank_code", "ingested_at").dropna(
        subset="ingested_at"
    )
    return run_batches(warehouse, UPLOAD_SESSIONS, loads_df, process_batch, every)


def _aggregate_load_windows(loads_df: DataFrame) -> DataFrame:
    """Aggregate loads per holder in ``SESSION_GAP`` tumbling windows, which never span sessions."""
    tumbling_window = window("ingested_at", f"{SESSION_GAP.seconds} seconds")
    intervals_df = loads_df.groupBy("holder_id", tumbling_window).agg(
        F.min("ingested_at").alias("first_load"),
        F.max("ingested_at").alias("last_load"),
        count("*").alias("raw_rows"),
        *[
            count_if(col("bank_code") == code).alias(f"{code}_rows")
            for code in BANK_CODES
        ],
    )
    return intervals_df.drop("window")


def _sessionize(intervals_df: DataFrame) -> DataFrame:
    holder_window = Window.partitionBy("holder_id").orderBy("first_load")
    previous_end = F.max("last_load").over(
        holder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_pause", col("first_load") > previous_end + lit(SESSION_GAP)
        )
        .withColumn("session", count_if("after_pause").over(holder_window))
        .groupBy("holder_id", "session")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            *[F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS],
        )
        .drop("session")
    )
