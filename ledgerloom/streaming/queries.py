"""Entry points for streaming queries over a directory of input tables.

Each query processes all available files and returns its output table. Rerunning it with the same
``warehouse_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.banks import ITAU
from ledgerloom.functions.amounts import cast_decimals_to_double
from ledgerloom.sources.streams import stream_raw, stream_statement_files
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming import ingest, investments, loads, movements


def stream_statement_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each CSV statement into bronze exactly once, with a receipt per file."""
    files_df = stream_statement_files(spark, data_dir)
    return ingest.ingest_files(Warehouse(spark, warehouse_dir), files_df)


def stream_dedup_movements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each movement once, dropping duplicates from reloaded statements."""
    raw_df = stream_raw(spark, data_dir)
    return cast_decimals_to_double(
        movements.publish_first_seen(Warehouse(spark, warehouse_dir), raw_df)
    )


def stream_transfer_pairs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each transfer between a holder's own banks as soon as both legs are loaded."""
    raw_df = stream_raw(spark, data_dir)
    return cast_decimals_to_double(
        movements.publish_transfers(Warehouse(spark, warehouse_dir), raw_df)
    )


def stream_monthly_cashflow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update silver and monthly cash flow as raw rows arrive."""
    raw_df = stream_raw(spark, data_dir)
    return cast_decimals_to_double(
        movements.maintain_cashflow(Warehouse(spark, warehouse_dir), raw_df)
    )


def stream_load_quality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count filtered, undated and late rows per bank and day, alerting on a high undated rate."""
    return loads.watch_quality(
        Warehouse(spark, warehouse_dir), stream_raw(spark, data_dir)
    )


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each holder's loads so that a rebuild can run once per session."""
    return loads.track_sessions(
        Warehouse(spark, warehouse_dir), stream_raw(spark, data_dir)
    )


def stream_investment_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track every Itaú investment debit and mark it recovered when a matching credit arrives."""
    raw_df = stream_raw(spark, data_dir, [ITAU])
    return cast_decimals_to_double(
        investments.track_placements(Warehouse(spark, warehouse_dir), raw_df)
    )
