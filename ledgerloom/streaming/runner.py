"""Write streams to warehouse tables with exactly-once semantics.

Spark replays an unfinished micro-batch with the same rows and batch ID, and warehouse writes are
idempotent by batch name. A stream can therefore stop at any point and resume without losing or
duplicating rows. A stream whose checkpoint was lost or reset is rejected, since its batch IDs
would restart and new batches would be skipped as already applied.

These streams use no watermarks: statements arrive months late and none may be dropped. State
therefore grows with the data, and is kept in RocksDB or in tables, never on the heap. The number
of RocksDB state stores is fixed at ``spark.sql.shuffle.partitions`` when a stream first starts, and
tables are compacted as batches accumulate.

A stream stops after processing all available data, unless ``every`` sets a trigger interval, such
as ``5 minutes``, at which it keeps polling for new files.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import create_local_dataframe
from ledgerloom.storage import files
from ledgerloom.storage.warehouse import Table, Warehouse

BatchHandler = Callable[[DataFrame, str], object]

_START_LOCK = Lock()
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Preallocating each store's files takes seconds on thinly provisioned disks.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class CheckpointError(Exception):
    """Raised when a stream's checkpoint does not match the one used to write its tables."""


def run_batches(
    warehouse: Warehouse,
    target_table: Table,
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    every: str | None = None,
    additional_tables: Sequence[Table] = (),
    output_mode: str = "append",
) -> DataFrame:
    """Call ``batch_handler`` with each micro-batch and its name, then read ``target_table``."""
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _validate_checkpoint(warehouse, target_table, batch_id)
        batch_handler(batch_df, f"{target_table.name}-{batch_id}")
        for table in (*additional_tables, target_table):
            warehouse.compact_if_due(table)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path("streams", target_table.name))
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _START_LOCK, _use_default_settings(spark, _STATE_STORE_DEFAULTS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.exists(target_table):
        batch_handler(
            create_local_dataframe(spark, [], stream_df.schema.toDDL()),
            f"{target_table.name}-empty",
        )
    return warehouse.read(target_table)


def stream_to_table(
    warehouse: Warehouse, table: Table, stream_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert a stateful stream's output into the table, or append it if the table has no key."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in warehouse.applied_batches(table):
            # A replayed batch must still be computed, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            warehouse.apply(table, batch_df, batch_name)

    mode = "update" if table.key else "append"
    return run_batches(
        warehouse, table, stream_df, write_batch, every, output_mode=mode
    )


def _validate_checkpoint(
    warehouse: Warehouse, target_table: Table, batch_id: int
) -> None:
    """Record the query ID; raise if another query wrote the table or the checkpoint is stale."""
    spark = warehouse.spark
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    marker_dir = warehouse.path(target_table.layer, target_table.name, "_written_by")
    writer_ids = files.children(spark, marker_dir)
    if not writer_ids:
        files.touch(spark, f"{marker_dir}/{query_id}")
    is_stale = f"{target_table.name}-{batch_id + 1}" in warehouse.applied_batches(
        target_table
    )
    if is_stale or writer_ids not in ([], [query_id]):
        raise CheckpointError(
            f"{target_table} was written from another checkpoint; restore it or use a new warehouse"
        )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a stream copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
