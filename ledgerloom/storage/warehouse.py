"""Parquet tables with atomic overwrites and upserts, registered by name in the catalog.

Every write goes to a new numbered directory under ``<root>/<layer>/<table>`` and becomes visible
once its commit marker exists. A failed job therefore leaves the table unchanged, and readers of
an earlier snapshot are unaffected. Each table supports one writer at a time. Nothing is deleted:
``superseded`` lists the directories that an operator may expire.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import dropwhile, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerloom.functions.dates import year_month
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.prefilter import split_by_keys
from ledgerloom.session import run_in_parallel
from ledgerloom.storage import catalog, files, scratch

WAREHOUSE_SETTING = "spark.ledgerloom.warehouse"
MAX_BATCHES_SETTING = "spark.ledgerloom.maxBatches"

# Maximum total size of a table's batches on disk for their keys to be broadcast on read.
BROADCAST_BATCH_BYTES = 32 * 2**20

_DEFAULT_MAX_BATCHES = "16"
_FULL = "full"
_COMPACT = "compact"
_BATCH = "batch"
_FOLD = "fold"

# Compaction includes a write only if it is at most this many times the size of all later writes.
_COMPACTION_RATIO = 8

_FOLDER_NAME_PATTERN = re.compile(r"([0-9]{9})-([a-z]+)-?(.*)")
_SCHEMA_FILE = "_schema.json"
_SEQUENCE, _MONTH = "_write_no", "stored_month"

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table's name and storage layout.

    A batch replaces all stored rows with a matching ``key``, or is appended if there is no key.
    Full snapshots are partitioned by the month of the ``dated_by`` column, and files are sorted by
    that column. Rows are shuffled by month unless ``written_by_task`` is set, in which case each
    task writes its own file per partition and the files are merged only during compaction.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    written_by_task: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


def stored_month() -> Column:
    """Return the ``YYYY-MM`` partition column, for use in the ``months`` filter of a read."""
    return col(_MONTH)


def build_month_filter(month: str | None) -> Column | None:
    """Return the ``months`` filter for one month, or None to read all months."""
    return None if month is None else stored_month() == month


@dataclass(frozen=True)
class _WriteFolder:
    """A write directory. ``label`` is the batch name, or a minor compaction's first write number."""

    path: str
    number: int
    kind: str
    label: str

    @property
    def batch(self) -> str | None:
        return self.label if self.kind == _BATCH else None

    @property
    def first_number(self) -> int:
        return int(self.label) if self.kind == _FOLD else self.number


class MissingTableError(Exception):
    """Raised when reading a table that has no committed writes."""


class Warehouse:
    """Reads and writes tables under a root directory, which defaults to ``WAREHOUSE_SETTING``.

    Written tables are registered as ``<layer>.<table>`` in the catalog unless ``private`` is set.
    Without a root, the warehouse is temporary and private, so it never replaces published tables.
    Disabling ``by_month`` skips month partitioning on write, which saves a shuffle and a sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        private: bool = False,
        by_month: bool = True,
    ):
        root = root or spark.conf.get(WAREHOUSE_SETTING, None)
        self.spark = spark
        self.private = private or not root
        self.by_month = by_month
        self.root = files.qualify_path(spark, root or scratch.create_temp_dir(spark))
        self._schemas: dict[str, StructType] = {}
        self._committed: set[str] = set()
        self._listed: dict[Table, tuple[list[str], DataFrame]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a private, application-scoped warehouse for tables that are read in full."""
        return cls(spark, scratch.create_temp_dir(spark), private=True, by_month=False)

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def exists(self, table: Table) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._current(table))

    def read(
        self,
        table: Table,
        key_filter: RowFilter | None = None,
        months: Column | None = None,
    ) -> DataFrame:
        """Read the current rows. Only batches are ranked, so filters push down to the snapshot.

        ``key_filter`` is applied before deduplication and must keep or drop all versions of a key
        together. ``months`` is a partition filter on ``stored_month``.
        """
        return self._resolve(table, self._required(table), key_filter, months)

    def read_before(self, table: Table, batch_names: Collection[str]) -> DataFrame:
        """Read the table as it was before the first of these batches since the last snapshot."""
        writes = list(
            takewhile(
                lambda write: write.batch not in batch_names, self._required(table)
            )
        )
        return self._resolve(table, writes) if writes else self.read(table).limit(0)

    def written_since(self, table: Table, batch_names: Collection[str]) -> DataFrame:
        """Return every row version written after the state that ``read_before`` returns."""
        writes = dropwhile(
            lambda write: write.batch not in batch_names, self._required(table)
        )
        paths = [write.path for write in writes]
        return (
            self._scan(table, paths).drop(_SEQUENCE)
            if paths
            else self.read(table).limit(0)
        )

    def read_versions(self, table: Table, months: Column | None = None) -> DataFrame:
        """Read current rows and versions superseded since the last snapshot, without a join."""
        path_groups = _split_base_and_batch_paths(self._required(table))
        return union_all(
            self._scan(table, paths, months) for paths in path_groups if paths
        ).drop(_SEQUENCE)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        return self._write(table, rows, _FULL)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables in parallel."""
        return run_in_parallel(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def apply(self, table: Table, rows: DataFrame, batch_name: str) -> DataFrame:
        """Idempotently upsert or append a named batch and return its stored rows."""
        if batch_name in self.applied_batches(table):
            return self.read_batch(table, batch_name)
        return self._write(table, rows, _BATCH, batch_name)

    def read_batch(self, table: Table, batch_name: str) -> DataFrame:
        """Read the rows of one applied batch."""
        paths = [
            write.path
            for write in self._since_replace(table)
            if write.batch == batch_name
        ]
        return self._scan(table, paths).drop(_SEQUENCE)

    def applied_batches(self, table: Table) -> list[str]:
        """Return the names of the batches applied since the last overwrite, oldest first."""
        return [
            write.batch for write in self._since_replace(table) if write.kind == _BATCH
        ]

    def compact(self, table: Table) -> None:
        """Compact the table into a single snapshot that can be read without a join."""
        base_paths, batch_paths = _split_base_and_batch_paths(self._current(table))
        if len(base_paths + batch_paths) > 1 or batch_paths and table.dated_by:
            self._write(table, self.read(table), _COMPACT)

    def compact_if_due(self, table: Table) -> None:
        """Compact the latest writes once the batch count reaches ``MAX_BATCHES_SETTING``.

        Older writes are included unless they are much larger than the later ones combined. Cost thus
        scales with change volume, and a large table is rewritten only once a sizable share is new.
        """
        writes = self._current(table)
        _, batch_paths = _split_base_and_batch_paths(writes)
        if len(batch_paths) < int(
            self.spark.conf.get(MAX_BATCHES_SETTING, _DEFAULT_MAX_BATCHES)
        ):
            return
        sizes = [files.size(self.spark, write.path) for write in writes]
        start = len(writes) - 2
        while start > 0 and sizes[start - 1] <= _COMPACTION_RATIO * sum(sizes[start:]):
            start -= 1
        if start > 0:
            compacted_df = self._resolve(table, writes[start:])
            self._write(table, compacted_df, _FOLD, str(writes[start].first_number))
        else:
            self.compact(table)

    def superseded(self, table: Table) -> list[str]:
        """List the directories whose data files are no longer needed by new readers.

        Keep their commit markers, which record the batches that have been applied.
        """
        active_writes = self._current(table)
        older_writes = (
            write
            for write in self._writes(table)
            if active_writes and write.path < active_writes[-1].path
        )
        return [write.path for write in older_writes if write not in active_writes]

    def _write(
        self, table: Table, rows: DataFrame, kind: str, label: str = ""
    ) -> DataFrame:
        version = 1 + max((write.number for write in self._writes(table)), default=0)
        dir_name = f"{version:09}-{kind}-{label}" if label else f"{version:09}-{kind}"
        path = self.path(table.layer, table.name, dir_name)
        is_snapshot = kind in (_FULL, _COMPACT)
        use_month_layout = table.dated_by and self.by_month
        output_df = rows if is_snapshot else rows.withColumn(_SEQUENCE, lit(version))
        partition_cols = [_MONTH] if use_month_layout and is_snapshot else []
        if use_month_layout:
            output_df = output_df.withColumn(_MONTH, year_month(table.dated_by))
            if partition_cols and not (kind == _FULL and table.written_by_task):
                output_df = output_df.hint("rebalance", _MONTH)
            output_df = output_df.sortWithinPartitions(_MONTH, table.dated_by)
        output_df.write.options(**files.PARQUET_COMPRESSION_OPTIONS).parquet(
            path, partitionBy=partition_cols
        )
        files.write_text(self.spark, f"{path}/{_SCHEMA_FILE}", output_df.schema.json())
        files.mark_committed(self.spark, path)
        self._register(table, rows.schema)
        return self._scan(table, [path]).drop(_SEQUENCE)

    def _resolve(
        self,
        table: Table,
        writes: list[_WriteFolder],
        key_filter: RowFilter | None = None,
        months: Column | None = None,
    ) -> DataFrame:
        def scan_filtered(paths: list[str]) -> DataFrame:
            df = self._scan(table, paths, months)
            return key_filter(df) if key_filter else df

        base_paths, batch_paths = _split_base_and_batch_paths(writes)
        if not batch_paths:
            return scan_filtered(base_paths)
        latest_df = changes_df = scan_filtered(batch_paths)
        if table.key and len(batch_paths) > 1:
            latest_df = changes_df.withColumn(
                "_newest", expr(_build_latest_record_predicate(table))
            ).filter("_newest")
        latest_df = latest_df.drop(_SEQUENCE, "_newest")
        if not base_paths:
            return latest_df
        base_df = scan_filtered(base_paths)
        if table.key:
            should_broadcast = (
                sum(files.size(self.spark, path) for path in batch_paths)
                <= BROADCAST_BATCH_BYTES
            )
            base_df = _exclude_keys(
                base_df, changes_df.select(*table.key), should_broadcast
            )
        return union_all([base_df, latest_df])

    def _scan(
        self, table: Table, paths: list[str], months: Column | None = None
    ) -> DataFrame:
        # Committed directories are immutable, so each table's latest file listing can be cached.
        cached_paths, df = self._listed.get(table, (None, None))
        if cached_paths != paths:
            df = self.spark.read.schema(self._schema(paths[-1])).parquet(*paths)
            self._listed[table] = paths, df
        if table.dated_by and months is not None:
            if _MONTH not in self._schema(paths[0]).names:
                df = df.withColumn(_MONTH, year_month(table.dated_by))
            df = df.filter(months)
        return df.drop(_MONTH)

    def _schema(self, path: str) -> StructType:
        """Load a write's schema. Prefer the sidecar, as empty partitioned tables have no data files."""
        if path not in self._schemas:
            schema_path = f"{path}/{_SCHEMA_FILE}"
            self._schemas[path] = (
                StructType.fromJson(
                    json.loads(files.read_text(self.spark, schema_path))
                )
                if files.exists(self.spark, schema_path)
                else self.spark.read.parquet(path).schema
            )
        return self._schemas[path]

    def _required(self, table: Table) -> list[_WriteFolder]:
        if writes := self._current(table):
            return writes
        raise MissingTableError(f"{table} not found in {self.root}")

    def _writes(self, table: Table) -> list[_WriteFolder]:
        table_dir = self.path(table.layer, table.name)
        matches = filter(
            None,
            map(_FOLDER_NAME_PATTERN.fullmatch, files.children(self.spark, table_dir)),
        )
        return [
            _WriteFolder(f"{table_dir}/{match[0]}", int(match[1]), match[2], match[3])
            for match in matches
        ]

    def _committed_from(self, table: Table, *start_kinds: str) -> list[_WriteFolder]:
        """Return committed writes, starting at the latest one whose kind is in ``start_kinds``."""
        committed_writes = []
        for write in reversed(self._writes(table)):
            if self._is_committed(write.path):
                committed_writes.append(write)
                if write.kind in start_kinds:
                    break
        return committed_writes[::-1]

    def _is_committed(self, path: str) -> bool:
        # Commits are final, so cache them to avoid repeated file system calls in long-running streams.
        if path not in self._committed and files.is_committed(self.spark, path):
            self._committed.add(path)
        return path in self._committed

    def _current(self, table: Table) -> list[_WriteFolder]:
        """Return the latest snapshot and later writes, except those a minor compaction replaced."""
        active_writes = []
        for write in reversed(self._committed_from(table, _FULL, _COMPACT)):
            if not active_writes or write.number < active_writes[-1].first_number:
                active_writes.append(write)
        return active_writes[::-1]

    def _since_replace(self, table: Table) -> list[_WriteFolder]:
        return self._committed_from(table, _FULL)

    def _register(self, table: Table, schema: StructType) -> None:
        if self.private:
            return
        spark, writes = self.spark, self._current(table)
        catalog.create_schema(spark, table.layer, self.path(table.layer))
        # Keep an existing view as a view: only switching between the two briefly drops the name.
        if len(writes) == 1 and not catalog.is_view(spark, str(table)):
            catalog.register_external_table(spark, str(table), writes[0].path, schema)
            return
        files_table = f"{table}_files"
        table_dir = self.path(table.layer, table.name)
        versioned_schema = StructType([*schema, StructField(_SEQUENCE, IntegerType())])
        catalog.register_external_table(spark, files_table, table_dir, versioned_schema)
        catalog.create_or_replace_view(
            spark, str(table), _build_view_sql(table, files_table, schema.names, writes)
        )


def _split_base_and_batch_paths(
    writes: list[_WriteFolder],
) -> tuple[list[str], list[str]]:
    batch_paths = [write.path for write in writes if write.kind in (_BATCH, _FOLD)]
    return [
        write.path for write in writes if write.kind in (_FULL, _COMPACT)
    ], batch_paths


def _exclude_keys(
    rows: DataFrame, keys: DataFrame, should_broadcast: bool
) -> DataFrame:
    excluded_keys_df = keys.toDF(*(f"_new_{name}" for name in keys.columns))
    join_condition = [
        col(name).eqNullSafe(col(f"_new_{name}")) for name in keys.columns
    ]
    if should_broadcast:
        return rows.join(broadcast(excluded_keys_df), join_condition, "left_anti")
    candidates_df, unmatched_df = split_by_keys(rows, keys, keys.columns)
    return unmatched_df.union(
        candidates_df.join(excluded_keys_df, join_condition, "left_anti")
    )


def _build_latest_record_predicate(table: Table) -> str:
    key_cols = ", ".join(table.key)
    return f"rank() OVER (PARTITION BY {key_cols} ORDER BY {_SEQUENCE} DESC NULLS LAST) = 1"


def _build_view_sql(
    table: Table, files_table: str, columns: list[str], writes: list[_WriteFolder]
) -> str:
    """Build the SQL for a table's current rows, pruning files that are not part of ``writes``."""

    def build_source_sql(selected_writes: list[_WriteFolder]) -> str:
        dir_pattern = (
            f"/0*({'|'.join(str(write.number) for write in selected_writes)})-[^/]*"
        )
        return f"{files_table} WHERE _metadata.file_path RLIKE '{dir_pattern}(/{_MONTH}=[^/]*)?/[^/]*$'"

    select_list = ", ".join(columns)
    if not table.key or len(writes) == 1:
        return f"SELECT {select_list} FROM {build_source_sql(writes)}"
    return f"""
        SELECT {select_list}
        FROM (SELECT * FROM {build_source_sql(writes[:1])}) AS first
        ANTI JOIN (SELECT * FROM {build_source_sql(writes[1:])}) AS later
            ON {" AND ".join(f"first.{name} <=> later.{name}" for name in table.key)}
        UNION ALL
        SELECT {select_list}
        FROM (SELECT *, {_build_latest_record_predicate(table)} AS _newest FROM {build_source_sql(writes[1:])})
        WHERE _newest
    """
