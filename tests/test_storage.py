from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgerloom.session import create_local_dataframe
from ledgerloom.storage import catalog, scratch
from ledgerloom.storage.warehouse import (
    MAX_BATCHES_SETTING,
    WAREHOUSE_SETTING,
    MissingTableError,
    Table,
    Warehouse,
    build_month_filter,
)
from tests.support import collect_sorted_rows, corrupt_data_files

KEYED_TABLE = Table("trial", "keyed", key=("id",))
APPEND_ONLY_TABLE = Table("trial", "appended")
PARTITIONED_TABLE = Table("trial", "dated", key=("id", "day"), dated_by="day")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, "id int, value string")


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_apply_upserts_batch_by_key(warehouse, rows, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "ledgerloom.storage.warehouse.BROADCAST_BATCH_BYTES", broadcast_bytes
    )
    warehouse.replace(KEYED_TABLE, rows((1, "old"), (2, "old"), (2, "older")))
    warehouse.apply(KEYED_TABLE, rows((2, "new"), (3, "new")), "first")
    warehouse.apply(KEYED_TABLE, rows((3, "newer")), "second")
    assert collect_sorted_rows(warehouse.read(KEYED_TABLE)) == [
        (1, "old"),
        (2, "new"),
        (3, "newer"),
    ]


def test_apply_is_idempotent_after_compaction_and_restart(spark, warehouse, rows):
    warehouse.apply(APPEND_ONLY_TABLE, rows((1, "a")), "first")
    warehouse.apply(APPEND_ONLY_TABLE, rows((1, "b")), "second")
    warehouse.compact(APPEND_ONLY_TABLE)
    reopened = Warehouse(spark, warehouse.root, private=True)
    assert collect_sorted_rows(
        reopened.apply(APPEND_ONLY_TABLE, rows((9, "ignored")), "first")
    ) == [(1, "a")]
    assert collect_sorted_rows(reopened.read(APPEND_ONLY_TABLE)) == [(1, "a"), (1, "b")]
    assert len(reopened.superseded(APPEND_ONLY_TABLE)) == 2


@pytest.mark.parametrize("key", [("id", "day"), ()], ids=["upserted", "appended"])
def test_compaction_rewrites_large_table_only_above_change_threshold(
    spark, tmp_path, key
):
    session = spark.newSession()
    session.conf.set(MAX_BATCHES_SETTING, "2")
    table = Table("trial", f"folded_{len(key)}", key, dated_by="day")
    warehouse = Warehouse(session, str(tmp_path))
    expected = [(n, "old") for n in range(5000)]

    def make_batch(batch_id, start, end):
        day_expr = "make_date(2024, 1 + int(id) % 2, 1) AS day"
        padding_expr = "sha2(string(id), 256) AS bulk"
        return session.range(start, end, 1, 1).selectExpr(
            "id", f"'{batch_id}' AS value", day_expr, padding_expr
        )

    def apply_batch(batch_id, start, end):
        warehouse.apply(table, make_batch(batch_id, start, end), batch_id)
        warehouse.compact_if_due(table)
        expected[:] = [row for row in expected if not (key and start <= row[0] < end)]
        expected.extend((n, batch_id) for n in range(start, end))
        return [
            Path(directory).name.split("-")[1]
            for directory in warehouse.superseded(table)
        ]

    def collect_id_value_pairs(df):
        return sorted(map(tuple, df.select("id", "value").collect()))

    warehouse.replace(table, make_batch("old", 0, 5000))
    assert apply_batch("1", 0, 4) == []
    assert apply_batch("2", 2, 6) == ["batch", "batch"]
    assert apply_batch("3", 3, 5) == ["batch", "batch", "fold", "batch"]
    assert collect_id_value_pairs(warehouse.read_batch(table, "2")) == [
        (n, "2") for n in range(2, 6)
    ]

    for directory in warehouse.superseded(table):
        corrupt_data_files(directory)
    reopened = Warehouse(session, warehouse.root)
    assert reopened.applied_batches(table) == ["1", "2", "3"]
    assert (
        collect_id_value_pairs(reopened.read(table))
        == collect_id_value_pairs(session.table(str(table)))
        == sorted(expected)
    )
    february_df = reopened.read(table, months=build_month_filter("2024-02"))
    assert collect_id_value_pairs(february_df) == sorted(
        row for row in expected if row[0] % 2
    )

    assert "full" in apply_batch("4", 4000, 6000)
    assert collect_id_value_pairs(warehouse.read(table)) == sorted(expected)


def test_replace_clears_batch_history_and_preserves_reader_snapshots(warehouse, rows):
    snapshot_df = warehouse.apply(KEYED_TABLE, rows((1, "a")), "first")
    warehouse.replace(KEYED_TABLE, rows((2, "b")))
    assert warehouse.applied_batches(KEYED_TABLE) == []
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(warehouse.read(KEYED_TABLE)),
    ) == ([(1, "a")], [(2, "b")])


def test_failed_write_leaves_table_unchanged(spark, warehouse, rows):
    warehouse.replace(KEYED_TABLE, rows((1, "a")))
    failing_df = spark.range(4).selectExpr(
        "id", "string(raise_error('lost executor')) AS value"
    )
    with pytest.raises(Exception, match="lost executor"):
        warehouse.replace(KEYED_TABLE, failing_df)
    assert collect_sorted_rows(warehouse.read(KEYED_TABLE)) == [(1, "a")]
    assert collect_sorted_rows(warehouse.replace(KEYED_TABLE, rows((2, "b")))) == [
        (2, "b")
    ]


@pytest.mark.parametrize("table", [KEYED_TABLE, APPEND_ONLY_TABLE], ids=str)
def test_catalog_stays_in_sync_with_warehouse(spark, tmp_path, rows, table):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    steps = [
        lambda: warehouse.replace(table, rows((1, "a"), (2, "a"))),
        lambda: warehouse.apply(table, rows((2, "b")), "first"),
        lambda: warehouse.apply(table, rows(), "second"),
        lambda: warehouse.compact(table),
        lambda: [
            corrupt_data_files(directory) for directory in warehouse.superseded(table)
        ],
        lambda: warehouse.apply(table, rows((1, "c")), "third"),
    ]
    for step in steps:
        step()
        assert collect_sorted_rows(spark.table(str(table))) == collect_sorted_rows(
            warehouse.read(table)
        )


def test_partitioned_table_supports_empty_write_and_catalog_lookup_after_upsert(
    spark, tmp_path, rows
):
    def make_dated_rows(*values):
        return rows(*values).selectExpr("*", "make_date(2024, id, 1) AS day")

    Warehouse(spark, str(tmp_path)).replace(PARTITIONED_TABLE, make_dated_rows())
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read(PARTITIONED_TABLE).columns == ["id", "value", "day"]
    warehouse.replace(
        PARTITIONED_TABLE, make_dated_rows((1, "a"), (2, "a"), (None, "a"))
    )
    assert (
        collect_sorted_rows(spark.table(str(PARTITIONED_TABLE)), "value")
        == [("a",)] * 3
    )
    warehouse.apply(PARTITIONED_TABLE, make_dated_rows((2, "b"), (None, "b")), "first")
    for stored_df in (
        warehouse.read(PARTITIONED_TABLE),
        spark.table(str(PARTITIONED_TABLE)),
    ):
        assert collect_sorted_rows(stored_df, "id", "value") == [
            (None, "b"),
            (1, "a"),
            (2, "b"),
        ]


def test_catalog_entries_are_updated_without_being_dropped(
    spark, tmp_path, rows, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    replaced_table = Table("trial", "replaced")
    warehouse.replace_all({replaced_table: rows((1, "a")), KEYED_TABLE: rows((1, "a"))})
    warehouse.apply(KEYED_TABLE, rows((1, "b")), "first")
    monkeypatch.setattr(catalog, "_drop", lambda *_: pytest.fail("a name was dropped"))
    warehouse.replace(replaced_table, rows((1, "c")))
    warehouse.compact(KEYED_TABLE)
    warehouse.apply(KEYED_TABLE, rows((1, "c")), "second")
    assert (
        collect_sorted_rows(spark.table(str(replaced_table)))
        == collect_sorted_rows(spark.table(str(KEYED_TABLE)))
        == [(1, "c")]
    )


def test_only_configured_warehouse_registers_tables_in_catalog(spark, tmp_path, rows):
    configured_session = spark.newSession()
    configured_session.conf.set(WAREHOUSE_SETTING, str(tmp_path))
    Warehouse(configured_session).replace(
        Table("trial", "published"), rows((1, "named"))
    )
    Warehouse(spark).replace(Table("trial", "published"), rows((1, "casual")))
    Warehouse.temporary(configured_session).replace(
        Table("trial", "published"), rows((1, "temporary"))
    )
    assert collect_sorted_rows(spark.table("trial.published")) == [(1, "named")]


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path, rows):
    spark.sql(f"CREATE SCHEMA owned LOCATION '{tmp_path / 'owned'}'")
    rows((1, "theirs")).write.saveAsTable("owned.rows")
    with pytest.raises(RuntimeError, match="managed"):
        Warehouse(spark, str(tmp_path / "ours")).replace(Table("owned", "rows"), rows())
    assert collect_sorted_rows(spark.table("owned.rows")) == [(1, "theirs")]


def test_read_raises_for_missing_table(warehouse):
    with pytest.raises(MissingTableError, match="trial.keyed"):
        warehouse.read(KEYED_TABLE)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, rows):
    outer_scope_df = scratch.materialize(rows((1, "a")))
    with scratch.scratch_scope(spark):
        scratch_file = Path(
            urlparse(scratch.materialize(outer_scope_df).inputFiles()[0]).path
        )
        assert (
            scratch_file.is_relative_to(
                urlparse(scratch.get_checkpoint_dir(spark)).path
            )
            and scratch_file.exists()
        )
    assert not scratch_file.exists()
    assert collect_sorted_rows(outer_scope_df) == [(1, "a")]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
