"""Register tables and views in the session catalog for SQL access."""

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_LOCK = Lock()
_RECURSIVE_LOOKUP_OPTION = "recursiveFileLookup"


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create the schema if it does not exist."""
    with _LOCK:
        if not spark.catalog.databaseExists(name):
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
            )


def is_view(spark: SparkSession, name: str) -> bool:
    """Check whether ``name`` is an existing view."""
    return _get_table_type(spark, name) == "VIEW"


def register_external_table(
    spark: SparkSession, name: str, folder: str, schema: StructType
) -> None:
    """Register an external table over all Parquet files under the folder.

    An existing table with the same schema is repointed atomically, so it stays available to readers.
    """
    with _LOCK:
        kind = _get_table_type(spark, name)
        if kind == "EXTERNAL" and _has_layout(spark, name, schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(folder)}")
            return
        _drop(spark, name, kind)
        spark.catalog.createTable(
            name,
            folder,
            "parquet",
            schema.toNullable(),
            **{_RECURSIVE_LOOKUP_OPTION: "true"},
        )


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or atomically replace the definition of an existing one."""
    with _LOCK:
        kind = _get_table_type(spark, name)
        if kind == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {query}")
            return
        _drop(spark, name, kind)
        spark.sql(f"CREATE VIEW {name} AS {query}")


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _has_layout(spark: SparkSession, name: str, schema: StructType) -> bool:
    metadata = [
        tuple(row[:2]) for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    ]
    columns = [(field.name, field.dataType.simpleString()) for field in schema]
    options = dict(metadata).get("Storage Properties", "")
    return (
        metadata[: len(columns) + 1] == [*columns, ("", "")]
        and _RECURSIVE_LOOKUP_OPTION in options
    )


def _drop(spark: SparkSession, name: str, kind: str | None) -> None:
    if kind == "MANAGED":
        raise RuntimeError(
            f"{name} is a managed table, and dropping it would delete its data"
        )
    if kind:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
