"""Catalog work: databases, tables over files, inserts and schema changes.

Tables are always given an explicit location, so dropping and re-registering
a table (to change a column type, say) keeps its files, and data never lands
in a default warehouse folder on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import unique_name


def quote(name: str) -> str:
    """Back-quote each part of a (database.)table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a catalog database if absent (optionally at ``location``); return its name."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{where}")
    return name


def run_database(spark: SparkSession, folder: str, prefix: str = "quarry") -> str:
    """A fresh database for one run, stored under the run's folder."""
    return create_database(spark, unique_name(prefix), f"{folder}/warehouse")


def table_over(spark: SparkSession, table: str, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None, options: dict[str, str] | None = None) -> str:
    """Register existing files as an external table; nothing is copied or rewritten."""
    spark.catalog.createTable(table, path=path, source=fmt, schema=schema, **(options or {}))
    return table


def save_table(df: DataFrame, table: str, path: str, fmt: str = "parquet", mode: str = "errorifexists",
               partition_by: Sequence[str] = (), options: dict[str, str] | None = None,
               bucket_by: Sequence[str] = (), buckets: int = 1) -> str:
    """Write ``df`` to ``path`` and register it as ``table`` in one step.

    With ``bucket_by``, rows are stored in ``buckets`` by these columns and sorted by them.
    """
    writer = df.write.mode(mode).format(fmt).option("path", path)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(table)
    return table


def insert_values(spark: SparkSession, table: str, rows: Sequence[Sequence[object]]) -> None:
    """Append literal rows with ``INSERT INTO ... VALUES`` (new files; existing ones untouched)."""
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    spark.sql(f"INSERT INTO {quote(table)} VALUES {values}")


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def insert_positional(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into ``table`` binding columns by position, as ``INSERT INTO ... SELECT`` does."""
    df.write.insertInto(table, overwrite=overwrite)


def describe_columns(spark: SparkSession, database: str, tables: Sequence[str] | None = None) -> DataFrame:
    """One row per (table, column) of ``database``: name, 1-based position and SQL type name."""
    rows = []
    names = tables or [t.name for t in spark.catalog.listTables(database)]
    for table in names:
        for position, column in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1):
            rows.append((table, column.name, position, column.dataType.lower()))
    schema = "table_name string, column_name string, position int, data_type string"
    return spark.createDataFrame(rows, schema)


def change_column(spark: SparkSession, table: str, old: str, new: str, new_type: str,
                  options: dict[str, str] | None = None) -> str:
    """Rename and retype a column of a file-backed table without touching its files.

    The table is dropped from the catalog (its files stay, the location is
    external) and declared again over the same location with the new column,
    so the stored text is read again under the new type. ``options`` are the
    table's reader options; by default they are taken from the catalog.
    """
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect()
    meta = {r["col_name"]: r["data_type"] for r in info}
    location, provider = meta["Location"], meta["Provider"]
    opts = options if options is not None else _storage_options(meta.get("Storage Properties", ""))
    columns = [f"`{new}` {new_type}" if f.name == old else f"`{f.name}` {f.dataType.simpleString()}"
               for f in spark.table(table).schema.fields]
    spark.sql(f"DROP TABLE {quote(table)}")
    option_sql = ", ".join(f"'{k}' '{_escape(v)}'" for k, v in opts.items())
    spark.sql(f"CREATE TABLE {quote(table)} ({', '.join(columns)}) USING {provider}"
              + (f" OPTIONS ({option_sql})" if option_sql else "") + f" LOCATION '{location}'")
    return table


def _escape(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _storage_options(text: str) -> dict[str, str]:
    text = text.strip().strip("[]")
    out = {}
    for part in text.split(", ") if text else []:
        if "=" in part:
            key, value = part.split("=", 1)
            if key != "path":
                out[key] = value
    return out
