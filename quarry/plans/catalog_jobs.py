"""Catalog jobs: register tables, describe them, stage text into ORC, append values, retype columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.catalog import (change_column, create_database, describe_columns, insert_values,
                                      quote, run_database, save_table, table_over)
from quarry.session import run_folder, unique_name
from quarry.sources.tables import RETAIL_TABLES, load, table_path

CATALOG_DESCRIBE_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       lower(CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float'
                  WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE data_type END) AS data_type
FROM information_schema.columns
WHERE table_name IN ('categories', 'products', 'retail_customers', 'retail_orders', 'order_items')
"""


def register_retail_tables(spark: SparkSession, root: str) -> str:
    """Register the five retail tables of ``root``; columns and types come from the files.

    The database is named ``retail``. Where the catalog has one already, it stays as it is and a number is added.
    """
    name = unique_name("retail") if spark.catalog.databaseExists("retail") else "retail"
    database = create_database(spark, name, f"{run_folder(spark, 'retail_catalog')}/warehouse")
    for name in RETAIL_TABLES:
        path = table_path(root, name)
        table_over(spark, f"{database}.{name}", path, "parquet", schema=spark.read.parquet(path).schema)
    return database


def run_catalog_describe(spark: SparkSession, root: str) -> DataFrame:
    """Register the retail tables in a catalog database and list their columns and types."""
    return describe_columns(spark, register_retail_tables(spark, root), list(RETAIL_TABLES))


CATEGORY_INSERT_VALUES_SQL = """
SELECT * FROM categories UNION ALL SELECT * FROM (VALUES (1001, 2, 'Gift Cards'), (1002, 3, 'Clearance ')) t
"""

NEW_CATEGORIES = [(1001, 2, "Gift Cards"), (1002, 3, "Clearance ")]


def run_category_insert_values(spark: SparkSession, root: str, rows=NEW_CATEGORIES) -> DataFrame:
    """Save categories as a catalog table, then append literal rows with INSERT ... VALUES."""
    out = run_folder(spark, "category_insert_values")
    table = save_table(load(spark, root, "categories"), f"{run_database(spark, out)}.categories",
                       f"{out}/categories")
    insert_values(spark, table, rows)
    return spark.table(table)


ITEM_COLUMNS_DDL = ("order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
                    "order_item_quantity int, order_item_subtotal float, order_item_product_price float")


def stage_text_into_orc(spark: SparkSession, landed: str, folder: str) -> DataFrame:
    """Create a database with a typed comma-text staging table, load the landed files into it
    (they stay where they are), and insert the staged rows into an ORC table."""
    db = run_database(spark, folder, "staging")
    staging, final = f"{db}.order_items_text", f"{db}.order_items_orc"
    text_options = "sep ',', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'"
    spark.sql(f"CREATE TABLE {quote(staging)} ({ITEM_COLUMNS_DDL}) USING csv OPTIONS ({text_options}) "
              f"LOCATION '{folder}/staging'")
    spark.sql(f"CREATE TABLE {quote(final)} ({ITEM_COLUMNS_DDL}) USING orc OPTIONS (compression 'zlib') "
              f"LOCATION '{folder}/orc'")
    landed_rows = spark.read.schema(spark.table(staging).schema).csv(landed, sep=",")
    landed_rows.write.insertInto(staging)
    spark.sql(f"INSERT INTO {quote(final)} SELECT * FROM {quote(staging)}")
    return spark.table(final)


ORDER_TEXT_DDL = "order_id bigint, order_date string, order_customer_id bigint, order_status string"


def retype_order_date(spark: SparkSession, landed: str, folder: str) -> DataFrame:
    """Register order text with order_date as STRING, then change it to order_ts TIMESTAMP_NTZ.

    The files are never rewritten: the table is declared again over the same
    location and the stored text is parsed under the new type.
    """
    db = run_database(spark, folder, "orders_text")
    table = f"{db}.orders"
    options = {"sep": ",", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.S]"}
    option_sql = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    spark.sql(f"CREATE TABLE {quote(table)} ({ORDER_TEXT_DDL}) USING csv OPTIONS ({option_sql}) "
              f"LOCATION '{landed}'")
    change_column(spark, table, "order_date", "order_ts", "timestamp_ntz", options)
    return spark.table(table)
