"""Explicit schemas of the shop's tables and a loader that applies them.

Jobs read their inputs with these schemas rather than trusting whatever a file
says, so a producer that changes a type fails loudly at the scan instead of
silently changing a report. Parquet still prunes columns and pushes filters
under an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _F, _D = T.StringType(), T.LongType(), T.IntegerType(), T.FloatType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", _L), ("category_department_id", _L), ("category_name", _S)),
    "products": _schema(("product_id", _L), ("product_category_id", _L), ("product_name", _S),
                        ("product_description", _S), ("product_price", _F), ("product_image", _S)),
    "retail_customers": _schema(("customer_id", _L), ("customer_fname", _S), ("customer_lname", _S),
                                ("customer_email", _S), ("customer_password", _S),
                                ("customer_street", _S), ("customer_city", _S),
                                ("customer_state", _S), ("customer_zipcode", _S)),
    "retail_orders": _schema(("order_id", _L), ("order_date", _TS), ("order_customer_id", _L),
                             ("order_status", _S)),
    "order_items": _schema(("order_item_id", _L), ("order_item_order_id", _L),
                           ("order_item_product_id", _L), ("order_item_quantity", _I),
                           ("order_item_subtotal", _F), ("order_item_product_price", _F)),
    "employees": _schema(("employee_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
                         ("phone_number", _S), ("hire_date", T.DateType()), ("job_id", _S),
                         ("salary", T.DecimalType(8, 2)), ("commission_pct", T.DecimalType(2, 2)),
                         ("manager_id", _L), ("department_id", _L), ("birth_date", _S)),
    "visa_lines": _schema(("value", _S)),
    "crime_lines": _schema(("value", _S)),
    "stock_prices": _schema(("stockticker", _S), ("transactiondate", _S), ("openprice", _F),
                            ("highprice", _F), ("lowprice", _F), ("closeprice", _F), ("volume", _L)),
    "stock_symbols": _schema(("ticker", _S), ("name", _S)),
    "sensor_readings": _schema(("reading_id", _L), ("device_id", _L), ("phone_model", _S),
                               ("temperature", _D), ("reading_ts", _TS)),
    "build_runs": _schema(("name", _S), ("age", _S), ("build_start_date", _S)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}

# The five tables of the order system, in the order a full import copies them,
# with the column that identifies a row (None: the source table has no key).
RETAIL_TABLES: dict[str, str | None] = {
    "categories": "category_id",
    "products": "product_id",
    "retail_customers": "customer_id",
    "retail_orders": "order_id",
    "order_items": None,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def load_many(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Several tables of ``root``, each with its declared schema."""
    return [load(spark, root, name) for name in names]
