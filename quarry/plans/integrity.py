"""Checks of the order system's dump before it is used.

Each table is read once: repeated rows are folded, the keys it refers to are looked up, and every row is tagged with
the checks that it fails. The tagged rows are stored by check and counted from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import cents
from quarry.session import run_folder
from quarry.sources.tables import load_many

CHECKS = ("repeated_orders", "repeated_items", "orders_unknown_customer", "items_unknown_order", "items_unknown_product",
          "products_unknown_category", "items_without_subtotal", "items_wrong_subtotal")

RETAIL_INTEGRITY_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders), i AS (SELECT DISTINCT * FROM order_items)
SELECT 'repeated_orders' AS check_name, (SELECT COUNT(*) - COUNT(DISTINCT order_id) FROM retail_orders) AS failed_rows
UNION ALL SELECT 'repeated_items', (SELECT COUNT(*) - COUNT(DISTINCT order_item_id) FROM order_items)
UNION ALL SELECT 'orders_unknown_customer',
       (SELECT COUNT(*) FROM o WHERE NOT EXISTS (SELECT 1 FROM retail_customers WHERE customer_id = order_customer_id))
UNION ALL SELECT 'items_unknown_order',
       (SELECT COUNT(*) FROM i WHERE NOT EXISTS (SELECT 1 FROM retail_orders WHERE order_id = order_item_order_id))
UNION ALL SELECT 'items_unknown_product',
       (SELECT COUNT(*) FROM i WHERE NOT EXISTS (SELECT 1 FROM products WHERE product_id = order_item_product_id))
UNION ALL SELECT 'products_unknown_category',
       (SELECT COUNT(*) FROM products WHERE NOT EXISTS (SELECT 1 FROM categories WHERE category_id = product_category_id))
UNION ALL SELECT 'items_without_subtotal', (SELECT COUNT(*) FROM i WHERE order_item_subtotal IS NULL)
UNION ALL SELECT 'items_wrong_subtotal',
       (SELECT COUNT(*) FROM i WHERE CAST(order_item_subtotal AS DECIMAL(18,2))
                                     <> order_item_quantity * CAST(order_item_product_price AS DECIMAL(18,2)))
"""


def _folded(table: DataFrame) -> DataFrame:
    """Each row once, with the number of further copies."""
    return table.groupBy(*table.columns).agg((F.count(F.lit(1)) - 1).alias("further_copies"))


def _marked(table: DataFrame, column: str, known: DataFrame, key: str, mark: str) -> DataFrame:
    """``table`` with ``mark`` set where ``known`` has the value of ``column`` as a ``key``."""
    keys = known.select(F.col(key).alias(f"{mark}_key"), F.lit(True).alias(mark)).distinct()
    return table.join(keys, F.col(column) == F.col(f"{mark}_key"), "left").drop(f"{mark}_key")


def _tagged(table: DataFrame, columns: list[str], checks: dict[str, Column]) -> DataFrame:
    """Each row once for every check it fails, with the ``failed_rows`` that it stands for there."""
    failed = [F.when(rows > 0, F.struct(F.lit(name).alias("check_name"), rows.cast("long").alias("failed_rows"))) for name, rows in checks.items()]
    return table.select(*columns, F.explode(F.array_compact(F.array(*failed))).alias("check")).select(*columns, "check.*")


def failing_rows(categories: DataFrame, products: DataFrame, customers: DataFrame, orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Rows of each table that fail a check, tagged with ``check_name``.

    A repeated row counts under the check for repeats as often as it has further copies, and once under the others.
    """
    order_marks = _marked(_folded(orders), "order_customer_id", customers, "customer_id", "has_customer")
    item_marks = _marked(_marked(_folded(items), "order_item_order_id", orders, "order_id", "has_order"),
                         "order_item_product_id", products, "product_id", "has_product")
    expected = F.col("order_item_quantity") * cents("order_item_product_price")
    return {
        "retail_orders": _tagged(order_marks, orders.columns, {
            "repeated_orders": F.col("further_copies"),
            "orders_unknown_customer": F.col("has_customer").isNull().cast("int")}),
        "order_items": _tagged(item_marks, items.columns, {
            "repeated_items": F.col("further_copies"),
            "items_unknown_order": F.col("has_order").isNull().cast("int"),
            "items_unknown_product": F.col("has_product").isNull().cast("int"),
            "items_without_subtotal": F.col("order_item_subtotal").isNull().cast("int"),
            "items_wrong_subtotal": (cents("order_item_subtotal") != expected).cast("int")}),
        "products": _tagged(_marked(products, "product_category_id", categories, "category_id", "has_category"), products.columns, {
            "products_unknown_category": F.col("has_category").isNull().cast("int")}),
    }


def run_retail_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed rows of every check, zeros included; the rows themselves lie in one folder for each table and check."""
    out = run_folder(spark, "retail_integrity_report")
    tables = load_many(spark, root, "categories", "products", "retail_customers", "retail_orders", "order_items")
    counts = []
    for name, rows in failing_rows(*tables).items():
        rows.write.partitionBy("check_name").parquet(f"{out}/{name}")
        counts.append(spark.read.schema(rows.schema).parquet(f"{out}/{name}").select("check_name", "failed_rows"))
    checks = spark.createDataFrame([(name, 0) for name in CHECKS], "check_name string, failed_rows long")
    return reduce(DataFrame.unionByName, counts, checks).groupBy("check_name").agg(F.sum("failed_rows").alias("failed_rows"))
