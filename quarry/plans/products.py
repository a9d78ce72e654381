"""Product catalog rankings with exact tie rules.

``top_products_per_category`` keeps every product tied at the cut (a dense
rank over distinct prices), ``top_distinct_prices_per_category`` lists the
distinct prices themselves, and ``product_price_rank`` leaves gaps after ties.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_key, month_number
from quarry.functions.money import cents, money_sum, to_money
from quarry.functions.udfs import per_group
from quarry.operators.ranking import dense_top_n, numbered_top_k, rank_by_value, with_value_ranks
from quarry.plans.common import clean_items, is_finished
from quarry.session import run_folder
from quarry.sinks.files import write_delimited
from quarry.sources.tables import load, load_many

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT product_id, product_category_id, product_name, product_price,
       CAST(DENSE_RANK() OVER (PARTITION BY product_category_id ORDER BY product_price DESC) AS INTEGER) AS r
FROM products WHERE product_price IS NOT NULL QUALIFY r <= 3
"""


def top_products_per_category(products: DataFrame, n: int = 3) -> DataFrame:
    """Products whose price is among their category's ``n`` highest distinct prices, ties kept."""
    ranked = dense_top_n(products, ["product_category_id"], "product_price", n, "price_rank")
    return ranked.select("product_id", "product_category_id", "product_name", "product_price",
                         F.col("price_rank").cast("int"))


def run_top_products_per_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Products at each category's ``n`` highest distinct prices."""
    return top_products_per_category(load(spark, root, "products"), n)


TOP_DISTINCT_PRICES_PER_CATEGORY_SQL = """
WITH d AS (SELECT DISTINCT product_category_id, product_price FROM products WHERE product_price IS NOT NULL)
SELECT product_category_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_category_id ORDER BY product_price DESC) AS INTEGER) AS position,
       product_price
FROM d QUALIFY position <= 5
"""


def top_distinct_prices_per_category(products: DataFrame, n: int = 5) -> DataFrame:
    """Each category's ``n`` highest distinct prices with their position."""
    prices = products.where(F.col("product_price").isNotNull()).select(
        "product_category_id", "product_price").distinct()
    w = Window.partitionBy("product_category_id").orderBy(F.col("product_price").desc())
    return (prices.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
            .select("product_category_id", F.col("position").cast("int"), "product_price"))


def run_top_distinct_prices_per_category(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each category's ``n`` highest distinct prices."""
    return top_distinct_prices_per_category(load(spark, root, "products"), n)


PRODUCT_PRICE_RANK_SQL = """
SELECT product_id, product_category_id, product_price,
       CAST(RANK() OVER (PARTITION BY product_category_id ORDER BY product_price DESC NULLS LAST) AS INTEGER)
FROM products
"""


def product_price_rank(products: DataFrame) -> DataFrame:
    """Rank by price within the category, gaps after ties, NULL prices last and tied."""
    ranked = rank_by_value(products, ["product_category_id"], "product_price", "price_rank")
    return ranked.select("product_id", "product_category_id", "product_price",
                         F.col("price_rank").cast("int"))


def run_product_price_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every product's price rank within its category."""
    return product_price_rank(load(spark, root, "products"))


TOP_CATEGORIES_BY_PRICE_SQL = """
WITH t AS (SELECT c.category_id, c.category_name,
                  SUM(CAST(p.product_price AS DECIMAL(12,2))) AS total
           FROM products p JOIN categories c ON c.category_id = p.product_category_id
           GROUP BY 1, 2)
SELECT category_id, category_name, CAST(ROUND(total, 2) AS DOUBLE) AS category_total_price
FROM t WHERE total IS NOT NULL ORDER BY total DESC, category_id LIMIT 10
"""


def top_categories_by_price(products: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest summed price; prices are summed before the name lookup."""
    totals = (products.groupBy(F.col("product_category_id").alias("category_id"))
              .agg(money_sum("product_price").alias("total")))
    names = categories.select("category_id", "category_name")
    candidates = totals.join(names, "category_id").where(F.col("total").isNotNull())
    best = numbered_top_k(candidates, [F.col("total").desc(), F.col("category_id")], k)
    return best.select("category_id", "category_name", to_money(F.col("total")).alias("category_total_price"))


def run_top_categories_by_price(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest summed catalog price."""
    return top_categories_by_price(*load_many(spark, root, "products", "categories"), k=k)


TOP_PRICED_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_price DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, product_price
FROM products WHERE product_price IS NOT NULL ORDER BY product_price DESC, product_id LIMIT 5
"""


def top_priced_products(products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most expensive products overall (NULL prices skipped), ties to the smaller id."""
    priced = products.where(F.col("product_price").isNotNull())
    best = numbered_top_k(priced, [F.col("product_price").desc(), F.col("product_id")], k)
    return best.select(F.col("position").cast("int"), "product_id", "product_name", "product_price")


def run_top_priced_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most expensive products overall."""
    return top_priced_products(load(spark, root, "products"), k)


PRODUCTS_BY_CATEGORY_PRICE_SQL = """
SELECT product_id, product_category_id, product_name, product_price FROM products
WHERE product_price IS NOT NULL
"""


def run_products_by_category_price(spark: SparkSession, root: str) -> DataFrame:
    """Priced products as comma text ordered by category ascending, then price descending.

    The mixed-direction order is one range-partitioned sort; ties keep the
    product id order so the text is repeatable.
    """
    out = run_folder(spark, "products_by_category_price")
    priced = load(spark, root, "products").where(F.col("product_price").isNotNull()).select(
        "product_id", "product_category_id", "product_name", "product_price")
    ordered = priced.orderBy(F.col("product_category_id").asc(), F.col("product_price").desc(),
                             F.col("product_id").asc())
    write_delimited(ordered, f"{out}/text", priced.columns, ",")
    return priced


def run_top_products_per_category_pandas(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The per-category top-``n`` price rule written as a per-group Python function.

    The function gets each category's distinct prices, not its products, so a
    large category stays small in Python; products are joined to the prices it
    picks. The built-in ``top_products_per_category`` gives the same rows.
    """
    def top_n(prices: pd.DataFrame) -> pd.DataFrame:
        best = prices.nlargest(n, "product_price")
        return best.assign(price_rank=range(1, len(best) + 1))

    products, keys = load(spark, root, "products"), ["product_category_id", "product_price"]
    prices = products.where(F.col("product_price").isNotNull()).select(*keys).distinct()
    schema = f"product_category_id long, product_price {dict(products.dtypes)['product_price']}, price_rank int"
    best = per_group(prices, ["product_category_id"], top_n, schema)
    return with_value_ranks(products, best, keys, "price_rank").select(
        "product_id", "product_category_id", "product_name", "product_price", "price_rank")


CATEGORY_REVENUE_TREND_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
     i AS (SELECT DISTINCT * FROM order_items),
     m AS (SELECT c.category_id, year(o.order_date) * 12 + month(o.order_date) - 1 AS number, c.category_department_id AS department_id,
                  c.category_name, SUM(CAST(i.order_item_subtotal AS DECIMAL(18,2))) AS revenue
           FROM i JOIN o ON o.order_id = i.order_item_order_id JOIN products p ON p.product_id = i.order_item_product_id
           JOIN categories c ON c.category_id = p.product_category_id GROUP BY ALL)
SELECT m.category_id, CAST(m.number // 12 * 100 + m.number % 12 + 1 AS INTEGER) AS month_key, m.department_id, m.category_name,
       CAST(m.revenue AS DOUBLE) AS revenue, CAST(m.revenue - b.revenue AS DOUBLE) AS revenue_change
FROM m LEFT JOIN m b ON b.category_id = m.category_id AND b.number = m.number - 1
"""


def category_revenue_trend(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue of finished orders per category and calendar month, and its change from the month before.

    The change looks back one month by the calendar, not one row, and is NULL where that month has no sale.
    """
    finished = (orders.where(is_finished(F.col("order_status"))).dropDuplicates(["order_id"])
                .select("order_id", month_number("order_date").alias("month")))
    sold = clean_items(items).select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"),
                                     cents("order_item_subtotal").alias("amount"))
    per_product = sold.join(finished, "order_id").groupBy("product_id", "month").agg(F.sum("amount").alias("amount"))
    of_category = (products.join(categories, F.col("product_category_id") == F.col("category_id"))
                   .select("product_id", "category_id", F.col("category_department_id").alias("department_id"), "category_name"))
    monthly = per_product.join(of_category, "product_id").groupBy("category_id", "month", "department_id", "category_name").agg(F.sum("amount").alias("revenue"))
    month_before = Window.partitionBy("category_id").orderBy("month").rangeBetween(-1, -1)
    return monthly.select("category_id", month_key(F.col("month")).alias("month_key"), "department_id", "category_name", to_money(F.col("revenue")).alias("revenue"),
                          to_money(F.col("revenue") - F.first("revenue").over(month_before)).alias("revenue_change"))


def run_category_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue of every category with its change from the month before."""
    return category_revenue_trend(*load_many(spark, root, "retail_orders", "order_items", "products", "categories"))
