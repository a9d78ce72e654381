"""Products that customers buy together.

A basket is the set of products of one order. Equal baskets are counted first, so that the pairs of a common basket
are listed once. The products of a large basket are cut into blocks, and every two blocks are paired by themselves,
so that one huge order is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load

BLOCK = 256  # products in a block

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items
           WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL),
     c AS (SELECT p, COUNT(*) AS n FROM i GROUP BY p),
     b AS (SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS n FROM i x JOIN i y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, b.n AS basket_count,
       CAST(b.n AS DOUBLE) * (SELECT COUNT(DISTINCT o) FROM i) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM b JOIN c ca ON ca.p = product_a JOIN c cb ON cb.p = product_b
"""


def distinct_baskets(items: DataFrame) -> DataFrame:
    """Each set of ``products`` (ascending) bought in one order, with the number of ``orders`` that hold exactly it.

    Items without an order or product belong to no basket. A basket is at most as large as the catalog.
    """
    bought = items.select("order_item_order_id", F.col("order_item_product_id").alias("product")).dropna().distinct()
    baskets = bought.groupBy("order_item_order_id").agg(F.sort_array(F.collect_list("product")).alias("products"))
    return baskets.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))


def _to_pair(baskets: DataFrame, block: int) -> DataFrame:
    """Two lists of products for every row: each product of ``one`` is paired with the larger ones of ``other``."""
    small = baskets.where(F.size("products") <= block).select("orders", F.col("products").alias("one"), F.col("products").alias("other"))
    last = F.floor((F.size("products") - 1) / block).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("products", i * block + 1, F.lit(block)))
    blocks = (baskets.where(F.size("products") > block).select("orders", cut.alias("blocks"))
              .select("orders", "blocks", F.posexplode("blocks").alias("at", "one"))
              .select("orders", "one", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("other")))
    return small.unionByName(blocks.repartition("one", "other"))


def products_bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products found in one basket: number of baskets with both, and their lift.

    Lift is how much more often the two meet than if products were chosen independently of each other.
    """
    baskets = distinct_baskets(items)
    pairs = (_to_pair(baskets, block)
             .select("orders", F.explode("one").alias("product_a"), "other")
             .select("orders", "product_a", F.explode(F.filter("other", lambda b: b > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("basket_count")))
    single = baskets.select("orders", F.explode("products").alias("product")).groupBy("product").agg(F.sum("orders").cast("double").alias("n"))
    all_baskets = baskets.agg(F.sum("orders")).scalar()
    return (pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "basket_count",
                    (F.col("basket_count") * all_baskets.cast("double") / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in the same order, over all orders found in the items."""
    return products_bought_together(load(spark, root, "order_items"))
