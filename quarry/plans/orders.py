"""Order reports of the shop: revenue, thresholds, shares, labels, joins and layouts.

Each report is a function of DataFrames (the plan) plus a ``run_*`` job that
reads the tables from a folder, performs the report's writes, and returns the
result. The ``*_SQL`` constants state each result in DuckDB SQL over views
named like the tables; tests compare the Spark plans against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import in_month
from quarry.functions.money import cents, to_money
from quarry.operators.catalog import run_database, save_table, table_over
from quarry.operators.ranking import HOT_GROUP_ROWS, numbered_top_k, rank_within_spread, split_hot_groups
from quarry.operators.ranking import top_k as top_k_rows
from quarry.operators.relational import outer_join_in_parts
from quarry.plans.common import clean_items, clean_orders, is_finished, item_totals, month_text, parts_for
from quarry.plans.items import items_by_order
from quarry.plans.transfers import reconcile
from quarry.session import run_folder, unique_name
from quarry.sinks.files import AVRO, write_delimited
from quarry.sources.database import Database
from quarry.sources.tables import load, load_many, table_path

# ---------------------------------------------------------------- daily product revenue

DAILY_PRODUCT_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(o.order_date AS DATE) AS order_date, i.order_item_product_id AS product_id,
       CAST(ROUND(SUM(CAST(i.order_item_subtotal AS DECIMAL(12,2))), 2) AS DOUBLE) AS daily_revenue,
       p.product_name
FROM o JOIN i ON i.order_item_order_id = o.order_id
JOIN products p ON p.product_id = i.order_item_product_id
GROUP BY 1, 2, p.product_name
"""


def daily_product_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per calendar day and product over finished orders, named from the catalog.

    Rows are per product id, never merged by name (names repeat across ids).
    The aggregate runs before the product lookup.
    """
    finished = (orders.where(is_finished(F.col("order_status")))
                .dropDuplicates(["order_id"])
                .select("order_id", F.to_date("order_date").alias("order_date")))
    lines = clean_items(items).select(
        F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_product_id").alias("product_id"),
        cents("order_item_subtotal").alias("amount"))
    per_day = (lines.join(finished, "order_id")
               .groupBy("order_date", "product_id")
               .agg(F.sum("amount").alias("revenue_cents")))
    names = products.select("product_id", "product_name")
    return (per_day.join(names, "product_id")
            .select("order_date", "product_id", to_money(F.col("revenue_cents")).alias("daily_revenue"),
                    "product_name"))


def run_daily_product_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The shop's main daily report: comma text sorted by day then revenue, and Avro.

    The result is computed once into Parquet under the run folder; both
    exports read that copy instead of recomputing the joins.
    """
    out = out or run_folder(spark, "daily_product_revenue")
    orders, items, products = load_many(spark, root, "retail_orders", "order_items", "products")
    daily_product_revenue(orders, items, products).write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    ordered = result.orderBy(F.col("order_date"), F.col("daily_revenue").desc_nulls_last(),
                             F.col("product_id"))
    write_delimited(ordered, f"{out}/text", ["order_date", "daily_revenue", "product_name"], ",")
    # The Avro copy carries no order, so it skips the global sort the text file needs.
    result.select("order_date", "daily_revenue", "product_name").write \
        .format(AVRO).option("compression", "snappy").save(f"{out}/avro")
    return result


# ---------------------------------------------------------------- revenue per order

ORDER_REVENUE_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_item_order_id AS order_id,
       CAST(ROUND(SUM(CAST(i.order_item_subtotal AS DECIMAL(12,2))), 2) AS DOUBLE) AS order_total
FROM i WHERE i.order_item_order_id IN (SELECT order_id FROM retail_orders)
GROUP BY 1
"""


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order that has items with the exact total of its item subtotals.

    Items are summed per order before meeting the orders, so the join sees
    one row per order; orders only filter (a semi join), they add no columns.
    """
    totals = item_totals(items).join(orders.select("order_id").distinct(), "order_id", "left_semi")
    return totals.select("order_id", to_money(F.col("total_cents")).alias("order_total"))


def run_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their item totals, highest total first."""
    orders, items = load_many(spark, root, "retail_orders", "order_items")
    return order_revenue(orders, items).orderBy(F.col("order_total").desc_nulls_last(), "order_id")


TOP_ORDERS_BY_REVENUE_SQL = """
WITH r AS (""" + ORDER_REVENUE_SQL + """)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_total DESC, order_id) AS INTEGER) AS position,
       order_id, order_total
FROM r WHERE order_total IS NOT NULL
ORDER BY order_total DESC, order_id LIMIT 10
"""


def top_orders_by_revenue(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` orders with the highest revenue, ties to the smaller id; a partial top-k per task."""
    candidates = order_revenue(orders, items).where(F.col("order_total").isNotNull())
    best = numbered_top_k(candidates, [F.col("order_total").desc(), F.col("order_id")], k)
    return best.select(F.col("position").cast("int"), "order_id", "order_total")


def run_top_orders_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` orders with the highest revenue, numbered 1..k."""
    return top_orders_by_revenue(*load_many(spark, root, "retail_orders", "order_items"), k=k)


LARGE_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
     i AS (SELECT DISTINCT * FROM order_items),
     t AS (SELECT order_item_order_id AS order_id,
                  SUM(CAST(order_item_subtotal AS DECIMAL(12,2))) AS total FROM i GROUP BY 1)
SELECT o.order_id, o.order_date, o.order_status, CAST(ROUND(t.total, 2) AS DOUBLE) AS order_revenue
FROM o JOIN t ON t.order_id = o.order_id WHERE t.total >= 1000
"""


def large_orders(orders: DataFrame, items: DataFrame, threshold: float = 1000) -> DataFrame:
    """Finished orders whose unrounded item revenue reaches ``threshold`` (a HAVING on the sum)."""
    finished = orders.where(is_finished(F.col("order_status"))).dropDuplicates(["order_id"])
    totals = item_totals(items).where(F.col("total_cents") >= F.lit(threshold))
    return (finished.join(totals, "order_id")
            .select("order_id", "order_date", "order_status",
                    to_money(F.col("total_cents")).alias("order_revenue")))


def run_large_orders(spark: SparkSession, root: str, threshold: float = 1000) -> DataFrame:
    """Finished orders at or above a revenue threshold, by date then revenue."""
    result = large_orders(*load_many(spark, root, "retail_orders", "order_items"), threshold=threshold)
    return result.orderBy("order_date", F.col("order_revenue").desc(), "order_id")


ORDER_ITEM_SHARE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
     i AS (SELECT DISTINCT order_item_id, order_item_order_id,
                  CAST(order_item_subtotal AS DECIMAL(12,2)) AS c FROM order_items),
     t AS (SELECT order_item_order_id AS order_id, ROUND(SUM(c), 2) AS rev,
                  (2 * SUM(CAST(c * 100 AS BIGINT)) + COUNT(c)) // (2 * COUNT(c)) AS avg_cents
           FROM i GROUP BY 1)
SELECT o.order_id, o.order_date, o.order_status, i.order_item_id,
       CAST(i.c AS DOUBLE) AS order_item_subtotal, CAST(t.rev AS DOUBLE) AS order_revenue,
       CAST(i.c AS DOUBLE) / CAST(t.rev AS DOUBLE) AS pct_revenue, t.avg_cents / 100.0 AS avg_revenue,
       CAST(RANK() OVER (PARTITION BY o.order_id ORDER BY i.c DESC NULLS LAST) AS INTEGER) AS rank_revenue
FROM o JOIN i ON i.order_item_order_id = o.order_id JOIN t ON t.order_id = o.order_id
WHERE t.rev >= 1000
"""


def order_item_share(orders: DataFrame, items: DataFrame, threshold: float = 1000,
                     hot_rows: int | None = HOT_GROUP_ROWS) -> DataFrame:
    """Items of large finished orders with the order's total, their share, the mean and their rank.

    Ordinary orders use one shuffle on the order id that feeds the join and
    all three window computations. Orders above ``hot_rows`` item rows are
    handled across many tasks: their (bounded) order rows and per-order
    aggregates are broadcast to the item rows, and ranks come from a
    range-partitioned global numbering.
    """
    finished = (orders.where(is_finished(F.col("order_status"))).dropDuplicates(["order_id"])
                .select("order_id", "order_date", "order_status"))
    light, heavy, hot = split_hot_groups(items, ["order_item_order_id"], hot_rows)
    result = _share_by_window(finished, _order_lines(items_by_order(light)), threshold)
    if heavy is not None:
        result = result.unionByName(_share_spread(finished, _order_lines(clean_items(heavy)), hot, threshold))
    return result


def _order_lines(distinct_items: DataFrame) -> DataFrame:
    return distinct_items.select(F.col("order_item_order_id").alias("order_id"), "order_item_id",
                                 cents("order_item_subtotal").alias("amount"))


def _share_columns(kept: DataFrame) -> DataFrame:
    subtotal = F.col("amount").cast("double")
    return kept.select("order_id", "order_date", "order_status", "order_item_id",
                       subtotal.alias("order_item_subtotal"), "order_revenue",
                       (subtotal / F.col("order_revenue")).alias("pct_revenue"),
                       "avg_revenue", "rank_revenue")


def _share_by_window(finished: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    whole = Window.partitionBy("order_id")
    ranked = Window.partitionBy("order_id").orderBy(F.col("amount").desc_nulls_last())
    joined = (lines.join(finished, "order_id")
              .withColumn("order_revenue", to_money(F.sum("amount").over(whole)))
              .withColumn("avg_revenue", to_money(F.try_divide(F.sum("amount").over(whole), F.count("amount").over(whole))))
              .withColumn("rank_revenue", F.rank().over(ranked).cast("int")))
    return _share_columns(joined.where(F.col("order_revenue") >= F.lit(threshold)))


def _share_spread(finished: DataFrame, lines: DataFrame, hot: DataFrame, threshold: float) -> DataFrame:
    keys = F.broadcast(hot.withColumnRenamed("order_item_order_id", "order_id"))
    heads = F.broadcast(finished.join(keys, "order_id", "left_semi"))
    joined = lines.join(heads, "order_id")
    totals = joined.groupBy("order_id").agg(to_money(F.sum("amount")).alias("order_revenue"),
                                            to_money(F.try_divide(F.sum("amount"), F.count("amount"))).alias("avg_revenue"))
    kept = joined.join(F.broadcast(totals), "order_id").where(F.col("order_revenue") >= F.lit(threshold))
    ranked = rank_within_spread(kept, ["order_id"], [F.col("amount").desc_nulls_last()], ["amount"],
                                ["order_item_id"], "rank_revenue")
    return _share_columns(ranked)


def run_order_item_share(spark: SparkSession, root: str) -> DataFrame:
    """Items of large finished orders with order totals, shares, means and ranks."""
    return order_item_share(*load_many(spark, root, "retail_orders", "order_items"))


# ---------------------------------------------------------------- anti join, counts, labels

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT * FROM retail_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with no item, as an anti join.

    Both sides are collapsed to one row per order id before the join (per-task
    partial results first), so repeated rows never reach the join; the join
    then reuses the order-id partitioning of the de-duplicated orders.
    """
    keys = items.select(F.col("order_item_order_id").alias("order_id")).distinct()
    return clean_orders(orders).join(keys, "order_id", "left_anti")


def run_orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders that have no item."""
    return orders_without_items(*load_many(spark, root, "retail_orders", "order_items"))


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, COUNT(DISTINCT order_id) AS order_count FROM retail_orders GROUP BY 1
"""


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per status (NULL status its own row)."""
    return (clean_orders(orders).groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("order_count")))


def run_order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status, written as tab text status<TAB>count."""
    out = run_folder(spark, "order_status_counts")
    counts = order_status_counts(load(spark, root, "retail_orders"))
    counts.write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_delimited(result, f"{out}/text", ["order_status", "order_count"], "\t")
    return result


ORDER_STATUS_GROUPS_SQL = """
SELECT DISTINCT order_id, order_status,
  CASE WHEN order_status IN ('CLOSED', 'COMPLETE') THEN 'No Action'
       WHEN order_status IN ('ON_HOLD', 'PAYMENT_REVIEW', 'PENDING', 'PENDING_PAYMENT', 'PROCESSING')
         THEN 'Pending Action'
       ELSE 'Risky' END AS action
FROM retail_orders
"""


def order_status_groups(orders: DataFrame) -> DataFrame:
    """Label each order with the action its status calls for; unknown and NULL statuses are Risky."""
    status = F.col("order_status")
    action = (F.when(status.isin("CLOSED", "COMPLETE"), "No Action")
              .when(status.isin("ON_HOLD", "PAYMENT_REVIEW", "PENDING", "PENDING_PAYMENT", "PROCESSING"),
                    "Pending Action")
              .otherwise("Risky"))
    return clean_orders(orders).select("order_id", "order_status", action.alias("action"))


def run_order_status_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order labelled with the action its status calls for."""
    return order_status_groups(load(spark, root, "retail_orders"))


ORDERS_DEDUPE_SQL = "SELECT DISTINCT * FROM retail_orders"


def run_orders_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The order dump with each repeated row kept once."""
    return clean_orders(load(spark, root, "retail_orders"))


PENDING_ORDERS_SQL = "SELECT DISTINCT * FROM retail_orders WHERE order_status = 'PENDING_PAYMENT'"


def pending_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders whose status is exactly PENDING_PAYMENT."""
    return orders.where(F.col("order_status") == "PENDING_PAYMENT").dropDuplicates(["order_id"])


def run_pending_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders awaiting payment, written as ORC files sorted by order id."""
    out = run_folder(spark, "pending_orders")
    pending_orders(load(spark, root, "retail_orders")).orderBy("order_id") \
        .write.option("compression", "snappy").orc(f"{out}/orc")
    return spark.read.orc(f"{out}/orc")


# ---------------------------------------------------------------- joins and layouts

ORDER_ITEMS_RIGHT_JOIN_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders), i AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_id, o.order_status, i.order_item_id, i.order_item_subtotal
FROM i RIGHT JOIN o ON i.order_item_order_id = o.order_id
"""


def order_items_right_join(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with its items, orders without items kept once with NULL item columns.

    The right outer join from items to orders is written in parts (matched
    pairs plus orders without items), so an order with very many items stays
    splittable across tasks.
    """
    lines = clean_items(items).select("order_item_order_id", "order_item_id", "order_item_subtotal")
    heads = clean_orders(orders).select("order_id", "order_status")
    joined = outer_join_in_parts(heads, lines, "order_id", "order_item_order_id", "left")
    return joined.select("order_id", "order_status", "order_item_id", "order_item_subtotal")


def run_order_items_right_join(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order with its items, orders without items kept."""
    items, orders = load_many(spark, root, "order_items", "retail_orders")
    return order_items_right_join(items, orders)


def clustered_by_customer(orders: DataFrame, files: int | None = None) -> DataFrame:
    """Distinct orders laid out so each customer's orders share a partition, sorted inside it.

    A hash shuffle on the customer plus a sort within each partition gives
    the layout without a global sort.
    """
    clean = clean_orders(orders)
    spread = clean.repartition(files, "order_customer_id") if files else clean.repartition("order_customer_id")
    return spread.sortWithinPartitions("order_customer_id", "order_date", "order_id")


def run_orders_clustered_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders written clustered by customer and sorted by date within files."""
    out = run_folder(spark, "orders_clustered_by_customer")
    clustered_by_customer(load(spark, root, "retail_orders")).write.parquet(f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")


ITEMS_BY_AMOUNT_SQL = "SELECT * FROM order_items WHERE order_item_subtotal > 299"


def items_by_amount(items: DataFrame, amount: float = 299, direction: str = "above") -> DataFrame:
    """Every item row strictly above (or below) ``amount``; NULL never qualifies. Pushed to the scan."""
    sub = F.col("order_item_subtotal")
    if direction not in ("above", "below"):
        raise ValueError("direction is 'above' or 'below'")
    return items.where(sub > F.lit(amount) if direction == "above" else sub < F.lit(amount))


def run_items_by_amount(spark: SparkSession, root: str, amount: float = 299,
                        direction: str = "above") -> DataFrame:
    """Read the items through the session catalog and save the selection as gzip Parquet."""
    out = run_folder(spark, "items_by_amount")
    table = table_over(spark, f"{run_database(spark, out)}.order_items", table_path(root, "order_items"),
                       schema=load(spark, root, "order_items").schema)
    items_by_amount(spark.table(table), amount, direction).write \
        .option("compression", "gzip").parquet(f"{out}/selected")
    return spark.read.parquet(f"{out}/selected")


# ---------------------------------------------------------------- one month of daily revenue

DAILY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders
           WHERE order_date >= TIMESTAMP '2023-07-01' AND order_date < TIMESTAMP '2023-08-01'),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(o.order_date AS DATE) AS order_date,
       CAST(ROUND(SUM(CAST(i.order_item_subtotal AS DECIMAL(12,2))), 2) AS DOUBLE) AS daily_revenue
FROM o JOIN i ON i.order_item_order_id = o.order_id GROUP BY 1
"""


def _items_of(items: DataFrame, heads: DataFrame) -> DataFrame:
    """Items of the given orders only, so that no other item is shuffled to drop repeated rows."""
    return items.join(heads.select(F.col("order_id").alias("order_item_order_id")), "order_item_order_id", "left_semi").select(*items.columns)


def daily_revenue_for_month(orders: DataFrame, items: DataFrame, month: str = "2023-07") -> DataFrame:
    """Revenue per calendar day of one month over orders of every status.

    The month is a range filter on the order timestamp, pushed to the scan.
    """
    heads = (orders.where(in_month(F.col("order_date"), month_text(month))).dropDuplicates(["order_id"])
             .select("order_id", F.to_date("order_date").alias("order_date")))
    lines = clean_items(_items_of(items, heads)).select(F.col("order_item_order_id").alias("order_id"),
                                                        cents("order_item_subtotal").alias("amount"))
    return (lines.join(heads, "order_id").groupBy("order_date")
            .agg(to_money(F.sum("amount")).alias("daily_revenue")))


def run_daily_revenue(spark: SparkSession, root: str, month: str = "2023-07", target=None) -> DataFrame:
    """Keep one month's daily revenue as catalog table ``daily_revenue``, export it, reconcile counts.

    ``target`` is the relational database to export into (a ``Database``); by
    default a catalog database of the run stands in for it.
    """
    out = run_folder(spark, "daily_revenue")
    db = run_database(spark, out, "reports")
    daily = daily_revenue_for_month(*load_many(spark, root, "retail_orders", "order_items"), month=month)
    save_table(daily, f"{db}.daily_revenue", f"{out}/daily_revenue")
    table = spark.table(f"{db}.daily_revenue")
    target = target or Database(run_database(spark, out, "export"))
    if not target.is_jdbc:
        spark.sql(f"CREATE TABLE {target.qualified('daily_revenue')} (order_date date, daily_revenue double) "
                  f"USING parquet LOCATION '{out}/exported'")
    target.append(table, "daily_revenue", writers=2)
    report = reconcile(spark, [("daily_revenue", table, target.read_table(spark, "daily_revenue"))])
    if not report.first()["matched"]:
        raise RuntimeError("exported row count differs from the catalog table")
    return table


MONTH_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM retail_orders
           WHERE order_date >= TIMESTAMP '2023-09-01' AND order_date < TIMESTAMP '2023-10-01'),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT '2023-09' AS month, COUNT(DISTINCT o.order_id) AS order_count,
       CAST(ROUND(SUM(CAST(i.order_item_subtotal AS DECIMAL(12,2))), 2) AS DOUBLE) AS revenue
FROM o LEFT JOIN i ON i.order_item_order_id = o.order_id
"""


def month_revenue(orders: DataFrame, items: DataFrame, month: str = "2023-09") -> DataFrame:
    """Total item revenue of the orders placed in one calendar month, with their count.

    Orders without items count too. Items are totalled per order first, so the join and the final sum see
    one row per order; exactly one row comes back (NULL revenue for an empty month).
    """
    heads = orders.where(in_month(F.col("order_date"), month_text(month))).select("order_id").distinct()
    per_order = heads.join(item_totals(_items_of(items, heads)), "order_id", "left")
    return per_order.agg(F.lit(month).alias("month"), F.count(F.lit(1)).alias("order_count"),
                         to_money(F.sum("total_cents")).alias("revenue"))


def run_month_revenue(spark: SparkSession, root: str, month: str = "2023-09") -> DataFrame:
    """Total revenue and order count of one calendar month."""
    return month_revenue(*load_many(spark, root, "retail_orders", "order_items"), month=month)


# ---------------------------------------------------------------- SQL, lookups, limits

# Spark SQL of revenue per order over two views; {orders} and {items} name them.
# Items and orders are dealt into parts of bounded size before repeats are dropped, so that no task holds more of them in
# memory when the tables grow. Items are summed before they meet the orders: the join sees one row per order.
ORDER_REVENUE_VIEW_QUERY = """
SELECT t.order_id, CAST(ROUND(t.total, 2) AS DOUBLE) AS order_total
FROM (SELECT i.order_item_order_id AS order_id, SUM(CAST(i.order_item_subtotal AS DECIMAL(12,2))) AS total
      FROM (SELECT DISTINCT * FROM (SELECT /*+ REPARTITION({parts}, order_item_order_id) */ * FROM {items})) i
      GROUP BY i.order_item_order_id) t
JOIN (SELECT DISTINCT order_id FROM (SELECT /*+ REPARTITION({parts}, order_id) */ order_id FROM {orders})) o
  ON o.order_id = t.order_id
"""


def run_order_revenue_sql(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order written in SQL over temporary views (a derived table in FROM).

    The views get names unique to the run, so they never replace a view of
    the same session.
    """
    orders, items = load_many(spark, root, "retail_orders", "order_items")
    names = {"orders": unique_name("orders"), "items": unique_name("order_items")}
    orders.createOrReplaceTempView(names["orders"])
    items.createOrReplaceTempView(names["items"])
    return spark.sql(ORDER_REVENUE_VIEW_QUERY.format(**names, parts=parts_for(items.count())))


# What each order status calls for; a small local list distributed as a lookup.
STATUS_ACTIONS = [
    ("CLOSED", "No Action"), ("COMPLETE", "No Action"),
    ("ON_HOLD", "Pending Action"), ("PAYMENT_REVIEW", "Pending Action"), ("PENDING", "Pending Action"),
    ("PENDING_PAYMENT", "Pending Action"), ("PROCESSING", "Pending Action"),
]

STATUS_ACTIONS_LOOKUP_SQL = """
SELECT o.order_id, o.order_status, coalesce(a.action, 'Risky') AS action
FROM (SELECT DISTINCT order_id, order_status FROM retail_orders) o
LEFT JOIN (VALUES ('CLOSED', 'No Action'), ('COMPLETE', 'No Action'), ('ON_HOLD', 'Pending Action'),
                  ('PAYMENT_REVIEW', 'Pending Action'), ('PENDING', 'Pending Action'),
                  ('PENDING_PAYMENT', 'Pending Action'), ('PROCESSING', 'Pending Action')) a(status, action)
  ON a.status = o.order_status
"""


def run_status_actions_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Order actions from a local status list turned into a (broadcast) DataFrame lookup."""
    lookup = spark.createDataFrame(STATUS_ACTIONS, "order_status string, action string")
    heads = clean_orders(load(spark, root, "retail_orders")).select("order_id", "order_status")
    joined = heads.join(F.broadcast(lookup), "order_status", "left")
    return joined.select("order_id", "order_status", F.coalesce("action", F.lit("Risky")).alias("action"))


READ_ORDERS_SQL = "SELECT * FROM retail_orders"


def run_read_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order table as stored, read from Parquet with its declared schema."""
    return load(spark, root, "retail_orders")


FIRST_ORDERS_SQL = "SELECT DISTINCT * FROM retail_orders ORDER BY order_id LIMIT 10"


def first_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct orders by id; the limit follows a total order, so it is repeatable."""
    return top_k_rows(clean_orders(orders), [F.col("order_id")], n)


def run_first_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct orders by id."""
    return first_orders(load(spark, root, "retail_orders"), n)
