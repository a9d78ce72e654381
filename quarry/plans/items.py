"""Per-order item figures: sums and extremes, whole-table totals, global numbering,
positions within orders and subtotal lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import cents, to_money
from quarry.operators.ranking import (HOT_GROUP_ROWS, global_row_number, position_within, position_within_spread,
                                     split_hot_groups)
from quarry.plans.common import clean_items
from quarry.sources.tables import load

# ---------------------------------------------------------------- per-order item figures

ORDER_SUBTOTAL_STATS_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, order_item_order_id,
                  CAST(order_item_subtotal AS DECIMAL(12,2)) AS c FROM order_items)
SELECT order_item_order_id AS order_id, COUNT(*) AS item_count,
       CAST(ROUND(SUM(c), 2) AS DOUBLE) AS revenue, CAST(MAX(c) AS DOUBLE) AS max_subtotal,
       CAST(MIN(c) AS DOUBLE) AS min_subtotal
FROM i GROUP BY 1
"""


def order_subtotal_stats(items: DataFrame) -> DataFrame:
    """Sum, maximum, minimum and count per order in one aggregation with partial results per task."""
    amount = cents("order_item_subtotal")
    return (clean_items(items).groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(F.count(F.lit(1)).alias("item_count"), to_money(F.sum(amount)).alias("revenue"),
                 F.max(amount).cast("double").alias("max_subtotal"),
                 F.min(amount).cast("double").alias("min_subtotal")))


def run_order_subtotal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-order sum, maximum, minimum and count of item subtotals."""
    return order_subtotal_stats(load(spark, root, "order_items"))


ORDER_ITEMS_TOTALS_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, CAST(order_item_subtotal AS DECIMAL(12,2)) AS c FROM order_items)
SELECT (SELECT COUNT(*) FROM order_items) AS row_count, COUNT(*) AS item_count,
       CAST(ROUND(SUM(c), 2) AS DOUBLE) AS total_subtotal, CAST(MAX(c) AS DOUBLE) AS max_subtotal,
       CAST(MIN(c) AS DOUBLE) AS min_subtotal
FROM i
"""


def order_items_totals(items: DataFrame) -> DataFrame:
    """Whole-table figures in one shuffle: copies are counted while items are de-duplicated."""
    per_item = (items.groupBy("order_item_id")
                .agg(F.count(F.lit(1)).alias("copies"), F.first("order_item_subtotal").alias("sub")))
    amount = cents("sub")
    return per_item.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("item_count"),
        to_money(F.sum(amount)).alias("total_subtotal"),
        F.max(amount).cast("double").alias("max_subtotal"),
        F.min(amount).cast("double").alias("min_subtotal"))


def run_order_items_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table item figures in one row."""
    return order_items_totals(load(spark, root, "order_items"))


ITEM_GLOBAL_ROW_NUMBER_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, order_item_subtotal FROM order_items)
SELECT ROW_NUMBER() OVER (ORDER BY order_item_subtotal DESC NULLS LAST, order_item_id) AS row_number,
       order_item_id, order_item_subtotal
FROM i
"""


def item_global_row_number(items: DataFrame) -> DataFrame:
    """Number all items 1..n by subtotal (NULL last), then id, across range partitions."""
    distinct = clean_items(items).select("order_item_id", "order_item_subtotal")
    order = [F.col("order_item_subtotal").desc_nulls_last(), F.col("order_item_id").asc()]
    return global_row_number(distinct, order).select("row_number", "order_item_id", "order_item_subtotal")


def run_item_global_row_number(spark: SparkSession, root: str) -> DataFrame:
    """All distinct items numbered 1..n by subtotal, then id."""
    return item_global_row_number(load(spark, root, "order_items"))


ORDER_ITEMS_RANKED_WITHIN_ORDER_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM order_items)
SELECT order_item_order_id AS order_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY order_item_order_id
                               ORDER BY order_item_subtotal DESC NULLS LAST, order_item_id) AS INTEGER) AS position,
       order_item_id, order_item_subtotal
FROM i
"""


def items_by_order(items: DataFrame) -> DataFrame:
    """Distinct items hash-partitioned by their order id.

    Copies of an item share its order id, so de-duplicating on (order id, item
    id) after this one shuffle needs no second exchange, and per-order windows
    and aggregates reuse the same partitioning.
    """
    return (items.repartition("order_item_order_id")
            .dropDuplicates(["order_item_order_id", "order_item_id"]))


def order_items_ranked_within_order(items: DataFrame, hot_rows: int | None = HOT_GROUP_ROWS) -> DataFrame:
    """Each order's items by subtotal (NULL last), then id, with their 1-based position.

    Ordinary orders take one shuffle on the order id (de-duplication and the
    window reuse it); orders above ``hot_rows`` item rows are numbered across
    many tasks instead of in one window task.
    """
    order = [F.col("order_item_subtotal").desc_nulls_last(), F.col("order_item_id")]
    light, heavy, _ = split_hot_groups(items, ["order_item_order_id"], hot_rows)
    by_order = items_by_order(light).withColumnRenamed("order_item_order_id", "order_id")
    ranked = position_within(by_order, ["order_id"], order, "position")
    if heavy is not None:
        spread = clean_items(heavy).withColumnRenamed("order_item_order_id", "order_id")
        ranked = ranked.unionByName(position_within_spread(spread, ["order_id"], order, "position"))
    return ranked.select("order_id", F.col("position").cast("int"), "order_item_id", "order_item_subtotal")


def run_order_items_ranked_within_order(spark: SparkSession, root: str) -> DataFrame:
    """Each item's position within its order by subtotal."""
    return order_items_ranked_within_order(load(spark, root, "order_items"))


ORDER_SUBTOTAL_LISTS_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, order_item_order_id,
                  CAST(order_item_subtotal AS DECIMAL(12,2)) AS c FROM order_items)
SELECT order_item_order_id AS order_id,
       list_reverse_sort(coalesce(list(CAST(c AS DOUBLE)) FILTER (WHERE c IS NOT NULL), []::DOUBLE[])) AS subtotals,
       CAST(coalesce(ROUND(SUM(c), 2), 0) AS DOUBLE) AS list_total
FROM i GROUP BY 1
"""


def order_subtotal_lists(items: DataFrame, hot_rows: int | None = HOT_GROUP_ROWS) -> DataFrame:
    """Each order's non-NULL subtotals (cents) as a descending list, with an exact fold to the total.

    Ordinary orders take one shuffle on the order id; orders above
    ``hot_rows`` item rows are de-duplicated across tasks by item id first,
    so only their finished lists meet in one place.
    """
    light, heavy, _ = split_hot_groups(items, ["order_item_order_id"], hot_rows)
    distinct = items_by_order(light) if heavy is None else \
        items_by_order(light).unionByName(clean_items(heavy))
    lists = (distinct.groupBy(F.col("order_item_order_id").alias("order_id"))
             .agg(F.sort_array(F.collect_list(cents("order_item_subtotal")), asc=False).alias("exact")))
    zero = F.lit(0).cast("decimal(38,2)")
    folded = F.aggregate("exact", zero, lambda acc, x: acc + x)
    return lists.select("order_id", F.col("exact").cast("array<double>").alias("subtotals"),
                        to_money(folded).alias("list_total"))


def run_order_subtotal_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each order's sorted subtotal list and its folded total."""
    return order_subtotal_lists(load(spark, root, "order_items"))
