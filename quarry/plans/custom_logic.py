"""Jobs that run a caller's own Python logic in the Arrow-batched shapes of
``quarry.functions.udfs``; built-in equivalents give the same results.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import cents
from quarry.functions.udfs import fold_by_key, vectorized
from quarry.plans.common import clean_items, clean_orders
from quarry.sources.tables import load

# ---------------------------------------------------------------- caller-logic shapes

ORDER_DATE_KEYS_SQL = """
SELECT DISTINCT order_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key FROM retail_orders
"""


def run_order_date_keys_udf(spark: SparkSession, root: str) -> DataFrame:
    """yyyyMMdd integer keys of order dates computed by a vectorized (Arrow) Python function.

    The built-in ``date_format(...).cast("int")`` gives the same keys; this
    shows the shape for a caller's own per-value logic.
    """
    def to_key(stamps: pd.Series) -> pd.Series:
        return (stamps.dt.year * 10000 + stamps.dt.month * 100 + stamps.dt.day).astype("int32")

    key = vectorized(to_key, "int")
    return clean_orders(load(spark, root, "retail_orders")).select(
        "order_id", key(F.col("order_date")).alias("date_key"))


ORDER_REVENUE_FOLD_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, order_item_order_id,
                  CAST(order_item_subtotal AS DECIMAL(12,2)) AS c FROM order_items)
SELECT order_item_order_id AS order_id, CAST(coalesce(SUM(c), 0) AS DOUBLE) AS revenue FROM i GROUP BY 1
"""


def run_order_revenue_fold(spark: SparkSession, root: str) -> DataFrame:
    """Per-order revenue folded by a Python function over exact cents, with a partial step.

    Each Arrow batch is folded in pandas; Spark sums the partial results per
    order (integer cents, so the result is exact whatever the batching).
    """
    lines = clean_items(load(spark, root, "order_items")).select(
        F.col("order_item_order_id").alias("order_id"),
        (cents("order_item_subtotal") * 100).cast("long").alias("subtotal_cents"))
    folded = fold_by_key(lines, "order_id", "subtotal_cents", "sum", F.sum, "revenue_cents",
                         partial_type="long")
    return folded.select("order_id", (F.col("revenue_cents") / 100).alias("revenue"))
