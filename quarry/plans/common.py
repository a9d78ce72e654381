"""Pieces shared by the retail reports: clean inputs and per-order item totals.

The order dump repeats some rows (an import slice landed twice) and the item
table has no primary key, so copies exist there too. Every report first keeps
one row per order_id and per order_item_id; since rows sharing the id are
exact copies, that is an exact clean-up, not a guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.money import money_sum
from quarry.operators.relational import distinct_by_key

FINISHED_STATUSES = ("COMPLETE", "CLOSED")
ROWS_PER_PART = 500_000


def parts_for(rows: int) -> int:
    """Partitions for a shuffle of ``rows`` rows whose tasks are to need the same memory whatever the table's size."""
    return max(1, -(-rows // ROWS_PER_PART))


def clean_orders(orders: DataFrame) -> DataFrame:
    """One row per order id (repeated order rows are exact copies)."""
    return distinct_by_key(orders, "order_id")


def clean_items(items: DataFrame) -> DataFrame:
    """One row per order item id (repeated item rows are exact copies)."""
    return distinct_by_key(items, "order_item_id")


def is_finished(status: Column) -> Column:
    """Exactly COMPLETE or CLOSED. As a filter a NULL status fails the test (it is not
    finished), and the plain IN list is pushed down to the Parquet scan."""
    return status.isin(*FINISHED_STATUSES)


def item_totals(items: DataFrame) -> DataFrame:
    """One row per order id found in the items: exact cents total and item count.

    Items are de-duplicated on their id (a shuffle spread evenly by item id),
    then summed per order with map-side partial sums, so the second shuffle
    carries one small row per order and task even when one order is huge.
    """
    return (clean_items(items)
            .groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(money_sum("order_item_subtotal").alias("total_cents"),
                 F.count(F.lit(1)).alias("item_count")))


def month_text(month: str) -> str:
    """Validate a yyyy-MM month parameter and return it unchanged."""
    year, mon = month.split("-")
    if len(year) != 4 or not 1 <= int(mon) <= 12 or len(mon) != 2:
        raise ValueError(f"month must be yyyy-MM, got {month!r}")
    return month
