"""Order and item reports against DuckDB statements of the same results."""

import os

import pytest

from quarry.plans import items, periods
from quarry.plans import orders as q
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (q.run_daily_product_revenue, q.DAILY_PRODUCT_REVENUE_SQL),
    (q.run_order_revenue, q.ORDER_REVENUE_SQL),
    (q.run_top_orders_by_revenue, q.TOP_ORDERS_BY_REVENUE_SQL),
    (q.run_large_orders, q.LARGE_ORDERS_SQL),
    (q.run_order_item_share, q.ORDER_ITEM_SHARE_SQL),
    (q.run_orders_without_items, q.ORDERS_WITHOUT_ITEMS_SQL),
    (q.run_order_status_counts, q.ORDER_STATUS_COUNTS_SQL),
    (q.run_order_status_groups, q.ORDER_STATUS_GROUPS_SQL),
    (q.run_orders_dedupe, q.ORDERS_DEDUPE_SQL),
    (q.run_pending_orders, q.PENDING_ORDERS_SQL),
    (items.run_order_subtotal_stats, items.ORDER_SUBTOTAL_STATS_SQL),
    (items.run_order_items_totals, items.ORDER_ITEMS_TOTALS_SQL),
    (items.run_item_global_row_number, items.ITEM_GLOBAL_ROW_NUMBER_SQL),
    (items.run_order_items_ranked_within_order, items.ORDER_ITEMS_RANKED_WITHIN_ORDER_SQL),
    (periods.run_orders_per_month_key, periods.ORDERS_PER_MONTH_KEY_SQL),
    (items.run_order_subtotal_lists, items.ORDER_SUBTOTAL_LISTS_SQL),
    (periods.run_order_date_parts, periods.ORDER_DATE_PARTS_SQL),
    (periods.run_order_time_measures, periods.ORDER_TIME_MEASURES_SQL),
    (periods.run_orders_as_json_lines, periods.ORDERS_AS_JSON_LINES_SQL),
    (periods.run_customer_month_overlap, periods.CUSTOMER_MONTH_OVERLAP_SQL),
    (periods.run_customer_month_union_all, periods.CUSTOMER_MONTH_UNION_ALL_SQL),
    (periods.run_customer_month_subtract, periods.CUSTOMER_MONTH_SUBTRACT_SQL),
    (q.run_order_items_right_join, q.ORDER_ITEMS_RIGHT_JOIN_SQL),
    (q.run_orders_clustered_by_customer, q.ORDERS_DEDUPE_SQL),
    (q.run_items_by_amount, q.ITEMS_BY_AMOUNT_SQL),
    (q.run_month_revenue, q.MONTH_REVENUE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, folder, run, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(run(spark, root).collect(), duck_rows(root, sql), tol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matched_plus_unmatched_orders_is_all_orders(spark, data_root, folder):
    from pyspark.sql import functions as F

    from quarry.sources.tables import load

    root = os.path.join(data_root, folder)
    orders, items = load(spark, root, "retail_orders"), load(spark, root, "order_items")
    distinct_orders = orders.select("order_id").distinct()
    matched = distinct_orders.join(items.select(F.col("order_item_order_id").alias("order_id")), "order_id",
                                   "left_semi").count()
    assert matched + q.orders_without_items(orders, items).count() == distinct_orders.count()


def test_revenue_query_deals_rows_into_parts_of_bounded_size(spark, small, monkeypatch):
    from quarry.sources.tables import load

    monkeypatch.setattr("quarry.plans.common.ROWS_PER_PART", 500)
    items = load(spark, small, "order_items").count()
    parts = q.run_order_revenue_sql(spark, small).rdd.getNumPartitions()
    assert parts == -(-items // 500) > 1
