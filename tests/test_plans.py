"""Physical-plan checks: filters reach the scan, reports stay JVM-side, no single-task windows."""

import os

import pytest

from quarry.plans import customers, items, orders, periods, products, stocks, visa
from quarry.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    names = ["retail_orders", "order_items", "products", "retail_customers", "visa_lines", "stock_prices",
             "stock_symbols", "categories"]
    return {n: load(spark, root, n) for n in names}


def test_status_and_month_filters_are_pushed(tables):
    plan = _plan(orders.daily_product_revenue(tables["retail_orders"], tables["order_items"], tables["products"]))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "order_status" in line][0]
    assert "In(order_status, [CLOSED,COMPLETE])" in scan.split("PushedFilters")[1]
    plan = _plan(periods.customer_month_subtract(tables["retail_orders"]))
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_scans_read_only_needed_columns(tables):
    plan = _plan(orders.order_revenue(tables["retail_orders"], tables["order_items"]))
    item_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_item_id" in line][0]
    assert "order_item_product_price" not in item_scan and "order_item_quantity" not in item_scan


@pytest.mark.parametrize("build", [
    lambda t: orders.daily_product_revenue(t["retail_orders"], t["order_items"], t["products"]),
    lambda t: orders.order_item_share(t["retail_orders"], t["order_items"]),
    lambda t: customers.customer_billing(t["retail_customers"], t["retail_orders"], t["order_items"]),
    lambda t: visa.visa_top_employers(t["visa_lines"]),
    lambda t: stocks.stock_moving_average(t["stock_prices"]),
    lambda t: products.top_categories_by_price(t["products"], t["categories"]),
])
def test_reports_have_no_python_evaluation(tables, build):
    plan = _plan(build(tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_item_totals_use_partial_aggregation(tables):
    plan = _plan(orders.order_revenue(tables["retail_orders"], tables["order_items"]))
    assert "partial_sum" in plan


def test_top_k_is_not_a_full_sort(tables):
    plan = _plan(orders.top_orders_by_revenue(tables["retail_orders"], tables["order_items"]))
    assert "TakeOrderedAndProject" in plan


def test_ranked_items_shuffle_once(tables):
    plan = _plan(items.order_items_ranked_within_order(tables["order_items"]))
    assert plan.count("Exchange") == 1


def test_global_row_number_has_no_single_partition_window_over_items(tables):
    plan = _plan(items.item_global_row_number(tables["order_items"]))
    # The only single-partition step is over the per-range counts (one row per range).
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "order_item" not in line


def test_item_share_ordinary_orders_shuffle_items_once(tables):
    from quarry.plans.orders import order_item_share

    plan = _plan(order_item_share(tables["retail_orders"], tables["order_items"], hot_rows=None))
    item_exchanges = [line for line in plan.splitlines() if "Exchange" in line and "order_item_order_id" in line]
    assert len(item_exchanges) == 1


def test_customer_outer_joins_run_as_inner_plus_anti(tables):
    for df in (customers.customer_order_names(tables["retail_customers"], tables["retail_orders"]),
               customers.customer_order_full_join(tables["retail_customers"], tables["retail_orders"]),
               orders.order_items_right_join(tables["order_items"], tables["retail_orders"])):
        plan = _plan(df)
        assert "Outer" not in plan and "LeftAnti" in plan and "Inner" in plan
