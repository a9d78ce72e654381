"""Set results of two months, month totals, and table descriptions taken from the files."""

import datetime as dt

import pytest

from quarry.plans import catalog_jobs, orders, periods
from quarry.sources.tables import RETAIL_TABLES, load


def test_union_intersection_and_difference_differ(spark, tmp_path):
    # Made-up orders: customer 1 in August, 2 in both months, 3 in September.
    rows = [(1, dt.datetime(2023, 8, 1), 1, "CLOSED"), (2, dt.datetime(2023, 8, 2), 2, "CLOSED"), (3, dt.datetime(2023, 9, 1), 2, "CLOSED"),
            (4, dt.datetime(2023, 9, 2), 3, "CLOSED")]
    spark.createDataFrame(rows, "order_id long, order_date timestamp_ntz, order_customer_id long, order_status string") \
        .write.parquet(str(tmp_path / "retail_orders.parquet"))
    found = [{r.customer_id for r in run(spark, str(tmp_path)).collect()} for run in (
        periods.run_customer_month_overlap, periods.run_customers_of_both_months, periods.run_customers_of_first_month_only)]
    assert found == [{1, 2, 3}, {2}, {1}]


def test_month_revenue_counts_orders_without_items(spark, small):
    month = orders.run_month_revenue(spark, small).first()
    by_key = {r.month_key: r.order_count for r in periods.run_orders_per_month_key(spark, small).collect()}
    assert month.order_count == by_key[202309]


def test_descriptions_follow_the_files(spark, small, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        catalog_jobs.run_catalog_describe(spark, str(tmp_path / "missing"))
    for name in RETAIL_TABLES:
        rows = load(spark, small, name).limit(3)
        rows = rows.withColumn("category_id", rows["category_id"].cast("string")) if name == "categories" else rows
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    types = [{(r.table_name, r.column_name): r.data_type for r in catalog_jobs.run_catalog_describe(spark, folder).collect()}
             for folder in (small, str(tmp_path))]
    assert {k for k in types[0] if types[0][k] != types[1][k]} == {("categories", "category_id")}
