"""Reports give the same rows whatever the number of shuffle partitions."""

from quarry.plans import customers, items, orders, periods, products, visa
from quarry.sources.tables import load

REPORTS = [
    lambda t: orders.daily_product_revenue(t["retail_orders"], t["order_items"], t["products"]),
    lambda t: orders.order_item_share(t["retail_orders"], t["order_items"]),
    lambda t: items.order_subtotal_stats(t["order_items"]),
    lambda t: items.item_global_row_number(t["order_items"]),
    lambda t: items.order_items_ranked_within_order(t["order_items"]),
    lambda t: periods.orders_per_month_key(t["retail_orders"], t["order_items"]),
    lambda t: customers.customer_order_full_join(t["retail_customers"], t["retail_orders"]),
    lambda t: products.top_products_per_category(t["products"], 3),
    lambda t: visa.visa_top_employers(t["visa_lines"]),
]


def test_reports_do_not_depend_on_partition_counts(spark, medium):
    tables = {n: load(spark, medium, n) for n in
              ("retail_orders", "order_items", "products", "retail_customers", "visa_lines")}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "8", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(report(tables).collect(), key=str) for report in REPORTS])
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
