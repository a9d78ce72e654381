"""Small hand-checked cases: ranks, row numbers, per-order figures, top-n ties, time zones."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.ranking import global_row_number, rank_within
from quarry.plans.items import order_subtotal_stats
from quarry.plans.products import top_distinct_prices_per_category, top_products_per_category
from quarry.plans.builds import normalize_build_times
from quarry.session import use_utc

# Made-up parcels: ids, depots and weights.
PARCELS = [(1, "north", 700), (2, "north", 150), (3, "south", 90), (4, "north", 150), (5, "south", 410), (6, "north", 20)]


def test_rank_within_depot(spark):
    df = spark.createDataFrame(PARCELS, "id int, depot string, weight int")
    ranks = {r.id: r.r for r in rank_within(df, ["depot"], [F.col("weight")], "r").collect()}
    assert ranks == {6: 1, 2: 2, 4: 2, 1: 4, 3: 1, 5: 2}


def test_global_row_number_breaks_ties(spark):
    df = spark.createDataFrame(PARCELS, "id int, depot string, weight int")
    for parts in (1, 3, 8):
        rows = global_row_number(df, [F.col("weight"), F.col("id")], partitions=parts).collect()
        assert {r.id: r.row_number for r in rows} == {6: 1, 3: 2, 2: 3, 4: 4, 5: 5, 1: 6}


def test_global_row_number_is_consecutive_at_scale(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 97).alias("v"), F.col("id"))
    rows = global_row_number(df, [F.col("v").desc(), F.col("id")], partitions=7)
    check = rows.agg(F.min("row_number"), F.max("row_number"), F.count_distinct("row_number")).first()
    assert tuple(check) == (1, 50_000, 50_000)
    first = rows.where(F.col("row_number") == 1).first()
    assert (first.v, first.id) == (96, 96)


def test_order_subtotal_stats_in_cents(spark):
    # Made-up items of two orders, one item repeated as an exact copy.
    items = spark.createDataFrame(
        [(1, 2, 0.10), (2, 2, 0.20), (3, 2, 1000.03), (4, 4, 7.77), (5, 4, 12.01), (6, 4, 7.77), (7, 4, 3.35), (7, 4, 3.35)],
        "order_item_id long, order_item_order_id long, order_item_subtotal float")
    for parts in (1, 4):
        got = {r.order_id: (r.item_count, r.revenue, r.max_subtotal, r.min_subtotal)
               for r in order_subtotal_stats(items.repartition(parts)).collect()}
        assert got == {2: (3, 1000.33, 1000.03, 0.1), 4: (4, 30.9, 12.01, 3.35)}


def _category_prices(spark):
    # Made-up products of one category with the tie pattern of a real price list.
    prices = [169.99] * 2 + [149.99] * 6 + [139.99] * 4 + [129.99] * 3 + [99.99] * 6 + [59.99] * 2 + [34.99]
    rows = [(i, 7, f"Made-up item {i}", "", p, "") for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "product_id long, product_category_id long, product_name string, "
                                       "product_description string, product_price float, product_image string")


def test_top_distinct_prices(spark):
    got = top_distinct_prices_per_category(_category_prices(spark), 5).orderBy("position").collect()
    assert [round(r.product_price, 2) for r in got] == [169.99, 149.99, 139.99, 129.99, 99.99]


def test_top_products_keep_ties_at_the_cut(spark):
    assert top_products_per_category(_category_prices(spark), 5).count() == 21


def test_build_times_shift_to_denver(spark):
    # Made-up build log rows: a header row, seconds optional, leading zeros, a day-first date, empty and NULL text.
    runs = spark.createDataFrame(
        [("Name", "age", "build_start_date"), ("a", "10", "8/16/2018 12:08:00"), ("b", "", "8/21/2018 9:51:00"),
         ("c", "3", "8/21/2018 9:51"), ("z", "7", "08/21/2018 09:51"), ("d", "4", "16/8/2018 12:08:00"), ("e", "5", ""), ("f", "6", None)],
        "name string, age string, build_start_date string")
    with use_utc(spark):
        got = {r.name: r for r in normalize_build_times(runs).collect()}
    assert "Name" not in got
    assert got["a"].start_local == dt.datetime(2018, 8, 16, 6, 8) and got["a"].age == 10
    assert got["b"].start_local == dt.datetime(2018, 8, 21, 3, 51) and got["b"].age is None
    assert got["c"].start_utc == dt.datetime(2018, 8, 21, 9, 51)
    assert got["z"].start_utc is None and got["d"].start_utc is None and got["e"].start_utc is None and got["f"].start_utc is None
