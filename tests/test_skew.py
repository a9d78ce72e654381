"""Hot groups: the many-task path gives exactly what the one-window-per-group path gives."""

import os

from pyspark.sql import functions as F

from quarry.operators.ranking import (position_within, position_within_spread, rank_within, rank_within_spread,
                                      split_hot_groups)
from quarry.plans.items import order_items_ranked_within_order
from quarry.plans.orders import order_item_share
from quarry.sources.tables import load


def test_hot_orders_are_found(spark, medium):
    items = load(spark, medium, "order_items")
    light, heavy, keys = split_hot_groups(items, ["order_item_order_id"], 3)
    assert heavy is not None and keys.count() > 0
    assert light.count() + heavy.count() == items.count()
    assert split_hot_groups(items, ["order_item_order_id"], 10**9)[1] is None


def test_ranked_within_order_spread_matches_window(spark, medium):
    items = load(spark, medium, "order_items")
    assert sorted(order_items_ranked_within_order(items, hot_rows=3).collect()) == \
        sorted(order_items_ranked_within_order(items, hot_rows=None).collect())


def test_order_item_share_spread_matches_window(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        orders, items = load(spark, root, "retail_orders"), load(spark, root, "order_items")
        spread = sorted(order_item_share(orders, items, hot_rows=2).collect())
        window = sorted(order_item_share(orders, items, hot_rows=None).collect())
        assert spread == window


def test_rank_spread_matches_rank_with_ties_and_nulls(spark, medium):
    products = load(spark, medium, "products")
    order = [F.col("product_price").desc_nulls_last()]
    window = rank_within(products, ["product_category_id"], order, "r").select("product_id", "r")
    spread = rank_within_spread(products, ["product_category_id"], order, ["product_price"], ["product_id"],
                                "r").select("product_id", "r")
    assert sorted(window.collect()) == sorted(spread.collect())


def test_one_huge_group_is_spread_over_tasks(spark):
    # Made-up rows: group 0 holds half of all rows, the rest are small groups.
    rows = spark.range(0, 40_000).select(
        F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 500).alias("g"),
        (F.col("id") % 37).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id")]
    light, heavy, _ = split_hot_groups(rows, ["g"], 1_000)
    combined = position_within(light, ["g"], order, "p").unionByName(
        position_within_spread(heavy, ["g"], order, "p"))
    expected = position_within(rows, ["g"], order, "p")
    assert sorted(combined.collect()) == sorted(expected.collect())


def test_subtotal_lists_same_with_hot_orders(spark, medium):
    from quarry.plans.items import order_subtotal_lists

    items = load(spark, medium, "order_items")
    assert sorted(order_subtotal_lists(items, hot_rows=3).collect()) == \
        sorted(order_subtotal_lists(items, hot_rows=None).collect())


def _with_hot_copies(spark, items, copies=30_000):
    # Made-up skew: one existing item row repeated as exact copies, about half of all rows.
    row = items.orderBy("order_item_id").limit(1)
    repeated = row.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy")
    return items.unionByName(repeated)


def test_reports_unchanged_by_a_hot_copy_group(spark, medium):
    from quarry.plans.items import order_items_totals
    from quarry.plans.orders import daily_product_revenue, order_revenue, orders_without_items

    orders, items, products = (load(spark, medium, n) for n in ("retail_orders", "order_items", "products"))
    skewed = _with_hot_copies(spark, items)
    assert sorted(order_revenue(orders, skewed).collect()) == sorted(order_revenue(orders, items).collect())
    assert sorted(daily_product_revenue(orders, skewed, products).collect()) == \
        sorted(daily_product_revenue(orders, items, products).collect())
    assert sorted(orders_without_items(orders, skewed).collect()) == \
        sorted(orders_without_items(orders, items).collect())
    base, hot = order_items_totals(items).first(), order_items_totals(skewed).first()
    assert hot.row_count == base.row_count + 30_000 and hot[1:] == base[1:]


def test_item_ranks_unchanged_by_a_hot_copy_group(spark, medium):
    items = load(spark, medium, "order_items")
    skewed = _with_hot_copies(spark, items)
    # The copies make one order hot; it is numbered across tasks and still ranks the same.
    assert sorted(order_items_ranked_within_order(skewed, hot_rows=10_000).collect()) == \
        sorted(order_items_ranked_within_order(items, hot_rows=None).collect())


def test_ranks_by_value_match_windows_with_a_hot_group(spark):
    from pyspark.sql import Window
    from quarry.operators.ranking import dense_top_n, rank_by_value

    # Half of the rows share one group; groups and values may be NULL, and rows repeat.
    rows = [(i, 1 if i % 2 else (i % 5 or None), float(i % 7) if i % 11 else None) for i in range(600)] * 2
    df = spark.createDataFrame(rows, "id long, g long, v double")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.withColumn("r", F.rank().over(w)).collect()
    assert sorted(map(str, rank_by_value(df, ["g"], "v", "r").collect())) == sorted(map(str, expected))
    top = df.where("v is not null").withColumn("r", F.dense_rank().over(w)).where("r <= 3").collect()
    assert sorted(map(str, dense_top_n(df, ["g"], "v", 3, "r").collect())) == sorted(map(str, top))


def test_outer_join_in_parts_matches_outer_joins(spark):
    from quarry.operators.relational import outer_join_in_parts

    # Made-up rows: repeated keys, unmatched keys and NULL keys on both sides.
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")], "lk int, lv string")
    right = spark.createDataFrame([(1, 10), (1, 11), (3, 30), (None, 40), (4, 50)], "rk int, rv int")
    for how in ("left", "full"):
        native = left.join(right, left["lk"] == right["rk"], how).select("lk", "lv", "rk", "rv")
        parts = outer_join_in_parts(left, right, "lk", "rk", how).select("lk", "lv", "rk", "rv")
        def key(r):
            return tuple((v is None, v if v is not None else 0) for v in r)
        assert sorted(native.collect(), key=key) == sorted(parts.collect(), key=key)


def test_a_hot_null_group_is_split_off(spark):
    # Made-up rows: the NULL group is the hot one.
    rows = spark.range(0, 5_000).select(F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 7)
                                        .alias("g"), F.col("id"))
    light, heavy, keys = split_hot_groups(rows, ["g"], 900)
    assert heavy.where(F.col("g").isNull()).count() == 1_000
    assert light.where(F.col("g").isNull()).count() == 0
    assert light.count() + heavy.count() == 5_000


def test_positions_of_a_hot_null_group(spark):
    # Made-up rows: the NULL group is the hot one.
    rows = spark.range(0, 5_000).select(F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 7)
                                        .alias("g"), F.col("id"))
    order = [F.col("id").desc()]
    light, heavy, _ = split_hot_groups(rows, ["g"], 900)
    combined = position_within(light, ["g"], order, "p").unionByName(position_within_spread(heavy, ["g"], order, "p"))
    expected = position_within(rows, ["g"], order, "p")
    assert sorted(combined.collect(), key=str) == sorted(expected.collect(), key=str)


def test_hot_group_limit_comes_from_the_session(spark, medium):
    items = load(spark, medium, "order_items")
    spark.conf.set("quarry.hotGroupRows", "3")
    try:
        assert split_hot_groups(items, ["order_item_order_id"])[1] is not None
    finally:
        spark.conf.unset("quarry.hotGroupRows")
    assert split_hot_groups(items, ["order_item_order_id"])[1] is None
