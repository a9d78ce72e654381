"""The Python-logic shapes agree with the built-in expressions they could replace."""

import os

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions.udfs import fold_by_key, grouped_fold, per_group, vectorized
from quarry.plans.products import top_products_per_category
from quarry.sources.tables import load


def test_vectorized_matches_builtin(spark, data_root):
    items = load(spark, os.path.join(data_root, "sf0.01"), "order_items")
    doubled = vectorized(lambda s: s * 2, "long")
    got = items.select((doubled("order_item_quantity") - F.col("order_item_quantity") * 2).alias("d"))
    assert got.where("d != 0").count() == 0


def test_grouped_fold_matches_sum(spark, data_root):
    items = load(spark, os.path.join(data_root, "sf0.01"), "order_items").dropDuplicates(["order_item_id"])
    fold = grouped_fold(lambda s: float(s.fillna(0).sum()), "double")
    udf_sums = items.groupBy("order_item_order_id").agg(fold("order_item_quantity").alias("u"))
    sums = items.groupBy("order_item_order_id").agg(F.sum("order_item_quantity").alias("b"))
    got = udf_sums.join(sums, "order_item_order_id")
    assert got.count() == sums.count() and got.where(F.col("u") != F.col("b")).count() == 0


def test_per_group_top_prices_matches_dense_rank(spark, data_root):
    products = load(spark, os.path.join(data_root, "sf0.01"), "products")

    def top3(pdf: pd.DataFrame) -> pd.DataFrame:
        priced = pdf[pdf.product_price.notna()]
        best = sorted(set(priced.product_price), reverse=True)[:3]
        return priced[priced.product_price.isin(best)][["product_id"]]

    got = {r.product_id for r in per_group(products, ["product_category_id"], top3, "product_id long").collect()}
    want = {r.product_id for r in top_products_per_category(products, 3).collect()}
    assert got == want


def test_fold_by_key_matches_sum_with_nulls(spark, data_root):
    items = load(spark, os.path.join(data_root, "odd"), "order_items")
    folded = fold_by_key(items, "order_item_order_id", "order_item_quantity", lambda s: s.dropna().sum(), F.sum,
                         "q", partial_type="long")
    sums = items.groupBy("order_item_order_id").agg(F.sum("order_item_quantity").alias("b"))
    got = folded.join(sums, "order_item_order_id")
    assert got.count() == sums.count() and got.where(F.col("q") != F.col("b")).count() == 0
