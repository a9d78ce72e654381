"""What the jobs write: order, separators, codecs and file counts, read from the files themselves."""

import glob
import os

from pyspark.sql import functions as F

from quarry.plans import customers, documents, orders, staff, stocks, visa
from quarry.session import shared_root
from quarry.sinks.files import AVRO


def _newest_run(spark, job):
    root = shared_root(spark).removeprefix("file:")
    return max(glob.glob(f"{root}/quarry/{job}-*"), key=os.path.getmtime)


def _lines(folder):
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as handle:
            out.extend(handle.read().split("\n")[:-1])
    return out


def test_daily_product_revenue_text_order(spark, medium):
    orders.run_daily_product_revenue(spark, medium)
    lines = [line.split(",", 2) for line in _lines(f"{_newest_run(spark, 'daily_product_revenue')}/text")]
    keys = [(d, float("inf") if r == "null" else -float(r)) for d, r, _ in lines]
    assert keys == sorted(keys) and len(lines) > 0


def test_stocks_sorted_colon_text(spark, medium):
    stocks.run_stocks_sorted(spark, medium)
    rows = [line.split(":") for line in _lines(f"{_newest_run(spark, 'stocks_sorted')}/text")]
    assert all(len(r) == 7 for r in rows)
    keys = [(r[1], -int(r[6])) for r in rows]
    assert keys == sorted(keys)


def test_customer_names_single_sorted_file(spark, medium):
    customers.run_customer_order_names(spark, medium)
    folder = f"{_newest_run(spark, 'customer_order_names')}/text"
    assert len(glob.glob(f"{folder}/part-*")) == 1
    names = [tuple(line.split(",", 1)) for line in _lines(folder)]
    assert names == sorted(names)


def test_word_count_eight_ordered_avro_files(spark, medium):
    documents.run_word_count(spark, medium)
    folder = f"{_newest_run(spark, 'word_count')}/avro"
    files = sorted(glob.glob(f"{folder}/part-*.avro"))
    assert len(files) == 8
    previous = None
    for path in files:
        rows = [(-r["count"], r["word"]) for r in spark.read.format(AVRO).load(path).collect()]
        assert rows == sorted(rows)
        if previous is not None:
            assert previous <= rows[0]
        previous = rows[-1]


def test_orders_clustered_by_customer_files(spark, medium):
    orders.run_orders_clustered_by_customer(spark, medium)
    folder = f"{_newest_run(spark, 'orders_clustered_by_customer')}/orders"
    seen = {}
    for path in glob.glob(f"{folder}/part-*.parquet"):
        rows = [(r.order_customer_id, r.order_date) for r in spark.read.parquet(path).collect()]
        assert rows == sorted(rows)
        for customer, _ in rows:
            assert seen.setdefault(customer, path) == path


def test_separators_and_tokens(spark, medium):
    visa.run_visa_per_year(spark, medium)
    assert all(len(line.split("\0")) == 2 for line in _lines(f"{_newest_run(spark, 'visa_per_year')}/text"))
    orders.run_order_status_counts(spark, medium)
    lines = _lines(f"{_newest_run(spark, 'order_status_counts')}/text")
    assert all(len(line.split("\t")) == 2 for line in lines) and any(line.startswith("null\t") for line in lines)
    staff.run_birthday_report(spark, medium)
    birthdays = [line.split("\t")[1] for line in _lines(f"{_newest_run(spark, 'birthday_report')}/text")]
    assert birthdays == sorted(birthdays, key=lambda b: (b == "null", b))


def test_pending_orders_orc_sorted(spark, medium):
    orders.run_pending_orders(spark, medium)
    folder = f"{_newest_run(spark, 'pending_orders')}/orc"
    ids = []
    for path in sorted(glob.glob(f"{folder}/part-*.orc")):
        ids.extend(r.order_id for r in spark.read.orc(path).select("order_id").collect())
    assert ids == sorted(ids) and len(ids) == len(set(ids))
    assert spark.read.orc(folder).where(F.col("order_status") != "PENDING_PAYMENT").count() == 0


def test_products_by_category_then_price_descending(spark, medium):
    from quarry.plans import products

    products.run_products_by_category_price(spark, medium)
    rows = [line.split(",") for line in _lines(f"{_newest_run(spark, 'products_by_category_price')}/text")]
    keys = [(int(r[1]), -float(r[-1])) for r in rows]
    assert keys == sorted(keys) and len(rows) > 0
