"""Basket pairs, medians, integrity checks, trends and cohorts on small made-up rows."""

import datetime as dt
import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators.catalog import run_database
from quarry.operators.ranking import exact_median
from quarry.plans.baskets import products_bought_together
from quarry.plans.crime import parse_incidents
from quarry.plans.customers import customer_cohort_retention
from quarry.plans.integrity import failing_rows
from quarry.plans.products import category_revenue_trend
from quarry.plans.visa import VISA_FIELDS, VISA_HEADER, clean_filing_lines, visa_wages_by_occupation
from quarry.session import run_folder, use_utc
from quarry.sources.database import Database
from quarry.sources.tables import SCHEMAS


@pytest.mark.parametrize("block", [2, 3, 256])
def test_pairs_equal_brute_force_for_any_block(spark, block):
    draw = random.Random(block)
    rows = [(draw.choice([None, *range(12)]), draw.choice([None, *range(9)])) for _ in range(90)] + [(50, p) for p in range(20)]
    items = spark.createDataFrame(rows * 2, "order_item_order_id long, order_item_product_id long")
    baskets = {o: {p for q, p in rows if q == o and p is not None} for o, p in rows if o is not None and p is not None}
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    found = {(r.product_a, r.product_b): (r.basket_count, r.lift) for r in products_bought_together(items, block).collect()}
    assert found == {(a, b): (n, pytest.approx(n * len(baskets) / (single[a] * single[b]))) for (a, b), n in pairs.items()}


def test_lift_of_three_baskets(spark):
    items = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3)], "order_item_order_id long, order_item_product_id long")
    assert {tuple(r) for r in products_bought_together(items).collect()} == {(1, 2, 2, 1.5), (1, 3, 1, 0.75), (2, 3, 1, 0.75)}


def test_median_equals_sorting(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", None]), draw.choice([None, float(draw.randrange(6)), draw.random()])) for _ in range(200)] + [("c", 7.0), ("d", None)]
    found = {r.g: (r.n, r.m) for r in exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "n", "m").collect()}
    values = {g: [v for h, v in rows if h == g and v is not None] for g, _ in rows}
    assert found == {g: (len(v), pytest.approx(statistics.median(v))) for g, v in values.items() if v}


def _filing(**fields):
    """A made-up filing line."""
    return "\u0000".join(fields.get(name.lower(), "x") for name in VISA_FIELDS)


def test_wages_of_filings(spark):
    wages = ["50000", "60000", "60000.0", "90000", "NA", "NaN", "Infinity", "many"]
    lines = [_filing(id=str(i), soc_name="COOKS", prevailing_wage=w, year="2020") for i, w in enumerate(wages)]
    lines += [lines[0], VISA_HEADER, _filing(soc_name="NA", prevailing_wage="1", year="2020"), _filing(soc_name="COOKS", prevailing_wage="1", year="NA"), "short"]
    found = visa_wages_by_occupation(spark.createDataFrame([(line,) for line in lines], "value string"))
    assert [tuple(r) for r in found.collect()] == [("COOKS", 2020, 4, 60000.0)]


def test_only_exact_headers_are_headers(spark):
    filing = _filing(id="ID", prevailing_wage="1", year="2020")
    kept, bad = clean_filing_lines(spark.createDataFrame([(VISA_HEADER,), (filing,), ("ID\u0000CASE_STATUS",)], "value string"))
    assert [r.value for r in kept.collect()] == [filing] and [r.value for r in bad.collect()] == ["ID\u0000CASE_STATUS"]


def test_quotes_in_mid_field(spark):
    fields = ["1", 'x "a,b" y', '"say ""hi"", now"', "", *["z"] * 17, '"open, to the end']
    with use_utc(spark):
        rows, bad = parse_incidents(spark.createDataFrame([(",".join(fields),), ("1,2",)], "value string"))
        found = rows.first()
    assert (found.case_number, found.block, found.location) == ('x "a,b" y', None, '"open, to the end')
    assert bad.count() == 1


def test_each_failed_check_is_counted(spark):
    def table(name, *rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    day = dt.datetime(2023, 1, 1)
    found = failing_rows(
        table("categories", (1, 1, "a")), table("products", (1, 1, "p", "", 1.0, ""), (2, 9, "q", "", 1.0, "")),
        table("retail_customers", (1, *["x"] * 8)), table("retail_orders", *[(1, day, 1, "CLOSED")] * 3, (2, day, 5, None)),
        table("order_items", (1, 1, 1, 3, 29.97, 9.99), *[(2, 8, 7, 1, 5.0, 9.99)] * 2, (3, 1, 2, 1, None, 9.99)))
    counts = Counter()
    for rows in found.values():
        for r in rows.collect():
            counts[r.check_name] += r.failed_rows
    assert counts == {"repeated_orders": 2, "repeated_items": 1, "orders_unknown_customer": 1, "items_unknown_order": 1, "items_unknown_product": 1,
                      "products_unknown_category": 1, "items_without_subtotal": 1, "items_wrong_subtotal": 1}


def test_change_looks_one_calendar_month_back(spark):
    months = [dt.datetime(2022, 11, 5), dt.datetime(2022, 12, 31), dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 1)]
    orders = spark.createDataFrame([(i, m, 1, "CLOSED") for i, m in enumerate(months)], SCHEMAS["retail_orders"])
    amounts = [1.1, 2.2, 0.5, 4.0, None]
    items = spark.createDataFrame([(i, i, 1, 1, a, a) for i, a in enumerate(amounts)], SCHEMAS["order_items"])
    products = spark.createDataFrame([(1, 5, "p", "", 1.0, "")], SCHEMAS["products"])
    found = category_revenue_trend(orders, items, products, spark.createDataFrame([(5, 2, "c")], SCHEMAS["categories"])).orderBy("month_key")
    assert [(r.month_key, r.revenue, r.revenue_change) for r in found.collect()] == [
        (202211, 1.1, None), (202212, 2.2, 1.1), (202301, 0.5, -1.7), (202303, 4.0, None), (202304, None, None)]


def test_cohorts(spark):
    days = [(1, "2022-12-01"), (1, "2022-12-31"), (1, "2023-02-01"), (2, "2022-12-05"), (3, "2023-02-01"), (None, "2023-02-01"), (4, None)]
    orders = spark.createDataFrame(days, "order_customer_id long, day string").withColumn("order_date", F.col("day").cast("timestamp_ntz"))
    assert {tuple(r) for r in customer_cohort_retention(orders).collect()} == {
        (202212, 0, 2, 2, 1.0), (202212, 2, 1, 2, 0.5), (202302, 0, 1, 1, 1.0)}


@pytest.mark.parametrize("where", [None, "v <> 'b'"])
def test_cuts_hold_equal_numbers_of_rows(spark, where, monkeypatch):
    monkeypatch.setattr("quarry.sources.database.SAMPLE_ROWS", 2000)
    out = run_folder(spark, "test_cuts")
    db = Database(run_database(spark, out, "src"))
    # Half of all rows share one value.
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, "a").otherwise(F.concat(F.lit("b"), F.col("id"))).alias("v"))
    db.create_table(rows, "t", None, f"{out}/t")
    cuts = db.row_points(spark, db.qualified("t"), "v", 8, where)
    sizes = [rows.where((F.col("v") >= low) & (F.col("v") < high)).count() for low, high in zip(cuts, cuts[1:])]
    assert len(cuts) in (3, 4) and cuts == sorted(cuts) and all(1500 < n < 3500 for n in sizes)
