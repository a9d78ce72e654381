"""Jobs without a SQL statement, checked against plain-Python recomputations."""

import calendar
import csv
import datetime as dt
import json
import os
from collections import Counter

import pytest

from quarry.plans.crime import top_crime_types
from quarry.plans.periods import order_time_measures, orders_as_json_lines
from quarry.sources.tables import load


def _distinct_orders(spark, root):
    return {r.order_id: r for r in load(spark, root, "retail_orders").collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_lines_parse_back_to_the_orders(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    orders = _distinct_orders(spark, root)
    rendered = {r.order_id: json.loads(r.json) for r in orders_as_json_lines(load(spark, root, "retail_orders")).collect()}
    assert rendered.keys() == orders.keys()
    for oid, doc in rendered.items():
        row = orders[oid]
        assert doc["order_id"] == oid and doc["order_customer_id"] == row.order_customer_id
        assert dt.datetime.fromisoformat(doc["order_date"]) == row.order_date
        assert doc.get("order_status") == row.order_status


def _months_between(end: dt.date, start: dt.date) -> float:
    """Spark's rule: whole months when both days match or both are month ends, else 31-day months."""
    def last_day(d):
        return d.day == calendar.monthrange(d.year, d.month)[1]
    months = (end.year - start.year) * 12 + (end.month - start.month)
    if end.day == start.day or (last_day(end) and last_day(start)):
        return float(months)
    return round(months + (end.day - start.day) / 31.0, 8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_measures(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    orders = _distinct_orders(spark, root)
    for r in order_time_measures(load(spark, root, "retail_orders")).collect():
        stamp = orders[r.order_id].order_date
        assert r.epoch_seconds == calendar.timegm(stamp.timetuple())
        assert r.epoch_text == stamp.strftime("%Y-%m-%d %H:%M:%S")
        assert r.placed_before_now is True
        assert r.months_since_start == pytest.approx(_months_between(stamp.date(), dt.date(2021, 1, 1)), abs=1e-8)


def test_top_crime_types_on_odd_lines(spark, data_root):
    lines = load(spark, os.path.join(data_root, "odd"), "crime_lines")
    counts = Counter()
    for r in lines.collect():
        fields = next(csv.reader([r.value]))
        if len(fields) > 7 and fields[7] == "RESIDENCE":
            counts[fields[5] if fields[5] != "" else None] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[:3]
    got = [(r.crime_type, r.incident_count) for r in top_crime_types(lines).collect()]
    assert got == expected
