"""The JDBC branch of Database, checked for what it hands to Spark's JDBC source.

No database is reachable in the tests, so a recording stand-in replaces the
session's reader and the DataFrame's writer; the calls must carry the range
predicates, pushed filters, SQL and connection properties.
"""

import datetime as dt

from quarry.sources.database import Database, range_predicates


class Recorder:
    """Records reader and writer calls made by Database (made up for the test)."""

    def __init__(self, rows=None):
        self.calls = []
        self.rows = rows or []
        self.read = self

    def jdbc(self, url, table, predicates=None, properties=None, **kwargs):
        self.calls.append(("read.jdbc", url, table, predicates, properties))
        return self

    def format(self, name):
        self.calls.append(("format", name))
        return self

    def options(self, **opts):
        self.calls.append(("options", opts))
        return self

    def load(self):
        return self

    def select(self, *cols):
        self.calls.append(("select", cols))
        return self

    def first(self):
        return self.rows[0] if self.rows else None

    def collect(self):
        return self.rows


DB = Database("retail_db", url="jdbc:mysql://db.invalid/retail_db", properties={"user": "reader"})


def test_table_read_uses_one_predicate_per_range_with_the_filter():
    spark = Recorder()
    preds = range_predicates("order_id", [25, 50, 75], (1, 100))
    DB.read_table(spark, "orders", preds, columns=["order_id", "order_date"], where="order_status = 'CLOSED'")
    kind, url, table, sent, props = spark.calls[0]
    assert (kind, url, table, props) == ("read.jdbc", DB.url, "retail_db.orders", {"user": "reader"})
    assert len(sent) == 4 and all(p.startswith("(order_status = 'CLOSED') AND (order_id >= ") for p in sent)
    assert spark.calls[1] == ("select", ("order_id", "order_date"))


def test_query_read_wraps_the_sql_as_a_derived_table():
    spark = Recorder()
    DB.read_query(spark, "SELECT order_id, SUM(x) AS t FROM items GROUP BY order_id", ["order_id >= 1"])
    assert spark.calls[0][2] == "(SELECT order_id, SUM(x) AS t FROM items GROUP BY order_id) q"
    assert spark.calls[0][3] == ["order_id >= 1"]


def test_bounds_and_key_lookups_are_pushed_sql():
    spark = Recorder(rows=[{"lo": 1, "hi": 9, "c": "order_id"}])
    assert DB.bounds(spark, "retail_db.orders", "order_id", "order_id > 0") == (1, 9)
    sql = [c for c in spark.calls if c[0] == "options"][0][1]["query"]
    assert sql == "SELECT MIN(order_id) AS lo, MAX(order_id) AS hi FROM retail_db.orders WHERE order_id > 0"
    assert DB.primary_key(spark, "orders") == "order_id"
    key_sql = [c for c in spark.calls if c[0] == "options"][-1][1]["query"]
    assert "information_schema.key_column_usage" in key_sql and "'orders'" in key_sql


def test_jdbc_literals_are_ansi():
    assert DB.literal(dt.datetime(2023, 6, 30, 23, 59, 59)) == "TIMESTAMP '2023-06-30 23:59:59'"
    assert Database("db").literal(dt.datetime(2023, 6, 30, 23, 59, 59)) == "TIMESTAMP_NTZ '2023-06-30 23:59:59'"
    assert DB.literal("O'Hara") == "'O''Hara'"
