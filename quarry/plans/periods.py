"""Calendar-period reports: month keys, date parts, JSON renderings, customers of
two months, and time measures of each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import in_month
from quarry.functions.money import to_money
from quarry.operators.relational import bag_subtract, membership_flags
from quarry.plans.common import clean_orders, item_totals, month_text
from quarry.session import run_folder
from quarry.sources.tables import load, load_many

# ---------------------------------------------------------------- calendar

ORDERS_PER_MONTH_KEY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM retail_orders),
     i AS (SELECT DISTINCT order_item_id, order_item_order_id, order_item_subtotal FROM order_items),
     t AS (SELECT order_item_order_id AS order_id,
                  SUM(CAST(order_item_subtotal AS DECIMAL(12,2))) AS total FROM i GROUP BY 1)
SELECT CAST(YEAR(o.order_date) * 100 + MONTH(o.order_date) AS INTEGER) AS month_key,
       COUNT(*) AS order_count, CAST(ROUND(SUM(t.total), 2) AS DOUBLE) AS revenue
FROM o LEFT JOIN t ON t.order_id = o.order_id GROUP BY 1
"""


def orders_per_month_key(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and revenue per integer yyyyMM month; items are totalled per order before the join."""
    months = clean_orders(orders).select(
        "order_id", (F.year("order_date") * 100 + F.month("order_date")).cast("int").alias("month_key"))
    return (months.join(item_totals(items), "order_id", "left")
            .groupBy("month_key")
            .agg(F.count(F.lit(1)).alias("order_count"), to_money(F.sum("total_cents")).alias("revenue")))


def run_orders_per_month_key(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per integer yyyyMM month."""
    return orders_per_month_key(*load_many(spark, root, "retail_orders", "order_items"))


ORDER_DATE_PARTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, CAST(order_date AS DATE) AS d FROM retail_orders)
SELECT order_id, d AS order_day, CAST(YEAR(d) AS INTEGER) AS year, CAST(MONTH(d) AS INTEGER) AS month,
       CAST(DAY(d) AS INTEGER) AS day_of_month, CAST(MINUTE(order_date) AS INTEGER) AS minute,
       CAST(DAYOFWEEK(d) + 1 AS INTEGER) AS day_of_week,
       CAST(d + INTERVAL (7 - DAYOFWEEK(d)) DAY AS DATE) AS next_sunday,
       CAST(d + INTERVAL 7 DAY AS DATE) AS due_day,
       CAST(d - DATE '2021-01-01' AS INTEGER) AS days_since_start, LAST_DAY(d) AS month_end
FROM o
"""


def order_date_parts(orders: DataFrame, start: str = "2021-01-01") -> DataFrame:
    """Calendar fields, shifts and differences of each order's date, all built-in date functions."""
    day = F.to_date("order_date")
    return clean_orders(orders).select(
        "order_id", day.alias("order_day"), F.year(day).alias("year"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"), F.minute("order_date").alias("minute"),
        F.dayofweek(day).alias("day_of_week"), F.next_day(day, "Sun").alias("next_sunday"),
        F.date_add(day, 7).alias("due_day"),
        F.datediff(day, F.lit(start).cast("date")).alias("days_since_start"),
        F.last_day(day).alias("month_end"))


def run_order_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields, shifts and differences of each order's date."""
    return order_date_parts(load(spark, root, "retail_orders"))


ORDERS_AS_JSON_LINES_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT order_id,
       CAST(CASE WHEN order_status IS NULL
                 THEN json_object('order_id', order_id, 'order_date', strftime(order_date, '%Y-%m-%dT%H:%M:%S.%f'),
                                  'order_customer_id', order_customer_id)
                 ELSE json_object('order_id', order_id, 'order_date', strftime(order_date, '%Y-%m-%dT%H:%M:%S.%f'),
                                  'order_customer_id', order_customer_id, 'order_status', order_status)
            END AS VARCHAR) AS json
FROM o
"""


def orders_as_json_lines(orders: DataFrame) -> DataFrame:
    """Each distinct order as one JSON object string (NULL status omitted)."""
    clean = clean_orders(orders)
    body = F.to_json(F.struct("order_id", "order_date", "order_customer_id", "order_status"),
                     {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return clean.select("order_id", body.alias("json"))


def run_orders_as_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the JSON lines uncompressed, gzip and snappy; return the rendered strings."""
    out = run_folder(spark, "orders_as_json_lines")
    rendered = orders_as_json_lines(load(spark, root, "retail_orders"))
    rendered.write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    for codec in ("none", "gzip", "snappy"):
        result.select(F.col("json").alias("value")).write.option("compression", codec).text(f"{out}/{codec}")
    return result


# ---------------------------------------------------------------- two months of customers

_MONTHS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_customer_id, strftime(order_date, '%Y-%m') AS m FROM retail_orders)
"""

CUSTOMER_MONTH_OVERLAP_SQL = _MONTHS_SQL + """
SELECT order_customer_id AS customer_id, BOOL_OR(m = '2023-08') AS in_first, BOOL_OR(m = '2023-09') AS in_second
FROM o WHERE m IN ('2023-08', '2023-09') GROUP BY 1
"""

CUSTOMER_MONTH_UNION_ALL_SQL = _MONTHS_SQL + """
SELECT m AS month, order_customer_id AS customer_id FROM o WHERE m IN ('2023-08', '2023-09')
"""

CUSTOMER_MONTH_SUBTRACT_SQL = _MONTHS_SQL + """
SELECT order_customer_id AS customer_id FROM o WHERE m = '2023-08'
AND order_customer_id NOT IN (SELECT order_customer_id FROM o WHERE m = '2023-09')
"""


def _month_orders(orders: DataFrame, month: str) -> DataFrame:
    """Distinct orders dated in ``month`` (a range filter pushed to the scan)."""
    return (orders.where(in_month(F.col("order_date"), month_text(month)))
            .dropDuplicates(["order_id"]))


def customer_month_overlap(orders: DataFrame, first: str = "2023-08", second: str = "2023-09") -> DataFrame:
    """Customers of either month flagged by month: union, intersection and difference are filters."""
    a = orders.where(in_month(F.col("order_date"), month_text(first))).select(
        F.col("order_customer_id").alias("customer_id"))
    b = orders.where(in_month(F.col("order_date"), month_text(second))).select(
        F.col("order_customer_id").alias("customer_id"))
    return membership_flags(a, b, "customer_id", "in_first", "in_second")


def customer_month_union_all(orders: DataFrame, first: str = "2023-08", second: str = "2023-09") -> DataFrame:
    """Customer id of every distinct order of each month, concatenated with duplicates kept."""
    def tagged(month: str) -> DataFrame:
        return _month_orders(orders, month).select(F.lit(month).alias("month"),
                                                   F.col("order_customer_id").alias("customer_id"))
    return tagged(first).unionByName(tagged(second))


def customer_month_subtract(orders: DataFrame, first: str = "2023-08", second: str = "2023-09") -> DataFrame:
    """First-month order customers with no second-month order; a bag: one row per first-month order."""
    a = _month_orders(orders, first).select(F.col("order_customer_id").alias("customer_id"))
    b = orders.where(in_month(F.col("order_date"), month_text(second))).select(
        F.col("order_customer_id").alias("customer_id"))
    return bag_subtract(a, b, ["customer_id"])


CUSTOMERS_OF_BOTH_MONTHS_SQL = _MONTHS_SQL + """
SELECT order_customer_id AS customer_id FROM o WHERE m = '2023-08'
INTERSECT SELECT order_customer_id FROM o WHERE m = '2023-09'
"""

CUSTOMERS_OF_FIRST_MONTH_ONLY_SQL = _MONTHS_SQL + """
SELECT order_customer_id AS customer_id FROM o WHERE m = '2023-08'
EXCEPT SELECT order_customer_id FROM o WHERE m = '2023-09'
"""


def run_customers_of_both_months(spark: SparkSession, root: str) -> DataFrame:
    """Customers who ordered in both of two months (their intersection)."""
    return customer_month_overlap(load(spark, root, "retail_orders")).where("in_first and in_second").select("customer_id")


def run_customers_of_first_month_only(spark: SparkSession, root: str) -> DataFrame:
    """Customers who ordered in the first of two months but not in the second (their difference)."""
    return customer_month_overlap(load(spark, root, "retail_orders")).where("in_first and not in_second").select("customer_id")


def run_customer_month_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Customers of two months flagged by the month(s) they ordered in."""
    return customer_month_overlap(load(spark, root, "retail_orders"))


def run_customer_month_union_all(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids of every distinct order of two months, duplicates kept."""
    return customer_month_union_all(load(spark, root, "retail_orders"))


def run_customer_month_subtract(spark: SparkSession, root: str) -> DataFrame:
    """First-month order customers without a second-month order, as a bag."""
    return customer_month_subtract(load(spark, root, "retail_orders"))


# ---------------------------------------------------------------- time measures

ORDER_TIME_MEASURES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, CAST(order_date AS DATE) AS d FROM retail_orders)
SELECT order_id,
       round((year(d) - 2021) * 12 + month(d) - 1 + (day(d) - 1) / 31.0, 8) AS months_since_start,
       CAST(epoch(order_date) AS BIGINT) AS epoch_seconds,
       strftime(order_date, '%Y-%m-%d %H:%M:%S') AS epoch_text,
       order_date <= CAST(now() AS TIMESTAMP) AS placed_before_now
FROM o
"""


def order_time_measures(orders: DataFrame, start: str = "2021-01-01") -> DataFrame:
    """Months since a start date, epoch seconds and back, and whether the order lies in the past.

    Stored timestamps carry no zone; epoch conversions read them as UTC wall
    times in both directions, so the result does not depend on the session zone.
    """
    day = F.to_date("order_date")
    session = F.current_timezone()
    instant = F.convert_timezone(F.lit("UTC"), session, F.col("order_date")).cast("timestamp")
    epoch = F.unix_seconds(instant)
    back = F.convert_timezone(session, F.lit("UTC"), F.timestamp_seconds(epoch).cast("timestamp_ntz"))
    return clean_orders(orders).select(
        "order_id",
        F.months_between(day, F.lit(start).cast("date")).alias("months_since_start"),
        epoch.alias("epoch_seconds"),
        F.date_format(back, "yyyy-MM-dd HH:mm:ss").alias("epoch_text"),
        (F.col("order_date") <= F.localtimestamp()).alias("placed_before_now"))


def run_order_time_measures(spark: SparkSession, root: str) -> DataFrame:
    """Months since a start date, epoch seconds and a past-time check per order."""
    return order_time_measures(load(spark, root, "retail_orders"))
