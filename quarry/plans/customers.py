"""Customer reports: names over joins, per-state counts, extracts and text clean-up.

Customer names are kept exactly as stored (trailing spaces, case, non-ASCII
letters) unless a report says otherwise, and customers are grouped by id, so
namesakes stay separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_key, month_number
from quarry.functions.money import to_money
from quarry.functions.text import collapse_spaces, title_case
from quarry.operators.relational import outer_join_in_parts
from quarry.plans.common import clean_orders, is_finished, item_totals
from quarry.session import run_folder
from quarry.sinks.files import AVRO, write_delimited
from quarry.sources import paths
from quarry.sources.tables import SCHEMAS, load, load_many

CUSTOMER_ORDER_NAMES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_customer_id FROM retail_orders)
SELECT c.customer_lname, c.customer_fname
FROM retail_customers c LEFT JOIN o ON o.order_customer_id = c.customer_id
"""


def customer_order_names(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer names once per matching distinct order, and once for a customer without orders.

    Repeated order rows collapse first (a distinct on the narrow (customer,
    order) pairs, combined per task before its shuffle), so even a large
    group of copies never reaches the join as one task's work; the left join
    is written in parts so a customer with very many orders can be split.
    """
    pairs = orders.select("order_customer_id", "order_id").distinct()
    people = customers.select("customer_id", "customer_lname", "customer_fname")
    joined = outer_join_in_parts(people, pairs, "customer_id", "order_customer_id", "left")
    return joined.select("customer_lname", "customer_fname")


def run_customer_order_names(spark: SparkSession, root: str) -> DataFrame:
    """Write the names as exactly one comma text file sorted by last, then first name."""
    out = run_folder(spark, "customer_order_names")
    names = customer_order_names(*load_many(spark, root, "retail_customers", "retail_orders"))
    names.write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    # One file is asked for: its rows are sorted inside its one partition, whose order the writer keeps.
    ordered = result.repartition(1).sortWithinPartitions("customer_lname", "customer_fname")
    write_delimited(ordered, f"{out}/text", ["customer_lname", "customer_fname"], ",")
    paths.expect_files(spark, f"{out}/text", 1)
    return result


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname, COUNT(DISTINCT o.order_id) AS order_count
FROM retail_customers c JOIN retail_orders o ON o.order_customer_id = c.customer_id
WHERE c.customer_state = 'TX' GROUP BY 1, 2, 3
"""


def customer_order_counts(customers: DataFrame, orders: DataFrame, state: str = "TX") -> DataFrame:
    """Distinct orders per customer of one state, grouped by customer id (namesakes stay apart)."""
    local = customers.where(F.col("customer_state") == state).select(
        "customer_id", "customer_fname", "customer_lname")
    # Orders are counted per customer before the join, so the join sees one row per customer.
    counts = (orders.select(F.col("order_customer_id").alias("customer_id"), "order_id").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count")))
    return local.join(counts, "customer_id").select("customer_id", "customer_fname", "customer_lname",
                                                    "order_count")


def run_customer_order_counts(spark: SparkSession, root: str, state: str = "TX") -> DataFrame:
    """Distinct orders per customer of one state, written as tab text fname, lname, count."""
    out = run_folder(spark, "customer_order_counts")
    counts = customer_order_counts(*load_many(spark, root, "retail_customers", "retail_orders"), state=state)
    counts.write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_delimited(result, f"{out}/text", ["customer_fname", "customer_lname", "order_count"], "\t")
    return result


CUSTOMERS_PER_CITY_SQL = """
SELECT customer_city, customer_state, COUNT(DISTINCT customer_id) AS customer_count
FROM retail_customers GROUP BY 1, 2
"""


def customers_per_city(customers: DataFrame) -> DataFrame:
    # customer_id is unique in the customer table, so counting rows counts customers.
    """Customers per (city, state) pair as stored."""
    return (customers.groupBy("customer_city", "customer_state")
            .agg(F.count(F.lit(1)).alias("customer_count")))


def run_customers_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Customers per city and state, written as tab text."""
    out = run_folder(spark, "customers_per_city")
    counts = customers_per_city(load(spark, root, "retail_customers"))
    counts.write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_delimited(result, f"{out}/text", ["customer_city", "customer_state", "customer_count"], "\t")
    return result


CUSTOMER_EXTRACT_SQL = """
SELECT customer_fname, customer_lname FROM retail_customers WHERE customer_state = 'TX'
"""


def run_customer_extract(spark: SparkSession, root: str, state: str = "TX") -> DataFrame:
    """Names of one state's customers as uncompressed Parquet, plus a snappy tab extract of all."""
    out = run_folder(spark, "customer_extract")
    customers = load(spark, root, "retail_customers")
    (customers.where(F.col("customer_state") == state).select("customer_fname", "customer_lname")
     .write.option("compression", "uncompressed").parquet(f"{out}/state"))
    write_delimited(customers, f"{out}/all", ["customer_fname", "customer_lname", "customer_state"], "\t",
                    codec="snappy")
    return spark.read.parquet(f"{out}/state")


CUSTOMER_FULL_NAMES_SQL = """
SELECT customer_fname || ' ' || customer_lname AS full_name, customer_lname FROM retail_customers
"""


def run_customer_full_names(spark: SparkSession, root: str) -> DataFrame:
    """Write customers as JSON lines, read them back, and write full names sorted by last name."""
    out = run_folder(spark, "customer_full_names")
    load(spark, root, "retail_customers").write.option("compression", "none").json(f"{out}/json")
    back = spark.read.schema(SCHEMAS["retail_customers"]).json(f"{out}/json")
    names = back.select(F.concat("customer_fname", F.lit(" "), "customer_lname").alias("full_name"),
                        "customer_lname")
    write_delimited(names.orderBy("customer_lname"), f"{out}/text", ["full_name"], ",")
    return names


CUSTOMER_ALIAS_SQL = """
SELECT customer_id, customer_fname, customer_lname,
       substring(customer_fname, 1, 1) || customer_lname AS alias
FROM retail_customers
"""


def customer_alias(customers: DataFrame) -> DataFrame:
    """First character (code point) of the first name followed by the last name, as stored."""
    alias = F.concat(F.substring("customer_fname", 1, 1), F.col("customer_lname"))
    return customers.select("customer_id", "customer_fname", "customer_lname", alias.alias("alias"))


def run_customer_alias(spark: SparkSession, root: str) -> DataFrame:
    """Customer aliases written as gzip Parquet and as Avro."""
    out = run_folder(spark, "customer_alias")
    customer_alias(load(spark, root, "retail_customers")).write.option("compression", "gzip") \
        .parquet(f"{out}/parquet")
    result = spark.read.parquet(f"{out}/parquet")
    result.write.format(AVRO).option("compression", "snappy").save(f"{out}/avro")
    return result


CUSTOMER_BILLING_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_customer_id, order_status FROM retail_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     t AS (SELECT order_item_order_id AS order_id,
                  SUM(CAST(order_item_subtotal AS DECIMAL(12,2))) AS total FROM i GROUP BY 1)
SELECT o.order_id, c.customer_fname || ' ' || c.customer_lname AS full_name,
       CAST(ROUND(t.total, 2) AS DOUBLE) AS amount, o.order_status AS status
FROM o JOIN t ON t.order_id = o.order_id JOIN retail_customers c ON c.customer_id = o.order_customer_id
WHERE t.total IS NOT NULL
"""


def customer_billing(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Full name, amount and status per billed order with a known amount and an existing customer."""
    bills = (clean_orders(orders).select("order_id", "order_customer_id", "order_status")
             .join(item_totals(items).where(F.col("total_cents").isNotNull()), "order_id"))
    people = customers.select(F.col("customer_id").alias("order_customer_id"),
                              F.concat("customer_fname", F.lit(" "), "customer_lname").alias("full_name"))
    return bills.join(people, "order_customer_id").select(
        "order_id", "full_name", to_money(F.col("total_cents")).alias("amount"),
        F.col("order_status").alias("status"))


def run_customer_billing(spark: SparkSession, root: str) -> DataFrame:
    """Billed orders with full name, amount and status, written as tab text."""
    out = run_folder(spark, "customer_billing")
    bills = customer_billing(*load_many(spark, root, "retail_customers", "retail_orders", "order_items"))
    bills.write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_delimited(result, f"{out}/text", ["full_name", "amount", "status"], "\t")
    return result


CUSTOMER_ORDER_FULL_JOIN_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_customer_id FROM retail_orders)
SELECT c.customer_id, o.order_id, o.order_customer_id
FROM o FULL OUTER JOIN retail_customers c ON o.order_customer_id = c.customer_id
"""


def customer_order_full_join(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers and distinct orders matched on customer id, unmatched rows of both sides kept."""
    heads = orders.select("order_id", "order_customer_id").distinct()
    joined = outer_join_in_parts(customers.select("customer_id"), heads, "customer_id", "order_customer_id", "full")
    return joined.select("customer_id", "order_id", "order_customer_id")


def run_customer_order_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Customers and distinct orders with unmatched rows of both sides."""
    return customer_order_full_join(*load_many(spark, root, "retail_customers", "retail_orders"))


CUSTOMER_ZIP_CHECK_SQL = """
SELECT customer_id, customer_zipcode,
       COALESCE(regexp_full_match(customer_zipcode, '[0-9]{5}(-[0-9]{4})?'), false) AS zip_ok,
       CASE WHEN regexp_full_match(customer_zipcode, '[0-9]{5}(-[0-9]{4})?')
            THEN substring(customer_zipcode, 1, 5) END AS zip5
FROM retail_customers
"""

ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"


def customer_zip_check(customers: DataFrame) -> DataFrame:
    """Flag zip codes that are five ASCII digits, optionally followed by a hyphen and four more."""
    ok = F.coalesce(F.col("customer_zipcode").rlike(ZIP_PATTERN), F.lit(False))
    return customers.select("customer_id", "customer_zipcode", ok.alias("zip_ok"),
                            F.when(ok, F.substring("customer_zipcode", 1, 5)).alias("zip5"))


def run_customer_zip_check(spark: SparkSession, root: str) -> DataFrame:
    """Check zip codes and write the failing customers to a quarantine folder."""
    out = run_folder(spark, "customer_zip_check")
    checked = customer_zip_check(load(spark, root, "retail_customers"))
    checked.write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    result.where(~F.col("zip_ok")).write.parquet(f"{out}/quarantine")
    return result


CUSTOMER_TEXT_STANDARDIZE_SQL = """
WITH t AS (
  SELECT customer_id,
         array_to_string(list_transform(string_split(lower(trim(customer_fname)), ' '),
                                        lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ') AS fname,
         array_to_string(list_transform(string_split(lower(trim(customer_lname)), ' '),
                                        lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ') AS lname,
         regexp_replace(trim(customer_street), ' {2,}', ' ', 'g') AS street,
         lpad(substring(customer_zipcode, 1, 5), 5, '0') AS zip5
  FROM retail_customers)
SELECT customer_id, fname, lname, street, zip5, CAST(length(fname) + length(lname) AS INTEGER) AS name_length,
       CAST(instr(street, ' ') AS INTEGER) AS space_pos
FROM t
"""


def customer_text_standardize(customers: DataFrame) -> DataFrame:
    """Trimmed title-case names, single-spaced streets, five-character zips, lengths and positions."""
    fname = title_case(F.trim("customer_fname"))
    lname = title_case(F.trim("customer_lname"))
    street = collapse_spaces(F.col("customer_street"))
    tidy = customers.select(
        "customer_id", fname.alias("fname"), lname.alias("lname"), street.alias("street"),
        F.lpad(F.substring("customer_zipcode", 1, 5), 5, "0").alias("zip5"))
    return tidy.select("customer_id", "fname", "lname", "street", "zip5",
                       (F.length("fname") + F.length("lname")).alias("name_length"),
                       F.instr("street", " ").alias("space_pos"))


def run_customer_text_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Tidied customer names, streets and zip codes."""
    return customer_text_standardize(load(spark, root, "retail_customers"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname FROM retail_customers c
WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_customer_id = c.customer_id)
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers who never placed an order (an anti join on the customer id)."""
    buyers = orders.select(F.col("order_customer_id").alias("customer_id")).distinct()
    return customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "customer_fname", "customer_lname")


def run_customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Customers who never ordered."""
    return customers_without_orders(*load_many(spark, root, "retail_customers", "retail_orders"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT order_customer_id AS c, year(order_date) * 12 + month(order_date) - 1 AS m FROM retail_orders
           WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL),
     f AS (SELECT c, MIN(m) AS first FROM a GROUP BY c),
     s AS (SELECT first, COUNT(*) AS cohort_size FROM f GROUP BY first)
SELECT CAST(first // 12 * 100 + first % 12 + 1 AS INTEGER) AS cohort_month, CAST(m - first AS INTEGER) AS months_later,
       COUNT(*) AS active_customers, cohort_size, COUNT(*) / cohort_size AS retention
FROM a JOIN f USING (c) JOIN s USING (first) GROUP BY first, m, cohort_size
"""


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of the customers of each first-order month who order again in every later month.

    Orders are folded to one row per customer and month first, so a customer's rows are bounded by the calendar.
    Orders without a customer or date are left out.
    """
    active = orders.select("order_customer_id", month_number("order_date").alias("month")).dropna().distinct()
    cohort = F.min("month").over(Window.partitionBy("order_customer_id")).alias("cohort")
    counts = active.select("month", cohort).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    # All customers of a cohort are active in its own month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .select(month_key(F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_later"),
                    "active_customers", "cohort_size", (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def run_customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers come back, by month of first order."""
    return customer_cohort_retention(load(spark, root, "retail_orders"))


CUSTOMER_PURCHASE_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE order_status IN ('COMPLETE', 'CLOSED')),
     t AS (SELECT order_item_order_id AS order_id, SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) AS total
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT customer_id, CAST(MIN(order_date) AS DATE) AS first_order, CAST(MAX(order_date) AS DATE) AS last_order,
       COUNT(o.order_id) AS order_count, CAST(SUM(total) AS DOUBLE) AS revenue
FROM retail_customers LEFT JOIN o ON order_customer_id = customer_id LEFT JOIN t ON t.order_id = o.order_id GROUP BY 1
"""


def customer_purchase_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """First and last purchase, number of finished orders and revenue of every customer.

    Orders and items are summed per customer before they meet the customers.
    """
    finished = (orders.where(is_finished(F.col("order_status"))).dropDuplicates(["order_id"])
                .select("order_id", "order_customer_id", F.to_date("order_date").alias("day")))
    bought = (finished.join(item_totals(items), "order_id", "left").groupBy("order_customer_id")
              .agg(F.min("day").alias("first_order"), F.max("day").alias("last_order"), F.count(F.lit(1)).alias("order_count"),
                   to_money(F.sum("total_cents")).alias("revenue")))
    return (customers.join(bought, F.col("customer_id") == F.col("order_customer_id"), "left")
            .select("customer_id", "first_order", "last_order", F.coalesce("order_count", F.lit(0)).alias("order_count"), "revenue"))


def run_customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per customer on what they bought."""
    return customer_purchase_summary(*load_many(spark, root, "retail_customers", "retail_orders", "order_items"))
