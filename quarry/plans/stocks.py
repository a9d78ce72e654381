"""Daily stock prices per ticker, and the company names of the symbol table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sinks.files import AVRO, write_delimited
from quarry.sources import paths
from quarry.sources.tables import load, load_many

PRICE_COLUMNS = ["stockticker", "transactiondate", "openprice", "highprice", "lowprice", "closeprice", "volume"]


def distinct_prices(prices: DataFrame) -> DataFrame:
    """One row per (ticker, date); rows sharing both are exact copies."""
    return prices.dropDuplicates(["stockticker", "transactiondate"])


STOCKS_COPY_SQL = "SELECT * FROM stock_prices"


def run_stocks_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Land the prices, typed (volume as BIGINT), in exactly one Parquet file.

    One file means one writing task; ``coalesce`` keeps it a single narrow
    stage instead of adding a shuffle in front of that task.
    """
    out = run_folder(spark, "stocks_to_parquet")
    load(spark, root, "stock_prices").select(*PRICE_COLUMNS).coalesce(1).write \
        .option("compression", "snappy").parquet(f"{out}/parquet")
    paths.expect_files(spark, f"{out}/parquet", 1)
    return spark.read.parquet(f"{out}/parquet")


def run_stocks_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Prices by date ascending then volume descending, written as colon-delimited text."""
    out = run_folder(spark, "stocks_sorted")
    prices = load(spark, root, "stock_prices")
    ordered = prices.orderBy(F.col("transactiondate").asc(), F.col("volume").desc())
    write_delimited(ordered, f"{out}/text", PRICE_COLUMNS, ":")
    return prices


STOCKS_MISSING_SYMBOLS_SQL = """
SELECT DISTINCT stockticker FROM stock_prices WHERE stockticker NOT IN (SELECT ticker FROM stock_symbols)
"""


def stocks_missing_symbols(prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct traded tickers with no row in the symbol table (exact, case-sensitive)."""
    tickers = prices.select("stockticker").distinct()
    known = symbols.select(F.col("ticker").alias("stockticker"))
    return tickers.join(known, "stockticker", "left_anti")


def run_stocks_missing_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Traded tickers missing from the symbol table, written as Avro and read back."""
    out = run_folder(spark, "stocks_missing_symbols")
    stocks_missing_symbols(*load_many(spark, root, "stock_prices", "stock_symbols")).write \
        .format(AVRO).option("compression", "snappy").save(f"{out}/avro")
    return spark.read.format(AVRO).load(f"{out}/avro")


STOCKS_WITH_NAMES_SQL = """
SELECT p.stockticker, s.name AS stock_name, p.transactiondate, p.openprice, p.highprice, p.lowprice,
       p.closeprice, p.volume
FROM stock_prices p LEFT JOIN stock_symbols s ON s.ticker = p.stockticker
"""


def stocks_with_names(prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every price row with the company name where known."""
    names = symbols.select(F.col("ticker").alias("stockticker"), F.col("name").alias("stock_name"))
    joined = prices.join(names, "stockticker", "left")
    return joined.select("stockticker", "stock_name", *PRICE_COLUMNS[1:])


def run_stocks_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Prices with company names, written as comma text in the stated column order."""
    out = run_folder(spark, "stocks_with_names")
    named = stocks_with_names(*load_many(spark, root, "stock_prices", "stock_symbols"))
    named.write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_delimited(result, f"{out}/text", result.columns, ",")
    return result


STOCK_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM stock_prices)
SELECT stockticker, transactiondate, closeprice,
       AVG(CAST(closeprice AS DOUBLE)) OVER (PARTITION BY stockticker ORDER BY transactiondate
                                            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg
FROM d
"""


def stock_moving_average(prices: DataFrame, n: int = 5) -> DataFrame:
    """Mean close over each row and up to ``n - 1`` preceding trading days of the same ticker.

    A ticker's window holds at most one row per trading day, so each group is
    bounded by the calendar, not by the size of the data set.
    """
    w = Window.partitionBy("stockticker").orderBy("transactiondate").rowsBetween(-(n - 1), 0)
    return distinct_prices(prices).select(
        "stockticker", "transactiondate", "closeprice",
        F.avg(F.col("closeprice").cast("double")).over(w).alias("moving_avg"))


def run_stock_moving_average(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Moving average of each ticker's close over its last ``n`` trading days."""
    return stock_moving_average(load(spark, root, "stock_prices"), n)


STOCK_PRICES_LONG_SQL = """
WITH d AS (SELECT DISTINCT * FROM stock_prices)
SELECT stockticker, transactiondate, price_type, price FROM (
  SELECT stockticker, transactiondate, 'open' AS price_type, openprice AS price FROM d UNION ALL
  SELECT stockticker, transactiondate, 'high', highprice FROM d UNION ALL
  SELECT stockticker, transactiondate, 'low', lowprice FROM d UNION ALL
  SELECT stockticker, transactiondate, 'close', closeprice FROM d)
"""


def stock_prices_long(prices: DataFrame) -> DataFrame:
    """Unpivot the four prices of each distinct (ticker, date) into rows."""
    wide = distinct_prices(prices).select(
        "stockticker", "transactiondate", F.col("openprice").alias("open"), F.col("highprice").alias("high"),
        F.col("lowprice").alias("low"), F.col("closeprice").alias("close"))
    return wide.unpivot(["stockticker", "transactiondate"], ["open", "high", "low", "close"],
                        "price_type", "price")


def run_stock_prices_long(spark: SparkSession, root: str) -> DataFrame:
    """Distinct daily prices unpivoted to one row per price kind."""
    return stock_prices_long(load(spark, root, "stock_prices"))


STOCK_MONTHLY_BARS_SQL = """
WITH d AS (SELECT DISTINCT * FROM stock_prices)
SELECT stockticker, substr(transactiondate, 1, 6) AS month, arg_min(openprice, transactiondate) AS openprice,
       MAX(highprice) AS highprice, MIN(lowprice) AS lowprice, arg_max(closeprice, transactiondate) AS closeprice,
       CAST(SUM(volume) AS BIGINT) AS volume, COUNT(*) AS trading_days
FROM d GROUP BY 1, 2
"""


def stock_monthly_bars(prices: DataFrame) -> DataFrame:
    """One bar per ticker and month: first open, highest high, lowest low, last close, volume and trading days.

    The first and last day are found by date within the aggregation, so its partial results can be merged in any order.
    """
    return distinct_prices(prices).groupBy("stockticker", F.substring("transactiondate", 1, 6).alias("month")).agg(
        F.min_by("openprice", "transactiondate").alias("openprice"), F.max("highprice").alias("highprice"),
        F.min("lowprice").alias("lowprice"), F.max_by("closeprice", "transactiondate").alias("closeprice"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trading_days"))


def run_stock_monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices condensed to monthly bars."""
    return stock_monthly_bars(load(spark, root, "stock_prices"))
