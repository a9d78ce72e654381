"""Build logs: US-style start times parsed as UTC and shifted to a named zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import US_DATETIME_FORM, US_DATETIME_PATTERNS, parse_wall_time, utc_to_zone
from quarry.operators.catalog import insert_positional, run_database
from quarry.session import run_folder, use_utc
from quarry.sources.tables import load

BUILD_HEADER = ("Name", "age", "build_start_date")

NORMALIZE_TIMESTAMPS_SQL = """
WITH b AS (SELECT name, age, build_start_date AS s FROM build_runs
           WHERE NOT (name = 'Name' AND age = 'age' AND build_start_date = 'build_start_date')
              OR name IS NULL OR age IS NULL OR build_start_date IS NULL),
     p AS (SELECT name, TRY_CAST(age AS INTEGER) AS age,
                  CASE WHEN regexp_full_match(s, '[1-9][0-9]?/[1-9][0-9]?/[0-9]{4} (0|[1-9][0-9]?):[0-9]{2}(:[0-9]{2})?')
                       THEN coalesce(try_strptime(s, '%-m/%-d/%Y %-H:%M:%S'), try_strptime(s, '%-m/%-d/%Y %-H:%M')) END AS utc
           FROM b)
SELECT name, age, utc AS start_utc, CAST(timezone('America/Denver', timezone('UTC', utc)) AS TIMESTAMP) AS start_local
FROM p
"""


def normalize_build_times(runs: DataFrame, zone: str = "America/Denver") -> DataFrame:
    """Drop header rows, parse US-style start times as UTC, and shift them to ``zone``.

    Text in any other layout, leading zeros included, impossible dates and empty text become NULL.
    """
    name, age, start = BUILD_HEADER
    is_header = ((F.col("name") == name) & (F.col("age") == age) & (F.col("build_start_date") == start))
    body = runs.where(~F.coalesce(is_header, F.lit(False)))
    start_text = F.when(F.col("build_start_date").rlike(US_DATETIME_FORM), F.col("build_start_date"))
    utc = parse_wall_time(start_text, US_DATETIME_PATTERNS)
    return body.select("name", F.col("age").try_cast("int").alias("age"), utc.alias("start_utc"),
                       utc_to_zone(utc, zone).alias("start_local"))


def run_normalize_timestamps(spark: SparkSession, root: str, zone: str = "America/Denver") -> DataFrame:
    """Insert the normalized rows into a typed catalog table and return the table."""
    out = run_folder(spark, "normalize_timestamps")
    db = run_database(spark, out)
    spark.sql(f"CREATE TABLE {db}.build_runs (name string, age int, start_utc timestamp_ntz, "
              f"start_local timestamp_ntz) USING parquet LOCATION '{out}/build_runs'")
    with use_utc(spark):
        insert_positional(normalize_build_times(load(spark, root, "build_runs"), zone), f"{db}.build_runs")
    return spark.table(f"{db}.build_runs")
