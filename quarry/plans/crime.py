"""Incident reports landed as quoted CSV lines.

Fields are split at commas outside double quotes with one JVM regex, then
unquoted (doubled quotes undone); an empty field is NULL. Header lines and
lines of the wrong shape are quarantined, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import REPORT_DATETIME_PATTERN, parse_wall_time
from quarry.functions.text import split_quoted_csv
from quarry.operators.ranking import top_k
from quarry.session import run_folder, use_utc
from quarry.sources.tables import load

# Column names and types of an incident record, in file order.
CRIME_COLUMNS = (
    ("id", "bigint"), ("case_number", "string"), ("occurred_at", "timestamp"), ("block", "string"),
    ("iucr", "string"), ("primary_type", "string"), ("description", "string"),
    ("location_description", "string"), ("arrest", "boolean"), ("domestic", "boolean"),
    ("beat", "string"), ("district", "string"), ("ward", "int"), ("community_area", "int"),
    ("fbi_code", "string"), ("x_coordinate", "int"), ("y_coordinate", "int"), ("year", "int"),
    ("updated_on", "timestamp"), ("latitude", "double"), ("longitude", "double"), ("location", "string"),
)


_FIELDS_SQL = """
WITH raw AS (SELECT value, regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1) AS q FROM crime_lines),
     f AS (SELECT value, list_transform(q, lambda x: CASE WHEN x = '' THEN NULL
                  WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                  ELSE x END) AS f FROM raw)
"""

CRIME_LINES_PARSE_SQL = _FIELDS_SQL + """
SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS case_number,
       try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p') AS occurred_at, f[4] AS block, f[5] AS iucr,
       f[6] AS primary_type, f[7] AS description, f[8] AS location_description,
       TRY_CAST(f[9] AS BOOLEAN) AS arrest, TRY_CAST(f[10] AS BOOLEAN) AS domestic, f[11] AS beat,
       f[12] AS district, TRY_CAST(f[13] AS INTEGER) AS ward, TRY_CAST(f[14] AS INTEGER) AS community_area,
       f[15] AS fbi_code, TRY_CAST(f[16] AS INTEGER) AS x_coordinate, TRY_CAST(f[17] AS INTEGER) AS y_coordinate,
       TRY_CAST(f[18] AS INTEGER) AS year, try_strptime(f[19], '%m/%d/%Y %I:%M:%S %p') AS updated_on,
       TRY_CAST(f[20] AS DOUBLE) AS latitude, TRY_CAST(f[21] AS DOUBLE) AS longitude, f[22] AS location
FROM f WHERE len(f) = 22 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

TOP_CRIME_TYPES_SQL = _FIELDS_SQL + """
SELECT f[6] AS crime_type, COUNT(*) AS incident_count FROM f WHERE f[8] = 'RESIDENCE'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 3
"""


def _typed(field, kind: str):
    if kind == "timestamp":
        return parse_wall_time(field, [REPORT_DATETIME_PATTERN])
    if kind == "string":
        return field
    return field.try_cast(kind)


def parse_incidents(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines). Valid lines have 22 fields and an integer first field."""
    split = lines.select("value", split_quoted_csv(F.col("value")).alias("f"))
    valid = (F.size("f") == len(CRIME_COLUMNS)) & F.get("f", 0).try_cast("bigint").isNotNull()
    flagged = split.withColumn("valid", F.coalesce(valid, F.lit(False)))
    rows = flagged.where("valid").select(
        *[_typed(F.get("f", i), kind).alias(name) for i, (name, kind) in enumerate(CRIME_COLUMNS)])
    return rows, flagged.where(~F.col("valid")).select("value")


def run_crime_lines_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed incidents as Parquet; header and malformed lines to a quarantine folder."""
    out = run_folder(spark, "crime_lines_parse")
    with use_utc(spark):
        rows, bad = parse_incidents(load(spark, root, "crime_lines"))
        rows.write.parquet(f"{out}/typed")
    bad.write.option("compression", "none").text(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed")


def top_crime_types(lines: DataFrame, location: str = "RESIDENCE", k: int = 3) -> DataFrame:
    """The ``k`` commonest primary types among lines whose location field equals ``location``."""
    fields = lines.select(split_quoted_csv(F.col("value")).alias("f"))
    kept = fields.where(F.get("f", 7) == location).select(F.get("f", 5).alias("crime_type"))
    counts = kept.groupBy("crime_type").agg(F.count(F.lit(1)).alias("incident_count"))
    return top_k(counts, [F.col("incident_count").desc(), F.col("crime_type").asc_nulls_first()], k)


def run_top_crime_types(spark: SparkSession, root: str, location: str = "RESIDENCE", k: int = 3) -> DataFrame:
    """The commonest crime types at one location, written as uncompressed JSON and read back."""
    out = run_folder(spark, "top_crime_types")
    top_crime_types(load(spark, root, "crime_lines"), location, k).write \
        .option("compression", "none").json(f"{out}/json")
    return spark.read.schema("crime_type string, incident_count bigint").json(f"{out}/json")
