"""Labor-condition filings landed as NUL-delimited text lines.

Each landed file starts with a header line, so header lines recur inside the
data; some records are repeated and a few are truncated. Lines are split once
with a built-in ``split`` (no Python per row), malformed and header lines are
set aside, ``NA`` becomes NULL, and filings are counted by distinct ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import NUL, na_to_null, split_fields
from quarry.operators.catalog import run_database
from quarry.operators.ranking import exact_median, top_k
from quarry.plans.transfers import Landing, import_query, import_table
from quarry.session import run_folder
from quarry.sinks.files import AVRO, write_delimited
from quarry.sources import paths
from quarry.sources.database import Database
from quarry.sources.tables import load

# Field names of a filing record, in file order (the header line lists them).
VISA_FIELDS = ("ID", "CASE_STATUS", "EMPLOYER_NAME", "SOC_NAME", "JOB_TITLE", "FULL_TIME_POSITION",
               "PREVAILING_WAGE", "YEAR", "WORKSITE", "LONGITUDE", "LATITUDE")
VISA_HEADER = NUL.join(VISA_FIELDS)
_HEADER_SQL = f"concat_ws(chr(0), {', '.join(map(repr, VISA_FIELDS))})"

FILING_COLUMNS = ("id", "case_status", "employer_name", "soc_name", "job_title", "full_time_position",
                  "prevailing_wage", "year", "worksite", "longitude", "latitude")


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines with their NUL-separated fields, field count and a header flag.

    A header line is the one every landed file starts with: exactly the field names. It is recognised by its
    content, not by its position, because lines carry no order once several files are read in parallel.
    """
    fields = split_fields(F.col("value"), NUL)
    is_header = F.col("value") == VISA_HEADER
    return lines.select("value", fields.alias("f"), F.size(fields).alias("n"), is_header.alias("is_header"))


def filings(lines: DataFrame) -> DataFrame:
    """Well-formed filing records (exactly 11 fields, not a header), fields as text with NA as NULL."""
    split = split_lines(lines)
    valid = split.where((F.col("n") == len(VISA_FIELDS)) & ~F.col("is_header"))
    return valid.select(*[na_to_null(F.get("f", i)).alias(c) for i, c in enumerate(FILING_COLUMNS)])


def typed_filings(raw: DataFrame) -> DataFrame:
    """Filing columns with their types: id BIGINT, wage DOUBLE, year INT, the rest text."""
    return raw.select(
        F.col("id").try_cast("bigint").alias("id"), "case_status", "employer_name", "soc_name", "job_title",
        "full_time_position", F.col("prevailing_wage").try_cast("double").alias("prevailing_wage"),
        F.col("year").try_cast("int").alias("year"), "worksite", "longitude", "latitude")


FILING_FIELDS_SQL = f"""
WITH s AS (SELECT string_split(value, chr(0)) AS f FROM visa_lines WHERE value <> {_HEADER_SQL})
SELECT TRY_CAST(f[1] AS BIGINT) AS id, nullif(f[2], 'NA') AS case_status, nullif(f[3], 'NA') AS employer_name,
       nullif(f[4], 'NA') AS soc_name, nullif(f[5], 'NA') AS job_title, nullif(f[6], 'NA') AS full_time_position,
       TRY_CAST(nullif(f[7], 'NA') AS DOUBLE) AS prevailing_wage, TRY_CAST(nullif(f[8], 'NA') AS INTEGER) AS year,
       nullif(f[9], 'NA') AS worksite, nullif(f[10], 'NA') AS longitude, nullif(f[11], 'NA') AS latitude
FROM s WHERE len(f) = 11
"""


def run_filing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed filing line split at NUL into typed fields (NA as NULL), repeats kept."""
    return typed_filings(filings(load(spark, root, "visa_lines")))


_FILINGS_SQL = f"""
WITH s AS (SELECT string_split(value, chr(0)) AS f FROM visa_lines
           WHERE value <> {_HEADER_SQL}),
     v AS (SELECT f[1] AS id, nullif(f[2], 'NA') AS status, nullif(f[3], 'NA') AS employer,
                  nullif(f[7], 'NA') AS wage, TRY_CAST(nullif(f[8], 'NA') AS INTEGER) AS year
           FROM s WHERE len(f) = 11)
"""

VISA_PER_YEAR_SQL = _FILINGS_SQL + """
SELECT year, COUNT(DISTINCT id) AS lca_count FROM v WHERE year IS NOT NULL GROUP BY 1
"""


def visa_per_year(lines: DataFrame) -> DataFrame:
    """Distinct filings per known year."""
    f = filings(lines).select("id", F.col("year").try_cast("int").alias("year")).where(
        F.col("year").isNotNull())
    return f.groupBy("year").agg(F.count_distinct("id").alias("lca_count"))


def run_visa_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct filings per known year, written as NUL-delimited text."""
    out = run_folder(spark, "visa_per_year")
    visa_per_year(load(spark, root, "visa_lines")).write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_delimited(result, f"{out}/text", ["year", "lca_count"], NUL)
    return result


VISA_BY_STATUS_SQL = _FILINGS_SQL + """
SELECT year, status, COUNT(DISTINCT id) AS count FROM v WHERE year = 2020 GROUP BY 1, 2
"""


def visa_by_status(lines: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct filings per case status (NA status its own NULL row) in one year."""
    f = filings(lines).select("id", F.col("case_status").alias("status"),
                              F.col("year").try_cast("int").alias("year"))
    return (f.where(F.col("year") == year).groupBy("year", "status")
            .agg(F.count_distinct("id").alias("count")))


def run_visa_by_status(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Distinct filings per status in one year, written as JSON (year, status, count)."""
    out = run_folder(spark, "visa_by_status")
    visa_by_status(load(spark, root, "visa_lines"), year).write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    result.select("year", "status", "count").write.option("compression", "none") \
        .option("ignoreNullFields", "false").json(f"{out}/json")
    return result


VISA_TOP_EMPLOYERS_SQL = _FILINGS_SQL + """
SELECT employer AS employer_name, COUNT(DISTINCT id) AS lca_count FROM v
WHERE year = 2020 AND status IN ('WITHDRAWN', 'CERTIFIED-WITHDRAWN', 'DENIED') AND employer IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""

WITHDRAWN_OR_DENIED = ("WITHDRAWN", "CERTIFIED-WITHDRAWN", "DENIED")


def visa_top_employers(lines: DataFrame, year: int = 2020, statuses=WITHDRAWN_OR_DENIED, k: int = 5) -> DataFrame:
    """Top ``k`` employers by distinct filings for the given statuses in one year, ties by name."""
    f = filings(lines)
    kept = f.where((F.col("year").try_cast("int") == year) & F.col("case_status").isin(*statuses)
                   & F.col("employer_name").isNotNull())
    counts = kept.groupBy("employer_name").agg(F.count_distinct("id").alias("lca_count"))
    return top_k(counts, [F.col("lca_count").desc(), F.col("employer_name")], k)


def run_visa_top_employers(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Top employers for withdrawn or denied filings in one year, written as one Parquet file."""
    out = run_folder(spark, "visa_top_employers")
    visa_top_employers(load(spark, root, "visa_lines"), year).coalesce(1).write.parquet(f"{out}/parquet")
    paths.expect_files(spark, f"{out}/parquet", 1)
    return spark.read.parquet(f"{out}/parquet")


VISA_EMPLOYERS_PER_YEAR_SQL = _FILINGS_SQL + """
SELECT year, COUNT(DISTINCT employer) AS employer_count FROM v WHERE year IS NOT NULL GROUP BY 1
"""


def visa_employers_per_year(lines: DataFrame) -> DataFrame:
    """Distinct employer texts per known year (exact text; NA employers are not counted)."""
    f = filings(lines).select(F.col("year").try_cast("int").alias("year"), "employer_name")
    return (f.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count_distinct("employer_name").alias("employer_count")))


def run_visa_employers_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct employers per year, written as tab text."""
    out = run_folder(spark, "visa_employers_per_year")
    visa_employers_per_year(load(spark, root, "visa_lines")).write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_delimited(result, f"{out}/text", ["year", "employer_count"], "\t")
    return result


VISA_WAGES_BY_OCCUPATION_SQL = f"""
WITH s AS (SELECT string_split(value, chr(0)) AS f FROM (SELECT DISTINCT value FROM visa_lines) WHERE value <> {_HEADER_SQL}),
     v AS (SELECT f[4] AS soc_name, TRY_CAST(f[8] AS INTEGER) AS year, TRY_CAST(f[7] AS DOUBLE) AS wage
           FROM s WHERE len(f) = 11 AND f[4] <> 'NA')
SELECT soc_name, year, COUNT(*) AS filing_count, median(wage) AS median_wage
FROM v WHERE year IS NOT NULL AND isfinite(wage) GROUP BY 1, 2
"""


def visa_wages_by_occupation(lines: DataFrame) -> DataFrame:
    """Filings and their exact median wage for each occupation and year; equal lines count once.

    Filings without an occupation, or whose wage or year is not a number, are left out.
    """
    wages = filings(lines.distinct()).select("soc_name", F.col("year").try_cast("int").alias("year"),
                                             F.col("prevailing_wage").try_cast("double").alias("wage"))
    known = wages.where(F.col("soc_name").isNotNull() & F.col("year").isNotNull() & (F.abs("wage") < F.lit(float("inf"))))
    return exact_median(known, ["soc_name", "year"], "wage", "filing_count", "median_wage")


def run_visa_wages_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Median wage and number of filings for each occupation and year."""
    return visa_wages_by_occupation(load(spark, root, "visa_lines"))


VISA_CLEAN_LOAD_SQL = f"""
WITH s AS (SELECT value, string_split(value, chr(0)) AS f FROM visa_lines
           WHERE value <> {_HEADER_SQL})
SELECT value FROM s WHERE len(f) = 11 AND f[7] <> 'NA' AND f[8] <> 'NA'
"""


def clean_filing_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): kept lines byte for byte; quarantined lines have a wrong field count."""
    split = split_lines(lines)
    body = split.where(~F.col("is_header"))
    good_shape = F.col("n") == len(VISA_FIELDS)
    kept = body.where(good_shape & (F.get("f", 6) != "NA") & (F.get("f", 7) != "NA")).select("value")
    return kept, body.where(~good_shape).select("value")


def run_visa_clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Keep complete filings, save them as snappy text, and load a typed NUL-delimited table over it."""
    out = run_folder(spark, "visa_clean_load")
    kept, quarantined = clean_filing_lines(load(spark, root, "visa_lines"))
    kept.write.option("compression", "snappy").text(f"{out}/clean")
    quarantined.write.option("compression", "none").text(f"{out}/quarantine")
    db = run_database(spark, out)
    columns = ", ".join(f"{c} {t}" for c, t in zip(FILING_COLUMNS, (
        "bigint", "string", "string", "string", "string", "string", "double", "int", "string", "string",
        "string")))
    # Delimited text tables have no quoting: a control character that never
    # occurs in the data stands in for the quote so quotes stay literal.
    spark.sql(f"CREATE TABLE {db}.filings ({columns}) USING csv "
              f"OPTIONS (sep '\\u0000', quote '\\u0002', nullValue 'NA', mode 'PERMISSIVE') "
              f"LOCATION '{out}/clean'")
    return spark.read.text(f"{out}/clean")


# ---------------------------------------------------------------- database round trips

VISA_EXPORT_REIMPORT_SQL = f"""
WITH s AS (SELECT string_split(value, chr(0)) AS f FROM visa_lines WHERE value <> {_HEADER_SQL}),
     v AS (SELECT DISTINCT TRY_CAST(f[1] AS BIGINT) AS id, nullif(f[2], 'NA') AS case_status,
                  nullif(f[3], 'NA') AS employer_name, nullif(f[4], 'NA') AS soc_name,
                  nullif(f[5], 'NA') AS job_title, nullif(f[6], 'NA') AS full_time_position,
                  TRY_CAST(nullif(f[7], 'NA') AS DOUBLE) AS prevailing_wage,
                  TRY_CAST(nullif(f[8], 'NA') AS INTEGER) AS year, nullif(f[9], 'NA') AS worksite,
                  nullif(f[10], 'NA') AS longitude, nullif(f[11], 'NA') AS latitude
           FROM s WHERE len(f) = 11)
SELECT * FROM v WHERE case_status = 'CERTIFIED'
"""


def run_visa_export_reimport(spark: SparkSession, root: str, target=None) -> DataFrame:
    """Export parsed filings with real NULLs, then import the certified ones back as Avro.

    ``target`` is the relational database (a ``Database``); by default a
    catalog database of the run stands in for it.
    """
    out = run_folder(spark, "visa_export_reimport")
    parsed = typed_filings(filings(load(spark, root, "visa_lines"))).dropDuplicates(["id"])
    db = target or Database(run_database(spark, out, "filings_db"))
    db.create_table(parsed, "filings", "id", f"{out}/filings_table")
    texts = [c for c, kind in parsed.dtypes if kind == "string"]
    na_left = db.read_table(spark, "filings").where(
        F.greatest(*[F.coalesce((F.col(c) == "NA").cast("int"), F.lit(0)) for c in texts]) == 1).count()
    if na_left:
        raise RuntimeError(f"{na_left} stored filings still hold the text NA")
    landing = Landing(f"{out}/certified", "avro", "snappy")
    import_table(spark, db, "filings", landing, readers=4, where="case_status = 'CERTIFIED'")
    return spark.read.format(AVRO).load(landing.path)


VISA_EMPLOYER_STATUS_SQL = f"""
WITH s AS (SELECT string_split(value, chr(0)) AS f FROM visa_lines WHERE value <> {_HEADER_SQL}),
     v AS (SELECT f[1] AS id, nullif(f[2], 'NA') AS case_status, nullif(f[3], 'NA') AS employer_name
           FROM s WHERE len(f) = 11)
SELECT employer_name, case_status, COUNT(DISTINCT id) AS lca_count FROM v GROUP BY 1, 2
"""


def employer_status_import(spark: SparkSession, db, table: str, out: str, readers: int = 2) -> DataFrame:
    """Count filings per employer and status inside the database, import the counts split on the
    employer (a grouping column, so each reader aggregates only its own range), and write them as tab text, employer ascending then count descending."""

    sql = (f"SELECT employer_name, case_status, COUNT(DISTINCT id) AS lca_count "
           f"FROM {db.qualified(table)} GROUP BY employer_name, case_status")
    landing = Landing(f"{out}/counts", "parquet")
    import_query(spark, db, sql, "employer_name", landing, readers=readers, allow_text_split=True,
                 points_from=db.qualified(table))
    counts = spark.read.parquet(landing.path)
    ordered = counts.orderBy(F.col("employer_name").asc_nulls_first(), F.col("lca_count").desc())
    write_delimited(ordered, f"{out}/text", ["employer_name", "case_status", "lca_count"], "\t")
    return counts
