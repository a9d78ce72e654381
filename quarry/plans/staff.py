"""Staff reports: birthdays of the staff table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sinks.files import write_delimited
from quarry.sources.tables import load

BIRTHDAY_REPORT_SQL = """
SELECT employee_id, first_name || ' ' || last_name AS full_name, substring(birth_date, 1, 5) AS birthday
FROM employees
"""


def birthday_report(employees: DataFrame) -> DataFrame:
    """Full name and the MM/dd part of the birth date (text kept as written)."""
    return employees.select("employee_id",
                            F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
                            F.substring("birth_date", 1, 5).alias("birthday"))


def run_birthday_report(spark: SparkSession, root: str) -> DataFrame:
    """Write full name and birthday as tab text ordered by birthday only (unknown birthdays last)."""
    out = run_folder(spark, "birthday_report")
    report = birthday_report(load(spark, root, "employees"))
    report.write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    ordered = result.orderBy(F.col("birthday").asc_nulls_last())
    write_delimited(ordered, f"{out}/text", ["full_name", "birthday"], "\t")
    return result
