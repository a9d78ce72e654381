"""Phone sensor readings: mean temperature per phone model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sinks.files import write_delimited
from quarry.sources.tables import load

SENSOR_AVERAGES_SQL = """
SELECT phone_model, AVG(temperature) AS avg_temperature, COUNT(temperature) AS reading_count
FROM sensor_readings GROUP BY 1
"""


def sensor_averages(readings: DataFrame) -> DataFrame:
    """Mean of non-NULL temperatures per phone model (NULL model its own group), outliers included."""
    return (readings.groupBy("phone_model")
            .agg(F.avg("temperature").alias("avg_temperature"),
                 F.count("temperature").alias("reading_count")))


def run_sensor_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per phone model, written as comma text model,average."""
    out = run_folder(spark, "sensor_averages")
    sensor_averages(load(spark, root, "sensor_readings")).write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    write_delimited(result, f"{out}/text", ["phone_model", "avg_temperature"], ",")
    return result
