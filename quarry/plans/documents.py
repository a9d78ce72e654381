"""Document texts: word counts split on single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sinks.files import AVRO
from quarry.sources import paths
from quarry.sources.tables import load

WORD_COUNT_SQL = """
SELECT w AS word, COUNT(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS w FROM documents)
WHERE w <> '' GROUP BY 1
"""


def word_count(documents: DataFrame) -> DataFrame:
    """Occurrences of each word, splitting only at U+0020 and keeping case.

    Map-side partial counts collapse frequent words before the shuffle, so a
    very common word costs one row per task, not one per occurrence.
    """
    words = documents.select(F.explode(F.split(F.col("text"), " ", -1)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_word_count(spark: SparkSession, root: str, files: int = 8) -> DataFrame:
    """Count words and save them as exactly ``files`` Avro files sorted by count, then word."""
    out = run_folder(spark, "word_count")
    word_count(load(spark, root, "documents")).write.parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    order = [F.col("count").desc(), F.col("word").asc()]
    (result.repartitionByRange(files, *order).sortWithinPartitions(*order)
     .write.format(AVRO).option("compression", "snappy").save(f"{out}/avro"))
    if result.count() >= files:
        paths.expect_files(spark, f"{out}/avro", files)
    return result
