"""Copies that are kept up to date by key: changed rows are replaced, new ones added.

A copy is stored in ranges of its whole-number key. A merge reads and rewrites only the ranges in which something
changed and publishes them together with the untouched ones, so its work follows the changes and not the copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import distinct_by_key
from quarry.sinks import versions

RANGE_WIDTH = 1_000_000  # key values in a range, and so at most as many rows in its file
NO_KEY = "none"

ADDED, UPDATED, KEPT = "added", "updated", "kept"


def _range(key: str, width: int) -> Column:
    """Name of the range that holds the key; rows without a key have one of their own."""
    return F.coalesce(F.floor(F.col(key) / width).cast("string"), F.lit(NO_KEY))


def _read(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The current rows of the copy at ``base``."""
    return _read(spark, sorted(versions.current(spark, base).parts.values()), schema)


def merge_by_key(spark: SparkSession, base: str, changes: DataFrame, key: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Merge ``changes`` into the copy at ``base`` (made if absent) and return the merged rows.

    One row stays for each ``key``: that of ``changes`` where it has one, else the copy's. Rows of ``changes`` that
    share a key must be exact copies; NULL is a key of its own. The extra column ``change`` says whether the row was
    ``added``, ``updated`` or ``kept``. Merging the same changes again leaves all other columns as they are.
    ``width`` must stay the same for all merges into a copy.
    """
    schema = changes.schema
    basis = versions.current(spark, base)
    folder = versions.new_folder(base)
    incoming = distinct_by_key(changes, key).withColumn("key_range", _range(key, width))
    incoming.write.parquet(f"{folder}/changes")
    incoming = spark.read.schema(incoming.schema).parquet(f"{folder}/changes")
    touched = [r["key_range"] for r in incoming.select("key_range").distinct().collect()]

    old = _read(spark, [basis.parts[r] for r in touched if r in basis.parts], schema)
    old = old.select(F.struct("*").alias("old"), F.col(key).alias("old_key"), F.lit(True).alias("in_copy"))
    new = incoming.select(F.struct(*schema.names).alias("new"), F.col(key).alias("new_key"), F.lit(True).alias("in_changes"))
    row = F.when(F.col("in_changes"), F.col("new")).otherwise(F.col("old"))
    change = (F.when(F.col("in_changes").isNull(), KEPT).when(F.col("in_copy"), UPDATED).otherwise(ADDED))
    merged = (old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full").select(row.alias("row"), change.alias("change"))
              .select("row.*", "change").withColumn("key_range", _range(key, width)))
    merged.repartition("key_range").write.partitionBy("key_range").parquet(f"{folder}/rows")

    rewritten = {r: f"{folder}/rows/key_range={r}" for r in touched}
    if touched:
        versions.publish(spark, base, basis, {**basis.parts, **rewritten})
    untouched = [path for r, path in basis.parts.items() if r not in rewritten]
    return (_read(spark, list(rewritten.values()), T.StructType([*schema, T.StructField("change", T.StringType())]))
            .unionByName(_read(spark, untouched, schema).withColumn("change", F.lit(KEPT))))
