"""Running mean temperature per phone model over a stream of readings.

Sums and counts per model live in the checkpointed state store, so a restart
continues from the last committed batch. Each batch publishes the complete
table of averages as its own snapshot folder; readers take the newest one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources import paths
from quarry.sources.tables import SCHEMAS


def running_averages(readings: DataFrame) -> DataFrame:
    """Sum and count of non-NULL temperatures per phone model (the streaming state)."""
    return (readings.groupBy("phone_model")
            .agg(F.sum("temperature").alias("temperature_sum"), F.count("temperature").alias("reading_count")))


def _publish(snapshots: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each attempt writes a fresh folder; a retried batch adds another
        # attempt of the same rows instead of replacing earlier files.
        batch.write.parquet(f"{snapshots}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")
    return write


def start_average_updates(spark: SparkSession, landing: str, snapshots: str, checkpoint: str,
                          files_per_batch: int = 1, until_caught_up: bool = True,
                          interval: str = "10 seconds") -> StreamingQuery:
    """Start folding landed readings into the running averages.

    With ``until_caught_up`` the query processes what has landed and stops;
    otherwise it runs a micro-batch every ``interval`` until stopped.
    """
    stream = (spark.readStream.schema(SCHEMAS["sensor_readings"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = (running_averages(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_publish(snapshots)))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=interval)
    return writer.start()


def update_averages(spark: SparkSession, landing: str, snapshots: str, checkpoint: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Fold every newly landed file into the running averages; return the latest averages."""
    start_average_updates(spark, landing, snapshots, checkpoint, files_per_batch).awaitTermination()
    return latest_averages(spark, snapshots)


def latest_averages(spark: SparkSession, snapshots: str) -> DataFrame:
    """Averages of the newest batch with a completed attempt (a half-written batch is skipped)."""
    for batch in reversed(paths.subfolders(spark, snapshots)):
        attempts = [a for a in paths.subfolders(spark, f"{snapshots}/{batch}")
                    if paths.committed(spark, f"{snapshots}/{batch}/{a}")]
        if attempts:
            state = spark.read.parquet(f"{snapshots}/{batch}/{attempts[0]}")
            return state.select("phone_model",
                                F.try_divide("temperature_sum", "reading_count").alias("avg_temperature"),
                                "reading_count")
    raise FileNotFoundError(f"no completed snapshot under {snapshots}")
