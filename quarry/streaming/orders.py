"""Restartable ingestion of landed order files into a clean, de-duplicated table.

Files are read as a stream with a declared schema. Repeated orders are
dropped across batches by keeping every seen order id in the checkpointed
state store (no watermark: late orders are never dropped). The file sink
records each batch in its commit log, so a stop and restart from the
checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import SCHEMAS


ORDER_COLUMNS_DDL = "order_id bigint, order_date timestamp_ntz, order_customer_id bigint, order_status string"


def start_order_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       files_per_batch: int = 1, until_caught_up: bool = True,
                       table: str | None = None, interval: str = "10 seconds") -> StreamingQuery:
    """Start the ingest; with ``until_caught_up`` it processes what has landed and then stops,
    otherwise it keeps running with a micro-batch every ``interval``.

    With ``table`` the rows are appended to that catalog table, which is
    created over ``target`` when absent; otherwise they go to ``target``.
    """
    stream = (spark.readStream.schema(SCHEMAS["retail_orders"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    clean = stream.dropDuplicates(["order_id"])
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=interval)
    if table is None:
        return writer.start(target)
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({ORDER_COLUMNS_DDL}) USING parquet LOCATION '{target}'")
    return writer.toTable(table)


def ingest_available(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     files_per_batch: int = 1, table: str | None = None) -> DataFrame:
    """Process every landed file not yet ingested, then return the target table."""
    query = start_order_ingest(spark, landing, target, checkpoint, files_per_batch, table=table)
    query.awaitTermination()
    return spark.table(table) if table else spark.read.parquet(target)
