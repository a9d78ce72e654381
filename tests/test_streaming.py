"""Streaming jobs survive a stop and restart and end equal to their batch versions."""

from pyspark.sql import functions as F

from quarry.plans.common import clean_orders
from quarry.plans.sensors import sensor_averages
from quarry.session import run_folder
from quarry.sources.tables import load
from quarry.streaming.orders import ingest_available
from quarry.streaming.sensors import update_averages


def test_order_ingest_restarts_without_loss_or_duplicates(spark, small):
    out = run_folder(spark, "test_stream_orders")
    orders = load(spark, small, "retail_orders")
    # Land both copies of every repeated order in different waves where they fall so.
    staged = orders.withColumn("w", F.abs(F.xxhash64(*orders.columns, F.monotonically_increasing_id())) % 2)
    staged.write.parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    for wave in (0, 1):
        staged.where(F.col("w") == wave).drop("w").repartition(3).write.mode("append").parquet(f"{out}/landing")
        result = ingest_available(spark, f"{out}/landing", f"{out}/target", f"{out}/ckpt", files_per_batch=2)
    clean = sorted(clean_orders(orders).collect())
    assert sorted(result.collect()) == clean
    again = ingest_available(spark, f"{out}/landing", f"{out}/target", f"{out}/ckpt")
    assert again.count() == len(clean)


def test_sensor_stream_equals_batch(spark, small):
    out = run_folder(spark, "test_stream_sensors")
    readings = load(spark, small, "sensor_readings")
    readings.write.parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    for wave in (0, 1):
        staged.where(F.col("reading_id") % 2 == wave).repartition(2).write.mode("append").parquet(f"{out}/landing")
        streamed = update_averages(spark, f"{out}/landing", f"{out}/snap", f"{out}/ckpt")
    batch = {r.phone_model: (r.avg_temperature, r.reading_count) for r in sensor_averages(readings).collect()}
    got = {r.phone_model: (r.avg_temperature, r.reading_count) for r in streamed.collect()}
    assert got.keys() == batch.keys()
    for model, (avg, n) in batch.items():
        assert got[model][1] == n
        assert (avg is None and got[model][0] is None) or abs(got[model][0] - avg) < 1e-9


def test_order_ingest_stopped_mid_stream_then_restarted(spark, small):
    import time

    from quarry.streaming.orders import start_order_ingest

    out = run_folder(spark, "test_stream_stop")
    orders = load(spark, small, "retail_orders")
    orders.repartition(8).write.parquet(f"{out}/landing")
    running = start_order_ingest(spark, f"{out}/landing", f"{out}/target", f"{out}/ckpt", files_per_batch=1,
                                 until_caught_up=False, interval="0 seconds")
    deadline = time.time() + 60
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in running.recentProgress):
        time.sleep(0.2)
    running.stop()
    result = ingest_available(spark, f"{out}/landing", f"{out}/target", f"{out}/ckpt", files_per_batch=3)
    assert sorted(result.collect()) == sorted(clean_orders(orders).collect())


def test_sensor_averages_stopped_mid_stream_then_restarted(spark, small):
    import time

    from quarry.streaming.sensors import start_average_updates

    out = run_folder(spark, "test_stream_sensor_stop")
    readings = load(spark, small, "sensor_readings")
    readings.repartition(8).write.parquet(f"{out}/landing")
    running = start_average_updates(spark, f"{out}/landing", f"{out}/snap", f"{out}/ckpt", files_per_batch=1,
                                    until_caught_up=False, interval="0 seconds")
    deadline = time.time() + 60
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in running.recentProgress):
        time.sleep(0.2)
    running.stop()
    streamed = update_averages(spark, f"{out}/landing", f"{out}/snap", f"{out}/ckpt", files_per_batch=3)
    batch = {r.phone_model: (r.avg_temperature, r.reading_count) for r in sensor_averages(readings).collect()}
    got = {r.phone_model: (r.avg_temperature, r.reading_count) for r in streamed.collect()}
    assert got.keys() == batch.keys()
    for model, (avg, n) in batch.items():
        assert got[model][1] == n
        assert (avg is None and got[model][0] is None) or abs(got[model][0] - avg) < 1e-9


def test_latest_averages_skip_a_half_written_batch(spark):
    from quarry.streaming.sensors import latest_averages

    out = run_folder(spark, "test_snapshots")
    # Made-up snapshots: batch 1 completed, batch 2 left without its success marker.
    done = spark.createDataFrame([("m1", 30.0, 3)], "phone_model string, temperature_sum double, reading_count long")
    done.write.parquet(f"{out}/snap/batch=000000000001/attempt=a")
    done.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{out}/snap/batch=000000000002/attempt=b")
    row = latest_averages(spark, f"{out}/snap").first()
    assert (row.phone_model, row.avg_temperature, row.reading_count) == ("m1", 10.0, 3)
