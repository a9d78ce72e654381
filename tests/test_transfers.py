"""Transfer laws: every row lands once, bounds are inclusive, marks never re-read a range."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.catalog import run_database
from quarry.plans import transfers as tr
from quarry.session import run_folder
from quarry.sources.database import Database
from quarry.sources.tables import load


def _db(spark, tables, folder):
    db = Database(run_database(spark, folder, "src"))
    for name, (df, key) in tables.items():
        db.create_table(df, name, key, f"{folder}/src/{name}")
    return db


@pytest.mark.parametrize("kind", ["int", "decimal(9,2)", "float", "double", "date", "timestamp_ntz", "string"])
@pytest.mark.parametrize("readers", [2, 7, 64])
def test_every_split_reads_each_row_once(spark, kind, readers):
    # Made-up values: negative, repeated, NULL, and texts with quotes and backslashes.
    numbers = [-7, -7, 0, 1, 3, 250, 251, None]
    texts = ["", "a'b", "a\\", "\\z", "é", "zz", "zz", None]
    values = {"string": texts, "date": [None if n is None else dt.date(2023, 1, 31) + dt.timedelta(n) for n in numbers],
              "timestamp_ntz": [None if n is None else dt.datetime(2023, 1, 31, 5, 0, 0, 123456) + dt.timedelta(hours=n) for n in numbers]}
    rows = spark.createDataFrame([(v,) for v in values.get(kind, numbers)], f"v {kind if kind in values else 'int'}") \
        .select((F.col("v") if kind in values else (F.col("v") / 4).cast(kind)).alias("v"))
    db = _db(spark, {"t": (rows, None)}, run_folder(spark, "test_split"))
    preds = tr.split_predicates(spark, db, db.qualified("t"), "v", readers, allow_text_split=True)
    assert sorted(map(str, db.read_table(spark, "t", preds).collect())) == sorted(map(str, rows.collect()))


def test_slices_from_the_middle_of_a_month_are_disjoint(spark, small):
    out = run_folder(spark, "test_mid_month")
    orders = load(spark, small, "retail_orders")
    db = _db(spark, {"orders": (orders, "order_id")}, out)
    report = tr.append_slices(spark, db, "orders", "order_date", f"{out}/target", baseline_end="2023-01-15")
    landed = spark.read.parquet(f"{out}/target")
    assert landed.count() == orders.count() == report.agg(F.sum("rows")).first()[0]
    assert landed.exceptAll(orders).isEmpty()


def test_enclosed_text_reads_back_equal(spark, small):
    out = run_folder(spark, "test_enclosed")
    for name in ("categories", "products", "retail_customers", "retail_orders", "order_items"):
        rows = load(spark, small, name)
        if name == "retail_orders":
            rows = rows.withColumn("order_date", F.col("order_date") + F.expr("interval 250 milliseconds"))
        landing = tr.Landing(f"{out}/{name}", enclosed_by='"')
        tr.land(rows, landing, "errorifexists")
        back = tr.read_enclosed_text(spark, rows.schema, landing)
        assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty(), name


def test_bounded_import_is_inclusive(spark):
    out = run_folder(spark, "test_bounded")
    items = spark.range(1, 172199).select(F.col("id").alias("order_item_id"), (F.col("id") % 7).alias("x"))
    db = _db(spark, {"items": (items, None)}, out)
    landing = tr.Landing(f"{out}/land", "parquet")
    tr.import_table(spark, db, "items", landing, readers=4, split_by="order_item_id", bounds=(10000, 172198))
    back = spark.read.parquet(landing.path)
    assert back.count() == 162199
    assert back.agg(F.min("order_item_id"), F.max("order_item_id")).first() == (10000, 172198)


def test_import_refuses_existing_target_and_text_split(spark, small):
    out = run_folder(spark, "test_refuse")
    orders = load(spark, small, "retail_orders")
    db = _db(spark, {"orders": (orders, "order_id")}, out)
    landing = tr.Landing(f"{out}/land", "avro")
    tr.import_table(spark, db, "orders", landing)
    with pytest.raises(tr.TargetExists):
        tr.import_table(spark, db, "orders", landing)
    tr.import_table(spark, db, "orders", landing, replace=True)
    assert tr.read_landed(spark, landing).count() == orders.count()
    with pytest.raises(tr.TextSplitRefused):
        tr.import_table(spark, db, "orders", tr.Landing(f"{out}/t", "avro"), split_by="order_status")
    tr.import_table(spark, db, "orders", tr.Landing(f"{out}/t", "avro"), split_by="order_status", readers=5,
                    allow_text_split=True)
    back = spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(f"{out}/t")
    assert back.count() == orders.count() and orders.exceptAll(back).isEmpty()


def test_incremental_marks(spark, small):
    out = run_folder(spark, "test_incremental")
    orders = load(spark, small, "retail_orders")
    db = _db(spark, {"orders": (orders, "order_id")}, out)
    a, b = dt.datetime(2022, 12, 31, 23, 59, 59), dt.datetime(2023, 6, 30, 23, 59, 59)
    # From a to the end in one run ...
    whole = tr.incremental_append(spark, db, "orders", "order_date", f"{out}/one", f"{out}/one_marks", a)
    # ... equals a to b (a capped copy of the source) followed by b to the end.
    capped = _db(spark, {"orders": (orders.where(F.col("order_date") <= F.lit(b)), "order_id")},
                 f"{out}/capped")
    first = tr.incremental_append(spark, capped, "orders", "order_date", f"{out}/two", f"{out}/two_marks", a)
    assert first.new_mark <= b
    second = tr.incremental_append(spark, db, "orders", "order_date", f"{out}/two", f"{out}/two_marks", a)
    assert second.old_mark == first.new_mark
    one = tr.read_incremental_target(spark, f"{out}/one")
    two = tr.read_incremental_target(spark, f"{out}/two")
    assert one.count() == two.count() == orders.where(F.col("order_date") > F.lit(a)).count()
    assert one.exceptAll(two).isEmpty()
    again = tr.incremental_append(spark, db, "orders", "order_date", f"{out}/two", f"{out}/two_marks", a)
    assert again.rows == 0 and again.new_mark == second.new_mark


def test_incremental_restart_adopts_committed_write(spark, small):
    out = run_folder(spark, "test_restart")
    orders = load(spark, small, "retail_orders")
    db = _db(spark, {"orders": (orders, "order_id")}, out)
    a = dt.datetime(2023, 6, 30, 23, 59, 59)
    run = tr.incremental_append(spark, db, "orders", "order_date", f"{out}/t", f"{out}/marks", a)
    # A second job that never saw the mark log (as after a crash right after the data commit).
    rerun = tr.incremental_append(spark, db, "orders", "order_date", f"{out}/t", f"{out}/marks_lost", a)
    assert rerun.rows == 0 and rerun.new_mark == run.new_mark
    assert tr.read_incremental_target(spark, f"{out}/t").count() == run.rows


def test_append_slices_add_up(spark, small):
    out = run_folder(spark, "test_slices")
    orders = load(spark, small, "retail_orders")
    db = _db(spark, {"orders": (orders, "order_id")}, out)
    report = tr.append_slices(spark, db, "orders", "order_date", f"{out}/t").collect()
    target = spark.read.parquet(f"{out}/t")
    assert len(report) == 13 and sum(r.rows for r in report) == target.count()
    expected = orders.where(F.col("order_date") < F.lit("2024-01-01").cast("timestamp_ntz"))
    assert expected.count() == target.count() and expected.exceptAll(target).isEmpty()


def test_catalog_table_modes(spark, small):
    out = run_folder(spark, "test_modes")
    orders = load(spark, small, "retail_orders")
    db = _db(spark, {"orders": (orders, "order_id")}, out)
    table = f"{run_database(spark, out, 'dst')}.orders"
    n = orders.count()
    assert tr.import_to_catalog_table(spark, db, "orders", table, f"{out}/tbl").count() == n
    assert tr.import_to_catalog_table(spark, db, "orders", table, f"{out}/tbl").count() == 2 * n
    assert tr.import_to_catalog_table(spark, db, "orders", table, f"{out}/tbl", "overwrite").count() == n
    with pytest.raises(tr.TargetExists):
        tr.import_to_catalog_table(spark, db, "orders", table, f"{out}/tbl", "create")


def test_positional_export_with_null_token(spark):
    out = run_folder(spark, "test_export")
    target = Database(run_database(spark, out, "dst"))
    spark.sql(f"CREATE TABLE {target.qualified('t')} (amount double, day date) USING parquet "
              f"LOCATION '{out}/t'")
    # Made-up export lines: date first, then amount, then an extra field.
    lines = spark.createDataFrame([("2023-07-01,10.5,x",), ("2023-07-02,NA,y",)], "value string")
    tr.export_delimited(spark, lines, target, "t", ["day", "amount"], ",", "NA")
    got = {r.day.isoformat(): r.amount for r in target.read_table(spark, "t").collect()}
    assert got == {"2023-07-01": 10.5, "2023-07-02": None}


def test_incremental_ignores_half_written_batch(spark, small):
    out = run_folder(spark, "test_half_batch")
    orders = load(spark, small, "retail_orders")
    db = _db(spark, {"orders": (orders, "order_id")}, out)
    a = dt.datetime(2023, 6, 30, 23, 59, 59)
    # A batch folder without a success marker, as a stopped run would leave it.
    orders.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{out}/t/batch=20991231T000000000000_deadbeef")
    run = tr.incremental_append(spark, db, "orders", "order_date", f"{out}/t", f"{out}/marks", a)
    assert run.rows == orders.where(F.col("order_date") > F.lit(a)).count()
    assert tr.read_incremental_target(spark, f"{out}/t").count() == run.rows


def test_boundary_query_bounds_are_inclusive(spark):
    out = run_folder(spark, "test_boundary_query")
    items = spark.range(1, 172199).select(F.col("id").alias("order_item_id"))
    db = _db(spark, {"items": (items, None)}, out)
    landing = tr.Landing(f"{out}/land", "parquet")
    tr.import_table(spark, db, "items", landing, readers=4, split_by="order_item_id",
                    boundary_query=f"SELECT 10000, MAX(order_item_id) FROM {db.qualified('items')}")
    assert spark.read.parquet(landing.path).count() == 162199


def test_export_with_an_explicit_field_map(spark):
    out = run_folder(spark, "test_export_map")
    target = Database(run_database(spark, out, "dst"))
    spark.sql(f"CREATE TABLE {target.qualified('t')} (amount double, day date) USING parquet LOCATION '{out}/t'")
    # Made-up export lines whose second field is the date and third the amount.
    lines = spark.createDataFrame([("x,2023-07-01,10.5",), ("y,2023-07-02,NA",)], "value string")
    tr.export_delimited(spark, lines, target, "t", ["day", "amount"], ",", "NA", fields_at=[1, 2])
    got = {r.day.isoformat(): r.amount for r in target.read_table(spark, "t").collect()}
    assert got == {"2023-07-01": 10.5, "2023-07-02": None}


def test_compress_without_codec_defaults_to_gzip():
    assert tr.Landing("x", "text", compress=True).codec_name() == "gzip"
    assert tr.Landing("x", "avro", compress=True).codec_name() == "deflate"
    assert tr.Landing("x", "text").codec_name() == "none"


def test_bounds_without_a_split_column_are_refused(spark):
    out = run_folder(spark, "test_bounds_no_key")
    db = _db(spark, {"items": (spark.range(1, 100).toDF("order_item_id"), None)}, out)
    with pytest.raises(ValueError):
        tr.import_table(spark, db, "items", tr.Landing(f"{out}/land", "parquet"), bounds=(10, 20))


def test_sequence_file_landing_takes_keys_of_any_size(spark):
    landing = tr.Landing(f"{run_folder(spark, 'test_landed_keys')}/landing", "sequencefile")
    tr.land(spark.createDataFrame([(1, "a"), (2**40, "b")], "id long, name string").coalesce(1), landing, "errorifexists")
    assert [tuple(r) for r in tr.read_landed(spark, landing).collect()] == [(1, "1,a"), (2**40, f"{2**40},b")]
