"""Writers and round trips checked on the bytes and files they produce."""

import glob
import gzip
import os
import re

from pyspark.sql import functions as F
from quarry.session import run_folder
from quarry.sinks.files import write_delimited, write_quoted_csv, write_sequence_file
from quarry.sources.files import read_quoted_csv, read_sequence_file
from quarry.sources.tables import SCHEMAS, load


def _local(path):
    return path.removeprefix("file:")


def test_exact_delimited_text(spark):
    out = run_folder(spark, "test_text")
    # Made-up rows: a trailing space, a NULL text and a NULL number.
    df = spark.createDataFrame([(1, "Ann ", 2.5), (2, None, None)], "id long, name string, amount double")
    write_delimited(df.coalesce(1), f"{out}/t", ["id", "name", "amount"], "\t", "null", "-1")
    write_delimited(df.coalesce(1), f"{out}/n", ["id", "name"], "\0", codec="gzip")
    text = open(glob.glob(_local(f"{out}/t/part-*"))[0]).read()
    assert text == "1\tAnn \t2.5\n2\tnull\t-1\n"
    raw = gzip.open(glob.glob(_local(f"{out}/n/part-*"))[0]).read().decode()
    assert raw == "1\0Ann \n2\0null\n"


def test_quoted_csv_round_trip(spark, medium):
    out = run_folder(spark, "test_quoted")
    products = load(spark, medium, "products")
    write_quoted_csv(products, f"{out}/csv")
    back = read_quoted_csv(spark, f"{out}/csv", SCHEMAS["products"])
    assert back.count() == products.count() and products.exceptAll(back).isEmpty()
    assert back.where(F.col("product_description") == "").count() == \
        products.where(F.col("product_description") == "").count()


def test_sequence_file_round_trip(spark, small):
    out = run_folder(spark, "test_seq")
    orders = load(spark, small, "retail_orders")
    value = F.concat_ws(",", F.col("order_id").cast("string"), F.coalesce("order_status", F.lit("null")))
    write_sequence_file(orders, f"{out}/s", "order_id", value)
    back = read_sequence_file(spark, f"{out}/s", "order_id", "value")
    expected = orders.select("order_id", value.alias("value"))
    assert back.count() == orders.count() and expected.exceptAll(back).isEmpty()


def test_sequence_file_takes_keys_of_any_size(spark):
    out = run_folder(spark, "test_seq_keys")
    keys = [1, 2**31 - 1, 2**31, -2**31 - 1, 0, 2**62, None]
    df = spark.createDataFrame([(k,) for k in keys], "k long").coalesce(1)
    write_sequence_file(df, f"{out}/s", "k", F.lit("x"))
    back = read_sequence_file(spark, f"{out}/s")
    assert [(r.key, r.value) for r in back.collect()] == [(k, "x") for k in keys]


def test_sequence_file_keys_stored_as_numbers_are_read(spark):
    out = run_folder(spark, "test_seq_numbers")
    spark.sparkContext.parallelize([(7, "a"), (0, "b")], 1).saveAsSequenceFile(f"{out}/s")
    assert [tuple(r) for r in read_sequence_file(spark, f"{out}/s").collect()] == [(7, "a"), (0, "b")]


def test_large_doubles_print_plainly(spark):
    from quarry.sinks.files import render
    from pyspark.sql import types as T

    # Made-up amounts around the switch to scientific notation.
    df = spark.createDataFrame([(2e7,), (12300000.5,), (1234.5,), (float("nan"),), (float("inf"),), (-3e7,)], "x double")
    got = [r[0] for r in df.select(render(F.col("x"), T.DoubleType())).collect()]
    assert got == ["20000000", "12300000.5", "1234.5", "NaN", "Infinity", "-30000000"]


def test_declared_schema_delimited_round_trip(spark, medium):
    from quarry.sources.files import read_delimited

    orders = load(spark, medium, "retail_orders")
    for sep in (",", "\t", "\u0000", "\u0001"):
        out = run_folder(spark, "test_delimited")
        write_delimited(orders, f"{out}/t", orders.columns, sep, "")
        back = read_delimited(spark, f"{out}/t", SCHEMAS["retail_orders"], sep,
                              null_value="", timestamp_format="yyyy-MM-dd HH:mm:ss")
        assert sorted(back.collect()) == sorted(orders.collect())


def test_quoted_csv_round_trip_with_mysql_quoting(spark, medium):
    from quarry.sinks.files import MYSQL_QUOTING

    out = run_folder(spark, "test_quoted_mysql")
    products = load(spark, medium, "products")
    write_quoted_csv(products, f"{out}/csv", **MYSQL_QUOTING)
    back = read_quoted_csv(spark, f"{out}/csv", SCHEMAS["products"], **MYSQL_QUOTING)
    assert back.count() == products.count() and products.exceptAll(back).isEmpty()
