"""Line parsing checked against Python's csv module and plain string splitting."""

import csv
import os
from collections import Counter

from pyspark.sql import functions as F

from quarry.functions.text import split_quoted_csv
from quarry.plans.crime import parse_incidents, top_crime_types
from quarry.plans.customers import customer_text_standardize
from quarry.plans.visa import clean_filing_lines, filings
from quarry.sources.tables import load


def _python_fields(line):
    return next(csv.reader([line]))


def test_quoted_csv_split_matches_csv_module(spark, data_root):
    lines = load(spark, os.path.join(data_root, "sf0.01"), "crime_lines")
    got = lines.select("value", split_quoted_csv(F.col("value")).alias("f")).collect()
    for row in got:
        expected = [v if v != "" else None for v in _python_fields(row.value)]
        assert row.f == expected, row.value


def test_quoted_comma_and_doubled_quote(spark):
    # Made-up incident line fragments.
    df = spark.createDataFrame([('1,"A, B","say ""hi""",,x',)], "value string")
    assert df.select(split_quoted_csv(F.col("value"))).first()[0] == ["1", "A, B", 'say "hi"', None, "x"]


def test_incident_parse_and_quarantine(spark, data_root):
    lines = load(spark, os.path.join(data_root, "odd"), "crime_lines")
    rows, bad = parse_incidents(lines)
    raw = [r.value for r in lines.collect()]
    valid = [ln for ln in raw if len(_python_fields(ln)) == 22 and _python_fields(ln)[0].lstrip("-").isdigit()]
    assert rows.count() == len(valid)
    assert bad.count() == len(raw) - len(valid)
    assert all(not r.value.startswith("ID,") for r in rows.select(F.col("id").cast("string").alias("value")).collect())


def test_top_crime_types_brute_force(spark, data_root):
    lines = load(spark, os.path.join(data_root, "sf0.01"), "crime_lines")
    counts = Counter()
    for r in lines.collect():
        f = _python_fields(r.value)
        if len(f) > 7 and f[7] == "RESIDENCE":
            counts[f[5]] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got = [(r.crime_type, r.incident_count) for r in top_crime_types(lines).collect()]
    assert got == expected


def test_visa_clean_lines_keep_bytes(spark, data_root):
    lines = load(spark, os.path.join(data_root, "odd"), "visa_lines")
    kept, bad = clean_filing_lines(lines)
    raw = [r.value for r in lines.collect()]
    body = [ln for ln in raw if ln.split("\0")[0] != "ID"]
    expect_kept = [ln for ln in body if len(ln.split("\0")) == 11 and ln.split("\0")[6] != "NA"
                   and ln.split("\0")[7] != "NA"]
    assert Counter(r.value for r in kept.collect()) == Counter(expect_kept)
    assert bad.count() == sum(1 for ln in body if len(ln.split("\0")) != 11)
    assert filings(lines).where(F.col("employer_name") == "NA").count() == 0


def test_customer_text_standardize(spark):
    # Made-up customer rows with untidy text.
    df = spark.createDataFrame(
        [(1, "  mARY ann ", "o'neil ", " 12  Main   St ", "1234"), (2, None, "ÉLODIE", None, "02134-5678")],
        "customer_id long, customer_fname string, customer_lname string, customer_street string, "
        "customer_zipcode string")
    got = {r.customer_id: r for r in customer_text_standardize(df).collect()}
    assert (got[1].fname, got[1].lname, got[1].street, got[1].zip5) == ("Mary Ann", "O'neil", "12 Main St", "01234")
    assert got[1].name_length == 14 and got[1].space_pos == 3
    assert got[2].fname is None and got[2].lname == "Élodie" and got[2].zip5 == "02134"
    assert got[2].street is None and got[2].space_pos is None and got[2].name_length is None


def test_short_lines_never_fail_the_jobs(spark):
    # Made-up malformed lines: far too few fields for the positions the jobs read.
    crime = spark.createDataFrame([("1,x",), ("",), ('2,"unclosed',)], "value string")
    assert top_crime_types(crime).count() == 0
    rows, bad = parse_incidents(crime)
    assert rows.count() == 0 and bad.count() == 3
    visa_lines = spark.createDataFrame([("1\u0000CERTIFIED",), ("",)], "value string")
    kept, short = clean_filing_lines(visa_lines)
    assert kept.count() == 0 and short.count() == 2
    assert filings(visa_lines).count() == 0
