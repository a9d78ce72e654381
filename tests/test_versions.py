"""Copies that are replaced or merged without deleting anything."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.catalog import run_database
from quarry.plans import transfers as tr
from quarry.session import run_folder
from quarry.sinks import keyed, versions
from quarry.sources import paths
from quarry.sources.database import Database

# Made-up texts that delimited files get wrong: separators, quotes, escapes, line breaks, spaces, null tokens.
HARD_TEXTS = [None, "", " a ", "a,b", '"', '""', '"a"', "\\", "a\\", '\\"', '",\\"', "a\nb", "a\r\nb", "\r", "\\n", "\\N", "null", " ", "ä€😀"]


def test_readers_see_the_last_complete_version(spark):
    base = run_folder(spark, "test_versions")
    assert versions.current(spark, base) == versions.Version() and versions.located(spark, base) == base
    first = versions.new_folder(base)
    spark.range(3).write.parquet(first)
    one = versions.publish(spark, base, versions.current(spark, base), {"": first})
    assert versions.current(spark, base) == one and versions.located(spark, base) == first
    with pytest.raises(versions.VersionConflict):  # based on the state before the first version
        versions.publish(spark, base, versions.Version(), {"": versions.new_folder(base)})
    second = versions.new_folder(base)
    versions.publish(spark, base, one, {"": second})
    assert versions.superseded(spark, base) == [first] and paths.exists(spark, first)
    # A pointer cut short by a crash counts for nothing, but its number is taken.
    assert paths.create_text(spark, f"{base}/{versions.POINTERS}/0000000003", '{"": "da')
    assert versions.current(spark, base) == versions.Version(3, {"": second})
    versions.publish(spark, base, versions.current(spark, base), {"": first})
    assert versions.located(spark, base) == first


def _orders(spark, rows):
    return spark.createDataFrame(rows, "id long, status string, amount double")


def test_merge_equals_brute_force(spark):
    draw = random.Random(4)
    base, copy = run_folder(spark, "test_merge"), {}
    schema = _orders(spark, []).schema
    for _ in range(4):
        changes = {draw.choice([None, draw.randrange(-40, 200)]): (draw.choice("ab"), draw.choice([None, 1.5])) for _ in range(draw.randrange(30))}
        rows = [(k, *v) for k, v in changes.items()] * 2  # every row twice
        change = {k: "updated" if k in copy else "added" for k in changes}
        copy |= changes
        merged = keyed.merge_by_key(spark, base, _orders(spark, rows), "id", width=25)
        expected = {(k, *v, change.get(k, "kept")) for k, v in copy.items()}
        assert merged.count() == len(copy) and set(map(tuple, merged.collect())) == expected
        for _ in range(2):  # merging the same changes again changes nothing
            assert set(map(tuple, keyed.read_keyed(spark, base, schema).collect())) == {(k, *v) for k, v in copy.items()}
            keyed.merge_by_key(spark, base, _orders(spark, rows), "id", width=25)


def test_merge_rewrites_touched_ranges_only(spark):
    base = run_folder(spark, "test_ranges")
    keyed.merge_by_key(spark, base, spark.range(100).select("id", F.lit("a").alias("v")), "id", width=10)
    before = versions.current(spark, base).parts
    keyed.merge_by_key(spark, base, spark.createDataFrame([(5, "b"), (7, "b"), (205, "b")], "id long, v string"), "id", width=10)
    after = versions.current(spark, base).parts
    assert {r for r in after if after[r] != before.get(r)} == {"0", "20"}
    assert keyed.merge_by_key(spark, base, spark.createDataFrame([], "id long, v string"), "id", width=10).count() == 101


def test_an_import_replaces_what_an_earlier_session_left(spark, tmp_path):
    db = Database(run_database(spark, run_folder(spark, "test_replace"), "src"))
    spark.range(10).write.saveAsTable(db.qualified("t"), path=f"{run_folder(spark, 'test_replace')}/t")
    target = tmp_path / "landing"
    target.mkdir()
    (target / "keep.txt").write_text("left by someone else\n")
    landing = tr.Landing(str(target), "parquet")
    with pytest.raises(tr.TargetExists):
        tr.import_table(spark, db, "t", landing)
    for _ in range(2):
        tr.import_table(spark, db, "t", landing, replace=True)
        assert tr.read_landed(spark, landing).count() == 10
    tr.import_table(spark, db, "t", landing, append=True)
    assert tr.read_landed(spark, landing).count() == 20
    assert (target / "keep.txt").read_text() == "left by someone else\n"


@pytest.mark.parametrize("dialect", [tr.TextDialect(), tr.TextDialect("|", "'", "~")])
def test_nightly_copy_is_exact_and_switched_as_a_whole(spark, dialect, monkeypatch):
    out = run_folder(spark, "test_nightly")
    db = Database(run_database(spark, out, "src"))
    rows = [(i, t, dt.datetime(2023, 1, 1, 0, 0, 0, 1000 * i), float(i) / 3) for i, t in enumerate(HARD_TEXTS)] * 2
    texts = spark.createDataFrame(rows, "id long, t string, at timestamp_ntz, x float")
    db.create_table(texts, "texts", "id", f"{out}/texts")
    db.create_table(spark.createDataFrame([], "id long, t string"), "nothing", None, f"{out}/nothing")
    tr.refresh_copy(spark, db, f"{out}/copy", dialect=dialect)
    db.append(texts.limit(3), "texts")
    tr.refresh_copy(spark.newSession(), db, f"{out}/copy", dialect=dialect)
    found = tr.read_copy(spark, db, f"{out}/copy", dialect)
    assert sorted(map(str, found["texts"].collect())) == sorted(map(str, db.read_table(spark, "texts").collect()))
    measured = {r.table_name: tuple(r)[1:] for r in tr.measure_tables(spark, found).collect()}
    stored = db.read_table(spark, "texts").collect()
    assert measured == {"nothing": (0, 0, 0), "texts": (len(stored), sum(r.t is None for r in stored), sum(len(r.t or "") for r in stored))}
    # A copy that differs from its source is never shown.
    shown = versions.current(spark, f"{out}/copy")
    monkeypatch.setattr(tr, "read_enclosed_text", lambda spark, schema, landing: spark.createDataFrame([], schema))
    with pytest.raises(RuntimeError):
        tr.refresh_copy(spark, db, f"{out}/copy", dialect=dialect)
    assert versions.current(spark, f"{out}/copy") == shown
