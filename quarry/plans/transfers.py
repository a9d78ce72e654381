"""Table transfers between a relational database and files or catalog tables.

Imports read a table (or a query run in the database) as disjoint key ranges,
one parallel reader per range, and land the rows in a chosen format and
codec. Incremental imports fix the upper mark before reading and record it
only after the write commits, so a rerun or a restart never lands a row twice.
Exports bind file fields to table columns by position.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import month_bounds
from quarry.functions.text import replace_line_breaks, split_fields
from quarry.operators.catalog import create_database, quote
from quarry.operators.relational import multiset_difference
from quarry.sinks import versions
from quarry.sinks.files import AVRO, delimited_line, render, write_delimited, write_quoted_csv, write_sequence_file
from quarry.sources import paths
from quarry.sources.files import read_quoted_csv, read_sequence_file
from quarry.sources.database import Database, range_predicates, split_points, sql_literal

IMPORT_FORMATS = ("text", "avro", "parquet", "sequencefile")
DEFAULT_READERS = 4


class TargetExists(RuntimeError):
    """The target already exists and the transfer was not told to replace or append."""


class TextSplitRefused(ValueError):
    """A text split column was given without enabling text splitting."""


@dataclass(frozen=True)
class Landing:
    """Where and how imported rows are written."""

    path: str
    fmt: str = "text"
    codec: str | None = None
    sep: str = ","
    null_text: str = "null"
    null_other: str = "null"
    line_sep: str = "\n"
    compress: bool = False
    # Encloses text fields that hold the delimiter, quotes or line breaks; NULL is then a bare empty field.
    enclosed_by: str | None = None
    escaped_by: str = "\\"

    def codec_name(self) -> str:
        """The codec named, else gzip-family compression when ``compress`` is set, else the format default."""
        if self.codec:
            return self.codec
        if self.compress:
            return {"text": "gzip", "avro": "deflate", "parquet": "gzip", "sequencefile": "gzip"}[self.fmt]
        return {"text": "none", "avro": "snappy", "parquet": "snappy", "sequencefile": "none"}[self.fmt]


# ---------------------------------------------------------------- planning

def split_predicates(spark: SparkSession, db: Database, source_sql: str, column: str, readers: int,
                     bounds: tuple | None = None, where: str | None = None,
                     allow_text_split: bool = False, even_rows: bool = False) -> list[str]:
    """Disjoint range predicates on ``column`` for ``readers`` parallel readers.

    The ranges are equally wide, or with ``even_rows`` hold about equally many rows. Text columns are always split by rows.
    With explicit ``bounds`` only rows inside them (inclusive) are covered;
    otherwise the bounds come from the data and a NULL range is added, so
    every row is read exactly once.
    """
    explicit = bounds is not None
    lo, hi = bounds if explicit else db.bounds(spark, source_sql, column, where)
    if lo is None or hi is None:
        return [f"{column} IS NULL"] if not explicit else ["1 = 0"]
    if explicit and lo > hi:
        return ["1 = 0"]
    if isinstance(lo, str) or isinstance(hi, str):
        if not allow_text_split:
            raise TextSplitRefused(f"splitting on text column {column} needs allow_text_split=True")
        even_rows = True
    if even_rows:
        within = f"{column} >= {db.literal(lo)} AND {column} <= {db.literal(hi)}" if explicit else None
        points = db.row_points(spark, source_sql, column, readers, " AND ".join(f"({c})" for c in (where, within) if c) or None)
    else:
        points = split_points(lo, hi, readers)
    return range_predicates(column, points, (lo, hi) if explicit else None, db.literal)


def key_predicates(spark: SparkSession, db: Database, table: str, readers: int, where: str | None = None) -> list[str] | None:
    """Ranges of the table's primary key for parallel readers; None (one reader) without a key."""
    key = db.primary_key(spark, table)
    if not key or readers <= 1:
        return None
    return split_predicates(spark, db, db.qualified(table), key, readers, where=where, allow_text_split=True)


def _check_target(spark: SparkSession, path: str, replace: bool = False, append: bool = False) -> None:
    """Refuse an existing target, before anything is read, unless it is to be replaced or added to."""
    if paths.exists(spark, path) and not (replace or append):
        raise TargetExists(f"{path} exists; pass replace=True or append=True")


@contextmanager
def _target(spark: SparkSession, landing: Landing, replace: bool, append: bool = False) -> Iterator[tuple[Landing, str]]:
    """Where an import writes and in which mode.

    A replaced target keeps its files: the new copy is written beside them, and once it is complete readers
    (``read_landed``) are switched to it, also in later sessions. A failed import leaves the old copy in use.
    """
    _check_target(spark, landing.path, replace, append)
    if not replace:
        yield dataclasses.replace(landing, path=versions.located(spark, landing.path)), "append" if append else "errorifexists"
        return
    basis, folder = versions.current(spark, landing.path), versions.new_folder(landing.path)
    yield dataclasses.replace(landing, path=folder), "errorifexists"
    versions.publish(spark, landing.path, basis, {versions.WHOLE: folder})


def land(df: DataFrame, landing: Landing, mode: str, key: str | None = None) -> None:
    """Write imported rows in the landing's format and codec."""
    codec = landing.codec_name()
    if landing.fmt == "text" and landing.enclosed_by:
        shown = df.select(*[render(F.col(f.name), f.dataType).alias(f.name) for f in df.schema])
        write_quoted_csv(shown, landing.path, landing.sep, codec=codec, mode=mode, quote=landing.enclosed_by, escape=landing.escaped_by)
    elif landing.fmt == "text":
        write_delimited(df, landing.path, df.columns, landing.sep, landing.null_text, landing.null_other,
                        codec=codec, line_sep=landing.line_sep, mode=mode)
    elif landing.fmt in ("avro", "parquet"):
        fmt = AVRO if landing.fmt == "avro" else "parquet"
        df.write.mode(mode).format(fmt).option("compression", codec).save(landing.path)
    elif landing.fmt == "sequencefile":
        if mode == "append":
            raise ValueError("sequence files are written to a new folder only")
        line = delimited_line(df, df.columns, landing.sep, landing.null_text, landing.null_other)
        codec_class = None if codec == "none" else {
            "gzip": "org.apache.hadoop.io.compress.GzipCodec",
            "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
            "deflate": "org.apache.hadoop.io.compress.DefaultCodec"}[codec]
        write_sequence_file(df, landing.path, key or df.columns[0], line, codec_class)
    else:
        raise ValueError(f"unknown import format {landing.fmt!r}; use one of {IMPORT_FORMATS}")


def read_landed(spark: SparkSession, landing: Landing, schema: T.StructType | None = None) -> DataFrame:
    """Read a landing back: typed for Avro and Parquet, as text lines (``value``) otherwise."""
    path = versions.located(spark, landing.path)
    if landing.fmt in ("avro", "parquet"):
        return spark.read.format(AVRO if landing.fmt == "avro" else "parquet").load(path)
    if landing.fmt == "sequencefile":
        return read_sequence_file(spark, path)
    return spark.read.option("lineSep", landing.line_sep).text(path)


def read_enclosed_text(spark: SparkSession, schema: T.StructType, landing: Landing) -> DataFrame:
    """Typed rows of text landed with ``enclosed_by``, equal to the rows written."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = read_quoted_csv(spark, versions.located(spark, landing.path), texts, sep=landing.sep, quote=landing.enclosed_by, escape=landing.escaped_by)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def parse_landed_text(lines: DataFrame, schema: T.StructType, landing: Landing) -> DataFrame:
    """Typed rows of delimited text written by ``land`` (null tokens back to NULL)."""
    fields = split_fields(F.col("value"), landing.sep)
    cols = []
    for i, f in enumerate(schema.fields):
        token = landing.null_text if isinstance(f.dataType, T.StringType) else landing.null_other
        raw = F.get(fields, i)
        cols.append(F.when(raw == token, F.lit(None)).otherwise(raw).cast(f.dataType).alias(f.name))
    return lines.select(*cols)


# ---------------------------------------------------------------- imports

def import_table(spark: SparkSession, db: Database, table: str, landing: Landing,
                 readers: int = DEFAULT_READERS, split_by: str | None = None,
                 columns: Sequence[str] | None = None, where: str | None = None,
                 bounds: tuple | None = None, allow_text_split: bool = False,
                 type_overrides: dict[str, str] | None = None,
                 replace: bool = False, append: bool = False,
                 boundary_query: str | None = None, even_rows: bool = False) -> DataFrame:
    """Copy a table to files in parallel key ranges; returns the rows as read from the source.

    The split column is ``split_by`` or the table's primary key; a table
    without either is read by a single reader. ``bounds`` (or the two values
    returned by ``boundary_query``, run in the database) limit the import to
    that inclusive range. ``even_rows`` gives all readers about equally many rows of a skewed column.
    The target check happens before anything is read, so a refused import leaves nothing behind.
    """
    _check_target(spark, landing.path, replace, append)
    if boundary_query is not None:
        first = db.query(spark, boundary_query).first()
        bounds = (first[0], first[1])
    column = split_by or db.primary_key(spark, table)
    if bounds is not None and column is None:
        raise ValueError(f"bounds need a split column; {table} has no key and none was given")
    if column is None or readers <= 1:
        preds = [f"{column} >= {db.literal(bounds[0])} AND {column} <= {db.literal(bounds[1])}"] \
            if (column and bounds) else None
    else:
        preds = split_predicates(spark, db, db.qualified(table), column, readers, bounds, where,
                                 allow_text_split, even_rows)
    rows = db.read_table(spark, table, preds, columns, where)
    for name, kind in (type_overrides or {}).items():
        rows = rows.withColumn(name, F.col(name).cast(kind))
    with _target(spark, landing, replace, append) as (target, mode):
        land(rows, target, mode, key=column)
    return rows


def import_query(spark: SparkSession, db: Database, sql: str, split_by: str, landing: Landing,
                 readers: int = 2, replace: bool = False, allow_text_split: bool = False,
                 points_from: str | None = None) -> DataFrame:
    """Import the result of ``sql`` run in the database, split on ranges of one of its columns.

    ``points_from`` names a table that holds the column too; the ranges are then
    taken from it, which spares running ``sql`` for them.
    """
    _check_target(spark, landing.path, replace)
    source = points_from or f"({sql}) b"
    preds = split_predicates(spark, db, source, split_by, readers, allow_text_split=allow_text_split) if readers > 1 else None
    rows = db.read_query(spark, sql, preds)
    with _target(spark, landing, replace) as (target, mode):
        land(rows, target, mode, key=split_by)
    return rows


def import_all(spark: SparkSession, db: Database, base: str, fmt: str = "avro", codec: str | None = None,
               readers: int = DEFAULT_READERS, replace: bool = False,
               tables: Sequence[str] | None = None, concurrent_tables: int = 4) -> DataFrame:
    """Import every table of the database to ``base/<table>``; returns rows read back per table.

    All target folders are checked before the first table is read. Tables
    are independent jobs, submitted from a few driver threads at once so that
    small tables do not leave the cluster idle.
    """
    names = list(tables or db.tables(spark))
    for name in names:
        _check_target(spark, f"{base}/{name}", replace)

    def one(name: str) -> tuple[str, int]:
        landing = Landing(f"{base}/{name}", fmt, codec)
        import_table(spark, db, name, landing, readers=readers, replace=replace)
        return name, read_landed(spark, landing).count()

    with ThreadPoolExecutor(max_workers=concurrent_tables) as pool:
        counts = list(pool.map(one, names))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- incremental and slices

def _mark_name(mark: dt.datetime) -> str:
    return mark.strftime("%Y%m%dT%H%M%S%f")


def _parse_mark(name: str) -> dt.datetime:
    return dt.datetime.strptime(name, "%Y%m%dT%H%M%S%f")


def persisted_mark(spark: SparkSession, marks: str) -> dt.datetime | None:
    """The latest committed mark in the mark folder, or None."""
    done = [_parse_mark(n.split("=", 1)[1]) for n in paths.subfolders(spark, marks)
            if n.startswith("mark=") and paths.committed(spark, f"{marks}/{n}")]
    return max(done) if done else None


def _record_mark(spark: SparkSession, marks: str, mark: dt.datetime) -> None:
    spark.createDataFrame([(mark,)], "mark timestamp_ntz").coalesce(1).write \
        .mode("ignore").parquet(f"{marks}/mark={_mark_name(mark)}")


@dataclass
class IncrementalRun:
    appended: DataFrame
    old_mark: dt.datetime
    new_mark: dt.datetime
    rows: int


def committed_batches(spark: SparkSession, target: str) -> dict[dt.datetime, str]:
    """Folders of the incremental batches whose write committed, by their upper mark.

    A batch folder counts only with its success marker; a folder left half
    written by a stopped run is ignored (never read, never deleted).
    """
    found = {}
    for name in paths.subfolders(spark, target):
        if name.startswith("batch=") and paths.committed(spark, f"{target}/{name}"):
            found[_parse_mark(name.split("=", 1)[1].split("_", 1)[0])] = f"{target}/{name}"
    return found


def incremental_append(spark: SparkSession, db: Database, table: str, check_column: str, target: str,
                       marks: str, last_mark: dt.datetime, readers: int = DEFAULT_READERS) -> IncrementalRun:
    """Append rows with ``last < check_column <= upper`` and record ``upper`` as the new mark.

    ``upper`` is ``max(check_column)`` fixed before reading. Each run lands
    in its own batch folder under ``target`` (committed with its own success
    marker), and the mark is recorded only after that write commits. A
    restart first adopts any committed batch newer than the recorded mark
    (the write finished but the mark did not), so no range is ever read
    twice. Rows dated at or before an old mark are never picked up again.
    """
    recorded = persisted_mark(spark, marks)
    start = max(m for m in (last_mark, recorded) if m is not None)
    newer = [m for m in committed_batches(spark, target) if m > start]
    if newer:
        start = max(newer)
        _record_mark(spark, marks, start)
    _, upper = db.bounds(spark, db.qualified(table), check_column)
    if upper is None or upper <= start:
        empty = db.read_table(spark, table).limit(0)
        return IncrementalRun(empty, start, start, 0)
    window = (f"{check_column} > {db.literal(start)} AND {check_column} <= {db.literal(upper)}")
    rows = db.read_table(spark, table, key_predicates(spark, db, table, readers, window), where=window)
    folder = f"{target}/batch={_mark_name(upper)}_{uuid.uuid4().hex[:8]}"
    rows.write.parquet(folder)
    _record_mark(spark, marks, upper)
    appended = spark.read.parquet(folder)
    return IncrementalRun(appended, start, upper, appended.count())


def read_incremental_target(spark: SparkSession, target: str) -> DataFrame:
    """Every committed batch landed by incremental runs, as one DataFrame."""
    folders = sorted(committed_batches(spark, target).values())
    if not folders:
        raise FileNotFoundError(f"no committed batch under {target}")
    return spark.read.parquet(*folders)


def month_starts(first: str, end: str) -> list[str]:
    """First days of each month from the month of ``first`` up to (not including) ``end``."""
    out, cur = [], dt.date.fromisoformat(first).replace(day=1)
    stop = dt.date.fromisoformat(end)
    while cur < stop:
        out.append(cur.isoformat())
        cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def append_slices(spark: SparkSession, db: Database, table: str, column: str, target: str,
                  baseline_end: str = "2023-01-01", final_end: str = "2024-01-01",
                  fmt: str = "parquet", readers: int = DEFAULT_READERS) -> DataFrame:
    """A baseline import of rows before ``baseline_end``, then one append per calendar month.

    Returns one row per slice with its bounds and the rows that landed for
    it, counted in one grouped scan of the target. Slices are disjoint
    half-open ranges, so their counts add up to the target's rows.
    """
    _check_target(spark, target)
    ranges = key_predicates(spark, db, table, readers)
    starts = month_starts(baseline_end, final_end)
    bounds = [(None, baseline_end)] + [(max(s, baseline_end), min(month_bounds(s[:7])[1], final_end)) for s in starts]
    for i, (lo, hi) in enumerate(bounds):
        cond = f"{column} < {db.literal(dt.datetime.fromisoformat(hi))}"
        if lo is not None:
            cond = f"{column} >= {db.literal(dt.datetime.fromisoformat(lo))} AND {cond}"
        rows = db.read_table(spark, table, ranges, where=cond)
        rows.write.mode("errorifexists" if i == 0 else "append").format(fmt).save(target)
    label = F.when(F.col(column) < F.lit(baseline_end).cast("timestamp_ntz"), F.lit("baseline")) \
        .otherwise(F.date_format(column, "yyyy-MM"))
    landed = {r["slice"]: r["rows"] for r in spark.read.format(fmt).load(target)
              .groupBy(label.alias("slice")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    report = [("baseline" if lo is None else lo[:7], lo, hi, landed.get("baseline" if lo is None else lo[:7], 0))
              for lo, hi in bounds]
    return spark.createDataFrame(report, "slice string, start string, end string, rows bigint")


# ---------------------------------------------------------------- catalog-table imports

def import_to_catalog_table(spark: SparkSession, db: Database, table: str, catalog_table: str,
                            location: str, mode: str = "append", readers: int = DEFAULT_READERS) -> DataFrame:
    """Import into a catalog table: append (default), overwrite, or create (fail if it exists).

    The database and table are created if absent. In create mode an existing
    table fails the import before any row is read, so nothing is staged. To
    overwrite, the rows are written to a new folder under ``location`` and the
    table is pointed there; its earlier files stay.
    """
    if mode not in ("append", "overwrite", "create"):
        raise ValueError("mode is append, overwrite or create")
    create_database(spark, catalog_table.split(".")[0])
    exists = spark.catalog.tableExists(catalog_table)
    if mode == "create" and exists:
        raise TargetExists(f"table {catalog_table} exists")
    rows = db.read_table(spark, table, key_predicates(spark, db, table, readers))
    if not exists:
        rows.write.mode("append").format("parquet").option("path", location).saveAsTable(catalog_table)
    elif mode == "append":
        rows.write.mode("append").format("parquet").saveAsTable(catalog_table)
    else:
        folder = versions.new_folder(location)
        rows.select(*spark.table(catalog_table).columns).write.parquet(folder)
        spark.sql(f"ALTER TABLE {quote(catalog_table)} SET LOCATION {sql_literal(folder)}")
    return spark.table(catalog_table)


def import_static_partition(spark: SparkSession, db: Database, table: str, catalog_table: str, location: str,
                            partition_column: str, partition_value: str, where: str,
                            readers: int = DEFAULT_READERS) -> DataFrame:
    """Load the rows selected by ``where`` into one named partition, replacing only that partition.

    The rows are written to a new folder and the partition is pointed there, so a load that fails changes nothing.
    """
    rows = db.read_table(spark, table, key_predicates(spark, db, table, readers, where), where=where)
    create_database(spark, catalog_table.split(".")[0])
    if not spark.catalog.tableExists(catalog_table):
        rows.limit(0).withColumn(partition_column, F.lit(partition_value)).write.format("parquet").option("path", location) \
            .partitionBy(partition_column).saveAsTable(catalog_table)
    folder = versions.new_folder(location)
    rows.write.parquet(folder)
    partition = f"PARTITION (`{partition_column}` = {sql_literal(partition_value)})"
    spark.sql(f"ALTER TABLE {quote(catalog_table)} ADD IF NOT EXISTS {partition} LOCATION {sql_literal(folder)}")
    spark.sql(f"ALTER TABLE {quote(catalog_table)} {partition} SET LOCATION {sql_literal(folder)}")
    return spark.table(catalog_table).where(F.col(partition_column) == partition_value)


def clean_delimiters(df: DataFrame, replacement: str = "") -> DataFrame:
    """Replace LF, CR and Ctrl-A inside every string column (they break delimited text tables)."""
    return df.select(*[replace_line_breaks(F.col(f.name), replacement).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def import_to_delimited_table(spark: SparkSession, db: Database, table: str, catalog_db: str, name: str,
                              location: str, replacement: str = "", sep: str = "\u0001",
                              null_token: str = "\\N", readers: int = DEFAULT_READERS) -> DataFrame:
    """Import into a Ctrl-A delimited text table after cleaning line breaks out of strings.

    The files hold one line per row, fields joined by ``sep`` and NULL written
    as ``null_token``. They are registered as a text table with a typed view
    on top, which keeps the empty string and NULL apart exactly.
    """
    rows = clean_delimiters(db.read_table(spark, table, key_predicates(spark, db, table, readers)), replacement)
    schema = rows.schema
    write_delimited(rows, location, rows.columns, sep, null_token, null_token)
    create_database(spark, catalog_db)
    raw = f"{catalog_db}.{name}_lines"
    spark.sql(f"CREATE TABLE {quote(raw)} (value string) USING text LOCATION '{location}'")
    fields = split_fields(F.col("value"), sep)
    typed = [F.when(F.get(fields, i) == null_token, F.lit(None)).otherwise(F.get(fields, i)).cast(f.dataType).alias(f.name)
             for i, f in enumerate(schema.fields)]
    select_sql = ", ".join(
        f"CAST(nullif(try_element_at(split(value, '\\\\x{ord(sep):02x}', -1), {i + 1}), "
        f"'{null_token.replace(chr(92), chr(92) * 2)}') AS {f.dataType.simpleString()}) AS `{f.name}`"
        for i, f in enumerate(schema.fields))
    spark.sql(f"CREATE VIEW {quote(catalog_db + '.' + name)} AS SELECT {select_sql} FROM {quote(raw)}")
    return spark.table(raw).select(*typed)


# ---------------------------------------------------------------- nightly copies

@dataclass(frozen=True)
class TextDialect:
    """Field separator, enclosing and escape characters of a text copy."""

    sep: str = ","
    enclosed_by: str = '"'
    escaped_by: str = "\\"

    def landing(self, path: str) -> Landing:
        return Landing(path, "text", sep=self.sep, enclosed_by=self.enclosed_by, escaped_by=self.escaped_by)


def refresh_copy(spark: SparkSession, db: Database, base: str, tables: Sequence[str] | None = None,
                 dialect: TextDialect = TextDialect(), readers: int = DEFAULT_READERS) -> None:
    """Replace the text copy of the database at ``base``, left by any earlier session, with a new one.

    Every table is written to a folder of its own, read back and compared with its source as a multiset. Only when
    all are equal do readers see the new copy, all tables at once; until then, and after a failure, they see the old one.
    """
    basis, folder = versions.current(spark, base), versions.new_folder(base)
    names = list(tables or db.tables(spark))

    def copy(name: str) -> None:
        landing = dialect.landing(f"{folder}/{name}")
        rows = import_table(spark, db, name, landing, readers=readers)
        back = read_enclosed_text(spark, rows.schema, landing)
        if not multiset_difference(rows, back).isEmpty():
            raise RuntimeError(f"the copy of {name} differs from its source")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(copy, names))
    versions.publish(spark, base, basis, {name: f"{folder}/{name}" for name in names})


def read_copy(spark: SparkSession, db: Database, base: str, dialect: TextDialect = TextDialect()) -> dict[str, DataFrame]:
    """The tables of the current copy at ``base``, typed like their sources."""
    return {name: read_enclosed_text(spark, db.read_table(spark, name).schema, dialect.landing(path))
            for name, path in versions.current(spark, base).parts.items()}


def measure_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULL fields and characters of text of each table."""
    def measured(name: str, rows: DataFrame) -> DataFrame:
        texts = [F.coalesce(F.length(f.name), F.lit(0)) for f in rows.schema if isinstance(f.dataType, T.StringType)]
        nulls = [F.col(f.name).isNull().cast("int") for f in rows.schema]
        return rows.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(sum(nulls, F.lit(0))), F.lit(0)).alias("null_fields"),
                        F.coalesce(F.sum(sum(texts, F.lit(0).cast("long"))), F.lit(0)).alias("text_characters")).select(F.lit(name).alias("table_name"), "*")
    return reduce(DataFrame.unionByName, [measured(*t) for t in tables.items()])


# ---------------------------------------------------------------- exports and checks

def export_delimited(spark: SparkSession, lines: DataFrame, db: Database, table: str,
                     columns: Sequence[str], sep: str = ",", null_token: str | None = None,
                     writers: int = DEFAULT_READERS, fields_at: Sequence[int] | None = None) -> DataFrame:
    """Insert delimited text lines into an existing table, binding fields to ``columns`` by position.

    Field i goes to the i-th named column (or field ``fields_at[i]`` when an
    explicit field map is given); extra fields are ignored; the null token
    becomes a database NULL. Values are cast to the target's types.
    """
    target_types = dict(db.read_table(spark, table).limit(0).dtypes)
    fields = split_fields(F.col("value"), sep)
    positions = list(fields_at) if fields_at is not None else list(range(len(columns)))
    bound = []
    for i, name in enumerate(columns):
        raw = F.get(fields, positions[i])
        if null_token is not None:
            raw = F.when(raw == null_token, F.lit(None)).otherwise(raw)
        bound.append(raw.try_cast(target_types[name]).alias(name))
    rows = lines.select(*bound)
    db.append(rows, table, writers)
    return rows


def reconcile(spark: SparkSession, pairs: Sequence[tuple[str, DataFrame, DataFrame]],
              differences: str | None = None) -> DataFrame:
    """Row counts of landed copies against their source tables, flagging mismatches.

    ``pairs`` holds (name, rows read from files, rows in the table). When the
    counts differ and ``differences`` is given, the rows found on only one
    side (as multisets) are written under ``differences/<name>``.
    """
    def one(pair) -> tuple[str, int, int, bool]:
        name, files, table = pair
        file_rows, table_rows = files.count(), table.count()
        if file_rows != table_rows and differences:
            only_files = files.exceptAll(table).withColumn("side", F.lit("files"))
            only_table = table.exceptAll(files).withColumn("side", F.lit("table"))
            only_files.unionByName(only_table).write.parquet(f"{differences}/{name}")
        return name, file_rows, table_rows, file_rows == table_rows

    with ThreadPoolExecutor(max_workers=4) as pool:
        report = list(pool.map(one, pairs))
    return spark.createDataFrame(report, "table_name string, file_rows bigint, table_rows bigint, matched boolean")
