"""Relational sources and targets for table transfers.

A ``Database`` is either a JDBC connection (the shop's MySQL in production)
or a Spark catalog database standing in for one where no database server is
reachable. Both answer the same questions: list tables, find a table's key,
find a column's bounds, read a table or a query as disjoint ranges (one
parallel reader per range), count rows, and append rows.

The catalog stand-in stores each table sorted by its primary key, the way a
clustered index stores it, so a key-range read only opens the files of its
range. A table without a key is read by one reader, as a database would need.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_PROPERTY = "primary_key"
SAMPLE_ROWS = 10_000  # values that cuts between readers are taken from


def sql_literal(value: object, jdbc: bool = False, backslash_escapes: bool = True) -> str:
    """A SQL literal for a split bound or mark, in Spark SQL or ANSI (JDBC) syntax.

    Spark SQL and MySQL read a backslash in a string as an escape; for other databases turn that off.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int | float):
        return repr(value)
    if isinstance(value, Decimal):
        return format(value, "f")
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
        return f"TIMESTAMP '{text}'" if jdbc else f"TIMESTAMP_NTZ '{text}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\") if backslash_escapes else str(value)
    return "'" + text.replace("'", "''") + "'"


@dataclass(frozen=True)
class Database:
    """A relational database reached over JDBC (``url`` set) or a Spark catalog database."""

    name: str
    url: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    backslash_escapes: bool = True

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None

    def qualified(self, table: str) -> str:
        return f"{self.name}.{table}" if self.name else table

    def literal(self, value: object) -> str:
        return sql_literal(value, self.is_jdbc, self.backslash_escapes)

    # ------------------------------------------------------------ metadata

    def tables(self, spark: SparkSession) -> list[str]:
        if self.is_jdbc:
            query = ("SELECT table_name AS t FROM information_schema.tables "
                     f"WHERE table_schema = {sql_literal(self.name)}")
            return sorted(r["t"] for r in self.query(spark, query).collect())
        return sorted(t.name for t in spark.catalog.listTables(self.name) if not t.isTemporary)

    def primary_key(self, spark: SparkSession, table: str) -> str | None:
        """The table's single-column primary key, or None when it has none."""
        if self.is_jdbc:
            query = ("SELECT column_name AS c FROM information_schema.key_column_usage "
                     f"WHERE table_schema = {sql_literal(self.name)} AND table_name = {sql_literal(table)} "
                     "AND constraint_name = 'PRIMARY'")
            keys = [r["c"] for r in self.query(spark, query).collect()]
        else:
            props = spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
            keys = [r["value"] for r in props if r["key"] == KEY_PROPERTY]
        return keys[0] if len(keys) == 1 else None

    def column_type(self, spark: SparkSession, table: str, column: str) -> str:
        return dict(self.read_table(spark, table).dtypes)[column]

    # ------------------------------------------------------------ reads

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run an ad-hoc SELECT in the database and return its rows as a DataFrame."""
        if self.is_jdbc:
            return spark.read.format("jdbc").options(url=self.url, query=sql, **self.properties).load()
        return spark.sql(sql)

    def read_table(self, spark: SparkSession, table: str, predicates: Sequence[str] | None = None,
                   columns: Sequence[str] | None = None, where: str | None = None) -> DataFrame:
        """Read ``table``, one reader per predicate; the column list and filter go to the source."""
        return self._read(spark, self.qualified(table), predicates, columns, where)

    def read_query(self, spark: SparkSession, sql: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read the result of ``sql`` run in the database, one reader per predicate on its columns."""
        return self._read(spark, f"({sql}) q", predicates, None, None)

    def _read(self, spark: SparkSession, source: str, predicates, columns, where) -> DataFrame:
        conds = [p if not where else f"({where}) AND ({p})" for p in (predicates or [])]
        if not conds:
            conds = [where] if where else []
        if self.is_jdbc:
            props = dict(self.properties)
            reader = (spark.read.jdbc(self.url, source, predicates=conds, properties=props) if conds
                      else spark.read.jdbc(self.url, source, properties=props))
            return reader.select(*columns) if columns else reader
        base = spark.sql(f"SELECT * FROM {source}")
        if not conds:
            return base.select(*columns) if columns else base
        # One scan per range; each prunes to the files of its key range.
        ranges = [base.where(F.expr(c)) for c in conds]
        if columns:
            ranges = [r.select(*columns) for r in ranges]
        return reduce(DataFrame.unionAll, ranges)

    def bounds(self, spark: SparkSession, source_sql: str, column: str, where: str | None = None):
        """(min, max) of ``column`` over a table or query, computed inside the database."""
        cond = f" WHERE {where}" if where else ""
        row = self.query(spark, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source_sql}{cond}").first()
        return row["lo"], row["hi"]

    def row_points(self, spark: SparkSession, source_sql: str, column: str, parts: int, where: str | None = None) -> list:
        """Values of ``column`` that cut its rows into ``parts`` ranges of about equal size, in the database's order.

        They come from a random sample of about ``SAMPLE_ROWS`` values, drawn and numbered in the database. The sample
        only moves the cuts; ranges between any cuts cover every row.
        """
        known = f"({where}) AND {column} IS NOT NULL" if where else f"{column} IS NOT NULL"
        rows = int(self.query(spark, f"SELECT COUNT(*) AS n FROM {source_sql} WHERE {known}").first()["n"])
        drawn = known if rows <= SAMPLE_ROWS else f"{known} AND RAND() < {SAMPLE_ROWS / rows:.12f}"
        numbered = self.query(spark, f"SELECT v, ROW_NUMBER() OVER (ORDER BY v) AS place FROM "
                                     f"(SELECT {column} AS v FROM {source_sql} WHERE {drawn}) s").collect()
        values = [r["v"] for r in sorted(numbered, key=lambda r: r["place"])]
        cuts = dict.fromkeys(values[len(values) * i // parts] for i in range(1, parts) if values)
        return [c for c in cuts if c != values[0]]

    def row_count(self, spark: SparkSession, table: str, where: str | None = None) -> int:
        cond = f" WHERE {where}" if where else ""
        return int(self.query(spark, f"SELECT COUNT(*) AS n FROM {self.qualified(table)}{cond}").first()["n"])

    # ------------------------------------------------------------ writes

    def append(self, df: DataFrame, table: str, writers: int | None = None) -> None:
        """Append rows by column name into an existing table, with up to ``writers`` parallel writers."""
        if self.is_jdbc:
            out = df.repartition(writers) if writers else df
            out.write.mode("append").jdbc(self.url, self.qualified(table), properties=dict(self.properties))
            return
        target = spark_table_columns(df.sparkSession, self.qualified(table))
        ordered = df.select(*[F.col(c) for c in target])
        (ordered.repartition(writers) if writers else ordered).write.insertInto(self.qualified(table))

    def create_table(self, df: DataFrame, table: str, key: str | None, location: str,
                     partitions: int | None = None) -> None:
        """Create ``table`` from ``df``; with a key, rows are stored in key order (clustered)."""
        if self.is_jdbc:
            df.write.mode("errorifexists").jdbc(self.url, self.qualified(table), properties=dict(self.properties))
            return
        stored = df
        if key:
            parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            stored = df.repartitionByRange(parts, key).sortWithinPartitions(key)
        stored.write.format("parquet").option("path", location).saveAsTable(self.qualified(table))
        if key:
            df.sparkSession.sql(f"ALTER TABLE {self.qualified(table)} "
                                f"SET TBLPROPERTIES ('{KEY_PROPERTY}' = '{key}')")


def spark_table_columns(spark: SparkSession, table: str) -> list[str]:
    """Column names of a catalog table, in table order."""
    return spark.table(table).columns


# ---------------------------------------------------------------- split planning

def split_points(lo, hi, parts: int) -> list:
    """Up to ``parts`` - 1 evenly spaced cuts between two numbers, dates or timestamps, in rising order."""
    exact = isinstance(lo, int | dt.date)
    points = []
    for i in range(1, parts):
        point = lo + ((hi - lo) * i // parts if exact else (hi - lo) * i / parts)
        if math.isfinite(point) if isinstance(point, float) else True:
            if lo < point <= hi and (not points or point > points[-1]):
                points.append(point)
    return points


def range_predicates(column: str, points: Sequence, bounds: tuple | None = None, literal=sql_literal) -> list[str]:
    """Disjoint predicates cut at ``points``.

    Within ``bounds`` (inclusive) they cover just those; without, the outer ranges are open and one more
    predicate takes the NULLs, so that every row satisfies exactly one of them whatever its value.
    """
    low, high = (f"{column} >= {literal(bounds[0])}", f"{column} <= {literal(bounds[1])}") if bounds else (None, None)
    edges = [low, *[f"{column} >= {literal(p)}" for p in points]]
    ends = [*[f"{column} < {literal(p)}" for p in points], high]
    ranges = [" AND ".join(filter(None, pair)) or f"{column} IS NOT NULL" for pair in zip(edges, ends)]
    return ranges if bounds else [*ranges, f"{column} IS NULL"]
